"""Format conversations as training windows with a loss mask, using only Spark SQL expressions.

The chat template is ``<s>[SYS]rules[/SYS][INST]question[/INST][REPLY]answer</s>``; any other role is formatted as
``[ROLE]name[TEXT]text[/ROLE]``. A marker that appears in a text is escaped by inserting a backslash after its first
character, even if there are already backslashes there. This prevents turn injection, keeps the formatting
reversible, and leaves ordinary brackets and backslashes unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    min_by,
    regexp_count,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from tillhouse.functions.arrays import bind_once, running_aggregate
from tillhouse.llm.columns import empty_if_null
from tillhouse.operators.ordering.timeline import SkewAwareWindow

START = "<s>"
TARGET_ROLE = "assistant"
MARKS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TARGET_ROLE: ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_ROLE = "[/ROLE]"

MARKERS = (
    START,
    ROLE,
    TEXT,
    END_ROLE,
    *(marker for pair in MARKS.values() for marker in pair),
)
MARKER_TAIL = "|".join(re.escape(marker[1:]) for marker in MARKERS)
TURN_END = "|".join(
    re.escape(marker)
    for marker in (END_ROLE, *(closing for _, closing in MARKS.values()))
)

# Token estimate: a run of up to eight letters or digits, or any other non-whitespace character, is one token.
TOKEN = r"[\p{L}\p{N}]{1,8}|\S"
MARK_TOKENS = 2

# Turns are collected into one row per chunk of roughly this many windows, so a chunk boundary also ends a window.
STRETCH_WINDOWS = 256

# Length of the text prefix used in slice boundaries. It affects partitioning only, not the order of turns.
CUT_CHARS = 64


def chat_windows(
    turns: DataFrame,
    max_tokens: int = 1024,
    history_tokens: int = 256,
    history_turns: int = 2,
    text_tokens: Column | None = None,
) -> DataFrame:
    """Split each conversation (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    A window takes new turns while their cumulative token count fits ``max_tokens``, so a conversation that fits is one
    window. A question moves to the next window if that is the only way to keep it with its answer. Before its new turns,
    a window repeats the leading system turn, if any, and as many of the last ``history_turns`` turns as fit
    ``history_tokens`` while leaving room for its first turn or question-answer pair. Token counts are estimated unless
    ``text_tokens`` provides a tokenizer's count for each text.

    Returns ``conv_id``; ``first_token``, the offset of the new turns in the conversation; ``text``; ``n_tokens``;
    ``repeated_chars``, the number of code points before the new turns; and ``loss_spans``, the zero-based ``start`` and
    ``length`` in code points of each new assistant text. Repeated turns never contribute to the loss.

    Nothing is truncated: a turn too long to fit with the system turn gets its own window, flagged ``over_budget``.
    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Rows are ordered by
    ``turn`` (nulls last), then role, then the full text; duplicate rows are separate turns. Other columns are ignored.
    Running totals for very long conversations are computed in slices rather than in a single task.
    """
    if not 0 <= history_tokens < max_tokens or history_turns < 0:
        raise ValueError(
            "the history may be neither negative nor as large as the window"
        )
    role = col("role")
    text = col("text")
    tokens = col("tokens")
    start = col("end") - col("tokens")
    token_count = (
        regexp_count(empty_if_null(text), lit(TOKEN))
        if text_tokens is None
        else text_tokens
    )
    normalized_df = turns.select(
        "conv_id",
        "turn",
        empty_if_null(role).alias("role"),
        empty_if_null(text).alias("text"),
        (greatest(token_count.cast("bigint"), lit(0)) + MARK_TOKENS).alias("tokens"),
    )
    turn = struct(start.alias("start"), role, text, tokens)
    is_system = (start == 0) & (role == "system")
    sort_keys = [col("turn").isNull(), "turn", "role", substring(text, 1, CUT_CHARS)]
    turn_window = SkewAwareWindow.of(
        normalized_df, "conv_id", sort_keys, then="text"
    ).with_total("end", tokens)
    turn_window = turn_window.with_previous("system", when(is_system, turn))
    recent_turns = [when(~is_system, turn)]
    for lag in range(history_turns):
        turn_window = turn_window.with_previous(f"earlier_{lag}", recent_turns[-1])
        recent_turns.append(col(f"earlier_{lag}"))
    turn_window = turn_window.with_previous(
        "question", when(role != TARGET_ROLE, tokens).otherwise(0)
    )

    question_start = start - coalesce(
        when(role == TARGET_ROLE, col("question")), lit(0)
    )
    history = reverse(array_compact(F.slice(array(*recent_turns), 2, history_turns)))
    chunks_df = turn_window.rows.groupBy(
        "conv_id", floor(question_start / (STRETCH_WINDOWS * max_tokens))
    ).agg(
        min_by(coalesce("system", when(is_system, turn)), "end").alias("system"),
        min_by(history, "end").alias("earlier"),
        sort_array(collect_list(turn)).alias("own"),
    )
    spans_df = chunks_df.withColumn("turns", concat("earlier", "own")).select(
        "conv_id",
        "system",
        inline_outer(_window_spans(max_tokens, history_tokens, history_turns)),
    )
    system_turn = array_compact(array(when(col("first_token") > 0, col("system"))))
    return _render_windows(
        spans_df.withColumn("repeated", concat(system_turn, "history")), max_tokens
    )


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Add each window's new ``turns`` (``role``, ``text``) and its ``targets``, the texts in its loss spans.

    Both are parsed from the formatted text and unescaped.
    """
    formatted = col("text")
    pieces = split(substr(formatted, col("repeated_chars") + 1), TURN_END)
    targets = transform(
        "loss_spans",
        lambda span: _unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
    turns = transform(F.filter(pieces, lambda piece: piece != ""), _parse_turn)
    return windows_df.withColumns({"turns": turns, "targets": targets})


def conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to verify that formatting dropped and duplicated nothing.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed; ``loss_sha256`` hashes the concatenated
    targets. SHA-256 has no partial aggregation, so unlike formatting, this check collects each conversation into one row.
    """
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    text_cols = array_join(transcript, "").alias("turns"), array_join(
        "targets", ""
    ).alias("loss")
    conversations_df = (
        parse_windows(windows_df)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            sort_array(collect_list(struct("first_token", *text_cols))).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
    )
    loss_text = array_join("parts.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def _window_spans(max_tokens: int, history_tokens: int, history_turns: int) -> Column:
    """Return the ``first_token``, ``history`` and ``new`` turns of each window in a chunk."""
    turns = col("turns")
    first_index = size("earlier")
    budget = max_tokens - 1 - coalesce("system.tokens", lit(0))

    def token_cost(turn: Column) -> Column:
        return when((turn["start"] == 0) & (turn["role"] == "system"), 0).otherwise(
            turn["tokens"]
        )

    def required_tokens(index: Column) -> Column:
        turn = turns[index]
        reply = get(turns, index + 1)
        pair_tokens = when(
            (turn["role"] != TARGET_ROLE) & (reply["role"] == TARGET_ROLE),
            token_cost(turn) + reply["tokens"],
        )
        return when(pair_tokens <= budget, pair_tokens).otherwise(token_cost(turn))

    def get_history(index: Column) -> Column:
        min_start = turns[index]["start"] - least(
            lit(history_tokens), budget - required_tokens(index)
        )
        recent_turns = F.slice(
            turns,
            greatest(index - history_turns, lit(0)) + 1,
            least(index, lit(history_turns)),
        )
        return F.filter(
            recent_turns,
            lambda turn: (turn["start"] >= min_start) & (token_cost(turn) > 0),
        )

    def assign_window(window: Column, index: Column) -> Column:
        """Return this turn's window as the index of its first turn and its cumulative token limit."""
        start = (
            turns[index]["start"] + turns[index]["tokens"] - token_cost(turns[index])
        )
        new_window = struct(
            index.alias("first"),
            (start - _sum_tokens(get_history(index)) + budget).alias("limit"),
        )
        return when(
            start + required_tokens(index) <= window["limit"], window
        ).otherwise(new_window)

    def build_spans(window_starts: Column) -> Column:
        def build_span(index: Column, window_index: Column) -> Column:
            new_turns = F.slice(
                turns,
                index + 1,
                coalesce(get(window_starts, window_index + 1), size(turns)) - index,
            )
            return struct(
                turns[index]["start"].alias("first_token"),
                get_history(index).alias("history"),
                new_turns.alias("new"),
            )

        return transform(window_starts, build_span)

    initial = struct(
        first_index.alias("first"), lit(None).cast("bigint").alias("limit")
    )
    return bind_once(
        array_distinct(
            running_aggregate(
                sequence(first_index, size(turns) - 1), initial, assign_window
            )["first"]
        ),
        build_spans,
    )


def _render_windows(spans_df: DataFrame, max_tokens: int) -> DataFrame:
    opening, closing = MARKS[TARGET_ROLE]

    def accumulate_loss_spans(acc: Column, piece: Column) -> Column:
        start = acc["at"] + len(opening)
        length = F.length(piece) - len(opening + closing)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        loss_spans = when(piece.startswith(opening), appended).otherwise(acc["spans"])
        return struct(
            (acc["at"] + F.length(piece)).alias("at"), loss_spans.alias("spans")
        )

    prefix = concat(lit(START), array_join(transform("repeated", _format_turn), ""))
    empty_spans = array().cast("array<struct<start:int,length:int>>")
    initial = struct(F.length("lead").alias("at"), empty_spans.alias("spans"))
    token_count = 1 + _sum_tokens(col("repeated")) + _sum_tokens(col("new"))
    return spans_df.withColumns(
        {"lead": prefix, "pieces": transform("new", _format_turn)}
    ).select(
        "conv_id",
        "first_token",
        concat("lead", array_join("pieces", "")).alias("text"),
        token_count.alias("n_tokens"),
        (token_count > max_tokens).alias("over_budget"),
        F.length("lead").alias("repeated_chars"),
        aggregate("pieces", initial, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def _sum_tokens(turns: Column) -> Column:
    return aggregate(
        turns, lit(0).cast("bigint"), lambda total, turn: total + turn["tokens"]
    )


def _format_turn(turn: Column) -> Column:
    role, text = turn["role"], _escape(turn["text"])
    role_cases = (
        when(role == name, concat(lit(markers[0]), text, lit(markers[1])))
        for name, markers in MARKS.items()
    )
    return coalesce(
        *role_cases, concat(lit(ROLE), _escape(role), lit(TEXT), text, lit(END_ROLE))
    )


def _parse_turn(piece: Column) -> Column:
    """Parse a formatted turn, without its closing marker, into a struct of role and text."""

    def build_turn(role: Column, text: Column) -> Column:
        return struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    def strip_prefix(marker: str) -> Column:
        return substr(piece, lit(len(marker) + 1))

    role_cases = (
        when(piece.startswith(marker), build_turn(lit(name), strip_prefix(marker)))
        for name, (marker, _) in MARKS.items()
    )
    return coalesce(
        *role_cases,
        build_turn(
            substring_index(strip_prefix(ROLE), TEXT, 1),
            substring_index(piece, TEXT, -1),
        ),
    )


def _escape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])(?=\\*+(?:{MARKER_TAIL}))", r"$1\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])\\(?=\\*+(?:{MARKER_TAIL}))", "$1")
