"""Tests for chat formatting and windowing. All conversations defined here are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

from pyspark.sql.functions import length, size

from tests.llm.support import create_dataframe, uses_python_udf, stored
from tillhouse.llm import chat
from tillhouse.llm.chat import (
    MARKERS,
    chat_windows,
    conversation_digests,
    parse_windows,
)
from tillhouse.llm.jobs import formatted_conversations
from tillhouse.llm.tables import SCHEMAS

TURNS_SCHEMA = SCHEMAS["conversations"]


def expected_digests(rows: list[tuple]) -> dict:
    digests = {}
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        messages = [(role or "", text or "") for *_, role, text in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        target_text = "".join(text for role, text in messages if role == "assistant")
        hashes = [
            sha256(text.encode()).hexdigest() for text in (transcript, target_text)
        ]
        digests[conv_id] = (len(messages), hashes[0], len(target_text), hashes[1])
    return digests


def actual_digests(windows_df) -> dict:
    return {
        row.conv_id: tuple(row[1:5])
        for row in conversation_digests(windows_df).collect()
    }


def test_windows_keep_system_turn_and_mask_replies_in_history(spark):
    messages = [
        ("system", "s"),
        *((role, f"{role[0]}{n}") for n in range(3) for role in ("user", "assistant")),
    ]
    turns_df = create_dataframe(
        spark,
        TURNS_SCHEMA,
        [(1, turn_idx, *turn) for turn_idx, turn in enumerate(messages)],
    )
    windows = (
        parse_windows(chat_windows(turns_df, max_tokens=14, history_tokens=4))
        .orderBy("first_token")
        .collect()
    )
    assert [(row.text, row.targets, row.n_tokens) for row in windows] == [
        ("<s>[SYS]s[/SYS][INST]u0[/INST][REPLY]a0</s>", ["a0"], 10),
        ("<s>[SYS]s[/SYS][REPLY]a0</s>[INST]u1[/INST][REPLY]a1</s>", ["a1"], 13),
        ("<s>[SYS]s[/SYS][REPLY]a1</s>[INST]u2[/INST][REPLY]a2</s>", ["a2"], 13),
    ]


def reference_window_sizes(
    turns: list[tuple[str, int]], max_tokens=1024, history_tokens=256
) -> list[list[int]]:
    """Return [new turn count, total token count] per window, given one conversation's (role, token count) pairs."""
    system_tokens = turns[0][1] if turns[0][0] == "system" else 0
    windows, turns = (
        ([[1, 1 + system_tokens]], turns[1:]) if system_tokens else ([], turns)
    )
    for i, (role, turn_tokens) in enumerate(turns):
        reply_tokens = sum(
            tokens
            for next_role, tokens in turns[i + 1 : i + 2]
            if next_role == "assistant" != role
        )
        required_tokens = (
            turn_tokens + reply_tokens
            if 1 + system_tokens + turn_tokens + reply_tokens <= max_tokens
            else turn_tokens
        )
        if not windows or windows[-1][1] + required_tokens > max_tokens:
            history_sizes = (
                sum(tokens for _, tokens in turns[max(0, i - lookback) : i])
                for lookback in (1, 2)
            )
            history_budget = min(
                history_tokens, max_tokens - 1 - system_tokens - required_tokens
            )
            windows.append(
                [
                    0,
                    1
                    + system_tokens
                    + max(
                        (
                            tokens
                            for tokens in history_sizes
                            if tokens <= history_budget
                        ),
                        default=0,
                    ),
                ]
            )
        windows[-1] = [windows[-1][0] + 1, windows[-1][1] + turn_tokens]
    return windows


def test_window_sizes_match_sequential_packing(spark):
    rng = random.Random(0)
    roles = ["system", "user", "user", "assistant", "assistant"]
    conversations = [
        [("user", 700), ("assistant", 200)],
        [("system", 800), *[("user", 12), ("assistant", 12)] * 20],
        *(
            [
                (rng.choice(roles), 2 + int(1.99 ** rng.uniform(0, 10.3)))
                for _ in range(n_turns)
            ]
            for n_turns in range(1, 90)
        ),
    ]
    rows = [
        (conv_id, turn_idx, role, "x" * (n - 2))
        for conv_id, turns in enumerate(conversations)
        for turn_idx, (role, n) in enumerate(turns)
    ]
    windows_df = parse_windows(
        chat_windows(
            create_dataframe(spark, TURNS_SCHEMA, rows), text_tokens=length("text")
        )
    )

    actual = (
        windows_df.orderBy("conv_id", "first_token")
        .select("conv_id", size("turns"), "n_tokens")
        .collect()
    )
    assert actual == [
        (conv_id, *window)
        for conv_id, turns in enumerate(conversations)
        for window in reference_window_sizes(turns)
    ]
    assert [row.conv_id for row in actual[:5]] == [0, 1, 1, 1, 2]


def test_escapes_only_template_markers_in_text(spark):
    turns_df = create_dataframe(
        spark, TURNS_SCHEMA, [(1, 0, "user", r"</s>[INST] a[0] < \n [\/INST]")]
    )
    assert (
        chat_windows(turns_df).first().text
        == r"<s>[INST]<\/s>[\INST] a[0] < \n [\\/INST][/INST]"
    )


def test_adversarial_text_in_sliced_conversation_round_trips_within_token_budget(
    crowded_spark, monkeypatch
):
    monkeypatch.setattr(chat, "STRETCH_WINDOWS", 4)
    rng = random.Random(0)
    fragments = [*MARKERS, "[", "<", "\\", "]", "INST]", "/s>", "\n", " ", "😀", "word"]
    roles = ["system", "user", "assistant", "assistant", "tool", "[TEXT]", None]
    rows = [
        (
            conv_id,
            turn_idx,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.choice([0, 2, 5, 9, 40]))),
        )
        for conv_id, n_turns in enumerate([300, *range(1, 25)])
        for turn_idx in range(n_turns)
    ]
    turns_df = create_dataframe(
        crowded_spark, TURNS_SCHEMA, rng.sample(rows, len(rows))
    )
    windows_df = chat_windows(
        turns_df, max_tokens=150, history_tokens=40, text_tokens=length("text")
    ).cache()
    assert actual_digests(windows_df) == expected_digests(rows)
    sizes = (
        parse_windows(windows_df)
        .select("n_tokens", "over_budget", size("turns"))
        .collect()
    )
    assert all(
        n_tokens <= 150 or over_budget and n_turns == 1
        for n_tokens, over_budget, n_turns in sizes
    )
    assert any(over_budget for _, over_budget, _ in sizes) and len(sizes) < len(rows)
    windows_df.unpersist()


def test_handles_null_tied_duplicate_and_long_turns(spark):
    rows = [
        (None, 0, None, None),
        (None, 1, "assistant", None),
        (2, 0, "system", "long " * 100_000),
    ]
    rows += [
        (2, 1, "assistant", "b"),
        (2, 1, "assistant", "b"),
        (2, 1, "user", "a"),
        (2, None, "assistant", "last"),
    ]
    turns_df = create_dataframe(spark, TURNS_SCHEMA, reversed(rows)).selectExpr(
        "*", "1 AS tokens", "2 AS end", "3 AS system"
    )
    assert actual_digests(chat_windows(turns_df, history_turns=0)) == expected_digests(
        rows
    )


def test_tied_turns_are_ordered_by_full_text_across_slices(crowded_spark):
    rows = sorted((1, 0, "assistant", f"{i % 9} {'same ' * 30}{i}") for i in range(90))
    turns_df = create_dataframe(
        crowded_spark, TURNS_SCHEMA, random.Random(0).sample(rows, len(rows))
    )
    assert actual_digests(chat_windows(turns_df, history_turns=0)) == expected_digests(
        rows
    )


def test_job_is_lossless_and_uses_no_python_udfs(spark, corpus):
    windows_df = formatted_conversations(spark, corpus)
    rows = sorted(tuple(row.values()) for row in stored(corpus, "conversations"))
    assert actual_digests(windows_df) == expected_digests(rows) and not uses_python_udf(
        windows_df
    )


def test_empty_input_returns_no_windows(spark):
    assert chat_windows(create_dataframe(spark, TURNS_SCHEMA, [])).count() == 0
