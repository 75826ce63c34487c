"""Aligning the tokens of two tokenizers, and counting which of their ids go together across a corpus.

Both encode a space and the text. Wherever a token ends on both sides a group ends, and every token of side A is
linked to every token of side B in its group. That is what distilling a model into one with another vocabulary needs:
which positions correspond, and which id of B usually stands in for an id of A.

There is about one pair-document record for every ten bytes of text, so they are never rows. They are counted as in
an external sort:

1. Each task fills a buffer with records, splits it by a radix of the A id, and spills each part as a sorted,
   compressed run, beside a run with the number of documents of each of its pairs.
2. The latter runs are merged, a bounded number at a time, until each radix has one. It is in the order of the A ids,
   so each id's highest count is known as soon as the next id comes.
3. The counts meet the spilled records again, a bounded number of runs at a time, and what each record contributes
   streams back to its document.

A pair that every document has is thus one record per run in step 2, and is spread over all tasks in step 3.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.batches import make_batch_udf, slices
from tillhouse.llm.byte_tokenizers import ByteTokenizer
from tillhouse.llm.columns import explode_range, empty_if_null, with_fields
from tillhouse.llm.spill_runs import (
    Frame,
    concat_frames,
    merge_runs,
    read_run,
    run_starts,
    sum_by_key,
    write_run,
)
from tillhouse.llm.token_groups import (
    ID_BITS,
    ID_MASK,
    TokenGroups,
    make_aligner,
    make_group_formatter,
)
from tillhouse.session import saved

# A record's key is its pair, above this many bits for the number of its document within the spill.
ROW_BITS = 63 - 2 * ID_BITS
ROW_MASK = (1 << ROW_BITS) - 1

# A document's number in the corpus has the number of its task above this many bits.
TASK_SHIFT = 36

# Texts are aligned this many bytes at a time, which takes some fifty times as much memory.
SLICE_BYTES = 1 << 19

SIZES = ("n_a", "n_b", "n_groups", "n_links")
SPILLED = f"""
    row bigint, {", ".join(f"{name} bigint" for name in SIZES)}, groups string,
    radix int, records binary, counts binary"""


@dataclass(frozen=True)
class LinkCounts:
    """The result of :func:`count_links`.

    Attributes:
        documents: ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, ``n_groups`` and ``n_links``; ``n_best``,
            the links whose pair ``is_best``; ``count_sum``, their pairs' counts added up; and the kept columns.
        pairs: Every linked ``id_a`` and ``id_b``, the number of ``documents`` that link them, and whether that
            ``is_best``: the highest of ``id_a``, ties included.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokens(documents: DataFrame, a: ByteTokenizer, b: ByteTokenizer) -> DataFrame:
    """Add the ids of each whole ``text`` as ``ids_a`` and ``ids_b``, and its groups' ``sizes_a`` and ``sizes_b``.

    All four are empty if the text is null or empty, or if the tokens of either side do not spell it. One scan, and no
    shuffle; a very long text is aligned by itself and must fit a task's memory. Repeated rows stay, and columns that
    already have these names are replaced.
    """

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        align = make_aligner(a, b)
        return lambda texts: (groups := align(texts)).lists(groups.a) + groups.lists(
            groups.b
        )

    schema = (
        "ids_a array<int>, sizes_a array<int>, ids_b array<int>, sizes_b array<int>"
    )
    return with_fields(
        documents, make_batch_udf(start, schema, SLICE_BYTES)(empty_if_null("text"))
    )


def count_links(
    documents: DataFrame,
    a: ByteTokenizer,
    b: ByteTokenizer,
    keep: Sequence[Column | str] = ("groups",),
    buffer_records: int = 1 << 20,
    radix_bits: int = 4,
    fan_in: int = 64,
) -> LinkCounts:
    """Align every ``text``, count the documents in which each pair of ids is linked, and rate each document by that.

    ``keep`` chooses what to carry along of ``groups``, a text's ids written as in ``a1,a2|b1;a3|b2,b3``. A task spills
    whenever it holds ``buffer_records``, into two to the power ``radix_bits`` runs, and about ``fan_in`` runs meet in
    one step. None of the three changes the result. What one step holds besides is bounded by the vocabularies.

    Every row is a document, also one that is repeated or has a null ``doc_id``. A text without tokens, as defined by
    :func:`align_tokens`, has zeros and empty ``groups``. Other columns are ignored, and an empty table gives no rows.
    """
    if max(len(a.tokens), len(b.tokens)) > 1 << ID_BITS:
        raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} ids")
    if (
        not 0 < buffer_records <= ROW_MASK // 2
        or not 0 <= radix_bits < 16
        or fan_in < 2
    ):
        raise ValueError(
            f"the buffer takes up to {ROW_MASK // 2} records, the radix 15 bits, and a merge two runs"
        )
    spilled = _spill(
        documents.select("doc_id", empty_if_null("text").alias("text")),
        a,
        b,
        buffer_records,
        radix_bits,
    )
    is_run = col("radix").isNotNull()
    document = when(~is_run, struct("doc_id", *SIZES, *keep)).alias("document")
    spilled = saved(spilled.select("row", document, "radix", "records", "counts"))
    runs = spilled.where(is_run)
    lanes = max(1, ceil(runs.select("row").distinct().count() / fan_in))

    counts = _merge_count_runs(runs, lanes, fan_in)
    rated = spilled.where(~is_run).join(
        _aggregate_document_scores(runs, counts, lanes), "row", "left"
    )
    fields = [
        col("document")[name].alias(name)
        for name in spilled.schema["document"].dataType.names
    ]
    sums = (coalesce(name, lit(0)).alias(name) for name in ("n_best", "count_sum"))
    return LinkCounts(
        rated.select(*fields[: 1 + len(SIZES)], *sums, *fields[1 + len(SIZES) :]),
        _pairs(counts),
    )


class _SpillBuffer:
    """The records of the documents from ``first_row`` up to ``end_row``, each with its number of links."""

    def __init__(self, first_row: int) -> None:
        self.first_row = self.end_row = first_row
        self.size = 0
        self._frames: list[Frame] = []

    def add(self, groups: TokenGroups) -> np.ndarray:
        """Take in the links of some further documents, and give their numbers in the corpus."""
        rows = self.end_row + np.arange(len(groups.texts) - 1)
        pairs, texts, links = groups.links()
        self._frames.append(
            sum_by_key(pairs << ROW_BITS | rows[texts] - self.first_row, links)
        )
        # Documents count as records too, so that their numbers fit the keys even if they have no links.
        self.size += len(self._frames[-1][0]) + len(rows)
        self.end_row += len(rows)
        return rows

    def runs(self, radix_bits: int) -> Iterator[dict[str, list]]:
        """For each radix that occurs, the run of its ``records`` and the run of its pairs' ``counts``."""
        if not self._frames:
            return
        keys, links = concat_frames(self._frames)
        radixes = (keys >> ROW_BITS + ID_BITS & (1 << radix_bits) - 1).astype(np.int16)
        order = np.argsort(radixes, kind="stable")
        for part in np.split(order, run_starts(radixes[order]))[1:]:
            records = sum_by_key(keys[part], links[part])
            counts = np.unique(records[0] >> ROW_BITS, return_counts=True)
            place = {"row": [self.first_row], "radix": [int(radixes[part[0]])]}
            yield {
                **place,
                "records": [write_run([records])],
                "counts": [write_run([counts])],
            }


def _spill(
    texts: DataFrame,
    a: ByteTokenizer,
    b: ByteTokenizer,
    buffer_records: int,
    radix_bits: int,
) -> DataFrame:
    """One row per document, and one per run with the ``row`` of the first document of its spill."""
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(SPILLED)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def rows_of(columns: dict) -> pa.RecordBatch:
        nulls = {
            field.name: pa.nulls(len(columns["row"]), field.type)
            for field in arrow_schema
        }
        return pa.RecordBatch.from_pydict(nulls | columns, arrow_schema)

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = make_aligner(a, b)
        write = make_group_formatter(max(len(a.tokens), len(b.tokens)))
        buffer = _SpillBuffer(TaskContext.get().partitionId() << TASK_SHIFT)
        for batch in batches:
            for some in slices(
                pc.binary_length(batch["text"]).to_numpy() + 1, SLICE_BYTES
            ):
                groups = align(batch["text"][some])
                described = {
                    "doc_id": batch["doc_id"][some],
                    "groups": write(groups),
                    "row": buffer.add(groups),
                }
                yield rows_of(described | dict(zip(SIZES, groups.sizes())))
                if buffer.size >= buffer_records:
                    yield from map(rows_of, buffer.runs(radix_bits))
                    buffer = _SpillBuffer(buffer.end_row)
        yield from map(rows_of, buffer.runs(radix_bits))

    return texts.mapInArrow(spill, schema)


def _lane_id(lanes: int) -> Column:
    """Which of the steps that share a radix takes a run."""
    return pmod(xxhash64("row"), lit(lanes))


def _merge_count_runs(runs: DataFrame, lanes: int, fan_in: int) -> DataFrame:
    """One run of ``counts`` per radix, and the run of each A id's ``highest`` count."""

    def merge(some: pa.Table) -> pa.Table:
        counts = write_run(merge_runs(some["counts"].to_pylist()))
        return some.select(["radix", "row"])[:1].append_column("counts", [[counts]])

    def finish(some: pa.Table) -> pa.Table:
        merged = merge(some)
        return merged.append_column(
            "highest",
            [[write_run(_max_counts_per_id(read_run(merged["counts"][0].as_py())))]],
        )

    runs = runs.select("radix", "row", "counts")
    while lanes > 1:
        runs = (
            runs.withColumn("row", _lane_id(lanes))
            .groupBy("radix", "row")
            .applyInArrow(merge, runs.schema)
        )
        lanes = ceil(lanes / fan_in)
    return saved(
        runs.groupBy("radix").applyInArrow(
            finish, StructType([*runs.schema]).add("highest", "binary")
        )
    )


def _max_counts_per_id(counts: Iterable[Frame]) -> Iterator[Frame]:
    """The highest count of each A id. The last id of a frame is held back, since the next frame may go on with it."""
    held = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for pairs, amounts in counts:
        ids, amounts = concat_frames([held, (pairs >> ID_BITS, amounts)])
        firsts = run_starts(ids)
        ids = ids[firsts]
        highest = np.maximum.reduceat(amounts, firsts)
        yield ids[:-1], highest[:-1]
        held = ids[-1:], highest[-1:]
    yield held


def _iter_scored_pairs(
    merged: dict,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A radix's pairs frame by frame, with their counts and whether each is the highest of its A id."""
    ids, highest = concat_frames(read_run(merged["highest"]))
    for pairs, counts in read_run(merged["counts"]):
        yield pairs, counts, counts == highest[np.searchsorted(ids, pairs >> ID_BITS)]


def _aggregate_document_scores(
    runs: DataFrame, merged: DataFrame, lanes: int
) -> DataFrame:
    """``n_best`` and ``count_sum`` of the ``row`` of every document that has links."""

    def contribute(own: pa.Table, radix: pa.Table) -> pa.Table:
        pairs, counts, is_best = map(
            np.concatenate, zip(*_iter_scored_pairs(radix.to_pylist()[0]))
        )
        parts = [np.zeros((3, 0), np.int64)]
        for first_row, run in zip(own["row"].to_pylist(), own["records"]):
            keys, links = concat_frames(read_run(run.as_py()))
            found = np.searchsorted(pairs, keys >> ROW_BITS)
            rows = keys & ROW_MASK
            sums = np.zeros((2, rows.max() + 1), np.int64)
            np.add.at(sums[0], rows, links * is_best[found])
            np.add.at(sums[1], rows, links * counts[found])
            linked = np.flatnonzero(sums[1])
            parts.append(np.vstack([first_row + linked, sums[:, linked]]))
        return pa.table(list(np.hstack(parts)), ["row", "n_best", "count_sum"])

    step = ["radix", "lane"]
    records = runs.select(
        "radix", _lane_id(lanes).alias("lane"), "row", "records"
    ).groupBy(*step)
    paired = records.cogroup(
        merged.withColumn("lane", explode_range(lanes)).groupBy(*step)
    )
    parts = paired.applyInArrow(
        contribute, "row bigint, n_best bigint, count_sum bigint"
    )
    return parts.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in ("n_best", "count_sum"))
    )


def _pairs(merged: DataFrame) -> DataFrame:
    schema = StructType.fromDDL("id_a int, id_b int, documents bigint, is_best boolean")
    arrow_schema = to_arrow_schema(schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for radix in (radix for batch in batches for radix in batch.to_pylist()):
            for pairs, *rating in _iter_scored_pairs(radix):
                yield pa.record_batch(
                    [pairs >> ID_BITS, pairs & ID_MASK, *rating], schema=arrow_schema
                )

    return merged.mapInArrow(unpack, schema)
