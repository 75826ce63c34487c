"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.batches import cell, offsets, make_single_row_table, concat_ranges
from tillhouse.llm.columns import explode_range
from tillhouse.llm.hnsw import (
    BATCH_SIZE,
    NO_NODE,
    build_layers,
    empty_layers,
    search_layers,
)
from tillhouse.llm.vectors import (
    as_matrix,
    count_and_width,
    normalize_rows,
    filter_valid_vectors,
    vector_type,
)

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Vector norms in the graph are clipped to within this factor of the median norm, in either direction.
LENGTH_RANGE = 1e15

# Maximum number of queries per block that are also scored by brute force to tune each shard's beam width.
PROBES = 64


def build_index(
    embeddings: DataFrame, shard_rows: int = 16_384, links: int = 16, beam: int = 64
) -> DataFrame:
    """Index all valid rows (``vec_id``, ``embedding``). The result has one row per shard and can be saved as Parquet.

    Rows are hash-partitioned by id into shards of about ``shard_rows``, each of which must fit in a task's memory.
    Identical vectors in a shard share a node: ``ids`` lists the row ids grouped by node, and ``copies`` holds the
    row count per node. ``vectors`` and ``neighbours`` are flattened arrays. ``neighbours`` is stored layer by layer
    with ``links`` entries per node, or twice that in the bottom layer. ``beam`` is the number of candidates
    considered when selecting a new node's neighbours.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite component.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    if links < 2 or beam < 1:
        raise ValueError("a graph needs at least two links per node and a beam of one")
    vectors = filter_valid_vectors(embeddings)
    num_vectors, width = count_and_width(vectors)
    schema = StructType.fromDDL(
        f"shard bigint, width int, links int, ids array<bigint>, copies array<bigint>, vectors {vector_type(vectors)},"
        "neighbours array<int>"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_shard(table: pa.Table) -> pa.Table:
        ids, matrix = _by_id(table, width)
        unique_vectors, row_to_node, counts = np.unique(
            matrix, axis=0, return_inverse=True, return_counts=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        layers = build_layers(
            _scale_to_float32(unique_vectors[permutation]), links, beam
        )
        return make_single_row_table(
            arrow_schema,
            shard=table["shard"][0].as_py(),
            width=width,
            links=links,
            ids=ids[np.argsort(np.argsort(permutation)[row_to_node], kind="stable")],
            copies=counts[permutation],
            vectors=unique_vectors[permutation].astype(
                arrow_schema.field("vectors").type.value_type.to_pandas_dtype()
            ),
            neighbours=np.concatenate([layer.ravel() for layer in layers]),
        )

    shard_id = pmod(xxhash64("id"), lit(num_vectors // shard_rows + 1))
    return (
        vectors.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(build_shard, schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 160,
    exclude_self: bool = True,
    block_rows: int = 16_384,
    recall: float = 0.95,
) -> DataFrame:
    """For each query (``vec_id``, ``embedding``), find the top ``k`` indexed rows by inner product.

    Queries are replicated to every shard in blocks of about ``block_rows``. The recall of a given ``beam`` width
    depends on the data, so each shard estimates it and widens the beam until it reaches the target ``recall``.
    A shard falls back to brute-force search when that is cheaper, and always uses it for a recall of 1.

    The index is read twice, so save or checkpoint it first. ``exclude_self`` drops matches with the query's own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product of the original vectors in
    double precision. Ties go to the smaller id. Queries are filtered, deduplicated and padded as in
    :func:`build_index`. Invalid queries produce no rows, and neither does an empty index. Other columns are ignored.
    """
    valid_queries = filter_valid_vectors(queries)
    num_queries, query_width = count_and_width(valid_queries)
    num_blocks = num_queries // block_rows + 1
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0
    query_blocks = valid_queries.withColumn(
        "block", pmod(xxhash64("id"), lit(num_blocks))
    )
    query_blocks = query_blocks.withColumn("shard", explode_range(max_shard_id + 1))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return MATCH_SCHEMA.empty_table()
        graph = _Shard(shard)
        ids, matrix = _by_id(block, max(graph.width, query_width))
        batches = (
            slice(start, start + BATCH_SIZE) for start in range(0, len(ids), BATCH_SIZE)
        )
        tuned_beam = (
            graph.beam_for(matrix[:: -(-len(ids) // PROBES)], k + 1, beam, recall)
            if recall < 1
            else None
        )
        return pa.concat_tables(
            graph.matches(ids[batch], matrix[batch], k, tuned_beam, exclude_self)
            for batch in batches
        )

    grouped_index = index.withColumn("block", explode_range(num_blocks)).groupBy(
        "shard", "block"
    )
    cogrouped = grouped_index.cogroup(query_blocks.groupBy("shard", "block"))
    matches = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class _Shard:
    """A single index row, deserialized for searching."""

    def __init__(self, row: pa.Table) -> None:
        self.width = row["width"][0].as_py()
        self.ids = cell(row, "ids")
        self.copies = cell(row, "copies")
        self.starts = offsets(self.copies)[:-1]
        self.vectors = cell(row, "vectors").reshape(-1, self.width).astype(np.float64)
        self.points = _scale_to_float32(self.vectors)
        layer_templates = empty_layers(len(self.vectors), row["links"][0].as_py())
        flat_layers = np.split(
            cell(row, "neighbours"),
            offsets([layer.size for layer in layer_templates])[1:-1],
        )
        self.layers = [
            neighbours.reshape(layer.shape)
            for neighbours, layer in zip(flat_layers, layer_templates)
        ]

    def beam_for(
        self, probes: np.ndarray, k: int, beam: int, recall: float
    ) -> int | None:
        """Double the beam width until recall@k on the probe queries reaches ``recall``, and return that width.

        Returns None if the widened beam would visit more neighbours than the shard has nodes, as brute force is cheaper.
        """
        k, beam, is_top_k = (
            min(k, len(self.points)),
            max(beam, k),
            self._among_best(probes, k),
        )
        while True:
            nodes = self._beams(probes, beam)
            hits = (
                np.take_along_axis(is_top_k, nodes, axis=1) & (nodes != NO_NODE)
            ).sum(axis=1)
            if np.minimum(hits, k).mean() >= recall * k:
                return beam
            if (beam := 2 * beam) * self.layers[0].shape[1] > len(self.points):
                return None

    def matches(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        beam: int | None,
        exclude_self: bool,
    ) -> pa.Table:
        """Return this shard's top ``k`` rows for each query, using brute force if ``beam`` is None."""
        candidates = (
            self._beams(queries, beam)
            if beam
            else map(np.flatnonzero, self._among_best(queries, k + 1))
        )
        results = []
        for query_id, query, nodes in zip(
            query_ids, queries[:, : self.width], candidates
        ):
            nodes = nodes[nodes != NO_NODE]
            # Ties between identical vectors go to the smaller id, so only a node's first k + 1 ids can be returned.
            counts = np.minimum(self.copies[nodes], k + 1)
            ids = self.ids[concat_ranges(self.starts[nodes], counts)]
            scores = np.repeat((self.vectors[nodes] * query).sum(axis=1), counts)
            ranked = np.lexsort((ids, -scores))
            ranked = (ranked[ids[ranked] != query_id] if exclude_self else ranked)[:k]
            results.append(
                (np.full(len(ranked), query_id), ids[ranked], scores[ranked])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], schema=MATCH_SCHEMA
        )

    def _beams(self, queries: np.ndarray, beam: int) -> np.ndarray:
        return search_layers(
            self.points,
            self.layers,
            normalize_rows(queries)[:, : self.width].astype(np.float32),
            beam,
        )

    def _among_best(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a query-by-node mask of the exact top ``k`` nodes, including ties within rounding error."""
        scores = normalize_rows(queries)[:, : self.width] @ self.vectors.T
        k = min(k, len(self.vectors))
        kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
        return scores >= kth_score - 1e-12 * np.abs(kth_score)


def _by_id(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each, regardless of row order."""
    matrix = as_matrix(table["vector"], width)
    order = np.lexsort(matrix.T[::-1])
    ids, first_indices = np.unique(table["id"].to_numpy()[order], return_index=True)
    return ids, matrix[order[first_indices]]


def _scale_to_float32(vectors: np.ndarray) -> np.ndarray:
    """Convert vectors to float32, rescaling them so that inner products neither overflow nor underflow."""
    unit_vectors = normalize_rows(vectors)
    norms = np.einsum("ij,ij->i", vectors, unit_vectors)
    relative_norms = np.clip(norms / np.median(norms), 1 / LENGTH_RANGE, LENGTH_RANGE)
    return (unit_vectors * relative_norms[:, None]).astype(np.float32)
