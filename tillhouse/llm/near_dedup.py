"""Near-duplicate document detection using a Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Documents are routed down several independent trees. A node's path determines which MinHash tokens are used next, and
documents share a child node only if they agree on its token. The branching factor is about 1 / threshold, so similar
documents keep sharing a path while dissimilar ones diverge. Nodes that fit in one task are compared exhaustively
on their full shingle sets, and each task emits only the links that merge components.
"""

from __future__ import annotations

import itertools
import logging
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.batches import make_batch_udf
from tillhouse.llm.columns import (
    explode_range,
    empty_if_null,
    prefilter_by_key,
    with_fields,
)
from tillhouse.llm.components import LINKS_SCHEMA, connected_components
from tillhouse.llm.shingles import (
    NUM_PERMUTATIONS,
    link_within_nodes,
    minhash_signatures,
    shingle_sets,
)
from tillhouse.operators.keyed import lookup_join
from tillhouse.session import checkpoint_to_parquet, saved

log = logging.getLogger(__name__)

# Depth at which documents are first grouped by node, and the levels oversized nodes descend in each later round.
INITIAL_DEPTH = 4
DEPTH_STEP = 2

# The tree count meets the target recall down to this depth. Few pairs stay in oversized nodes that long.
RECALL_DEPTH = 10

# Fixed cost per document in a task, added to its shingle count. This also bounds the number of documents per task.
DOCUMENT_WEIGHT = 250


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    recall: float = 0.999,
    task_shingles: int = 1_000_000,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Pairs below the threshold are never linked. Pairs at the threshold are found with probability ``recall``, more
    similar pairs with higher probability, and identical sets always. A node fits in one task if its total weight is
    at most ``task_shingles``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether that is the row's own id). A text shorter than one shingle yields a single shingle.
    Null texts and texts with no words are never linked. Rows with a null id are also unlinked, have no component and
    are kept. Rows with the same id share a component. Very long texts are processed in full and must fit in a task's
    memory. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and shingle_words > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and a shingle needs a word"
        )
    texts = documents.select(
        col("doc_id").cast("bigint").alias("id"), empty_if_null("text").alias("text")
    )
    sketches = checkpoint_to_parquet(_compute_sketches(texts, shingle_words))
    valid_sketches = sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    distinct_sketches = valid_sketches.groupBy("digest", "n_shingles", "tokens").agg(
        F.min("id").alias("id")
    )
    near_links = _link_similar_sets(
        distinct_sketches,
        texts,
        threshold,
        shingle_words,
        tree_count(threshold, recall),
        task_shingles,
    )

    digest_counts = valid_sketches.groupBy("digest").agg(
        F.min("id").alias("leader"), F.count("*").alias("copies")
    )
    # Spark only splits skewed keys in shuffle joins.
    duplicate_digests = digest_counts.filter(col("copies") > 1).hint("shuffle_hash")
    exact_links = lookup_join(
        valid_sketches, duplicate_digests, "digest", "inner"
    ).select("id", "leader")
    with_components = lookup_join(
        sketches.select("id", "n_shingles"),
        connected_components(near_links.union(exact_links)),
        "id",
    )
    return with_components.select(
        col("id").alias("doc_id"),
        "n_shingles",
        coalesce("leader", "id").alias("component_id"),
        col("leader").isNull().alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group found by :func:`near_duplicate_groups`.

    Rows with the same ``doc_id`` and ``text`` are also deduplicated.
    """
    duplicate_ids = (
        near_duplicate_groups(documents, **options)
        .filter(~col("kept"))
        .select("doc_id")
        .distinct()
    )
    # Use a shuffle hash join with the ids as the build side to avoid sorting the texts.
    retained = documents.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti")
    return retained.dropDuplicates(["doc_id", "text"]).to(documents.schema)


def tree_count(threshold: float, recall: float) -> int:
    """Return the minimum number of trees for a pair at the threshold to share a path with probability ``recall``."""
    match_counts = np.arange(NUM_PERMUTATIONS + 1)
    binomial_coeffs = np.array(
        [float(math.comb(NUM_PERMUTATIONS, count)) for count in match_counts]
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (NUM_PERMUTATIONS - match_counts)
    )
    if match_pmf[0] >= 1 - recall:
        raise ValueError(
            f"{NUM_PERMUTATIONS} tokens cannot give this recall at so low a threshold"
        )
    survival_prob = np.ones(NUM_PERMUTATIONS + 1)
    for depth in range(RECALL_DEPTH, 0, -1):
        survival_prob = 1 - (
            1 - match_counts / NUM_PERMUTATIONS * survival_prob
        ) ** _fan_out(depth, threshold)
    return next(
        n_trees
        for n_trees in itertools.count(1)
        if match_pmf @ (1 - survival_prob) ** n_trees <= 1 - recall
    )


def _fan_out(depth: int, threshold: float) -> int:
    """Return the branching factor at ``depth``, chosen so each document has just over ``threshold ** -depth`` paths."""
    log2_fan_out = -math.log2(threshold)
    return 2 ** (
        math.ceil(depth * log2_fan_out) - math.ceil((depth - 1) * log2_fan_out)
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        sets = shingle_sets(batch, shingle_words)
        return [
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            list(minhash_signatures(sets)),
        ]

    sketch_udf = make_batch_udf(
        lambda: sketch_batch, "n_shingles bigint, digest binary, tokens array<int>"
    )
    return with_fields(texts, sketch_udf(col("text"))).drop("text")


def _link_similar_sets(
    distinct_sketches: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    n_trees: int,
    capacity: int,
) -> DataFrame:
    """Return links connecting distinct shingle sets that meet the similarity threshold.

    A node too large for one task is partitioned, and its first document is replicated to every partition. This links
    a large cluster of near duplicates at linear cost. If few documents remain outside the node's largest component,
    they are replicated to every partition, which completes the node. The same applies if few documents overlap enough
    with the others to be candidates, as with pages that only share a template. Otherwise the node is split into children.
    """
    weighted = distinct_sketches.select(
        "id", (col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"), "tokens"
    )
    members = _expand_to_child_nodes(
        weighted.withColumn("node", explode_range(n_trees)), 0, INITIAL_DEPTH, threshold
    )
    links = texts.sparkSession.createDataFrame([], LINKS_SCHEMA).limit(0)
    pending_assignments = None
    for depth in itertools.count(INITIAL_DEPTH, DEPTH_STEP):
        members = _filter_shared_nodes(members, capacity)
        assignments = _assign_partitions(members, col("id") == col("first"))
        assignments = (
            assignments
            if pending_assignments is None
            else assignments.union(pending_assignments)
        )
        links = links.union(
            _compare_within_partitions(
                assignments, texts, threshold, shingle_words, capacity
            )
        )
        oversized = members.filter(col("parts") > 1)
        if oversized.isEmpty():
            return links
        log.info("Some nodes at depth %d are too large for one task", depth)
        links = connected_components(links)
        flagged = saved(_flag_minority_components(oversized, links))
        can_replicate = (col("stray_weight") <= capacity) | (col("strays") == 1)
        pending_assignments = _assign_partitions(
            flagged.filter(can_replicate), col("is_stray")
        )
        if not flagged.filter(~can_replicate).isEmpty():
            flagged = saved(
                _flag_overlap_candidates(
                    flagged.filter(~can_replicate), texts, threshold, shingle_words
                )
            )
            pending_assignments = pending_assignments.union(
                _assign_partitions(flagged.filter(can_replicate), col("is_stray"))
            )
        unresolved = (
            flagged.filter(~can_replicate).select("node", "id").join(weighted, "id")
        )
        members = _expand_to_child_nodes(unresolved, depth, DEPTH_STEP, threshold)


def _expand_to_child_nodes(
    members: DataFrame, depth: int, levels: int, threshold: float
) -> DataFrame:
    for level in range(depth + 1, depth + levels + 1):
        branch_hash = xxhash64("node", "branch")
        token = get("tokens", pmod(branch_hash, lit(NUM_PERMUTATIONS)).cast("int"))
        branched = members.withColumn(
            "branch", explode_range(_fan_out(level, threshold))
        )
        members = branched.withColumn("node", xxhash64(branch_hash, token))
    return members.select("node", "id", "weight")


def _filter_shared_nodes(members: DataFrame, capacity: int) -> DataFrame:
    """Drop singleton nodes, and add the node's ``first`` id and partition count (``parts``) to each remaining member."""
    n_partitions = least(ceil(F.sum("weight") / capacity), F.count("*") - 1)
    nodes = members.groupBy("node").agg(
        F.min("id").alias("first"), n_partitions.alias("parts")
    )
    shared_nodes = checkpoint_to_parquet(nodes.filter(col("parts") > 0))
    return checkpoint_to_parquet(
        lookup_join(
            prefilter_by_key(members, shared_nodes, "node"),
            shared_nodes,
            "node",
            "inner",
        )
    )


def _assign_partitions(members: DataFrame, should_replicate: Column) -> DataFrame:
    """Assign each member to one partition of its node, or to all of them if ``should_replicate`` is true.

    Partitions are keyed by the node's first document, so the many nodes that contain the same documents are
    co-located in one task. That task receives each text once and compares each pair once.
    """
    hash_partition = array(pmod(xxhash64("id"), col("parts")))
    partition_ids = when(
        should_replicate, sequence(lit(0).cast("bigint"), col("parts") - 1)
    ).otherwise(hash_partition)
    assignments = members.withColumn("part", explode(partition_ids))
    return assignments.select(
        xxhash64("first", "part").alias("room"), "node", "id", "weight"
    )


def _compare_within_partitions(
    assignments: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    capacity: int,
) -> DataFrame:
    """Compare the documents within each node partition and link each to the smallest id in its component."""
    total_weight = (
        assignments.select("room", "id", "weight")
        .distinct()
        .agg(F.sum("weight"))
        .first()[0]
        or 0
    )
    # Group partitions into tasks that average a quarter of capacity, leaving headroom for a large partition.
    task = pmod("room", lit(4 * total_weight // capacity + 1)).alias("task")
    task_members = assignments.groupBy(task, "id").agg(
        collect_set("node").alias("nodes")
    )

    def compare_documents(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        sets = shingle_sets(table["text"].combine_chunks(), shingle_words)
        nodes = [
            doc_nodes if len(shingles) else []
            for doc_nodes, shingles in zip(table["nodes"].to_pylist(), sets)
        ]
        _, first_indices, labels = np.unique(
            link_within_nodes(sets, nodes, threshold),
            return_index=True,
            return_inverse=True,
        )
        ids = table["id"].to_numpy()
        leaders = ids[first_indices[labels]]
        return pa.table({"id": ids[ids != leaders], "leader": leaders[ids != leaders]})

    with_texts = task_members.join(
        prefilter_by_key(texts, assignments, "id").distinct(), "id"
    )
    return checkpoint_to_parquet(
        with_texts.groupBy("task").applyInArrow(compare_documents, LINKS_SCHEMA)
    )


def _flag_minority_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component nodes, setting ``is_stray`` on those outside the largest component by weight."""
    labeled = lookup_join(members, components, "id").withColumn(
        "leader", coalesce("leader", "id")
    )
    component_stats = labeled.groupBy("node", "leader").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("size")
    )
    largest = F.max(struct("weight", "size", "leader"))
    nodes = component_stats.groupBy("node").agg(
        largest["leader"].alias("main"),
        (F.sum("weight") - largest["weight"]).alias("stray_weight"),
        (F.sum("size") - largest["size"]).alias("strays"),
    )
    multi_component_members = lookup_join(
        labeled, nodes.filter(col("strays") > 0), "node", "inner"
    )
    return multi_component_members.withColumn("is_stray", col("leader") != col("main"))


def _flag_overlap_candidates(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Set ``is_stray`` on members that share most of their shingles with other members, dropping nodes that have none.

    The intersection of two similar sets is at least ``2 * threshold / (1 + threshold)`` of their mean size, so at
    least one member of every similar pair is flagged.
    """
    shingle_udf = make_batch_udf(
        lambda: lambda batch: [_signed_shingle_sets(batch, shingle_words)],
        "shingles array<bigint>",
    )
    member_texts = (
        prefilter_by_key(texts, members, "id")
        .join(members.select("id").distinct(), "id", "left_semi")
        .distinct()
    )
    sets = with_fields(member_texts, shingle_udf(col("text")))
    doc_cols = ["id", "version", "size"]
    sets = sets.select("id", xxhash64("text"), size("shingles"), "shingles").toDF(
        *doc_cols, "shingles"
    )
    by_shingle = sets.withColumn("shingle", explode("shingles")).groupBy("shingle")
    doc_frequencies = by_shingle.agg(
        F.count("*").alias("holders"), *(F.min(name).alias(name) for name in doc_cols)
    )
    unique_counts = (
        doc_frequencies.filter(col("holders") == 1).groupBy(*doc_cols).count()
    )
    low_overlap = unique_counts.filter(
        (col("size") - col("count")) / (col("size") + col("count")) < threshold
    )
    versions = member_texts.select("id", xxhash64("text").alias("version"))
    candidates = versions.join(low_overlap, ["id", "version"], "left_anti").select(
        "id", lit(True).alias("is_stray")
    )

    flagged = saved(
        lookup_join(
            members.drop("is_stray", "stray_weight", "strays"),
            candidates.distinct(),
            "id",
        )
    )
    aggregations = F.sum("weight").alias("stray_weight"), F.count("*").alias("strays")
    return lookup_join(
        flagged,
        flagged.filter("is_stray").groupBy("node").agg(*aggregations),
        "node",
        "inner",
    )


def _signed_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    return [shingles.view(np.int64) for shingles in shingle_sets(texts, shingle_words)]
