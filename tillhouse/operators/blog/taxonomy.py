"""Category and tag lookup tables, and the post-tag link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, lit, when

from tillhouse.operators.keyed import delete_by_key, last_per_key, lookup_join, stacked
from tillhouse.operators.ordering.numbering import get_max_id, with_new_ids


def extract_names(df: DataFrame, dimension: str) -> DataFrame:
    """Extract each category or tag ``name`` from posts or forms, with the form's ``seq`` (null for stored posts)."""
    name = explode("tags") if dimension == "tag" else col("category")
    seq = col("seq") if "seq" in df.columns else lit(None).cast("bigint")
    return df.select(name.alias("name"), seq.alias("seq")).dropna(subset="name")


def merge_names(table: DataFrame | None, incoming_names: DataFrame) -> DataFrame:
    """Insert new names into a table of ``name``, ``first_seq`` and ``name_id``. Existing names keep their ids.

    New names get higher ids in order of first occurrence, starting with those from stored posts.
    """
    first_seq = when(count("seq") == count("*"), F.min("seq")).alias("first_seq")
    names = incoming_names.groupBy("name").agg(first_seq)
    if table is None:
        return with_new_ids(names, "name_id", 0, ["first_seq", "name"])
    new_names = names.join(table, "name", "left_anti")
    return table.unionByName(
        with_new_ids(
            new_names, "name_id", get_max_id("name_id", table), ["first_seq", "name"]
        )
    )


def update_name_table(
    table: DataFrame | None, dimension: str, posts: DataFrame, forms: DataFrame
) -> DataFrame:
    """Merge names from accepted forms into a lookup table, seeding it from the posts if it does not exist yet."""
    seed_names = extract_names(posts, dimension) if table is None else None
    return merge_names(table, stacked(seed_names, extract_names(forms, dimension)))


def tag_links(posts: DataFrame, tags: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per post and distinct ``tag_id``."""
    post_tags = posts.select(
        "post_id", *extra_columns, explode(array_distinct("tags")).alias("name")
    )
    return lookup_join(post_tags, tags, "name", "inner").select(
        "post_id", col("name_id").alias("tag_id"), *extra_columns
    )


def replace_links(links: DataFrame, edits: DataFrame, tags: DataFrame) -> DataFrame:
    """Replace each edited post's links with the tags from its latest edit, recording that ``seq`` as ``edit_seq``."""
    latest_edits = last_per_key(
        edits.select("post_id", "seq", "tags"), "post_id"
    ).withColumnRenamed("seq", "edit_seq")
    return stacked(
        delete_by_key(links, edits, "post_id"),
        tag_links(latest_edits, tags, "edit_seq"),
    )


def with_tag_names(links: DataFrame, tags: DataFrame) -> DataFrame:
    """Add the tag name to each link as ``tag``."""
    return lookup_join(
        links,
        tags.select(col("name_id").alias("tag_id"), col("name").alias("tag")),
        "tag_id",
        "inner",
    )
