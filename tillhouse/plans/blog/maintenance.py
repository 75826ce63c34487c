"""Incremental jobs that each apply one kind of blog request.

The first run starts from the input posts. Later runs start from the published tables and apply only
unprocessed requests. Rejected requests are written to ``quarantine`` or recorded in ``decisions``.

Edits, deletes, views and comments produce the same result in any arrival order. Ids are never reassigned,
so jobs that assign them record in ``late`` the requests that would have received lower ids had they arrived in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.blog import engagement, taxonomy
from tillhouse.operators.blog.posts import (
    FORM_FIELDS,
    apply_edits,
    archive_posts,
    decide_creates,
    decide_deletes,
    decide_edits,
    new_posts,
)
from tillhouse.operators.keyed import (
    nullify_unless_outcome,
    delete_by_key,
    filter_by_outcome,
    last_per_key,
    filter_by_kind,
    refused,
    stacked,
)
from tillhouse.operators.ordering.numbering import get_max_id
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources.output import (
    TableChange,
    Output,
    append,
    mark_processed,
    replace,
    upsert,
)

NAME_TABLES = {"category": "categories", "tag": "tags"}


def post_create_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert valid new posts into ``posts`` with their category and tags, publishing those that are due."""
    output = Output(spark, out)
    requests, posts, accounts = _open(output, data_dir, "create")
    decisions = checkpoint_to_parquet(decide_creates(requests, accounts))
    created_posts = new_posts(
        filter_by_outcome(decisions, "created"), get_max_id("post_id", posts)
    ).select(*posts.columns)
    fields = {name: col(name) for name in decisions.drop("seq", "outcome").columns}
    output.publish(
        posts=output.extend("posts", created_posts, posts),
        decisions=append(
            nullify_unless_outcome(decisions, "created", fields).drop("tags")
        ),
        seen=mark_processed(decisions),
        **output.late(seen=decisions),
    )
    return output.read("decisions")


def post_edit_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge edits made by owners and administrators into ``posts``.

    Each edited post is rebuilt from its row in ``originals`` and all its accepted ``edits``, so late-arriving
    edits are applied in sequence order.
    """
    output = Output(spark, out)
    requests, posts, accounts = _open(output, data_dir, "edit")
    decisions = checkpoint_to_parquet(decide_edits(requests, posts, accounts))
    edits = filter_by_outcome(decisions, "edited")
    edited_ids = edits.select("post_id").distinct()
    if "edits" in output.tables:
        posts, originals = _restore_original_posts(
            posts, output.read("originals"), edited_ids
        )
        edit_history = edits.unionByName(
            output.read("edits").join(edited_ids, "post_id", "left_semi")
        )
    else:
        originals = posts.join(edited_ids, "post_id", "left_semi")
        edit_history = edits
    output.publish(
        posts=replace(apply_edits(posts, edit_history)),
        originals=append(originals),
        edits=append(edits),
        quarantine=_quarantine_rejected(decisions, "edited"),
        seen=mark_processed(decisions),
    )
    return (
        output.read("posts")
        .select("post_id", *FORM_FIELDS, "updated_at", "published_at", "edits")
        .drop("tags")
    )


def post_tags_replace(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild ``post_tags``, with each edit replacing its post's entire tag set. Unused ``tags`` are retained.

    ``deciding`` stores the ``seq`` of each post's latest edit, so an older, late-arriving edit cannot change its tags.
    """
    output = Output(spark, out)
    requests, posts, accounts = _open(output, data_dir, "edit")
    edits = checkpoint_to_parquet(
        filter_by_outcome(decide_edits(requests, posts, accounts), "edited").select(
            "seq", "post_id", "tags"
        )
    )
    tags = taxonomy.update_name_table(output.get("tags"), "tag", posts, edits)
    post_tags = output.get("post_tags", taxonomy.tag_links(posts, tags))
    latest_edits = last_per_key(
        stacked(edits, output.get("deciding")), "post_id"
    ).dropna(subset="tags")
    output.publish(
        tags=replace(tags),
        post_tags=replace(taxonomy.replace_links(post_tags, latest_edits, tags)),
        deciding=upsert(latest_edits.select("post_id", "seq"), "post_id"),
        seen=mark_processed(requests),
    )
    return taxonomy.with_tag_names(
        output.read("post_tags"), output.read("tags")
    ).select("post_id", "tag", "edit_seq")


def taxonomy_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert new names from accepted post forms into ``categories`` and ``tags``, and return the union of both."""
    output = Output(spark, out)
    requests, posts, accounts = _open(output, data_dir, "create", "edit")
    decisions = stacked(
        decide_creates(requests, accounts), decide_edits(requests, posts, accounts)
    )
    forms = checkpoint_to_parquet(
        filter_by_outcome(decisions, "created", "edited").select(
            "seq", "category", "tags"
        )
    )
    output.publish(
        **build_name_table_changes(output, posts, forms),
        seen=mark_processed(requests),
        **output.late(seen=requests),
    )
    return stacked(
        *(
            output.read(table).select(lit(name).alias("dimension"), "*")
            for name, table in NAME_TABLES.items()
        )
    )


def post_soft_delete(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Soft-delete ``posts`` at the request of their owner or an administrator. No rows are removed."""
    output = Output(spark, out)
    requests, posts, accounts = _open(output, data_dir, "delete")
    decisions = checkpoint_to_parquet(decide_deletes(requests, posts, accounts))
    output.publish(
        posts=replace(archive_posts(posts, filter_by_outcome(decisions, "allowed"))),
        quarantine=_quarantine_rejected(decisions, "allowed"),
        seen=mark_processed(decisions),
    )
    return output.read("posts").select(
        "post_id", "is_deleted", "delete_seq", "updated_at", "views"
    )


def post_view_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Increment the view counts of non-deleted ``posts`` from the logged page requests."""
    output = Output(spark, out)
    request_log, initial_posts = output.inputs(data_dir, "blog_requests", "blog_posts")
    requests = output.unseen(filter_by_kind(request_log, *engagement.HIT_KINDS))
    updated_posts = engagement.add_views(
        output.get("posts", initial_posts), engagement.hit_counts(requests)
    )
    output.publish(posts=replace(updated_posts), seen=mark_processed(requests))
    return output.read("posts").select("post_id", "hits", "views", "updated_at")


def comment_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate submitted comments, resolve their author names and append the accepted ones to ``comments``."""
    output = Output(spark, out)
    decisions = checkpoint_to_parquet(
        engagement.decide_comments(*_open(output, data_dir, "comment"))
    )
    output.publish(
        comments=append(filter_by_outcome(decisions, "accepted")),
        decisions=append(decisions),
        seen=mark_processed(decisions),
    )
    return output.read("decisions")


def build_name_table_changes(
    output: Output, posts: DataFrame, forms: DataFrame
) -> dict[str, TableChange]:
    """Build the changes to the category and tag dimension tables from accepted post forms."""
    return {
        table: replace(
            taxonomy.update_name_table(output.get(table), dimension, posts, forms)
        )
        for dimension, table in NAME_TABLES.items()
    }


def _open(
    output: Output, data_dir: str, *kinds: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the unprocessed requests of the given kinds, the current posts and the accounts."""
    requests, posts, accounts = output.inputs(
        data_dir, "blog_requests", "blog_posts", "accounts"
    )
    return (
        output.unseen(filter_by_kind(requests, *kinds)),
        output.get("posts", posts),
        accounts,
    )


def _restore_original_posts(
    posts: DataFrame, originals: DataFrame, edited_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all posts with those in ``edited_ids`` reset to their originals, and the posts getting their first edit."""
    restored = originals.join(edited_ids, "post_id", "left_semi").withColumn(
        "edits", lit(0)
    )
    new_originals = (
        posts.filter(col("edits") == 0)
        .join(edited_ids, "post_id", "left_semi")
        .drop("edits")
    )
    return (
        delete_by_key(posts, restored, "post_id").unionByName(restored),
        new_originals,
    )


def _quarantine_rejected(decisions: DataFrame, accepted_outcome: str) -> TableChange:
    return append(
        refused(decisions, accepted_outcome).select("seq", "post_id", "reason")
    )
