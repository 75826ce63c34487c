"""Creating, editing, publishing and archiving posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    least,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.text import (
    is_blank,
    empty_if_null,
    stripped,
    strip_to_null,
    null_if_empty,
)
from tillhouse.functions.times import read_schedule
from tillhouse.operators.accounts.permissions import with_caller, with_post_access
from tillhouse.operators.keyed import counter_or_zero, select_distinct_requests
from tillhouse.operators.ordering.numbering import with_new_ids
from tillhouse.operators.ordering.timeline import SkewAwareWindow

PUBLISHED = "published"
FORM_FIELDS = [
    "title",
    "content",
    "author",
    "status",
    "scheduled_for",
    "category",
    "tags",
]

# An edit always overwrites these fields, whereas author and status may be left unchanged.
REPLACED_FIELDS = ["title", "content", "scheduled_for", "category", "tags"]


def parse_tags(text: Column | str) -> Column:
    """Parse comma-separated text into a sorted array of distinct, trimmed, lowercase, non-blank tags."""
    tags = transform(split(empty_if_null(text), ","), lambda tag: lower(stripped(tag)))
    return sort_array(array_distinct(array_remove(tags, "")))


def decide_creates(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Validate create requests and return the post fields and outcome of each.

    The outcome is ``created``, ``denied``, ``missing_text`` or ``bad_schedule``.
    """
    forms = with_caller(_clean_forms(requests, "create"), accounts)
    status = coalesce("status", lit(PUBLISHED))
    return forms.select(
        "seq",
        coalesce(when(col("caller").isNull(), "denied"), "fault", lit("created")).alias(
            "outcome"
        ),
        "title",
        "content",
        coalesce("author", "caller").alias("author"),
        col("user_id").alias("author_id"),
        status.alias("status"),
        "scheduled_for",
        "category",
        col("ts").alias("created_at"),
        when((status == PUBLISHED) & _is_due(), col("ts")).alias("published_at"),
        "tags",
    )


def new_posts(creates: DataFrame, after_id: int) -> DataFrame:
    """Build live posts from accepted create requests, with zero views, IDs above ``after_id`` and their ``seq``."""
    return with_new_ids(creates, "post_id", after_id).withColumns(
        {
            "is_deleted": lit(False),
            "updated_at": col("created_at"),
            "views": lit(0).cast("bigint"),
        }
    )


def decide_edits(
    requests: DataFrame, posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Assign each edit an outcome: ``edited``, ``denied``, ``not_found``, ``missing_text`` or ``bad_schedule``.

    Archived posts can be edited too.
    """
    forms = with_post_access(_clean_forms(requests, "edit"), posts, accounts)
    outcome = coalesce(nullif("access", lit("allowed")), "fault", lit("edited"))
    return forms.select(
        "seq", "ts", "post_id", "caller", *FORM_FIELDS, outcome.alias("outcome")
    )


def apply_edits(posts: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply accepted edits to posts and increment their ``edits`` counter.

    An edit that omits the status or author keeps the current value. If the post has no author
    either, the editor's name is used. The first edit that leaves a post published and due
    sets ``published_at``, unless it is already set.
    """
    edit_summary = edits.groupBy("post_id").agg(
        count("*").alias("new_edits"),
        max_by(struct(*REPLACED_FIELDS, col("ts").alias("updated_at")), "seq").alias(
            "last_edit"
        ),
        max_by("status", when(col("status").isNotNull(), col("seq"))).alias(
            "given_status"
        ),
        max_by("author", when(col("author").isNotNull(), col("seq"))).alias(
            "given_author"
        ),
        min_by("caller", struct(col("caller") == "", "seq")).alias("first_editor"),
    )
    joined = posts.join(edit_summary, "post_id", "left").join(
        _publishing_edits(edits), "post_id", "left"
    )
    last_edit = col("last_edit")
    publishing_edit = least(
        "by_given_status", when(col("status") == PUBLISHED, col("by_stored_status"))
    )
    updated_cols = {
        **{
            name: when(last_edit.isNotNull(), last_edit[name]).otherwise(col(name))
            for name in (*REPLACED_FIELDS, "updated_at")
        },
        "author": coalesce(
            "given_author", null_if_empty("author"), "first_editor", "author"
        ),
        "status": coalesce("given_status", "status"),
        "published_at": coalesce("published_at", publishing_edit.ts),
        "edits": counter_or_zero(posts, "edits") + or_zero("new_edits"),
    }
    return joined.withColumns(updated_cols).select(
        *dict.fromkeys([*posts.columns, "edits"])
    )


def decide_deletes(
    requests: DataFrame, posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Assign each delete request an outcome: ``allowed``, ``denied`` or ``not_found``."""
    deletes = with_post_access(
        select_distinct_requests(requests, "delete", "ts", "user_id", "post_id"),
        posts,
        accounts,
    )
    return deletes.select("seq", "ts", "post_id", col("access").alias("outcome"))


def archive_posts(posts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Soft-delete each post at its first allowed delete request, recording that ``seq`` as ``delete_seq``.

    No rows are removed, so views, tags and comments are preserved.
    """
    first_deletes = deletes.groupBy("post_id").agg(
        F.min("seq").alias("first_seq"), min_by("ts", "seq").alias("first_ts")
    )
    existing_delete_seq = (
        col("delete_seq") if "delete_seq" in posts.columns else lit(None)
    )
    is_first_delete = ~col("is_deleted").eqNullSafe(True) | (
        col("first_seq") < existing_delete_seq
    )
    should_archive = col("first_seq").isNotNull() & is_first_delete
    updated_cols = {
        "is_deleted": when(should_archive, True).otherwise(col("is_deleted")),
        "updated_at": when(should_archive, col("first_ts")).otherwise(
            col("updated_at")
        ),
        "delete_seq": when(should_archive, col("first_seq")).otherwise(
            existing_delete_seq
        ),
    }
    return (
        posts.join(first_deletes, "post_id", "left")
        .withColumns(updated_cols)
        .drop("first_seq", "first_ts")
    )


def _clean_forms(requests: DataFrame, kind: str) -> DataFrame:
    """Trim form text, convert blanks to null and record any validation error in ``fault``."""
    schedule = read_schedule(stripped("scheduled_for"))
    validation_error = when(
        is_blank("title") | is_blank("content"), "missing_text"
    ).when(~is_blank("scheduled_for") & schedule.isNull(), "bad_schedule")
    return select_distinct_requests(
        requests, kind, "ts", "user_id", "post_id", *FORM_FIELDS
    ).withColumns(
        {
            **{
                name: strip_to_null(name)
                for name in ("title", "content", "author", "category")
            },
            "scheduled_for": schedule,
            "tags": parse_tags("tags"),
            "fault": validation_error,
        }
    )


def _is_due() -> Column:
    return col("scheduled_for").isNull() | (col("scheduled_for") <= col("ts"))


def _publishing_edits(edits: DataFrame) -> DataFrame:
    """Find the edits that could set each post's ``published_at``.

    ``by_given_status`` is the first due edit with a published status set by that edit or an earlier one.
    ``by_stored_status`` is the first due edit that still inherits the post's stored status.
    """
    status_updates = edits.select(
        "post_id", "seq", "ts", "status", _is_due().alias("is_due")
    )
    due_edits = (
        SkewAwareWindow.of(status_updates, "post_id")
        .with_previous("earlier_status", col("status"))
        .rows.filter("is_due")
    )
    status = coalesce("status", "earlier_status")
    edit = struct("seq", "ts")
    return due_edits.groupBy("post_id").agg(
        F.min(when(status == PUBLISHED, edit)).alias("by_given_status"),
        F.min(when(status.isNull(), edit)).alias("by_stored_status"),
    )
