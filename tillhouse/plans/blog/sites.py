"""End-to-end jobs for both blogs. Reruns with the same output directory apply only unprocessed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.blog import simple
from tillhouse.operators.blog.site import post_overview, apply_site_batch
from tillhouse.operators.blog.taxonomy import tag_links
from tillhouse.operators.keyed import filter_by_outcome, filter_by_kind, refused
from tillhouse.operators.ordering.numbering import get_max_id
from tillhouse.plans.blog.maintenance import build_name_table_changes
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources.output import Output, append, mark_processed, replace


def blog_site_replay(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the full blog: apply sign-ups, post forms, deletions, views and comments in order.

    Publishes ``users``, ``posts``, ``categories``, ``tags``, ``post_tags``, ``comments`` and
    ``quarantine`` (rejected requests) together. Returns every post with its tags and comment count.
    """
    output = Output(spark, out)
    accounts, initial_posts, auth_events, request_log = output.inputs(
        data_dir, "accounts", "blog_posts", "auth_events", "blog_requests"
    )
    signups = output.unseen(filter_by_kind(auth_events, "signup"), seen="seen_signups")
    requests = output.unseen(
        filter_by_kind(request_log, "create", "edit", "delete", "view", "comment")
    )
    batch_result = apply_site_batch(
        output.get("users", accounts),
        output.get("posts", initial_posts),
        signups,
        requests,
    )
    taxonomy_changes = build_name_table_changes(
        output, initial_posts, batch_result.forms
    )
    posts = checkpoint_to_parquet(batch_result.posts)
    output.publish(
        **taxonomy_changes,
        users=replace(batch_result.users),
        posts=replace(posts),
        post_tags=replace(tag_links(posts, taxonomy_changes["tags"].rows)),
        comments=append(batch_result.comments),
        quarantine=append(batch_result.refusals),
        seen=mark_processed(requests),
        seen_signups=mark_processed(signups),
        **output.late(seen=requests, seen_signups=signups),
    )
    return post_overview(output.read("posts"), output.read("comments"))


def legacy_blog_replay(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the simple blog: apply creates, edits and hard deletes to ``posts``, and return them newest first."""
    output = Output(spark, out)
    initial_posts, request_log = output.inputs(data_dir, "blog_posts", "blog_requests")
    posts = output.get("posts", simple.simple_posts(initial_posts))
    decisions = checkpoint_to_parquet(
        simple.decide_requests(
            output.unseen(filter_by_kind(request_log, "create", "edit", "delete")),
            posts,
        )
    )
    accepted = filter_by_outcome(decisions, "ok")
    max_id = get_max_id("post_id", posts, at_least=output.notes.get("last_id", 0))
    created_posts = simple.new_posts(accepted, max_id)
    output.publish(
        notes={"last_id": get_max_id("post_id", created_posts, at_least=max_id)},
        posts=replace(
            simple.apply_edits_and_deletes(posts, accepted).unionByName(created_posts)
        ),
        quarantine=append(
            refused(decisions, "ok").select("seq", "kind", "post_id", "reason")
        ),
        seen=mark_processed(decisions),
        **output.late(seen=decisions),
    )
    return simple.list_newest_first(output.read("posts"))
