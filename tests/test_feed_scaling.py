"""Tests for how much data a feed replay sends to the driver. All posts are synthetic."""

from __future__ import annotations

import random

from tests.serial import blog as serial
from tests.support.compare import assert_same_rows, rows_of
from tests.support.datasets import Dataset, make_event_log
from tests.support.metrics import measured
from tillhouse.plans.blog.reports import blog_feed_replay


def test_term_post_matches_are_not_broadcast(spark, folder):
    rng = random.Random(0)
    terms = [f"word{i}." for i in range(200)]
    defaults = {"title": " ".join(terms), "status": "published", "is_deleted": False}
    posts = [
        {"post_id": post_id, "content": rng.randbytes(500).hex(), **defaults}
        for post_id in range(1_000)
    ]
    feed_requests = make_event_log(
        *(
            {"kind": "feed", "term": term, "page": page}
            for page, term in enumerate(terms, 2)
        )
    )
    data = Dataset(folder(blog_posts=posts, blog_requests=feed_requests))

    with measured(spark) as metrics:
        result_df = blog_feed_replay(spark, data.path)

    assert metrics.bytes_to_driver < len(posts) * len(terms)
    assert_same_rows(rows_of(result_df), serial.blog_feed_replay(data))
