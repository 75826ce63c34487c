"""Boundary cases and published tables of the blog jobs."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from tests.serial import blog as serial
from tests.support.compare import assert_same_rows, column, rows_of
from tests.support.datasets import START, Dataset, arrow_table, make_event_log
from tests.support.metrics import measured
from tillhouse.operators.blog.pages import feed_page, visible_posts
from tillhouse.operators.blog.search import answer_feed_requests, search_posts
from tillhouse.operators.blog.taxonomy import with_tag_names
from tillhouse.plans.blog import maintenance
from tillhouse.plans.blog.reports import blog_feed_replay, blog_indexed_search
from tillhouse.plans.blog.sites import blog_site_replay, legacy_blog_replay
from tillhouse.sources.buckets import BUCKET_ROWS_SETTING
from tillhouse.sources.output import Output
from tillhouse.sources.tables import read_tables

ACCOUNTS = [{"user_id": 1, "username": "owner"}, {"user_id": 2, "username": "stranger"}]


def posts(*variations):
    usual = {
        "title": "t",
        "content": "c",
        "status": "published",
        "is_deleted": False,
        "author_id": 1,
    }
    return [
        {"post_id": number, **usual, **fields}
        for number, fields in enumerate(variations, 1)
    ]


def form(kind, **fields):
    return {
        "kind": kind,
        "user_id": 1,
        "post_id": 1,
        "title": "new",
        "content": "text",
        **fields,
    }


def ids(rows):
    return column(rows, "post_id", "post_id")


def test_readers_see_published_posts_and_due_drafts(table):
    stored = posts(
        {"scheduled_for": START + timedelta(days=1)},
        {"status": "draft", "scheduled_for": START},
        {"status": "draft"},
        {"is_deleted": True},
        {"is_deleted": None},
    )
    assert ids(visible_posts(table("blog_posts", stored), START)) == [1, 2]


@pytest.mark.parametrize(
    ("term", "expected"),
    [
        (" a_c ", [1, 3]),
        ("é", []),
        ("É", [2]),
        ("\\", [3]),
        ("a%.*", [3]),
        ("", [1, 2, 3, 4]),
        ("a%" * 30 + "b", []),
    ],
)
def test_search_has_two_wildcards_and_folds_only_ascii(table, term, expected):
    stored = posts(
        {"title": "ABC"},
        {"content": "É"},
        {"content": "a\nc\\.*"},
        {"content": "a" * 5_000},
    )
    assert ids(search_posts(table("blog_posts", stored), term)) == expected


def test_search_gives_the_same_answers_when_the_terms_are_too_many_to_broadcast(
    spark, messy
):
    requests, stored = read_tables(spark, messy.path, "blog_requests", "blog_posts")
    answers = answer_feed_requests(
        requests, visible_posts(stored, START), broadcast_limit=0
    )
    assert_same_rows(rows_of(answers), serial.blog_search_requests(messy))


def test_search_reads_each_text_once(spark, table):
    readings = spark.sparkContext.accumulator(0)
    noting = udf(lambda text: readings.add(1) or text)
    stored = table("blog_posts", posts(*[{"content": "abc"}] * 7)).withColumn(
        "content", noting("content")
    )
    requests = table(
        "blog_requests",
        make_event_log(
            *({"kind": "feed", "term": term} for term in ("b", "", "a%c", "____"))
        ),
    )

    assert (
        column(answer_feed_requests(requests, stored), "total") == [7, 7, 7, 0]
        and readings.value == 7
    )


def test_a_later_search_for_new_terms_reads_little_of_the_index_until_the_posts_change(
    spark, folder, out
):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS_SETTING, "1500")
    stored = posts(
        {"content": "a rare bird"},
        *({"content": f"w{number % 300}"} for number in range(19_999)),
    )
    stored = [
        post | {"title": f"w{number % 299}"} for number, post in enumerate(stored)
    ]
    requests = make_event_log(
        *({"kind": "feed", "term": term} for term in ("w17", "ARE B_r", "bird"))
    )
    data_dir = folder(blog_posts=stored, blog_requests=requests[:1])

    def totals(**tables):
        for name, rows in tables.items():
            pq.write_table(arrow_table(name, rows), f"{data_dir}/{name}.parquet")
        return column(blog_indexed_search(session, data_dir, out), "total")

    first = sum("w17" in post["title"] or "w17" in post["content"] for post in stored)
    assert totals() == [first]
    with measured(session) as work:
        assert totals(blog_requests=requests[:2]) == [first, 1]
    assert work.rows_read < len(stored) / 4
    assert totals(
        blog_requests=requests, blog_posts=posts(*[{"title": "Birds"}] * 2)
    ) == [first, 1, 2]


def test_a_swinging_clock_costs_far_less_than_its_swings_times_the_schedules(
    spark, folder
):
    rng, count = random.Random(0), 1_000
    drafts = posts(
        *(
            {"status": "draft", "scheduled_for": START + timedelta(minutes=due)}
            for due in range(count)
        )
    )
    minutes = [rng.randrange(-5, 99) + number % 2 * 910 for number in range(count)]
    shuffled = []
    for clock in (sorted(minutes), minutes):
        feeds = (
            {
                "kind": "feed",
                "ts": START + timedelta(minutes=now),
                "page": rng.randrange(30),
            }
            for now in clock
        )
        data = Dataset(folder(blog_posts=drafts, blog_requests=make_event_log(*feeds)))
        with measured(spark) as work:
            assert_same_rows(
                rows_of(blog_feed_replay(spark, data.path)),
                serial.blog_feed_replay(data),
            )
        shuffled.append(work.rows_shuffled)
    steady, swinging = shuffled
    assert swinging < 5 * steady < count * count


def test_a_feed_follows_edits_and_a_clock_that_steps_back(spark, folder):
    def feed(hour, term=None, page=None):
        return {
            "kind": "feed",
            "ts": START + timedelta(hours=hour),
            "term": term,
            "page": page,
        }

    stored = posts(
        {"status": "draft", "scheduled_for": START + timedelta(hours=2)}, *[{}] * 5
    )
    requests = make_event_log(
        *(feed(hour, page=2) for hour in (1, 2, 1)),
        form("create"),
        form("edit", post_id=2),
        feed(3, "N_W"),
        form("delete", post_id=7),
        feed(3, "%__"),
        feed(3, page=2**63 - 1),
    )
    answers = blog_feed_replay(
        spark, folder(blog_posts=stored, blog_requests=requests, accounts=ACCOUNTS)
    )

    assert [row[2:] for row in sorted(answers.collect())] == [
        (5, ""),
        (6, "6"),
        (5, ""),
        (2, "7,2"),
        (1, "2"),
        (6, ""),
    ]


def test_a_single_page_past_the_end_is_empty(table):
    stored = table("blog_posts", posts(*[{}] * 11))
    assert ids(feed_page(stored, 0)) == [1, 2, 3, 4, 5]
    assert feed_page(stored, 3).select(
        "post_id", "total", "pages", "has_next"
    ).collect() == [(11, 11, 3, False)]
    assert ids(feed_page(stored, 4)) == []


def test_a_created_post_is_stored_live_and_unviewed_with_its_category_and_tags(
    spark, folder, out
):
    requests = make_event_log(
        form("create", title=" "),
        form("create", category=" News ", tags=" Spark, spark,,SQL "),
    )

    maintenance.post_create_ingest(
        spark,
        folder(blog_posts=posts({}), blog_requests=requests, accounts=ACCOUNTS),
        out,
    )

    stored = (
        Output(spark, out)
        .read("posts")
        .select("post_id", "is_deleted", "views", "category", "tags")
    )
    assert sorted(stored.collect()) == [
        (1, False, None, None, None),
        (2, False, 0, "News", ["spark", "sql"]),
    ]


def test_refused_edits_and_deletes_are_explained(spark, folder, tmp_path):
    faults = [
        {"user_id": 2},
        {"user_id": None},
        {"post_id": 9},
        {"content": "\xa0"},
        {"scheduled_for": "soon"},
    ]
    requests = make_event_log(
        *(form(kind, **fault) for kind in ("edit", "delete") for fault in faults)
    )
    data_dir = folder(blog_posts=posts({}), blog_requests=requests, accounts=ACCOUNTS)

    def reasons(job):
        job(spark, data_dir, str(tmp_path / job.__name__))
        return column(
            Output(spark, str(tmp_path / job.__name__)).read("quarantine"), "reason"
        )

    assert reasons(maintenance.post_edit_merge) == [
        "denied",
        "denied",
        "not_found",
        "missing_text",
        "bad_schedule",
    ]
    assert reasons(maintenance.post_soft_delete) == ["denied", "denied", "not_found"]


def test_a_tag_that_loses_its_last_post_stays_in_the_tag_table(spark, folder, out):
    requests = make_event_log(form("edit", tags="passing"), form("edit", tags=" "))
    data_dir = folder(
        blog_posts=posts({"tags": ["old"]}), blog_requests=requests, accounts=ACCOUNTS
    )

    assert maintenance.post_tags_replace(spark, data_dir, out).collect() == []
    assert column(Output(spark, out).read("tags"), "name", "name_id") == [
        "old",
        "passing",
    ]


def test_the_simple_blog_does_not_reuse_the_id_of_a_deleted_post(spark, folder, out):
    requests = make_event_log(
        form("delete"), form("edit"), form("create", title=""), form("create")
    )
    for arrived in (requests[:2], requests):
        legacy_blog_replay(
            spark, folder(blog_posts=posts({}), blog_requests=arrived), out
        )

    assert Output(spark, out).read("posts").select("post_id", "author").collect() == [
        (2, "Admin")
    ]
    assert column(Output(spark, out).read("quarantine"), "reason") == [
        "not_found",
        "missing_text",
    ]


def test_the_tables_of_the_whole_blog_agree_with_each_other(spark, messy, out):
    overview = blog_site_replay(spark, messy.path, out).collect()

    output = Output(spark, out)
    users, stored, comments = (
        output.read(name).collect() for name in ("users", "posts", "comments")
    )
    links = (
        with_tag_names(output.read("post_tags"), output.read("tags"))
        .select("post_id", "tag")
        .collect()
    )
    assert sorted(links) == sorted(
        {
            (post.post_id, tag)
            for post in stored
            for tag in post.tags or []
            if tag is not None
        }
    )
    assert {post.category for post in stored} <= {
        None,
        *column(output.read("categories"), "name", "name_id"),
    }
    assert (
        len({user.user_id for user in users})
        == len({user.username for user in users})
        == len(users)
    )
    assert {comment.user_id for comment in comments} <= {
        None,
        *(user.user_id for user in users),
    }
    assert Counter(comment.post_id for comment in comments) == Counter(
        {post.post_id: post.comments for post in overview}
    )
    refused = Counter(column(output.read("quarantine"), "kind"))
    assert refused["comment"] + len(comments) == len(
        messy.log("blog_requests", "comment")
    )
