"""Stateful jobs must apply each change exactly once when they are interrupted and rerun."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows, column, rows_of
from tests.support.datasets import make_event_log
from tests.support.expected import JOBS, expected_rows
from tests.support.messy import LAST_SEQ
from tests.support.parallel import run_ahead
from tillhouse.plans.accounts.registry import shop_user_registry
from tillhouse.plans.blog.maintenance import post_view_counts
from tillhouse.plans.office.records import contact_book_upsert
from tillhouse.sources.folders import Folder
from tillhouse.sources.output import Output

INCREMENTAL_JOBS = (
    "shop_access_replay",
    "shop_session_replay",
    "blog_indexed_search",
    "shop_order_replay",
    "blog_site_replay",
    "sales_csv_ingest",
    "expense_tracker_report",
    "contact_book_upsert",
    "library_loan_replay",
    "inventory_forms_replay",
    "product_bulk_insert",
    "inventory_sales_history",
    "stock_ledger",
    "blog_signup_admission",
    "shop_user_registry",
    "post_create_ingest",
    "post_edit_merge",
    "post_tags_replace",
    "taxonomy_upsert",
    "post_soft_delete",
    "post_view_counts",
    "comment_ingest",
    "legacy_blog_replay",
    "shop_catalog_merge",
)
IDEMPOTENT_JOBS = (
    "shop_platform_replay",
    "product_bulk_update",
    "sales_csv_export",
    "shop_state_export",
)
ORDER_INDEPENDENT_JOBS = (
    "stock_ledger",
    "post_edit_merge",
    "post_tags_replace",
    "post_soft_delete",
    "post_view_counts",
    "comment_ingest",
    "contact_book_upsert",
)


@pytest.fixture(scope="module")
def results(request, spark, messy, tmp_path_factory):
    first_half = messy.until(
        tmp_path_factory.mktemp("earlier"), seq=LAST_SEQ // 2, file_id=100
    )
    output_dir = tmp_path_factory.mktemp("outputs")

    def run_twice(job):
        first_input = first_half if job in INCREMENTAL_JOBS else messy
        JOBS[job](spark, first_input.path, str(output_dir / job))
        return rows_of(
            JOBS[job](spark, messy.path, str(output_dir / job))
        ), expected_rows(job, messy)

    with run_ahead(request, run_twice) as get_result:
        yield get_result


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS)
def test_rerun_is_idempotent(results, job):
    assert_same_rows(*results(job=job))


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_incremental_runs_match_full_run(results, job):
    assert_same_rows(*results(job=job))


@pytest.fixture(scope="module")
def shuffled(request, spark, messy, tmp_path_factory):
    def make_batch(select_rows):
        return messy.part(tmp_path_factory.mktemp("part"), select_rows)

    def make_seq_range_batch(index):
        return make_batch(
            lambda rows: [row for row in rows if row["seq"] * 3 // LAST_SEQ == index]
        )

    batches_by_order = {
        "by place": [make_batch(lambda rows: rows[: len(rows) // 2]), messy],
        "reversed": [*map(make_seq_range_batch, (2, 1, 0))],
    }
    output_dir = tmp_path_factory.mktemp("outputs")

    def run_batches(job, order):
        for batch in batches_by_order[order]:
            result_df = JOBS[job](spark, batch.path, str(output_dir / job / order))
        return rows_of(result_df), expected_rows(job, messy)

    with run_ahead(request, run_batches) as get_result:
        yield get_result


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_JOBS)
@pytest.mark.parametrize("order", ["by place", "reversed"])
def test_out_of_order_batches_match_full_run(shuffled, job, order):
    assert_same_rows(*shuffled(job=job, order=order))


def test_job_with_immutable_decisions_reports_late_requests(spark, folder, out):
    signups = make_event_log(*({"kind": "signup", "username": name} for name in "aab"))
    shop_user_registry(spark, folder(auth_events=signups[1:2]), out)

    decisions_df = shop_user_registry(spark, folder(auth_events=signups), out)

    assert column(decisions_df, "outcome") == ["taken", "registered", "registered"]
    assert Output(spark, out).read("late").select("seq", "reason").collect() == [
        (1, "applied_after_later_requests")
    ]


@pytest.fixture
def viewed(folder):
    posts = [
        {"post_id": 1, "title": "t", "content": "c", "is_deleted": False, "views": 10}
    ]
    views = make_event_log(*[{"kind": "view", "post_id": 1}] * 3)
    return lambda *seqs: folder(
        blog_posts=posts, blog_requests=[views[seq - 1] for seq in seqs]
    )


def test_late_arriving_request_is_counted(spark, viewed, out):
    post_view_counts(spark, viewed(1, 3), out)
    assert column(post_view_counts(spark, viewed(2, 3), out), "views", "post_id") == [
        13
    ]


def test_run_interrupted_before_commit_leaves_published_state_unchanged(
    spark, viewed, out, monkeypatch
):
    post_view_counts(spark, viewed(1), out)

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "create_text", raise_interrupt)
        post_view_counts(spark, viewed(1, 2), out)

    assert len(list(Path(out, "posts").iterdir())) == 2
    assert column(Output(spark, out).read("posts"), "views", "post_id") == [11]
    assert column(
        post_view_counts(spark, viewed(1, 2, 3), out), "views", "post_id"
    ) == [13]


def test_contact_upsert_handles_out_of_order_batches(spark, folder, out):
    writes = make_event_log(
        *(
            {"kind": "add_contact", "name": name, "phone": phone}
            for name, phone in ("a1", "b2", "a3")
        )
    )
    contact_book_upsert(spark, folder(console_entries=writes[1:]), out)
    contacts_df = contact_book_upsert(spark, folder(console_entries=writes[:1]), out)
    assert sorted(contacts_df.collect()) == [("a", "3", 2, 1), ("b", "2", 1, 2)]
