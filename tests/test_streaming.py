"""Tests for micro-batch boundaries, late data and failure recovery. See ``test_results`` for stream/batch parity."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support.compare import assert_same_rows, column, rows_of
from tests.support.datasets import START, arrow_table, make_event_log
from tests.support.expected import JOBS, expected_rows
from tests.support.messy import LAST_SEQ
from tests.support.metrics import measured
from tests.support.parallel import run_ahead
from tillhouse.operators.ordering.slices import MIN_ROWS_SETTING
from tillhouse.sources.buckets import BUCKET_ROWS_SETTING
from tillhouse.sources.folders import Folder
from tillhouse.sources.output import Output
from tillhouse.sources.tables import SCHEMAS
from tillhouse.streaming import feed
from tillhouse.streaming.copies import pack_block, unpack_block
from tillhouse.streaming.lockout import lockout_writer
from tillhouse.streaming.payments import settlement_writer
from tillhouse.streaming.stock import (
    low_stock_writer,
    reservation_writer,
    stream_stock_reservation,
)
from tillhouse.streaming.totals import (
    monthly_sales_writer,
    stream_expense_ledger,
    stream_monthly_sales,
    stream_view_counts,
    view_counts_writer,
)

STREAMING_JOBS = [job for job in JOBS if job.startswith("stream_")]


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a function that runs a stream writer, restarting it for each batch, and returns its output store."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run_batches(table_name, make_writer, *batches):
        for batch in batches:
            pq.write_table(
                arrow_table(table_name, batch), input_dir / f"{next(file_ids)}.parquet"
            )
            stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(
                str(input_dir)
            )
            make_writer(stream, Output(spark, out)).trigger(
                availableNow=True
            ).start().awaitTermination()
        return Output(spark, out)

    return run_batches


def test_late_sale_updates_only_affected_month(spark, deliver):
    def make_sale(month, revenue):
        return {"sale_date": date(2024, month, 1), "revenue": Decimal(revenue)}

    output = deliver(
        "sale_records",
        monthly_sales_writer,
        [make_sale(1, 10), make_sale(12, 20)],
        [make_sale(1, 5)],
    )

    assert column(output.read("months"), "revenue", "year_month") == [15, 20]
    assert column(
        spark.read.parquet(output.paths("months")[-1]), "year_month", "year_month"
    ) == ["2024-01"]


def test_views_are_deduplicated_across_batches(deliver, table):
    posts_df = table("blog_posts", [{"post_id": 1, "is_deleted": False, "views": 10}])
    first, second, third = make_event_log(*[{"kind": "view", "post_id": 1}] * 3)

    output = deliver(
        "blog_requests",
        lambda stream, sink: view_counts_writer(stream, posts_df, sink),
        [first, third],
        [first, second],
    )

    assert output.read("counters").collect() == [(1, 3, 13, third["ts"])]


def test_view_update_scans_counters_once_and_shuffles_only_affected_post(
    spark, deliver, table
):
    post_count, earlier_batches = 500, 3
    posts_df = table(
        "blog_posts",
        [{"post_id": post_id, "is_deleted": False} for post_id in range(post_count)],
    )
    *views, last_view = make_event_log(
        *(
            {"kind": "view", "post_id": i % post_count}
            for i in range(post_count * earlier_batches + 1)
        )
    )

    def make_writer(stream, sink):
        return view_counts_writer(stream, posts_df, sink)

    deliver(
        "blog_requests",
        make_writer,
        *(
            views[start : start + post_count]
            for start in range(0, len(views), post_count)
        ),
    )
    with measured(spark) as metrics:
        output = deliver("blog_requests", make_writer, [last_view])

    assert output.read("counters").filter("hits != 3").collect() == [
        (0, 4, 4, last_view["ts"])
    ]
    assert metrics.rows_read < len(views) + 50 and metrics.rows_shuffled < 50


@pytest.mark.parametrize("many_posts", ["1", "100"])
def test_view_counts_skip_null_keys_duplicates_and_inactive_posts(
    spark, folder, out, many_posts
):
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, many_posts)
    session.conf.set(BUCKET_ROWS_SETTING, "1")
    deleted_flags = {1: False, 2: False, 3: True, 4: None}
    posts = [
        {"post_id": post_id, "is_deleted": flag, "views": 10 if post_id == 2 else None}
        for post_id, flag in deleted_flags.items()
    ]
    views = make_event_log(
        *(
            {"kind": "view", "post_id": post_id}
            for post_id in (1, 2, None, 3, 4, 5, 1, 1)
        )
    )

    def compute_counters(requests):
        data_dir = folder(blog_requests=requests, blog_posts=posts)
        return sorted(stream_view_counts(session, data_dir, out, batches=2).collect())

    assert compute_counters([]) == []
    assert compute_counters(views[::-1] * 2) == [
        (1, 3, 3, views[-1]["ts"]),
        (2, 1, 11, views[1]["ts"]),
    ]


def test_reservations_detect_late_events_per_product(deliver, table):
    catalog_df = table(
        "shop_catalog",
        [{"entry_id": entry_id, "kind": "product", "stock": 5} for entry_id in "ab"],
    )
    events = make_event_log(
        *(
            {"kind": "add", "user_id": 1, "product_id": entry_id, "quantity": 3}
            for entry_id in "baaa"
        )
    )

    output = deliver(
        "shop_events",
        lambda stream, sink: reservation_writer(stream, catalog_df, sink),
        [events[2]],
        events,
    )

    decisions = sorted(
        output.read("decisions").select("seq", "outcome", "stock_after").collect()
    )
    assert decisions == [(1, "accepted", 2), (3, "accepted", 2), (4, "insufficient", 2)]
    assert column(output.read("late"), "seq") == [2, 3]


def test_low_stock_alert_fires_again_only_after_stock_recovers(deliver, table):
    products_df = table(
        "inventory_products", [{"product_id": 1, "sku": "A", "stock_quantity": 6}]
    )
    forms = make_event_log(
        *(
            {"kind": "adjust", "product_id": 1, "quantity": delta}
            for delta in ("50", "-1", "-1", "2", "-6")
        )
    )

    output = deliver(
        "inventory_forms",
        lambda stream, sink: low_stock_writer(stream, products_df, sink),
        [forms[1]],
        forms[::-1],
    )

    alerts_df = output.read("alerts").select("seq", "stock_before", "stock_after")
    assert sorted(alerts_df.collect()) == [(2, 6, 5), (5, 6, 0)]
    assert column(output.read("late"), "seq") == [1, 2]


def test_card_code_cannot_be_reused_across_batches(deliver):
    confirm = {"kind": "confirm", "reference": "r", "code_ok": True}
    events = make_event_log(
        {"kind": "checkout", "method": "card", "reference": "r"}, confirm, confirm
    )

    output = deliver("shop_events", settlement_writer, events[1::-1], events[1:])

    assert output.read("receipts").select(
        "status", "attempts", "failures"
    ).collect() == [("failed", 2, 1)]
    assert column(output.read("late"), "seq") == [2]


def test_reset_token_from_earlier_batch_clears_failed_attempts(deliver, table):
    # The account and its token are synthetic test data.
    accounts_df = table(
        "accounts", [{"user_id": 1, "username": "ann", "failed_attempts": 3}]
    )
    failure = {"kind": "login", "username": "ann"}
    reset = {"kind": "reset_use", "token_id": "t"}
    events = make_event_log(
        {"kind": "reset_request", "username": "ann", "token_id": "t"},
        failure,
        reset,
        failure,
        reset,
        *[failure] * 5,
    )

    output = deliver(
        "auth_events",
        lambda stream, sink: lockout_writer(stream, accounts_df, sink),
        events[:2],
        events,
    )

    assert output.read("alerts").collect() == [
        (9, 1, "ann", START + timedelta(minutes=15, seconds=9))
    ]
    assert column(output.read("late"), "seq") == [1, 2]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_stream_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    spark, folder, out, monkeypatch, published
):
    expenses = make_event_log(
        *[{"kind": "add_expense", "amount": "1.50", "note": 'a,"b"\nc'}] * 6
    )
    data_dir = folder(console_entries=expenses + expenses[1:4])
    original_create_text = Folder.create_text

    def fail_on_second_release(self, name, text):
        is_second_release = int(Path(name).stem) == 2
        if published or not is_second_release:
            original_create_text(self, name, text)
        if is_second_release:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Folder, "create_text", fail_on_second_release)
        stream_expense_ledger(spark, data_dir, out)

    for _ in range(2):
        assert stream_expense_ledger(spark, data_dir, out).collect() == [
            ("2025-01", 6, Decimal("9.00"), 0)
        ]
    assert (
        Output(spark, out).read("ledger").collect()
        == [("2025-01-01", "1.50", None, 'a,"b"\nc')] * 6
    )


def test_appended_log_is_ingested_exactly_once(spark, folder, out):
    expenses = make_event_log(*[{"kind": "add_expense", "amount": "1"}] * 2)
    stream_expense_ledger(spark, folder(console_entries=expenses[:1]), out)
    assert stream_expense_ledger(
        spark, folder(console_entries=expenses), out
    ).collect() == [("2025-01", 2, 2, 0)]


def test_monthly_sales_reflect_new_files_rewrites_and_source_path_changes(
    spark, folder, tmp_path, out
):
    table_dir = tmp_path / "sale_records.parquet"
    table_dir.mkdir()

    def make_sales(*revenues):
        return [
            {"sale_date": date(2024, 1, 1), "revenue": Decimal(revenue)}
            for revenue in revenues
        ]

    def write_and_ingest(**revenues_by_file):
        for name, revenues in revenues_by_file.items():
            pq.write_table(
                arrow_table("sale_records", make_sales(*revenues)),
                table_dir / f"{name}.parquet",
            )
        return (
            stream_monthly_sales(spark, str(tmp_path), out).first().revenue,
            Output(spark, out).notes["batch"] + 1,
        )

    assert write_and_ingest(a=[1]) == (1, 1)
    assert write_and_ingest(a=[500]) == (500, 1)
    assert write_and_ingest(b=[7, 7], c=[6]) == (520, 4)
    assert (
        stream_monthly_sales(spark, folder(sale_records=make_sales(9)), out)
        .first()
        .revenue
        == 9
    )


def test_batch_count_scales_with_file_size_within_single_query(
    spark, folder, out, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    start_calls = []
    original_start = DataStreamWriter.start
    monkeypatch.setattr(feed, "MAX_FILE_ROWS", 10)
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: start_calls.append(writer) or original_start(writer),
    )
    events = make_event_log(
        *[{"kind": "add", "user_id": 1, "product_id": "p", "quantity": 1}]
        * (50 * cores)
    )
    data_dir = folder(
        shop_events=events[::-1],
        shop_catalog=[{"entry_id": "p", "kind": "product", "stock": len(events)}],
    )

    assert column(
        stream_stock_reservation(spark, data_dir, out), "stock_after"
    ) == list(reversed(range(len(events))))
    assert (
        len(start_calls),
        Output(spark, out).notes["batch"] + 1,
        Output(spark, out).read("late").count(),
    ) == (1, 5, 0)


def test_small_batch_avoids_full_scan_of_large_state(spark, tmp_path, out):
    session = spark.newSession()
    input_dir = tmp_path / "inbox"
    product_count = 64_000
    session.conf.set(BUCKET_ROWS_SETTING, "2000")
    input_dir.mkdir()
    catalog_df = session.range(product_count).selectExpr(
        "string(id) AS entry_id", "'product' AS kind", "5L AS stock"
    )
    stream = session.readStream.schema(SCHEMAS["shop_events"]).parquet(str(input_dir))
    query = reservation_writer(stream, catalog_df, Output(session, out)).start()

    def process_batch(seqs):
        events = [
            {
                "seq": n,
                "kind": "add",
                "user_id": 1,
                "product_id": str(n % product_count),
                "quantity": 2,
            }
            for n in seqs
        ]
        pq.write_table(arrow_table("shop_events", events), tmp_path / "draft")
        (tmp_path / "draft").rename(input_dir / f"{seqs[0]}.parquet")
        query.processAllAvailable()

    try:
        process_batch(range(product_count))
        with measured(session) as metrics:
            process_batch([product_count + 7])
    finally:
        query.stop()

    output = Output(session, out)
    assert (
        output.read("decisions").filter(f"seq > {product_count}").first().stock_after
        == 1
    )
    assert sorted(output.read("stock").groupBy("stock").count().collect()) == [
        (1, 1),
        (3, product_count - 1),
    ]
    assert 0 < metrics.rows_read < product_count / 10


@pytest.mark.parametrize("gap", [1, 10**9])
def test_deduplication_state_stays_compact_regardless_of_sequence_gaps(
    spark, folder, out, gap
):
    views = [
        {"seq": (i - 9) * gap, "ts": START, "kind": "view", "post_id": 1}
        for i in range(30_000)
    ]
    data_dir = folder(
        blog_requests=views + views[::3],
        blog_posts=[{"post_id": 1, "is_deleted": False}],
    )

    assert stream_view_counts(spark, data_dir, out).collect() == [
        (1, 30_000, 30_000, START)
    ]
    assert Output(spark, out).notes["batch"] + 1 == feed.BATCHES
    assert spark.read.format("statestore").load(f"{out}/feed/checkpoint").count() < 10


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    offsets=st.sets(st.integers(0, 40), min_size=1)
    | st.sets(st.integers(0, 2**62), min_size=1)
)
def test_deduplication_block_round_trips_dense_and_sparse_offsets(offsets):
    assert unpack_block(*pack_block(np.array(sorted(offsets)))).tolist() == sorted(
        offsets
    )


def test_log_retains_rows_from_deleted_file_when_another_is_rewritten(
    spark, tmp_path, out
):
    table_dir = tmp_path / "console_entries.parquet"
    expenses = make_event_log(*[{"kind": "add_expense", "amount": "1"}] * 3)
    table_dir.mkdir()
    for name, rows in (("old", expenses[:1]), ("new", expenses[1:2])):
        pq.write_table(
            arrow_table("console_entries", rows), table_dir / f"{name}.parquet"
        )
    stream_expense_ledger(spark, str(tmp_path), out, batches=1)

    (table_dir / "old.parquet").unlink()
    pq.write_table(
        arrow_table("console_entries", expenses[1:]), table_dir / "new.parquet"
    )

    assert stream_expense_ledger(spark, str(tmp_path), out, batches=1).collect() == [
        ("2025-01", 3, 3, 0)
    ]


@pytest.fixture(scope="module")
def interrupted(request, spark, messy, tmp_path_factory):
    """Run a streaming job on the first half of its input, fail its first batch, then rerun it on the full input."""
    partial_dataset = messy.until(
        tmp_path_factory.mktemp("earlier"), seq=LAST_SEQ // 2, file_id=0
    )
    output_root = tmp_path_factory.mktemp("outputs")
    original_create_text = Folder.create_text
    paths_to_fail = {str(output_root / job) for job in STREAMING_JOBS}

    def fail_once(self, name, text):
        if self.root in paths_to_fail and '"batch"' in text:
            paths_to_fail.remove(self.root)
            raise OSError("power cut")
        original_create_text(self, name, text)

    def compute(job):
        with pytest.raises(StreamingQueryException, match="power cut"):
            JOBS[job](spark, partial_dataset.path, str(output_root / job), batches=2)
        return rows_of(
            JOBS[job](spark, messy.path, str(output_root / job), batches=1)
        ), expected_rows(job, messy)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", fail_once)
        with run_ahead(request, compute) as get_result:
            yield get_result


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_streaming_job_recovers_from_failure_and_ingests_new_rows(interrupted, job):
    assert_same_rows(*interrupted(job=job))
