"""Tests that check approximate and ML jobs against their error bounds and holdout accuracy."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, pmod, sqrt, when, xxhash64

from tests.support.compare import assert_same_rows, rows_of
from tests.support.expected import APPROXIMATE_JOBS, JOBS, documented_columns
from tillhouse.operators.blog.engagement import most_viewed_posts
from tillhouse.operators.sales.customers import (
    build_customer_profiles,
    segment_customers,
)
from tillhouse.operators.sales.forecast import backtest_forecast
from tillhouse.operators.sales.generate import generate_sales, build_price_catalog
from tillhouse.operators.sales.recommend import backtest_recommendations
from tillhouse.plans.sales import files, models, reports
from tillhouse.sources.output import Output
from tillhouse.sources.tables import read_table

HOLDOUT_START_DATE = date(2024, 10, 1)


def get_valid_sales(data, *required_cols):
    rows = data.rows("sale_records")
    return [
        row
        for row in rows
        if (row.revenue or 0) > 0
        and all(getattr(row, name) is not None for name in required_cols)
    ]


@pytest.mark.parametrize("job", APPROXIMATE_JOBS)
def test_empty_input_returns_no_rows(spark, empty, job):
    result = JOBS[job](spark, empty.path)
    assert (result.dtypes, result.collect()) == (documented_columns(job), [])


@pytest.mark.parametrize("name", ["sample", "messy"])
def test_approx_distinct_counts_are_within_tolerance_at_every_grouping_level(
    spark, request, name
):
    data = request.getfixturevalue(name)
    groups = defaultdict(list)
    for sale in get_valid_sales(data):
        month = sale.sale_date and f"{sale.sale_date:%Y-%m}"
        region = sale.region
        for key in [
            ("month_region", month, region),
            ("month", month, ""),
            ("region", "", region),
            ("all", "", ""),
        ]:
            if None not in key:
                groups[key].append(sale)

    estimates = reports.approx_distinct_customers(spark, data.path).collect()

    assert sorted(row[:4] for row in estimates) == sorted(
        (*key, len(sales)) for key, sales in groups.items()
    )
    for row in estimates:
        for estimate, field in (
            (row.customers, "customer_id"),
            (row.products, "product"),
        ):
            exact_count = len(
                {getattr(sale, field) for sale in groups[row[:3]]} - {None}
            )
            assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


@pytest.mark.parametrize("name", ["sample", "messy"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, name
):
    data = request.getfixturevalue(name)
    groups = defaultdict(list)
    for sale in get_valid_sales(data, "category", "sale_date"):
        groups[sale.category, sale.sale_date.year].append(sale.revenue)

    estimates = reports.approx_transaction_quantiles(spark, data.path).collect()

    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in estimates:
        values, tolerance = sorted(groups[row[:2]]), 0.005 * row.transactions + 1
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_most_viewed_posts_stay_within_bounds_when_the_sketch_overflows(spark):
    total, row_id = 3_000_000, col("id")
    mid_frequency_id = floor(sqrt(pmod(xxhash64(row_id), lit(9_000_000))))
    post_id = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 3 == 1, mid_frequency_id)
        .otherwise(row_id + 10_000)
    )
    requests_df = spark.range(total).select(
        lit("view").alias("kind"), post_id.alias("post_id")
    )
    exact_hits = dict(
        requests_df.groupBy("post_id")
        .count()
        .filter(col("count") >= total / 10_000)
        .collect()
    )

    rows = most_viewed_posts(requests_df).collect()

    assert (
        {post for post, hits in exact_hits.items() if hits >= total / 5_000}
        < {row.post_id for row in rows}
        < set(exact_hits)
    )
    assert all(
        abs(row.hits - exact_hits[row.post_id]) <= total / 10_000
        and row.total_hits == total
        for row in rows
    )


def test_most_viewed_posts_count_duplicates_and_unknown_posts(spark, messy):
    hits = Counter(
        row.post_id
        for row in messy.rows("blog_requests", "view", "comment")
        if row.post_id is not None
    )
    rows = JOBS["approx_most_viewed_posts"](spark, messy.path).collect()
    assert sorted(rows) == sorted(
        (post, count, hits.total()) for post, count in hits.items()
    )


def test_forecast_beats_baseline_without_holdout_leakage(spark, sample, out):
    backtest_df = models.category_revenue_forecast(spark, sample.path, out)
    revenue = Counter()
    for sale in get_valid_sales(sample, "category", "sale_date"):
        revenue[sale.category, f"{sale.sale_date:%Y-%m}"] += sale.revenue
    rows = backtest_df.collect()
    assert len(rows) == 3 * len({category for category, _ in revenue})
    for row in rows:
        assert row.actual == revenue[row.category, row.year_month]
        assert row.baseline == pytest.approx(
            float(sum(revenue[row.category, f"2024-0{month}"] for month in "789")) / 3
        )
    errors = [
        sum(abs(row[name] - float(row.actual)) for row in rows)
        for name in ("forecast", "baseline")
    ]
    assert errors[0] <= 0.8 * errors[1]
    assert Output(spark, out).read("errors").first()[:2] == pytest.approx(errors)

    factor = when(col("sale_date") >= HOLDOUT_START_DATE, 7).otherwise(1)
    inflated_df = reports.sales_valid_rows(spark, sample.path).withColumn(
        "revenue", col("revenue") * factor
    )
    assert_same_rows(
        rows_of(backtest_forecast(inflated_df).drop("actual")),
        rows_of(backtest_df.drop("actual")),
    )


def test_forecast_requires_six_months_and_handles_sparse_history(table):
    def make_sale(month, category="Tools"):
        return {
            "sale_date": date(2024, month, 1),
            "category": category,
            "revenue": Decimal(month),
        }

    five_months = [
        make_sale(1, "Gone"),
        make_sale(2),
        make_sale(5),
        make_sale(7),
        make_sale(8, "New"),
    ]
    assert backtest_forecast(table("sale_records", five_months)).collect() == []

    rows = backtest_forecast(
        table("sale_records", [*five_months, make_sale(12)])
    ).collect()
    assert {row[:2] for row in rows} == {
        (c, m) for c in ("Gone", "Tools") for m in ("2024-07", "2024-08", "2024-12")
    }
    assert all(math.isfinite(row.forecast) and row.forecast >= 0 for row in rows)


def test_segments_are_compact_and_independent_of_input_partitioning(spark, sample, out):
    segments_df = models.customer_segments(spark, sample.path, out)
    assert_same_rows(
        rows_of(segments_df.drop("segment")),
        sample.sql(
            """SELECT customer_id, max(max(sale_date)) OVER () - max(sale_date) AS recency_days,
                count(*) AS transactions, sum(revenue) AS revenue
            FROM sale_records WHERE revenue > 0 AND customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1"""
        ),
    )
    rows = segments_df.collect()
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows]) - 1
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert {row[:2] for row in Output(spark, out).read("segments").collect()} == set(
        Counter(labels + 1).items()
    )

    repartitioned_df = reports.sales_valid_rows(spark, sample.path).repartition(
        5, "sale_id"
    )
    assert sorted(
        segment_customers(build_customer_profiles(repartitioned_df)).collect()
    ) == sorted(rows)


def test_identical_customer_profiles_share_a_segment(table):
    sales = [
        {"customer_id": name, "sale_date": date(2024, 1, 1), "revenue": Decimal("3.30")}
        for name in "abc"
    ]
    assert {
        row.segment
        for row in segment_customers(
            build_customer_profiles(table("sale_records", sales))
        ).collect()
    } == {1}


@pytest.mark.parametrize(
    ("name", "session"), [("sample", "spark"), ("messy", "crowded_spark")]
)
def test_recommendations_exclude_purchased_products_and_count_hits(
    request, out, name, session
):
    data = request.getfixturevalue(name)
    spark = request.getfixturevalue(session)
    sales = get_valid_sales(data, "customer_id", "product", "sale_date")
    cutoff = sorted({sale.sale_date.replace(day=1) for sale in sales})[-3]
    train_pairs = {
        (sale.customer_id, sale.product) for sale in sales if sale.sale_date < cutoff
    }
    holdout_pairs = {
        (sale.customer_id, sale.product) for sale in sales if sale.sale_date >= cutoff
    }
    buyer_counts = Counter(product for _, product in train_pairs)
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    candidates = {
        customer: [p for p in ranked_products if (customer, p) not in train_pairs]
        for customer in {c for c, _ in train_pairs}
    }

    offers = defaultdict(list)
    for row in sorted(
        models.cross_sell_recommendations(spark, data.path, out).collect()
    ):
        offers[row.customer_id].append(row)
        assert row.product in candidates[row.customer_id]
        assert row.is_hit == ((row.customer_id, row.product) in holdout_pairs)

    for customer, products in candidates.items():
        assert [row.rank for row in offers[customer]] == list(
            range(1, len(products[:5]) + 1)
        )
        assert len({row.product for row in offers[customer]}) == len(offers[customer])
    hits = Output(spark, out).read("hits").first()
    assert hits["model"] == sum(row.is_hit for rows in offers.values() for row in rows)
    assert hits["baseline"] == sum(
        (c, product) in holdout_pairs
        for c, products in candidates.items()
        for product in products[:5]
    )
    assert name == "messy" or hits["model"] >= 1.1 * hits["baseline"]


def test_recommendations_have_no_holdout_leakage(spark, sample):
    sales_df = reports.sales_valid_rows(spark, sample.path)
    product = when(col("sale_date") >= HOLDOUT_START_DATE, "novelty").otherwise(
        col("product")
    )
    original_offers_df, modified_offers_df = (
        backtest_recommendations(df).offers.drop("is_hit")
        for df in (sales_df, sales_df.withColumn("product", product))
    )
    assert sorted(original_offers_df.collect()) == sorted(modified_offers_df.collect())


def test_generated_sales_match_expected_distributions(spark, sample):
    records = sample.rows("sale_records")
    records_by_product = defaultdict(list)
    for record in records:
        if record.product is not None and (record.unit_price or 0) > 0:
            records_by_product[record.product].append(record)
    prices = {
        product: sorted(record.unit_price for record in group)
        for product, group in records_by_product.items()
    }
    categories = {
        product: min({r.category for r in group} - {None}, default=None)
        for product, group in records_by_product.items()
    }

    sales = files.sales_generate(spark, sample.path).collect()

    assert {sale.sale_id for sale in sales} == {
        f"SALE{10_000 + i}" for i in range(len(records))
    }
    for sale in sales:
        assert prices[sale.product][0] <= sale.unit_price <= prices[sale.product][-1]
        assert (sale.category, sale.revenue) == (
            categories[sale.product],
            sale.unit_price * sale.quantity,
        )
        assert 1000 <= int(sale.customer_id.removeprefix("CUST")) <= 9999
    days_per_month = Counter(
        f"{date(2023, 1, 1) + timedelta(days=day):%Y-%m}" for day in range(731)
    )
    for weights, observed in (
        ({1: 70, 2: 15, 3: 8, 4: 5, 5: 2}, Counter(sale.quantity for sale in sales)),
        (
            dict.fromkeys(["North", "South", "East", "West", "Central"], 1),
            Counter(sale.region for sale in sales),
        ),
        (dict.fromkeys(records_by_product, 1), Counter(sale.product for sale in sales)),
        (days_per_month, Counter(f"{sale.sale_date:%Y-%m}" for sale in sales)),
    ):
        assert set(observed) == set(weights)
        for value, weight in weights.items():
            prob = weight / sum(weights.values())
            assert abs(observed[value] - prob * len(sales)) <= 5 * math.sqrt(
                len(sales) * prob * (1 - prob)
            )


def test_generated_sales_depend_on_seed_but_not_partitioning(spark, messy):
    def generate_rows(num_partitions, seed):
        records_df = read_table(spark, messy.path, "sale_records").repartition(
            num_partitions
        )
        return sorted(
            generate_sales(build_price_catalog(records_df), 200, seed).collect()
        )

    assert (
        generate_rows(1, seed=7) == generate_rows(5, seed=7) != generate_rows(1, seed=8)
    )
