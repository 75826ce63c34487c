"""Per-customer product recommendations, backtested on holdout months.

The model assumes a customer picks a category by personal affinity, then a product by its popularity
in that category. The best recommendations are therefore among the most popular unpurchased products,
either in the customer's categories or overall. These are found from gaps in the popularity ranks of
purchased products, so the cost scales with purchases and avoids a customer-product cross join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.operators.keyed import first_per_key, lookup_join, stacked
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.operators.sales.forecast import HOLDOUT_MONTHS, get_latest_months
from tillhouse.operators.sales.totals import period
from tillhouse.session import checkpoint_to_parquet

# Weight of the global popularity prior, in purchases per customer. Stabilizes scores for short histories.
SMOOTHING_PURCHASES = 3

# Each product is in two ranking groups (the ``shelf`` column): its category's hash, and this ID for all products.
ALL_CATEGORIES = 0


@dataclass(frozen=True)
class BacktestResult:
    """Recommendations with a holdout purchase flag (``offers``), and model and baseline hit counts (``hits``)."""

    offers: DataFrame
    hits: DataFrame


def backtest_recommendations(
    sales: DataFrame, top_n: int = 5, holdout_months: int = HOLDOUT_MONTHS
) -> BacktestResult:
    """Train on all but the latest months and evaluate the recommendations against purchases in those months.

    The baseline recommends each customer's unpurchased products that have the most buyers overall.
    """
    valid_sales = sales.dropna(
        subset=["customer_id", "product", "sale_date"]
    ).withColumn("month", period("month"))
    is_holdout = col("month").isin(get_latest_months(valid_sales, holdout_months))
    history = checkpoint_to_parquet(
        valid_sales.groupBy("customer_id", "product").agg(
            count_if(~is_holdout).alias("purchases"),
            bool_or(is_holdout).alias("is_hit"),
        )
    )
    train_purchases = history.filter(col("purchases") > 0).drop("is_hit")
    candidates = generate_candidates(
        train_purchases,
        rank_products_by_popularity(valid_sales.filter(~is_holdout), train_purchases),
        top_n,
    )
    holdout_purchases = history.filter("is_hit").drop("purchases")
    evaluated_df = checkpoint_to_parquet(
        select_top_candidates(candidates, top_n).join(
            holdout_purchases, ["customer_id", "product"], "left"
        )
    )
    is_hit = col("is_hit").isNotNull()
    is_recommended = col("rank") <= top_n
    return BacktestResult(
        offers=evaluated_df.filter(is_recommended).select(
            "customer_id", "rank", "product", is_hit.alias("is_hit")
        ),
        hits=evaluated_df.agg(
            count_if(is_recommended & is_hit).alias("model"),
            count_if(col("is_popular") & is_hit).alias("baseline"),
        ),
    )


def rank_products_by_popularity(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank each product by buyer count (``place``), overall and within its most frequent category.

    ``share`` is its fraction of the ranking group's buyers, and ``overall_share`` its fraction of all buyers.
    """
    category_counts = sales.groupBy("product", "category").agg(
        (-count("category")).alias("rarity")
    )
    primary_categories = first_per_key(
        category_counts, "product", order=["rarity", "category"]
    )
    products = (
        purchases.groupBy("product")
        .agg(count("*").alias("buyers"))
        .join(primary_categories, "product")
    )
    group_ids = array(xxhash64("category").bitwiseOR(1), lit(ALL_CATEGORIES))
    product_groups = checkpoint_to_parquet(
        products.select("product", "buyers", explode(group_ids).alias("shelf"))
    )

    buyers = col("buyers")
    ranked_df = (
        SkewAwareWindow.of(product_groups, "shelf", [-buyers, "product"])
        .with_rank("place")
        .rows
    )
    group_totals = product_groups.groupBy("shelf").agg(
        F.sum(buyers).alias("shelf_buyers")
    )
    total_buyers = (
        product_groups.filter(col("shelf") == ALL_CATEGORIES)
        .agg(F.sum(buyers))
        .scalar()
    )
    shares = {
        "share": buyers / col("shelf_buyers"),
        "overall_share": buyers / total_buyers,
    }
    return checkpoint_to_parquet(
        lookup_join(ranked_df, group_totals, "shelf")
        .withColumns(shares)
        .select("shelf", "place", "product", *shares)
    )


def generate_candidates(
    purchases: DataFrame, product_ranks: DataFrame, top_n: int
) -> DataFrame:
    """Score the ``top_n`` most popular unpurchased products in each ranking group a customer has bought from."""
    group_cols = ["customer_id", "shelf"]
    rank = col("place")
    purchased_ranks = purchases.join(product_ranks, "product").select(
        *group_cols, "place", "purchases"
    )
    customer_group_stats = purchased_ranks.groupBy(*group_cols).agg(
        F.sum("purchases").alias("taste"),
        (count("*") + top_n).alias("reach"),
        F.min(rank).alias("best_place"),
    )
    customer_group_stats = checkpoint_to_parquet(customer_group_stats)
    is_top_n_unpurchased = col("best_place") > top_n
    unpurchased_ranks = stacked(
        customer_group_stats.filter(is_top_n_unpurchased).withColumn(
            "place", explode(sequence(lit(1), lit(top_n)))
        ),
        _top_unpurchased_ranks(
            purchased_ranks, customer_group_stats.filter(~is_top_n_unpurchased), top_n
        ),
    )
    is_popular = col("shelf") == ALL_CATEGORIES
    affinity_score = when(~is_popular, col("taste") * col("share"))
    score = or_zero(affinity_score) + SMOOTHING_PURCHASES * col("overall_share")
    candidates = unpurchased_ranks.join(product_ranks, ["shelf", "place"])
    return candidates.select(
        "customer_id", "product", is_popular.alias("is_popular"), score.alias("score")
    )


def select_top_candidates(candidates: DataFrame, top_n: int) -> DataFrame:
    """Return each customer's ``top_n`` highest-scoring and ``top_n`` most popular candidates, ranked by score.

    A customer has at most ``top_n`` candidates per category regardless of purchase volume, so the window is small.
    """
    scored_df = (
        candidates.repartition("customer_id")
        .groupBy("customer_id", "product")
        .agg(F.max("score").alias("score"), bool_or("is_popular").alias("is_popular"))
    )
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product")
    )
    ranked_df = scored_df.withColumn("rank", rank.cast("bigint")).drop("score")
    return ranked_df.filter((col("rank") <= top_n) | col("is_popular"))


def _top_unpurchased_ranks(
    purchased_ranks: DataFrame, customer_group_stats: DataFrame, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` unpurchased ranks per customer and ranking group. ``reach`` is their upper bound."""
    group_cols = ["customer_id", "shelf"]
    rank = col("place")
    in_range_df = purchased_ranks.join(customer_group_stats, group_cols).filter(
        rank <= col("reach")
    )
    # Add a sentinel rank at ``reach + 1`` to close the gap after the last purchased rank.
    boundaries = stacked(
        in_range_df, customer_group_stats.withColumn("place", col("reach") + 1)
    ).select(*group_cols, "taste", "place")
    gaps = (
        SkewAwareWindow.of(checkpoint_to_parquet(boundaries), group_cols, ["place"])
        .with_rank("stop")
        .with_previous("before", rank)
        .rows
    )
    gap_start = or_zero("before") + 1
    gap_end = least(rank - 1, col("stop") - 1 + top_n)
    return gaps.filter(gap_start <= gap_end).select(
        *group_cols, "taste", explode(sequence(gap_start, gap_end)).alias("place")
    )
