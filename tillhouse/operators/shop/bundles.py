"""Exact frequent itemset mining for products that are bought together.

Candidates grow one item at a time by merging two frequent itemsets from the same basket (Agrawal and
Srikant, "Fast Algorithms for Mining Association Rules", 1994). Spark's FP-growth cannot limit itemset
size, so a few similar long baskets would make it enumerate exponentially many itemsets.

Enumerating all pairs in a very long basket is also avoided. A frequent itemset occurs in at least
``min_orders`` orders, and only the shortest needs to generate it as a candidate. Each product is
therefore excluded from candidate generation in up to ``min_orders - 1`` of its longest orders, whose
contribution to the support counts is recovered afterwards with joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
)

from tillhouse.operators.keyed import lookup_join, stacked
from tillhouse.operators.ordering.numbering import with_row_numbers
from tillhouse.session import checkpoint_to_parquet

BOUGHT_STATUSES = ("paid", "shipped")
BASKET_ITEM_KEY = ["basket", "item"]

# Baskets with at most this many products are never excluded from candidate generation.
LONG_BASKET_THRESHOLD = 24


def find_frequent_bundles(
    orders: DataFrame,
    min_orders: int = 3,
    max_size: int = 4,
    long_basket: int = LONG_BASKET_THRESHOLD,
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` products that occur in at least ``min_orders`` paid or shipped orders."""
    purchases = orders.filter(col("status").isin(*BOUGHT_STATUSES))
    basket_products = _distinct_baskets(purchases).select(
        "basket",
        "orders",
        F.size("products").alias("length"),
        explode("products").alias("product_id"),
    )
    frequent_products = _filter_by_min_support(
        basket_products, "product_id", min_orders
    ).drop("orders")
    # Encode product IDs as integers, which are cheaper to shuffle.
    product_index = with_row_numbers(frequent_products, ["product_id"], "item")
    items = checkpoint_to_parquet(
        lookup_join(basket_products, product_index, "product_id", "inner").drop(
            "product_id"
        )
    )
    long_basket_items = items.filter(col("length") > long_basket)
    excluded_items = checkpoint_to_parquet(
        _longest_baskets(long_basket_items, min_orders - 1)
    )

    frequent_itemsets = []
    seed_items = items.join(excluded_items, BASKET_ITEM_KEY, "left_anti")
    basket_itemsets = seed_items.select(
        "basket", "orders", array("item").alias("bundle")
    )
    for size in range(2, max_size + 1):
        candidates = _extend(basket_itemsets, size)
        counts = checkpoint_to_parquet(
            candidates.groupBy("bundle").agg(F.sum("orders").alias("orders"))
        )
        partial_counts = stacked(
            counts,
            _find_uncounted_occurrences(counts, excluded_items, long_basket_items),
        )
        frequent_itemsets.append(
            checkpoint_to_parquet(
                _filter_by_min_support(partial_counts, "bundle", min_orders)
            )
        )
        basket_itemsets = lookup_join(
            candidates, frequent_itemsets[-1], "bundle", "left_semi"
        )

    bundle_items = lookup_join(
        stacked(*frequent_itemsets).withColumn("item", explode("bundle")),
        product_index,
        "item",
        "inner",
    )
    decoded = bundle_items.groupBy("bundle", "orders").agg(
        sort_array(collect_list("product_id")).alias("ids")
    )
    return decoded.select(
        array_join("ids", ",").alias("product_ids"),
        F.size("ids").cast("bigint").alias("size"),
        "orders",
        (col("orders") / purchases.agg(count("*")).scalar()).alias("support"),
    )


def _distinct_baskets(orders: DataFrame) -> DataFrame:
    """Deduplicate multi-item orders into baskets with an ``orders`` count. Checkpointing keeps basket IDs stable."""
    products = sort_array(
        array_distinct(array_compact("order_items.product_id"))
    ).alias("products")
    basket_counts = (
        orders.filter(F.size("order_items") > 1)
        .groupBy(products)
        .agg(count("*").alias("orders"))
    )
    return checkpoint_to_parquet(
        basket_counts.withColumn("basket", monotonically_increasing_id())
    )


def _filter_by_min_support(df: DataFrame, key_col: str, min_orders: int) -> DataFrame:
    return (
        df.groupBy(key_col)
        .agg(F.sum("orders").alias("orders"))
        .filter(col("orders") >= min_orders)
    )


def _longest_baskets(items: DataFrame, max_orders: int) -> DataFrame:
    """Return each item's longest baskets, up to a cumulative order count of ``max_orders``."""
    length_window = Window.partitionBy("item").orderBy(desc("length"), "basket")
    # Spark applies this top-N filter before the shuffle.
    top_baskets = items.withColumn("place", row_number().over(length_window)).filter(
        col("place") <= max_orders
    )
    running_totals = top_baskets.withColumn(
        "so_far", F.sum("orders").over(length_window)
    )
    return running_totals.filter(col("so_far") <= max_orders).select(*BASKET_ITEM_KEY)


def _extend(basket_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate candidates by merging pairs of a basket's frequent itemsets that differ only in their last item."""
    prefix_groups = basket_itemsets.groupBy(
        "basket", "orders", F.slice("bundle", 1, size - 2).alias("stem")
    ).agg(sort_array(collect_list(element_at("bundle", -1))).alias("endings"))
    shared_prefixes = checkpoint_to_parquet(prefix_groups.filter(F.size("endings") > 1))
    exploded = shared_prefixes.select(
        "*", posexplode("endings").alias("index", "first")
    )
    pairs = exploded.withColumn(
        "second", explode(F.slice("endings", col("index") + 2, F.size("endings")))
    )
    return pairs.select(
        "basket", "orders", concat("stem", array("first", "second")).alias("bundle")
    )


def _find_uncounted_occurrences(
    candidates: DataFrame, excluded_items: DataFrame, long_basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate and long basket that contains it but did not generate it.

    Each product is excluded from fewer than ``min_orders`` baskets, which bounds the join fan-out.
    """
    bundle_items = candidates.select("bundle", explode("bundle").alias("item"))
    candidate_baskets = (
        bundle_items.join(excluded_items, "item").select("bundle", "basket").distinct()
    )
    matched_items = candidate_baskets.withColumn("item", explode("bundle")).join(
        long_basket_items, BASKET_ITEM_KEY
    )
    full_matches = (
        matched_items.groupBy("bundle", "basket", "orders")
        .count()
        .filter(col("count") == F.size("bundle"))
    )
    return full_matches.select("bundle", "orders")
