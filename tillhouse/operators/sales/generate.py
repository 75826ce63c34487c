"""Deterministic synthetic sales data at any scale, for trying out the analysis."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    date_add,
    get,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillhouse.functions.numbers import MONEY_TYPE, line_total, or_zero
from tillhouse.operators.keyed import lookup_join
from tillhouse.operators.ordering.numbering import with_row_numbers

# Value ranges and distributions for generated sales; ranges are inclusive.
FIRST_SALE_NUMBER = 10_000
DATE_RANGE = (date(2023, 1, 1), date(2024, 12, 31))
CUSTOMER_RANGE = (1000, 9999)
REGIONS = ["North", "South", "East", "West", "Central"]
QUANTITY_PERCENT = {1: 70, 2: 15, 3: 8, 4: 5, 5: 2}

ROWS_PER_TASK = 2_000_000

# Catalogs above this size use a shuffle join. ``ROW_BYTES`` is the estimated row size excluding strings.
BROADCAST_BYTES = 32_000_000
ROW_BYTES = 64


def build_price_catalog(records: DataFrame) -> DataFrame:
    """Return the price range and alphabetically first category of each product with a positive price."""
    priced_df = records.filter(col("product").isNotNull() & (col("unit_price") > 0))
    price_ranges = priced_df.groupBy("product", "category").agg(
        F.min("unit_price").alias("lowest_price"),
        F.max("unit_price").alias("highest_price"),
    )
    # Aggregate in two stages, since ``min`` on a string column would make Spark sort all the records.
    return price_ranges.groupBy("product").agg(
        F.min("category").alias("category"),
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
    )


def generate_sales(
    catalog: DataFrame, num_rows: int = 5000, seed: int = 42
) -> DataFrame:
    """Generate ``num_rows`` sales of the catalog's products; an empty catalog yields no rows.

    Each random value is derived from a hash of the seed, row number and field name, so the output
    is deterministic across clusters and task retries.
    """
    spark = catalog.sparkSession
    products = with_row_numbers(catalog, ["product"], "choice")
    row_bytes = octet_length(concat_ws("", "product", "category")) + ROW_BYTES
    product_count, catalog_bytes = products.agg(
        count("*"), or_zero(F.sum(row_bytes))
    ).first()
    if catalog_bytes <= BROADCAST_BYTES:
        products = broadcast(products)

    def sample_index(field: str, num_choices: Column | int) -> Column:
        return pmod(
            xxhash64(lit(seed).cast("bigint"), lit(field), "id"),
            lit(num_choices).cast("bigint"),
        )

    def sample_value(field: str, values: list) -> Column:
        return get(lit(values), sample_index(field, len(values)).cast("int"))

    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK
    )
    product_choices = spark.range(0, num_rows, 1, num_partitions).withColumn(
        "choice", sample_index("product", max(product_count, 1)) + 1
    )
    start_date, end_date = DATE_RANGE
    min_customer_id, max_customer_id = CUSTOMER_RANGE
    num_price_points = (col("highest_price") - col("lowest_price")) * 100 + 1
    weighted_quantities = [
        quantity for quantity, weight in QUANTITY_PERCENT.items() for _ in range(weight)
    ]
    generated_df = lookup_join(
        product_choices, products, "choice", "inner"
    ).withColumns(
        {
            "day": sample_index("date", (end_date - start_date).days + 1).cast("int"),
            "customer": sample_index("customer", max_customer_id - min_customer_id + 1)
            + min_customer_id,
            "quantity": sample_value("quantity", weighted_quantities).cast("bigint"),
            "unit_price": (
                col("lowest_price")
                + sample_index("price", num_price_points) * Decimal("0.01")
            ).cast(MONEY_TYPE),
        }
    )
    return generated_df.select(
        concat(lit("SALE"), col("id") + FIRST_SALE_NUMBER).alias("sale_id"),
        date_add(lit(start_date), "day").alias("sale_date"),
        "product",
        "category",
        "quantity",
        "unit_price",
        line_total(col("unit_price"), col("quantity")).alias("revenue"),
        concat(lit("CUST"), "customer").alias("customer_id"),
        sample_value("region", REGIONS).alias("region"),
    )
