"""Price elasticity of demand, based on units per sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, regr_sxx, regr_sxy, when

from tillhouse.functions.numbers import or_zero, ratio


def estimate_price_elasticity(sales: DataFrame) -> DataFrame:
    """Estimate elasticity per category by regressing log quantity on log price with product fixed effects.

    An elasticity of -1 means a 1% higher price is associated with 1% fewer units. It is null if no product's
    price varies. Sales without a category, a product, or a positive quantity and price are excluded.
    The centered sums are mergeable aggregates, so this takes one scan regardless of the sales per product.
    """
    valid_sales = sales.dropna(subset=["category", "product"]).filter(
        (col("quantity") > 0) & (col("unit_price") > 0)
    )
    log_price = log("unit_price")
    log_quantity = log("quantity")
    # Detect constant values exactly, so floating-point error cannot produce a spurious slope.
    price_varies, quantity_varies = (
        F.min(name) < F.max(name) for name in ("unit_price", "quantity")
    )
    product_stats = valid_sales.groupBy("category", "product").agg(
        count("*").alias("transactions"),
        when(price_varies & quantity_varies, regr_sxy(log_quantity, log_price)).alias(
            "rise"
        ),
        when(price_varies, regr_sxx(log_quantity, log_price)).alias("run"),
    )
    return product_stats.groupBy("category").agg(
        F.sum("transactions").alias("transactions"),
        count("*").alias("products"),
        ratio(or_zero(F.sum("rise")), F.sum("run")).alias("elasticity"),
    )
