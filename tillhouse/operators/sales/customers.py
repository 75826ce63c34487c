"""Customer retention and segmentation. Sales with a null customer or date are excluded."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    expm1,
    first,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.functions.numbers import money_sum, percent
from tillhouse.functions.times import month_label, month_index
from tillhouse.operators.sales.totals import period, totals_by
from tillhouse.session import checkpoint_to_parquet

FEATURES = ("recency_days", "transactions", "revenue")
CUSTOMERS_PER_PARTITION = 100_000
MIN_PARTITIONS = 8


def compute_retention_cohorts(sales: DataFrame) -> DataFrame:
    """Compute customer retention and revenue by monthly cohort and months since first purchase."""
    monthly_activity = totals_by(sales, "customer_id", period("month"))
    cohort_activity = monthly_activity.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_totals = cohort_activity.groupBy(
        "cohort", (month_index("month") - month_index("cohort")).alias("months_since")
    ).agg(count("*").alias("customers"), money_sum("revenue").alias("revenue"))
    cohort_size = first("customers").over(
        Window.partitionBy("cohort").orderBy("months_since")
    )
    return cohort_totals.withColumn("cohort_size", cohort_size).select(
        month_label("cohort").alias("cohort"),
        "months_since",
        "customers",
        "cohort_size",
        percent(col("customers"), col("cohort_size")).alias("retention_pct"),
        "revenue",
    )


def build_customer_profiles(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) ``FEATURES``.

    Recency is the number of days from the customer's last sale to the latest sale of any customer.
    """
    customers = checkpoint_to_parquet(
        sales.dropna(subset=["customer_id", "sale_date"])
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_date"),
            count("*").alias("transactions"),
            money_sum("revenue").alias("revenue"),
        )
    )
    latest_date = customers.agg(F.max("last_date")).scalar()
    recency = datediff(latest_date, "last_date").cast("bigint").alias("recency_days")
    return customers.select("customer_id", recency, "transactions", "revenue")


def segment_customers(
    profiles: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Assign a ``segment`` using k-means on the log-transformed, standardized ``FEATURES``.

    Segment 1 has the highest centroid revenue. Customers are partitioned and sorted by ID before
    fitting, so the clusters do not depend on input partitioning or row order.
    """
    log_features = [log1p(col(name).cast("double")) for name in FEATURES]
    # Round for reproducibility: the last bits of a floating-point sum depend on summation order.
    moments = [
        array(F.round(avg(feature), 9), F.round(stddev_pop(feature), 9))
        for feature in log_features
    ]
    customer_count, *feature_stats = profiles.agg(count("*"), *moments).first()
    if customer_count == 0:
        return profiles.withColumn("segment", lit(None).cast("bigint"))
    scaled_features = array(
        *(
            (feature - mean) / (stddev or 1.0)
            for feature, (mean, stddev) in zip(log_features, feature_stats)
        )
    )
    partitioned_df = profiles.repartition(
        max(MIN_PARTITIONS, customer_count // CUSTOMERS_PER_PARTITION), "customer_id"
    )
    features_df = checkpoint_to_parquet(
        partitioned_df.sortWithinPartitions("customer_id").withColumn(
            "features", array_to_vector(scaled_features)
        )
    )

    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3, initSteps=3).fit(
        features_df
    )
    centroids = model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centroids)),
        key=lambda cluster: -centroids[cluster][FEATURES.index("revenue")],
    )
    segment = array_position(lit(clusters_by_revenue), col("prediction")).alias(
        "segment"
    )
    return model.transform(features_df).select(*profiles.columns, segment)


def compute_segment_centroids(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size and its centroid in the original feature units."""
    centroid_cols = [
        expm1(avg(log1p(col(name).cast("double")))).alias(name) for name in FEATURES
    ]
    return segmented_df.groupBy("segment").agg(
        count("*").alias("customers"), *centroid_cols
    )
