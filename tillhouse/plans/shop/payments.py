"""Payment jobs. These track only receipts and payment methods, and do not validate carts or callers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.operators.keyed import filter_by_kind
from tillhouse.operators.shop import payments
from tillhouse.operators.shop.orders import match_payments
from tillhouse.sources.output import Output, replace
from tillhouse.sources.tables import read_table, read_tables


def payment_settlement(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Settle each confirmation using its payment method's rule, and publish the final status of all ``receipts``."""
    events = read_table(spark, data_dir, "shop_events")
    receipts = payments.create_receipts(events)
    settlements = payments.settle_payments(events, receipts)
    Output(spark, out).publish(
        receipts=replace(payments.apply_settlements(receipts, settlements))
    )
    return settlements.select(
        "seq", "reference", "method", "outcome", "bank_ack", "anomaly"
    )


def payment_method_rules(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join each checkout to the payment rule in effect at checkout time, and publish the final ``rules``."""
    events = read_table(spark, data_dir, "shop_events")
    Output(spark, out).publish(rules=replace(payments.get_final_rules(events)))
    checkouts = payments.with_registered_rule(
        filter_by_kind(events, "checkout").select("seq", "method"), events
    )
    return checkouts.withColumn(
        "order_status",
        when(col("available"), payments.order_status(col("initial_status"))),
    )


def payment_method_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate successful, failed and pending payment counts and time to payment by day and method."""
    events = read_table(spark, data_dir, "shop_events")
    receipts = payments.create_receipts(events)
    return payments.compute_payment_funnel(
        payments.apply_settlements(receipts, payments.settle_payments(events, receipts))
    )


def payment_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payment lookups to stored orders, including lookups with no match or multiple matches."""
    return match_payments(*read_tables(spark, data_dir, "shop_events", "shop_orders"))


def payment_receipt_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt as of each payment lookup, using the payment methods registered at that time."""
    return payments.look_up_receipts(read_table(spark, data_dir, "shop_requests"))
