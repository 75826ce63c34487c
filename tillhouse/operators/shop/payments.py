"""Payment methods, receipts and payment confirmation.

Each method's rule defines the initial receipt status and the confirmation requirement: ``always``, a
one-time ``code``, proof that the goods were ``delivered``, or ``none`` (not confirmable). No status is
terminal; the latest confirmation determines the current status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    when,
)

from tillhouse.functions.numbers import or_zero, ratio
from tillhouse.operators.keyed import (
    BEFORE_LOG_SEQ,
    last_per_key,
    lookup_join,
    filter_by_kind,
    stacked,
)
from tillhouse.operators.ordering.timeline import SkewAwareWindow, as_of
from tillhouse.session import checkpoint_to_parquet

# Initial status, confirmation rule and receipt details for each built-in payment method.
BUILT_IN_METHODS = {
    "card": ("pending", "code"),
    "bank_transfer": ("pending", "always"),
    "upi": ("success", "none"),
    "cod": ("pending", "delivered"),
}
METHOD_DETAILS = {
    "card": {"processor": "VISA", "challenge": "otp"},
    "bank_transfer": {"bank": "Demo Bank"},
    "upi": {"handle": "merchant@upi"},
    "cod": {"instructions": "Collect cash on delivery"},
}
VERIFIED_CARD_DETAILS = {**METHOD_DETAILS["card"], "verified_at": "otp"}

RULE_FIELDS = ("initial_status", "confirm_rule")
CONFIRMABLE_RULES = ("always", "code", "delivered")
REGISTRY_KINDS = ("register_method", "remove_method")


def order_status(receipt_status: Column) -> Column:
    """Map a receipt status to the corresponding order status."""
    return (
        when(receipt_status == "success", "paid")
        .when(receipt_status == "failed", "failed")
        .otherwise("created")
    )


def method_details(method: Column, is_code_used: Column) -> Column:
    """Return the receipt details for a built-in payment method as a map column."""

    def to_map_column(details: dict[str, str]) -> Column:
        return map_from_arrays(lit(list(details)), lit(list(details.values())))

    verified_details = when(
        (method == "card") & is_code_used, to_map_column(VERIFIED_CARD_DETAILS)
    )
    return coalesce(
        verified_details,
        *(
            when(method == name, to_map_column(details))
            for name, details in METHOD_DETAILS.items()
        ),
    )


def with_built_in_rule(checkouts: DataFrame) -> DataFrame:
    """Add the built-in rule columns and an ``available`` flag that is true for built-in payment methods."""
    method = col("method")
    rule_columns = {
        field: coalesce(
            *(
                when(method == name, values[index])
                for name, values in BUILT_IN_METHODS.items()
            )
        )
        for index, field in enumerate(RULE_FIELDS)
    }
    return checkouts.withColumns(
        {"available": rule_columns["initial_status"].isNotNull(), **rule_columns}
    )


def with_registered_rule(checkouts: DataFrame, events: DataFrame) -> DataFrame:
    """Add the rule columns and ``available`` flag using an as-of join to the method registry built from ``events``."""
    joined = as_of(checkouts, _registry_history(events), "method", "rule")
    available = col("rule.available").eqNullSafe(True).alias("available")
    return joined.select(
        *checkouts.columns, available, *(f"rule.{field}" for field in RULE_FIELDS)
    )


def get_final_rules(events: DataFrame) -> DataFrame:
    """Return the payment methods still registered at the end of the log, with their rules."""
    return (
        last_per_key(_registry_history(events), "method")
        .filter("available")
        .select("method", *RULE_FIELDS)
    )


def filter_checkout_requests(events: DataFrame) -> DataFrame:
    """Select checkout events without deduplicating them."""
    return filter_by_kind(events, "checkout").select(
        "seq", "ts", "user_id", "method", "reference"
    )


def filter_confirm_requests(events: DataFrame) -> DataFrame:
    """Select confirmation events without deduplicating them."""
    return filter_by_kind(events, "confirm").select(
        "seq", "ts", "reference", "code_ok", "transaction_id", "delivered"
    )


def evaluate_confirmations(confirmations: DataFrame) -> DataFrame:
    """Add an ``outcome`` to confirmations already joined to their receipt's ``checkout_seq`` and ``confirm_rule``.

    Codes are single-use. Once a receipt's code is used, only a confirmation without a code succeeds;
    ``code_spent`` indicates that it was used before these confirmations. Failing a receipt that is no
    longer pending is almost certainly unintended, so it is flagged as an ``anomaly``.
    """
    seq = col("seq")
    rule = col("confirm_rule")
    code_ok = col("code_ok")
    confirmations = checkpoint_to_parquet(confirmations)
    first_seqs = confirmations.groupBy("checkout_seq").agg(
        F.min(seq).alias("first_seq"),
        F.min(when(code_ok & (rule == "code"), seq)).alias("code_seq"),
    )
    is_code_used = col("code_spent") | (col("code_seq") < seq)
    is_success = (
        when(rule == "code", when(is_code_used, code_ok.isNull()).otherwise(code_ok))
        .when(rule == "delivered", col("delivered"))
        .otherwise(True)
    )
    outcome = (
        when(col("checkout_seq").isNull(), "unknown_reference")
        .when(
            rule.isin(*CONFIRMABLE_RULES),
            when(is_success, "success").otherwise("failed"),
        )
        .otherwise("not_confirmable")
    )
    return lookup_join(confirmations, first_seqs, "checkout_seq").select(
        *confirmations.columns,
        outcome.alias("outcome"),
        when(rule == "always", coalesce("transaction_id", lit("manual"))).alias(
            "bank_ack"
        ),
        ((outcome == "failed") & (col("first_seq") < seq)).alias("anomaly"),
    )


def create_receipts(events: DataFrame) -> DataFrame:
    """Create a receipt for each checkout that has a built-in payment method and a reference.

    Cart contents are not checked and duplicates are not removed.
    """
    checkouts = (
        with_built_in_rule(filter_checkout_requests(events))
        .filter("available")
        .dropna(subset="reference")
    )
    status = col("initial_status")
    return checkouts.select(
        "seq",
        "ts",
        "reference",
        "method",
        "confirm_rule",
        status.alias("status"),
        when(status == "success", col("ts")).alias("paid_at"),
        *(lit(0).cast("bigint").alias(name) for name in ("attempts", "failures")),
    )


def settle_payments(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Evaluate each confirmation against the latest preceding receipt with the same reference."""
    is_code_used = col("paid_at").isNotNull().alias("code_spent")
    receipt_rules = receipts.select(
        "reference", "seq", "method", "confirm_rule", is_code_used
    )
    joined = as_of(
        filter_confirm_requests(events), receipt_rules, "reference", "receipt"
    )
    receipt_columns = {
        name: col("receipt")[name] for name in ("method", "confirm_rule", "code_spent")
    }
    return evaluate_confirmations(
        joined.withColumns(
            {"checkout_seq": col("receipt.seq"), **receipt_columns}
        ).drop("receipt")
    )


def apply_settlements(receipts: DataFrame, settlements: DataFrame) -> DataFrame:
    """Deduplicate receipts, apply their confirmation outcomes and add the resulting order status."""
    is_success = col("outcome") == "success"
    settlement_summary = (
        settlements.filter(col("outcome").isin("success", "failed"))
        .groupBy(col("checkout_seq").alias("seq"))
        .agg(
            max_by(is_success, "seq").alias("ends_paid"),
            min_by("ts", when(is_success, col("seq"))).alias("first_success"),
            count("*").alias("new_attempts"),
            count_if(~is_success).alias("new_failures"),
        )
    )
    status = (
        when(col("ends_paid"), "success")
        .when(~col("ends_paid"), "failed")
        .otherwise(col("status"))
    )
    updated_columns = {
        "status": status,
        "order_status": order_status(status),
        "paid_at": coalesce("paid_at", "first_success"),
        **{
            name: col(name) + or_zero(f"new_{name}")
            for name in ("attempts", "failures")
        },
    }
    merged = receipts.dropDuplicates(["seq"]).join(settlement_summary, "seq", "left")
    return merged.withColumns(updated_columns).select(*receipts.columns, "order_status")


def look_up_receipts(events: DataFrame) -> DataFrame:
    """Return the point-in-time state of the latest receipt for each ``view_payment`` reference, with a ``found`` flag.

    Each checkout and confirmation uses the rule registered for its payment method at the time of that event.
    """
    checkouts = with_registered_rule(
        filter_by_kind(events, "checkout").select("seq", "method", "reference"), events
    )
    valid_checkouts = (
        checkouts.filter("available")
        .dropna(subset="reference")
        .withColumn("checkout_seq", col("seq"))
    )
    receipts = checkpoint_to_parquet(
        valid_checkouts.select(
            "reference", "seq", "checkout_seq", "method", "initial_status"
        )
    )
    confirmations = filter_confirm_requests(events)
    matched = as_of(confirmations, receipts, "reference", "receipt").dropna(
        subset="receipt"
    )
    matched = checkpoint_to_parquet(
        matched.select(*confirmations.columns, "receipt.checkout_seq", "receipt.method")
    )
    evaluated = evaluate_confirmations(
        with_registered_rule(matched, events).withColumn("code_spent", lit(False))
    )
    settlements = evaluated.filter(
        col("outcome").isin("success", "failed")
    ).withColumnRenamed("outcome", "status")

    changes = stacked(
        receipts.withColumnRenamed("initial_status", "status"), settlements
    ).select(
        "reference",
        "seq",
        struct("checkout_seq", "method", "status").alias("change"),
        when(col("bank_ack").isNotNull(), struct("checkout_seq", "bank_ack")).alias(
            "new_ack"
        ),
    )
    receipt_events = stacked(
        checkpoint_to_parquet(changes),
        filter_by_kind(events, "view_payment").select("reference", "seq"),
    )
    window = SkewAwareWindow.of(
        receipt_events, "reference", distinct=True
    ).with_previous("receipt", col("change"))
    lookups = window.with_previous("ack", col("new_ack")).rows.filter(
        col("change").isNull()
    )
    matching_ack = when(
        col("ack.checkout_seq") == col("receipt.checkout_seq"), col("ack.bank_ack")
    )
    found = col("receipt").isNotNull().alias("found")
    return lookups.select(
        "seq", "reference", found, "receipt.*", matching_ack.alias("bank_ack")
    )


def compute_payment_funnel(receipts: DataFrame) -> DataFrame:
    """Aggregate receipt counts per status and average time to payment by method and checkout date."""
    status = col("status")
    seconds_to_pay = (col("paid_at") - col("ts")).cast("decimal(20,6)")
    return receipts.groupBy(
        "method", col("ts").cast("date").alias("checkout_date")
    ).agg(
        count("*").alias("receipts"),
        count_if(status == "success").alias("succeeded"),
        count_if(status == "failed").alias("failed"),
        count_if(status == "pending").alias("pending"),
        ratio(F.sum(seconds_to_pay), count(seconds_to_pay)).alias("avg_seconds_to_pay"),
    )


def _registry_history(events: DataFrame) -> DataFrame:
    is_registration = col("kind") == "register_method"
    rule_columns = (
        when(is_registration, col(field)).alias(field) for field in RULE_FIELDS
    )
    requests = filter_by_kind(events, *REGISTRY_KINDS).dropna(subset="method")
    changes = requests.select(
        "seq", "method", is_registration.alias("available"), *rule_columns
    )
    rule_structs = [
        struct(*map(lit, (name, *rule))) for name, rule in BUILT_IN_METHODS.items()
    ]
    built_in_rules = events.sparkSession.tvf.inline(array(*rule_structs)).toDF(
        "method", *RULE_FIELDS
    )
    return stacked(
        changes,
        built_in_rules.withColumns(
            {"seq": lit(BEFORE_LOG_SEQ), "available": lit(True)}
        ),
    )
