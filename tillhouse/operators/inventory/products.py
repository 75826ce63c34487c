"""Maintain the product table and enforce SKU uniqueness.

The bulk operators validate a batch against the pre-batch snapshot. :func:`decide_in_order` validates
each form against the state after all earlier forms, so a released SKU can be reused by another product.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lead, lit, struct, when

from tillhouse.operators.inventory.forms import PRODUCT_FIELDS, product_forms
from tillhouse.operators.keyed import (
    filter_by_outcome,
    last_per_key,
    select_distinct_requests,
    lookup_join,
    stacked,
)
from tillhouse.operators.ordering.components import node
from tillhouse.operators.ordering.numbering import with_new_ids
from tillhouse.operators.ordering.settling import ACTUAL, ASSUMED, resolve_claims
from tillhouse.operators.ordering.slices import SLICE_COLUMN
from tillhouse.session import checkpoint_to_parquet

PRODUCT_COLUMNS = ["product_id", *PRODUCT_FIELDS, "created_at", "create_seq"]


def product_records(stored_products: DataFrame) -> DataFrame:
    """Return stored products without stock columns. ``create_seq`` is set only for products created by a form."""
    return stored_products.withColumn("create_seq", lit(None).cast("bigint")).select(
        *PRODUCT_COLUMNS
    )


def create_products(
    forms: DataFrame, after_id: int, reserved_ids: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build products and stock records from accepted forms, with ids above ``after_id`` and not in ``reserved_ids``."""
    created = with_new_ids(
        forms.select("seq", "ts", *PRODUCT_FIELDS, "quantity"),
        "product_id",
        after_id,
        taken=reserved_ids,
    )
    products = created.withColumnsRenamed(
        {"ts": "created_at", "seq": "create_seq"}
    ).select(*PRODUCT_COLUMNS)
    stock = created.select(
        "product_id",
        col("quantity").alias("stock_quantity"),
        col("ts").alias("stock_updated_at"),
    )
    return products, stock


def update_products(products: DataFrame, forms: DataFrame) -> DataFrame:
    """Apply each product's latest accepted form, and flag whether the product has ever been ``updated``."""
    latest_forms = last_per_key(
        forms.select("seq", "product_id", struct(*PRODUCT_FIELDS).alias("form")),
        "product_id",
    )
    has_form = col("form").isNotNull()
    fields = {
        name: when(has_form, col("form")[name]).otherwise(col(name))
        for name in PRODUCT_FIELDS
    }
    is_updated = (
        has_form | col("updated") if "updated" in products.columns else has_form
    )
    return (
        products.join(latest_forms, "product_id", "left")
        .withColumns({**fields, "updated": is_updated})
        .drop("seq", "form")
    )


def decide_inserts(products: DataFrame, forms: DataFrame) -> DataFrame:
    """Validate a batch of create forms. The first valid form per unused SKU is ``ok``; other valid forms are ``sku_taken``."""
    creates = checkpoint_to_parquet(product_forms(forms, "create"))
    first_per_sku = (
        filter_by_outcome(creates, "ok").groupBy("sku").agg(F.min("seq").alias("seq"))
    )
    accepted_inserts = first_per_sku.join(products, "sku", "left_anti").select(
        "seq", lit(True).alias("wins")
    )
    outcome = when(
        (col("outcome") == "ok") & col("wins").isNull(), "sku_taken"
    ).otherwise(col("outcome"))
    return (
        creates.join(accepted_inserts, "seq", "left")
        .withColumn("outcome", outcome)
        .drop("wins")
    )


def decide_updates(products: DataFrame, forms: DataFrame) -> DataFrame:
    """Validate a batch of update forms. Each product's latest valid form is a candidate; earlier ones are ``superseded``.

    A candidate is ``sku_taken`` if another product held the SKU before the batch, or if the SKU is new and
    an earlier candidate also requests it.
    """
    updates = checkpoint_to_parquet(product_forms(forms, "update"))
    latest_updates = last_per_key(
        filter_by_outcome(updates, "ok").select("seq", "product_id", "sku"),
        "product_id",
    )
    candidates = checkpoint_to_parquet(
        latest_updates.join(products, "product_id", "left_semi")
    )
    # Stored products have a null seq, so they sort before all candidates.
    sku_owners = (
        stacked(candidates, products.select("sku", "product_id"))
        .groupBy("sku")
        .agg(F.min(struct("seq", "product_id")).product_id.alias("owner"))
    )
    candidates_with_owner = lookup_join(candidates, sku_owners, "sku").select(
        "product_id", col("seq").alias("last_seq"), "owner"
    )
    outcome = (
        when(col("outcome") != "ok", col("outcome"))
        .when(col("last_seq").isNull(), "unknown_product")
        .when(col("seq") < col("last_seq"), "superseded")
        .when(col("owner") != col("product_id"), "sku_taken")
        .otherwise("ok")
    )
    return (
        lookup_join(updates, candidates_with_owner, "product_id")
        .withColumn("outcome", outcome)
        .select(*updates.columns)
    )


def decide_in_order(products: DataFrame, forms: DataFrame) -> DataFrame:
    """Validate creates, updates and deletes with sequential semantics. Products created by a form cannot be targeted."""
    deletes = select_distinct_requests(
        forms, "delete", "ts", "kind", "product_id"
    ).withColumn("outcome", lit("ok"))
    first_deletes = deletes.groupBy("product_id").agg(F.min("seq").alias("delete_seq"))
    stored_products = products.filter(col("create_seq").isNull()).join(
        first_deletes, "product_id", "left"
    )
    stored_products = stored_products.select(
        "product_id", "delete_seq", lit(True).alias("is_stored")
    )
    is_create = col("kind") == "create"
    is_missing_product = col("is_stored").isNull() | (col("delete_seq") < col("seq"))
    outcome = when(
        (col("outcome") == "ok") & ~is_create & is_missing_product, "unknown_product"
    ).otherwise(col("outcome"))
    parsed = stacked(product_forms(forms), deletes)
    validated = checkpoint_to_parquet(
        lookup_join(parsed, stored_products, "product_id")
        .withColumn("outcome", outcome)
        .select(*parsed.columns)
    )

    stored_id = col("product_id").cast("string")
    claimant = when(is_create, concat(lit("form "), "seq")).otherwise(stored_id)
    holders = products.select("sku", stored_id.alias("claimant"))
    claims = _prescreen_claims(
        filter_by_outcome(validated, "ok").withColumn("claimant", claimant), holders
    )
    conflict_nodes = [
        node("product", "claimant"),
        node("sku", "sku"),
        node("product", ASSUMED),
    ]
    recheck = partial(_with_earlier_holder, holders=holders)
    resolved = resolve_claims(
        claims, conflict_nodes, ["claimant", "sku"], _make_sku_decider, recheck
    )
    claim_outcomes = resolved.withColumn(
        "outcome", when(col("accepted"), "ok").otherwise("sku_taken")
    )
    return claim_outcomes.select(*parsed.columns).unionByName(
        validated.filter(col("outcome") != "ok")
    )


def _prescreen_claims(claims: DataFrame, holders: DataFrame) -> DataFrame:
    """Pre-accept claimants with no conflict on any SKU they request or hold, and add each contested SKU's stored holder."""
    sku_claimants = stacked(
        claims.select("sku", "claimant").dropna(),
        holders.withColumn(ASSUMED, col("claimant")),
    )
    sku_contention = sku_claimants.groupBy("sku").agg(
        (F.min("claimant") != F.max("claimant")).alias("is_contested"),
        F.max(ASSUMED).alias(ASSUMED),
    )
    contested_skus = checkpoint_to_parquet(
        sku_contention.filter("is_contested").drop("is_contested")
    )
    conflicting_claimants = (
        sku_claimants.join(contested_skus, "sku", "left_semi")
        .select("claimant", lit(True).alias("has_rival"))
        .distinct()
    )
    flagged_claims = lookup_join(
        lookup_join(claims, contested_skus, "sku"), conflicting_claimants, "claimant"
    )
    return flagged_claims.select(
        *claims.columns,
        ASSUMED,
        when(col("has_rival").isNull(), True).alias("accepted"),
    )


def _make_sku_decider(_slice: tuple) -> Callable[..., tuple]:
    """Return a stateful function that grants a SKU unless another claimant still holds it.

    A delete claims no SKU, which releases the product's current one.
    """
    last_holder_by_sku, sku_by_claimant = {}, {}

    def decide_claim(
        claimant: str, sku: str | None, earlier_holder: str | None
    ) -> tuple[bool]:
        holder = last_holder_by_sku.get(sku, earlier_holder)
        is_available = (
            sku is None
            or holder in (None, claimant)
            or sku_by_claimant.get(holder, sku) != sku
        )
        if is_available:
            last_holder_by_sku[sku], sku_by_claimant[claimant] = claimant, sku
        return (is_available,)

    return decide_claim


def _with_earlier_holder(decided: DataFrame, holders: DataFrame) -> DataFrame:
    """Add the holder of each claim's SKU at the start of its slice. Both windows see at most one row per key and slice."""
    accepted_claims = decided.filter("accepted").select(
        "seq", "claimant", SLICE_COLUMN, "sku"
    )
    initial_holders = holders.join(
        decided.select("sku").distinct(), "sku", "left_semi"
    ).withColumn(SLICE_COLUMN, lit(-1))
    sku_changes = stacked(
        last_per_key(accepted_claims, ["claimant", SLICE_COLUMN]), initial_holders
    )
    next_change_slice = lead(SLICE_COLUMN, 1, 2**31 - 1).over(
        Window.partitionBy("claimant").orderBy(SLICE_COLUMN)
    )
    ownership_intervals = sku_changes.select(
        "sku",
        SLICE_COLUMN,
        struct(next_change_slice.alias("until"), "claimant").alias("tenure"),
    )

    sku_slices = (
        stacked(ownership_intervals, decided.select("sku", SLICE_COLUMN))
        .groupBy("sku", SLICE_COLUMN)
        .agg(F.max("tenure").alias("tenure"))
    )
    latest_interval = F.max("tenure").over(
        Window.partitionBy("sku")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    holder = when(latest_interval.until >= col(SLICE_COLUMN), latest_interval.claimant)
    return lookup_join(
        decided,
        sku_slices.select("sku", SLICE_COLUMN, holder.alias(ACTUAL)).dropna(),
        ["sku", SLICE_COLUMN],
    )
