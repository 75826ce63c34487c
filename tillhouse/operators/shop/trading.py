"""Process the interdependent stock, cart, checkout and payment events.

Stock determines which adds succeed, accepted adds determine an order's lines, and a failed payment returns
those lines to stock. This cycle can still be partitioned by product, because two steps do not depend on stock:

1. Assigning a cart request to a checkout: it belongs to the user's next checkout with an available payment method.
2. Identifying failed confirmations: these depend on the payment method and the previous confirmations.

Each failure is therefore fanned out to the products requested in its cart, and each product is replayed
independently. The replay state is the product's stock and its quantity in carts whose payment will fail.
All cart lines are then derived from running totals over the accepted requests.

Two rules can inflate stock: a remove returns its full quantity regardless of the quantity in the cart, and every
failed confirmation restocks its order again. Requests that may have inflated stock are flagged in ``anomaly``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    max_by,
    md5,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.numbers import line_total, money_sum, or_zero
from tillhouse.operators.keyed import (
    first_per_key,
    lookup_join,
    filter_by_kind,
    prevent_broadcast,
    stacked,
)
from tillhouse.operators.ordering.replay import replay
from tillhouse.operators.ordering.timeline import SkewAwareWindow, as_of
from tillhouse.operators.shop.catalog import (
    select_products,
    get_opening_stock,
    apply_catalog_changes,
    with_stock,
)
from tillhouse.operators.shop.cycle import (
    NO_FAILURE_SENTINEL,
    StockCartStateMachine,
    with_cart_quantities,
)
from tillhouse.operators.shop.payments import (
    filter_checkout_requests,
    filter_confirm_requests,
    evaluate_confirmations,
    method_details,
    order_status,
    with_built_in_rule,
    with_registered_rule,
)
from tillhouse.operators.shop.stock import STOCK_KINDS, extract_stock_requests
from tillhouse.session import checkpoint_to_parquet, saved, run_concurrently

CART_KEY = ["user_id", "checkout_seq"]


@dataclass(frozen=True)
class TradingState:
    """State from previous batches, if any: :attr:`TradingBatch.checkouts`, ``order_lines`` and open ``carts``."""

    checkouts: DataFrame | None = None
    order_lines: DataFrame | None = None
    carts: DataFrame | None = None


class TradingBatch:
    """A batch of shop requests processed against a catalog's stock. Results are computed lazily.

    ``method_log`` registers and removes payment methods during the batch; the built-in methods apply by default.
    ``relistings`` contains the ``listed`` and ``withdrawn`` product events. A withdrawn product stays in the cart,
    and a remove still reduces its quantity. ``prices`` is the listing price history, effective from each ``seq``.
    If provided, each line is priced as of when it was added to the cart; otherwise the catalog price is used.
    """

    def __init__(
        self,
        catalog: DataFrame,
        events: DataFrame,
        previous_state: TradingState = TradingState(),
        method_log: DataFrame | None = None,
        relistings: DataFrame | None = None,
        prices: DataFrame | None = None,
    ) -> None:
        self._catalog = catalog
        self._events = events
        self._earlier = previous_state
        self._method_log = method_log
        self._relistings = relistings
        self._prices = prices

    @property
    def stock_changes(self) -> DataFrame:
        """Final ``stock``, ``refused_adds`` and restocked ``failed_units`` for each product with stock movements."""
        return self._moves.groupBy("product_id").agg(
            max_by("stock", "seq").alias("stock"),
            count_if(col("outcome") == "insufficient").alias("refused_adds"),
            F.sum("returned").alias("failed_units"),
        )

    @property
    def stock_levels(self) -> DataFrame:
        """The product's stock level (``stock_after``) after each valid cart request or restock, keyed by ``seq``."""
        return filter_by_kind(self._moves, *STOCK_KINDS).select(
            "seq", col("stock").alias("stock_after")
        )

    @property
    def closing_stock(self) -> DataFrame:
        """The :attr:`stock_changes` metrics for every catalog product, defaulting to its opening stock."""
        opening_stock = get_opening_stock(self._catalog).withColumnRenamed(
            "stock", "opening"
        )
        return opening_stock.join(self.stock_changes, "product_id", "left").select(
            "product_id",
            coalesce("stock", "opening").alias("stock"),
            *(or_zero(name).alias(name) for name in ("refused_adds", "failed_units")),
        )

    @cached_property
    def carts(self) -> DataFrame:
        """Line items of the carts that are still open."""
        return self._lines(self._holdings.filter(col("checkout_seq").isNull()))

    @cached_property
    def order_lines(self) -> DataFrame:
        """Line items of this batch's orders, with ``checkout_seq`` identifying the order."""
        return self._lines(self._holdings.filter(col("checkout_seq").isNotNull()))

    @cached_property
    def checkouts(self) -> DataFrame:
        """Checkouts that this batch created or tried to confirm. ``status`` is null if no order was created."""
        totals = self.order_lines.groupBy(col("checkout_seq").alias("seq")).agg(
            F.sum("quantity").alias("units"), money_sum("line_total").alias("subtotal")
        )
        checkouts = (
            self._new_checkouts.dropDuplicates(["seq"])
            .join(prevent_broadcast(totals), "seq", "left")
            .withColumns(
                {
                    "status": when(
                        col("units") > 0, coalesce("initial_status", lit("pending"))
                    ),
                    "bank_ack": lit(None).cast("string"),
                    "updated_at": col("ts"),
                }
            )
        )
        settlement_seq = when(col("outcome").isin("success", "failed"), col("seq"))
        results = self._confirms.groupBy(col("checkout_seq").alias("seq")).agg(
            max_by(struct("outcome", "bank_ack", "ts"), settlement_seq).alias("last"),
            bool_or(col("outcome") == "success").alias("ever_paid"),
        )
        if self._earlier.checkouts is not None:
            checkouts = checkouts.unionByName(
                self._earlier.checkouts.join(results, "seq", "left_semi")
            )
        latest_result = when(col("status").isNotNull(), col("last"))
        updates = {
            "status": coalesce(latest_result.outcome, "status"),
            "bank_ack": coalesce(latest_result.bank_ack, "bank_ack"),
            "updated_at": coalesce(latest_result.ts, "updated_at"),
            "code_spent": col("code_spent") | col("ever_paid").eqNullSafe(True),
        }
        return checkpoint_to_parquet(
            checkouts.join(results, "seq", "left")
            .withColumns(updates)
            .select(*checkouts.columns)
        )

    @property
    def stored_orders(self) -> DataFrame:
        """Orders from :attr:`checkouts`, with items in cart order and a deterministic UUID per checkout."""
        lines = stacked(self.order_lines, self._earlier.order_lines)
        checkouts = self.checkouts.withColumnRenamed("seq", "checkout_seq")
        if self._earlier.order_lines is not None:
            lines = lines.join(checkouts, "checkout_seq", "left_semi")
        sorted_lines = sort_array(
            collect_list(struct("seq", struct("product_id", "quantity").alias("item")))
        )
        items = lines.groupBy("checkout_seq").agg(
            sorted_lines["item"].alias("order_items")
        )
        digest = md5(col("checkout_seq").cast("string"))
        return checkouts.join(prevent_broadcast(items), "checkout_seq").select(
            regexp_replace(
                digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
            ).alias("order_id"),
            "user_id",
            "order_items",
            order_status(col("status")).alias("status"),
            col("reference").alias("payment_reference"),
            col("ts").alias("created_at"),
            "updated_at",
        )

    @property
    def outcomes(self) -> DataFrame:
        """The ``outcome`` and ``anomaly`` flag of every cart request, restock, checkout and confirmation.

        When rejecting a checkout, an empty cart takes precedence over an unknown payment method.
        """
        checkouts, cart_outcomes = run_concurrently(
            self._events.sparkSession,
            lambda: self.checkouts,
            partial(self._decided_by_cart, self._holdings),
        )
        invalid_requests = (
            extract_stock_requests(self._events).filter(col("change") == 0).distinct()
        )
        payable_checkouts = checkouts.filter("available")
        if self._earlier.checkouts is not None:
            payable_checkouts = payable_checkouts.join(
                prevent_broadcast(self._new_checkouts), "seq", "left_semi"
            )
        checkout_outcome = when(col("status").isNull(), "empty_cart").otherwise(
            "ordered"
        )
        void_checkouts = checkouts.filter(col("status").isNull()).select(
            col("seq").alias("checkout_seq"), lit("unknown_reference").alias("void")
        )
        confirmations = lookup_join(self._confirms, void_checkouts, "checkout_seq")
        overrides = {
            "anomaly": col("anomaly") & col("void").isNull(),
            "outcome": coalesce("void", "outcome"),
        }
        decisions = stacked(
            filter_by_kind(self._moves, "add", "restock"),
            cart_outcomes,
            invalid_requests.withColumn("outcome", lit("invalid")),
            payable_checkouts.withColumns(
                {"kind": lit("checkout"), "outcome": checkout_outcome}
            ),
            confirmations.withColumns({"kind": lit("confirm"), **overrides}),
        )
        return decisions.select("seq", "kind", "outcome", "anomaly").fillna(
            {"anomaly": False}
        )

    def find_receipts(self, requests: DataFrame) -> DataFrame:
        """Add a ``found`` flag: whether the first checkout with the request's reference had already created an order."""
        all_checkouts = stacked(self.checkouts, self._earlier.checkouts).select(
            "reference", "seq", "status"
        )
        receipts = first_per_key(all_checkouts, "reference").dropna()
        joined = lookup_join(
            requests,
            receipts.select("reference", col("seq").alias("checkout_seq")),
            "reference",
        )
        return joined.select(
            *requests.columns,
            (col("checkout_seq") < col("seq")).eqNullSafe(True).alias("found"),
        )

    def restocked(self, catalog: DataFrame) -> DataFrame:
        """Return ``catalog`` with each product's closing stock, defaulting null stock to 0."""
        updated = with_stock(catalog, self.stock_changes)
        return updated.withColumn(
            "stock", coalesce("stock", when(col("kind") == "product", 0))
        )

    def next_catalog(self, changes: DataFrame) -> DataFrame:
        """Apply accepted ``changes`` and set closing stock on products only, as a category may share a product's id."""
        updated = self.restocked(
            apply_catalog_changes(self._catalog, changes).drop("seq")
        )
        return updated.withColumn("stock", when(col("kind") == "product", col("stock")))

    def _with_rule(self, requests: DataFrame) -> DataFrame:
        if self._method_log is None:
            return with_built_in_rule(requests)
        return with_registered_rule(requests, self._method_log)

    @cached_property
    def _new_checkouts(self) -> DataFrame:
        """This batch's checkouts with their payment rule, materialized once because most steps reuse them."""
        return saved(
            self._with_rule(filter_checkout_requests(self._events)).withColumn(
                "code_spent", lit(False)
            )
        )

    def _decided_by_cart(self, cart_history: DataFrame) -> DataFrame:
        """Evaluate removes and checkouts with an unavailable payment method in one pass over the cart history."""
        remove_outcome = when(col("held_before") > 0, "accepted").otherwise(
            col("outcome")
        )
        derived_cols = {
            "outcome": remove_outcome,
            "anomaly": (remove_outcome == "accepted")
            & (col("change") > col("held_before")),
            "gained": (col("held") > 0).cast("int")
            - (col("held_before") > 0).cast("int"),
        }
        changes = saved(
            cart_history.withColumns(derived_cols).select(
                "seq", "kind", "user_id", *derived_cols
            )
        )
        unpayable = self._unpayable(
            changes.filter(col("gained") != 0).select("user_id", "seq", "gained")
        )
        return stacked(
            filter_by_kind(changes, "remove"),
            unpayable.withColumn("kind", lit("checkout")),
        )

    def _unpayable(self, line_changes: DataFrame) -> DataFrame:
        """Reject checkouts with an unavailable method. The reason depends on whether the cart was empty at the time."""
        checkouts = self._new_checkouts.select("user_id", "seq", "available")
        unpayable = checkouts.filter(~col("available"))
        history = stacked(checkouts.filter("available"), line_changes)
        affected_users = saved(unpayable.select("user_id").distinct())
        events = saved(
            stacked(
                unpayable, lookup_join(history, affected_users, "user_id", "left_semi")
            )
        )
        window = SkewAwareWindow.of(events, "user_id", distinct=True).with_total(
            "lines", col("gained")
        )
        line_counts = window.with_previous(
            "ordered", when(col("available"), col("lines"))
        ).rows
        outcome = when(col("lines") > or_zero("ordered"), "unknown_method").otherwise(
            "empty_cart"
        )
        return line_counts.filter(~col("available")).select(
            "seq", outcome.alias("outcome")
        )

    @cached_property
    def _confirms(self) -> DataFrame:
        """Confirmations evaluated against the first checkout with the same reference, assuming it created an order."""
        all_checkouts = stacked(self._new_checkouts, self._earlier.checkouts).dropna(
            subset="reference"
        )
        receipt = struct(
            col("seq").alias("checkout_seq"), "method", "code_spent"
        ).alias("receipt")
        receipts = first_per_key(
            all_checkouts.select("reference", "seq", receipt), "reference"
        ).drop("seq")
        requests = filter_confirm_requests(self._events).distinct()
        prior_receipt = when(col("receipt.checkout_seq") < col("seq"), col("receipt"))
        joined = lookup_join(
            requests, prevent_broadcast(receipts), "reference"
        ).withColumn("receipt", prior_receipt)
        joined = joined.select(*requests.columns, "receipt.*")
        if self._method_log is not None:
            joined = checkpoint_to_parquet(joined)
        return checkpoint_to_parquet(evaluate_confirmations(self._with_rule(joined)))

    @cached_property
    def _moves(self) -> DataFrame:
        """All events that affect a product, each with its ``outcome`` and the resulting ``stock``."""
        requests = extract_stock_requests(self._events, "user_id").filter(
            col("change") != 0
        )
        declined = self._new_checkouts.filter(col("initial_status") == "failed")
        failures = stacked(
            self._confirms.filter(col("outcome") == "failed").select(
                "seq", "checkout_seq"
            ),
            declined.select("seq", col("seq").alias("checkout_seq")),
        )
        last_failures = failures.groupBy("checkout_seq").agg(
            F.max("seq").alias("last_failure")
        )
        cart_events = self._assign_carts(
            filter_by_kind(requests, "add", "remove"), last_failures
        )
        if self._earlier.order_lines is not None:
            order_movements = _to_stock_movements(self._earlier.order_lines, "ordered")
            cart_events = cart_events.unionByName(
                lookup_join(order_movements, last_failures, "checkout_seq", "inner")
            )
        cart_events = saved(cart_events)

        has_failure = col("last_failure").isNotNull()
        failed_items = cart_events.filter(
            has_failure & (col("kind") != "remove")
        ).select(*CART_KEY, "product_id", "last_failure")
        kind = when(col("seq") == col("last_failure"), "last_failure").otherwise(
            "failure"
        )
        returns = failures.join(failed_items.distinct(), "checkout_seq").withColumns(
            {"kind": kind, "change": lit(0)}
        )
        derived_events = saved(stacked(returns, self._relistings))
        failed_checkout = (
            when(has_failure, col("checkout_seq"))
            .otherwise(NO_FAILURE_SENTINEL)
            .alias("checkout")
        )
        movements = stacked(
            cart_events, derived_events, filter_by_kind(requests, "restock")
        )
        events = movements.select(
            "seq", "kind", "product_id", "change", *CART_KEY, failed_checkout
        )
        return saved(
            replay(
                events, StockCartStateMachine(), get_opening_stock(self._catalog)
            ).drop("checkout")
        )

    def _assign_carts(self, requests: DataFrame, last_failures: DataFrame) -> DataFrame:
        """Add the ``checkout_seq`` that closes the cart to each cart request and carried-over open cart line.

        ``last_failures`` is joined to the checkouts first to avoid a second shuffle of the requests.
        """
        if self._earlier.carts is not None:
            requests = requests.unionByName(
                _to_stock_movements(self._earlier.carts, "kept").drop("checkout_seq")
            )
        checkouts = self._new_checkouts.filter("available").select("user_id", "seq")
        checkouts = saved(
            checkouts.join(
                last_failures.withColumnRenamed("checkout_seq", "seq"), "seq", "left"
            )
        )
        joined = as_of(requests, checkouts, "user_id", "closing", following=True)
        return joined.select(
            *requests.columns,
            col("closing.seq").alias("checkout_seq"),
            "closing.last_failure",
        )

    @cached_property
    def _holdings(self) -> DataFrame:
        """Cart line history, with the quantity before (``held_before``) and after (``held``) each change."""
        kind = col("kind")
        movements = self._moves.filter(
            (kind == "remove")
            | (kind.isin("add", "kept") & (col("outcome") == "accepted"))
        )
        return with_cart_quantities(movements, [*CART_KEY, "product_id"])

    def _lines(self, cart_history: DataFrame) -> DataFrame:
        """Aggregate cart history into final, priced lines. ``seq`` marks when the quantity last increased from 0."""
        lines = cart_history.groupBy(*CART_KEY, "product_id").agg(
            F.max(when(col("held_before") == 0, col("seq"))).alias("seq"),
            max_by("held", "seq").alias("quantity"),
        )
        lines = lines.filter(col("quantity") > 0)
        if self._prices is None:
            priced_lines = lookup_join(
                lines, select_products(self._catalog, "price"), "product_id"
            )
        else:
            priced_lines = as_of(
                saved(lines), self._prices, "product_id", "listing"
            ).select("*", "listing.price")
        total = line_total(or_zero("price"), col("quantity"))
        return saved(priced_lines.select(*lines.columns, total.alias("line_total")))


def with_line_position(lines: DataFrame) -> DataFrame:
    """Add each line's ``position`` in its cart or order. A line that is removed and re-added moves to the end."""
    return SkewAwareWindow.of(lines, CART_KEY).with_rank("position").rows


def with_cart_totals(carts: DataFrame) -> DataFrame:
    """Return open cart lines with their position and cart total."""
    totals = carts.groupBy("user_id").agg(money_sum("line_total").alias("cart_total"))
    return lookup_join(with_line_position(carts), totals, "user_id").select(
        "user_id", "product_id", "position", "quantity", "line_total", "cart_total"
    )


def build_orders(checkouts: DataFrame) -> DataFrame:
    """Return the orders created by the given checkouts."""
    orders = checkouts.dropna(subset="status").withColumn(
        "status", order_status(col("status"))
    )
    return orders.select(
        "seq", "user_id", "method", "reference", "status", "units", "subtotal"
    )


def build_receipts(checkouts: DataFrame) -> DataFrame:
    """Build one receipt per order, with the payment method ``details`` and any bank acknowledgement."""
    details = method_details(col("method"), col("code_spent")).alias("details")
    amount = col("subtotal").alias("amount")
    return checkouts.dropna(subset="status").select(
        "seq", "method", amount, "reference", "status", details, "bank_ack"
    )


def _to_stock_movements(lines: DataFrame, kind: str) -> DataFrame:
    return lines.select(
        "seq",
        lit(kind).alias("kind"),
        "product_id",
        *CART_KEY,
        (-col("quantity")).alias("change"),
    )
