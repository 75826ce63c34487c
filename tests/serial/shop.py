from __future__ import annotations

from collections import defaultdict
from itertools import zip_longest
from statistics import fmean
from types import SimpleNamespace

from tests.serial.accounts import AuthService, LiveRoleAuthService, TokenAuthService
from tests.serial.reading import nullify_unless, pick

METHODS = {
    "card": ("pending", "code"),
    "bank_transfer": ("pending", "always"),
    "upi": ("success", "none"),
    "cod": ("pending", "delivered"),
}
CATALOG_KINDS = ("create_category", "delete_category", "add_product", "remove_product")
TRADE_KINDS = ("add", "remove", "restock", "checkout", "confirm")


class Receipt:
    def __init__(self, checkout, rule, lines=(), shop=None):
        self.checkout, (self.status, self.rule), self.lines, self.shop = (
            checkout,
            rule,
            lines,
            shop,
        )
        self.paid_at = checkout.ts if self.status == "success" else None
        self.attempts = self.failures = 0
        self.bank_ack, self.code_spent = None, False
        if self.status == "failed":
            self.restock()

    @property
    def order_status(self):
        return {"success": "paid", "failed": "failed"}.get(self.status, "created")

    def confirm(self, event):
        is_code_valid = event.code_ok is None if self.code_spent else event.code_ok
        rule_results = {
            "always": True,
            "delivered": event.delivered,
            "code": is_code_valid,
        }
        if self.rule not in rule_results:
            return "not_confirmable"
        self.attempts += 1
        if rule_results[self.rule]:
            self.status, self.paid_at = "success", self.paid_at or event.ts
            self.code_spent |= self.rule == "code"
        else:
            self.status, self.failures = "failed", self.failures + 1
            self.restock()
        if self.rule == "always":
            self.bank_ack = (
                "manual" if event.transaction_id is None else event.transaction_id
            )
        return self.status

    def restock(self):
        for ordered_product, quantity in self.lines:
            if product := self.shop.products.get(ordered_product.entry_id):
                product.level += quantity
                product.failed_units += quantity


class CatalogEntry:
    def __init__(
        self, kind, entry_id, name, created_at, price=None, stock=None, category_id=None
    ):
        self.kind = kind
        self.entry_id = entry_id
        self.name = name
        self.created_at = created_at
        self.price = price
        self.stock = stock
        self.category_id = category_id
        self.level = stock or 0
        self.refused_adds = 0
        self.failed_units = 0

    def __eq__(self, other):
        return self.entry_id == other.entry_id

    def __hash__(self):
        return hash(self.entry_id)


class Shop:
    """In-memory model of the shop's catalog, carts and orders, with one handler per event kind."""

    def __init__(self, data):
        self.categories, self.products = (
            {
                row.entry_id: CatalogEntry(
                    **pick(row, f"kind entry_id name created_at {extra_fields}")
                )
                for row in data.rows("shop_catalog", kind)
            }
            for kind, extra_fields in (
                ("category", ""),
                ("product", "price stock category_id"),
            )
        )
        self.carts = defaultdict(dict)
        self.orders = []
        self.references = {}
        self.methods = dict(METHODS)

    def move(self, event):
        product = self.products.get(event.product_id)
        if event.kind == "remove" and not product:
            product = next(
                (
                    item
                    for item in self.carts[event.user_id]
                    if item.entry_id == event.product_id
                ),
                None,
            )
        if (event.quantity or 0) < 1 or (
            event.user_id is None and event.kind != "restock"
        ):
            return "invalid"
        if not product:
            return "unknown_product"
        stock_decrement = event.quantity if event.kind == "add" else -event.quantity
        if event.kind == "add" and stock_decrement > product.level:
            product.refused_adds += 1
            return "insufficient"
        product.level -= stock_decrement
        if event.kind != "restock":
            cart = self.carts[event.user_id]
            cart[product] = cart.get(product, 0) + stock_decrement
            if cart[product] <= 0:
                del cart[product]
        return "accepted"

    add = remove = restock = move

    def checkout(self, event):
        order = None
        if event.method in self.methods and self.carts[event.user_id]:
            order = Receipt(
                event,
                self.methods[event.method],
                list(self.carts.pop(event.user_id).items()),
                self,
            )
            self.orders.append(order)
        if event.reference is not None:
            self.references.setdefault(event.reference, order)
        return (
            "ordered"
            if order
            else "unknown_method" if self.carts[event.user_id] else "empty_cart"
        )

    def confirm(self, event):
        if not (order := self.references.get(event.reference)):
            return "unknown_reference"
        _, order.rule = self.methods.get(order.checkout.method, (None, None))
        return order.confirm(event)

    def create_category(self, event):
        if None in (event.category_id, event.name):
            return "invalid"
        self.categories[event.category_id] = CatalogEntry(
            "category", event.category_id, event.name, event.ts
        )
        return "accepted"

    def delete_category(self, event):
        if event.category_id is None:
            return "invalid"
        self.categories.pop(event.category_id, None)
        self.products = {
            key: entry
            for key, entry in self.products.items()
            if entry.category_id != event.category_id
        }
        return "accepted"

    def add_product(self, event):
        if (
            None in (event.product_id, event.name, event.price)
            or (event.quantity or 0) < 1
        ):
            return "invalid"
        if event.category_id not in self.categories:
            return "unknown_category"
        self.products[event.product_id] = CatalogEntry(
            "product",
            event.product_id,
            event.name,
            event.ts,
            event.price,
            event.quantity,
            event.category_id,
        )
        return "accepted"

    def remove_product(self, event):
        self.products.pop(event.product_id, None)
        return "invalid" if event.product_id is None else "accepted"

    def register_method(self, event):
        if event.method is not None:
            self.methods[event.method] = event.initial_status, event.confirm_rule

    def remove_method(self, event):
        self.methods.pop(event.method, None)

    def list_orders(self, event):
        return "allowed"

    def view_payment(self, event):
        return (
            "allowed" if self.references.get(event.reference) else "unknown_reference"
        )

    def serve(self, events):
        for event in events:
            getattr(self, event.kind)(event)
        return self


def replay_trade_events(data):
    return Shop(data).serve(data.log("shop_events", *TRADE_KINDS))


def total_value(lines):
    return sum((product.price or 0) * quantity for product, quantity in lines)


def stock_reservation(data):
    shop = Shop(data)
    for event in data.log("shop_events", "add", "remove", "restock"):
        outcome = shop.move(event)
        product = shop.products.get(event.product_id)
        yield pick(
            event,
            "seq kind product_id",
            outcome=outcome,
            stock_after=product and product.level,
        )


stream_stock_reservation = stock_reservation


def shop_order_replay(data):
    for order in replay_trade_events(data).orders:
        totals = {
            "units": sum(quantity for _, quantity in order.lines),
            "subtotal": total_value(order.lines),
        }
        yield pick(
            order.checkout,
            "seq user_id method reference",
            status=order.order_status,
            **totals,
        )


def shop_request_outcomes(data):
    shop = Shop(data)
    for event in data.log("shop_events", *TRADE_KINDS):
        cart_quantity = shop.carts[event.user_id].get(
            shop.products.get(event.product_id), 0
        )
        was_pending = (
            getattr(shop.references.get(event.reference), "status", None) == "pending"
        )
        outcome = getattr(shop, event.kind)(event)
        exceeds_cart = (
            event.kind == "remove"
            and outcome == "accepted"
            and event.quantity > cart_quantity
        )
        yield pick(
            event,
            "seq kind",
            outcome=outcome,
            anomaly=exceeds_cart or (outcome == "failed" and not was_pending),
        )


def checkout_order_lines(data):
    for order in replay_trade_events(data).orders:
        for position, (product, quantity) in enumerate(order.lines, 1):
            line = {
                "position": position,
                "product_id": product.entry_id,
                "quantity": quantity,
            }
            checkout = {
                "checkout_seq": order.checkout.seq,
                "user_id": order.checkout.user_id,
            }
            yield checkout | line | {"line_total": total_value([(product, quantity)])}


def payment_receipts(data):
    details_by_method = {
        "card": '{"processor":"VISA","challenge":"otp"}',
        "bank_transfer": '{"bank":"Demo Bank"}',
        "upi": '{"handle":"merchant@upi"}',
        "cod": '{"instructions":"Collect cash on delivery"}',
    }
    for order in replay_trade_events(data).orders:
        receipt = pick(
            order.checkout,
            "seq method",
            amount=total_value(order.lines),
            reference=order.checkout.reference,
        )
        details_json = details_by_method[order.checkout.method]
        if order.rule == "code" and order.paid_at:
            details_json = details_json.replace("}", ',"verified_at":"otp"}')
        yield receipt | pick(
            order, "status", details=details_json, bank_ack=order.bank_ack
        )


def open_cart_totals(data):
    for user_id, cart in replay_trade_events(data).carts.items():
        for position, (product, quantity) in enumerate(cart.items(), 1):
            line = {
                "user_id": user_id,
                "product_id": product.entry_id,
                "position": position,
                "quantity": quantity,
            }
            yield line | {
                "line_total": total_value([(product, quantity)]),
                "cart_total": total_value(cart.items()),
            }


def shop_closing_stock(data):
    for product in replay_trade_events(data).products.values():
        yield {"product_id": product.entry_id, "closing_stock": product.level} | pick(
            product, "refused_adds failed_units"
        )


def shop_catalog_merge(data):
    admins = AuthService(data).admins
    shop = Shop(data).serve(
        event
        for event in data.log("shop_events", *CATALOG_KINDS)
        if event.user_id in admins
    )
    for entry in (*shop.categories.values(), *shop.products.values()):
        yield pick(entry, "kind entry_id name price stock category_id created_at")


def catalog_change_audit(data):
    admins = AuthService(data).admins
    shop = Shop(data)
    for event in data.log("shop_events", *CATALOG_KINDS):
        outcome = (
            getattr(shop, event.kind)(event) if event.user_id in admins else "denied"
        )
        yield pick(event, "seq kind user_id category_id product_id", outcome=outcome)


def payment_method_rules(data):
    shop = Shop(data)
    for event in data.log(
        "shop_events", "checkout", "register_method", "remove_method"
    ):
        if event.kind == "checkout":
            is_available = event.method in shop.methods
            receipt = Receipt(event, shop.methods.get(event.method, (None, None)))
            rule = {
                "initial_status": receipt.status,
                "confirm_rule": receipt.rule,
                "order_status": receipt.order_status,
            }
            yield pick(event, "seq method", available=is_available) | nullify_unless(
                rule, is_available
            )
        else:
            shop.serve([event])


def settled(data):
    """Replay payment events and return all receipts, the latest per reference, and each confirmation's outcome."""
    receipts = []
    latest_by_reference = {}
    decisions = []
    for event in data.log("shop_events", "checkout", "confirm"):
        if event.kind == "confirm":
            receipt = latest_by_reference.get(event.reference)
            method, prev_status = (
                (receipt.checkout.method, receipt.status) if receipt else (None, None)
            )
            outcome = receipt.confirm(event) if receipt else "unknown_reference"
            flags = {
                "bank_ack": receipt and receipt.bank_ack,
                "anomaly": outcome == "failed" and prev_status != "pending",
            }
            decisions.append(
                pick(event, "seq reference", method=method, outcome=outcome, **flags)
            )
        elif event.method in METHODS and event.reference is not None:
            latest_by_reference[event.reference] = Receipt(event, METHODS[event.method])
            receipts.append(latest_by_reference[event.reference])
    return SimpleNamespace(
        receipts=receipts, current=latest_by_reference, decisions=decisions
    )


def payment_settlement(data):
    return settled(data).decisions


def stream_payment_settlement(data):
    for receipt in settled(data).current.values():
        yield pick(receipt.checkout, "reference method") | pick(
            receipt, "status order_status attempts failures"
        )


def payment_method_funnel(data):
    receipts_by_method_and_day = defaultdict(list)
    for receipt in settled(data).receipts:
        receipts_by_method_and_day[
            receipt.checkout.method, receipt.checkout.ts.date()
        ].append(receipt)
    for (method, day), receipts in receipts_by_method_and_day.items():
        count_status = [receipt.status for receipt in receipts].count
        delays = [
            (receipt.paid_at - receipt.checkout.ts).total_seconds()
            for receipt in receipts
            if receipt.paid_at
        ]
        counts = {
            "receipts": len(receipts),
            "succeeded": count_status("success"),
            "failed": count_status("failed"),
            "pending": count_status("pending"),
        }
        yield {
            "method": method,
            "checkout_date": day,
            **counts,
            "avg_seconds_to_pay": fmean(delays) if delays else None,
        }


def payment_receipt_lookup(data):
    shop = Shop(data)
    for event in data.log(
        "shop_requests",
        "checkout",
        "confirm",
        "view_payment",
        "register_method",
        "remove_method",
    ):
        if event.kind == "view_payment":
            receipt = shop.references.get(event.reference)
            values = receipt and [
                receipt.checkout.seq,
                receipt.checkout.method,
                receipt.status,
                receipt.bank_ack,
            ]
            details = dict(
                zip_longest(
                    ["checkout_seq", "method", "status", "bank_ack"], values or []
                )
            )
            yield pick(event, "seq reference", found=bool(receipt), **details)
        elif event.kind != "checkout":
            shop.serve([event])
        elif event.method in shop.methods and event.reference is not None:
            shop.references[event.reference] = Receipt(
                event, shop.methods[event.method]
            )


class Platform:
    """Combined auth and shop model that replays both event logs in sequence order."""

    def __init__(self, data):
        used_ids = [
            row.user_id
            for table in ("accounts", "shop_orders")
            for row in data.rows(table)
        ]
        self.gate = LiveRoleAuthService(data, max(used_ids, default=0))
        self.shop = Shop(data)
        self.journal = []
        events = [
            (event, source)
            for source in ("shop", "auth")
            for event in data.log(f"{source}_events")
        ]
        for event, source in sorted(events, key=lambda pair: pair[0].seq):
            outcome = (
                getattr(self.gate, event.kind)(event)
                if source == "auth"
                else self.shop_outcome(event)
            )
            if outcome:
                self.journal.append(
                    {"source": source} | pick(event, "seq kind", outcome=outcome)
                )

    def shop_outcome(self, event):
        if event.kind in ("add", "remove", "checkout"):
            is_authorized = any(
                user.user_id == event.user_id for user in self.gate.users.values()
            )
        else:
            is_authorized = event.user_id in self.gate.admins or event.kind in (
                "restock",
                "register_method",
                "remove_method",
            )
        return getattr(self.shop, event.kind)(event) if is_authorized else "denied"


def shop_platform_replay(data):
    return Platform(data).journal


class TokenShop:
    """Shop model that authenticates requests by session token."""

    def __init__(self, data):
        used_ids = [
            row.user_id
            for table in ("accounts", "shop_orders")
            for row in data.rows(table)
        ]
        self.gate = TokenAuthService(data, max([0, *used_ids]))
        self.shop = Shop(data)
        self.journal = [self.serve(event) for event in data.log("shop_requests")]

    def serve(self, event):
        event.user_id = getattr(
            self.gate.sessions.get(event.session_token), "user_id", None
        )
        entry = self.gate.admit(event) | {
            "outcome": "refused",
            "stock_after": None,
            "amount": None,
        }
        if entry.pop("allowed"):
            outcome = getattr(self.shop, event.kind, lambda _: None)(event)
            entry["outcome"] = "accepted" if outcome in (None, "allowed") else outcome
            if event.kind in ("add", "remove", "restock") and outcome != "invalid":
                entry["stock_after"] = getattr(
                    self.shop.products.get(event.product_id), "level", None
                )
            elif outcome == "ordered":
                entry["amount"] = total_value(self.shop.orders[-1].lines)
        return entry


def shop_session_replay(data):
    return TokenShop(data).journal
