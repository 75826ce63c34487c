"""Generate small random tables with conflicts, nulls, duplicates and edge-case strings.

All data is synthetic, including the names, tokens, hashes and corrupted files.
Keys are low-cardinality and skewed: the first value of each accounts for about a third of the rows.
"""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

# The logs span the spring daylight saving time gap in some time zones.
LOG_START = datetime(2025, 3, 9)
LAST_SEQ = 100_000

TEXTS = [
    "plain",
    "Plain",
    " plain\t",
    "",
    " ",
    "\xa0",
    None,
    "NA",
    'a,"b"',
    "line\nbreak\r\n",
    "é雲🌿",
    "\uffff",
    "a\\",
    "50%_",
]
NAMES = ["Mug", "mug", "Pen, red", " Mug", "Élan", "雲"]
INTEGERS = ["1", "2", "3", "7", "12", "-4", "0", " 5\xa0", "+6", "007"]
DECIMALS = [
    "1.50",
    "19.995",
    "-0.005",
    "2e1",
    ".5",
    "3.",
    "\u20032.25 ",
    "0",
    "999999999.99",
]
INVALID_NUMBERS = [
    "",
    " ",
    None,
    "2.0",
    "1,299.00",
    "$5",
    "NaN",
    "1_000",
    "1e9",
    "1000000000",
    "٣",
    "1\n2",
]
SCHEDULES = [
    None,
    None,
    "",
    " ",
    "2025-01-01",
    "2030-01-01T10:00",
    " 2025-03-09 02:30:15 ",
    "2025-02-30",
    "2025",
    "2025-01-01T25:00",
]
ISO_TIMES = [
    "2024-03-10T02:30:00+00:00",
    "2024-05-01T23:59:59.250000-05:30",
    "2024-01-01T00:00:00",
    "2024-01-01T10:00:00Z",
]
SALES_HEADER = [
    "Sale_ID",
    "Date",
    "Product",
    "Category",
    "Quantity",
    "Unit_Price",
    "Revenue",
    "Customer_ID",
    "Region",
]


class MessyDataGenerator:
    """Generate reproducible input tables from a single seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.free_seqs = self.random.sample(range(LAST_SEQ), 10_000)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "sale_records": self.with_copies(
                [self.sale(index) for index in range(500)]
            ),
            "stored_files": self.stored_files(),
            "console_entries": self.log(700, self.console_entry),
            "inventory_products": [
                self.inventory_product(product_id) for product_id in range(1, 25)
            ],
            "inventory_forms": self.log(900, self.inventory_form),
            "blog_posts": [self.post(post_id) for post_id in range(1, 41)],
            "blog_requests": self.log(1200, self.blog_request),
            "accounts": [self.account(user_id) for user_id in range(1, 13)],
            "auth_events": self.log(1500, self.auth_event),
            "shop_catalog": [
                self.catalog_entry(f"{prefix}{n}")
                for prefix, count in (("c", 4), ("p", 12))
                for n in range(count)
            ],
            "shop_orders": [self.order(index) for index in range(120)],
            "shop_events": self.log(1500, self.shop_event),
            "shop_requests": self.log(1500, self.shop_request),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, common_value, *rare_values):
        return common_value if self.random.random() < 0.85 else self.pick(*rare_values)

    def kind(self, **weights: int) -> str:
        return self.random.choices(list(weights), list(weights.values()))[0]

    def key(self, cardinality: int, prefix: str | None = None):
        """Return a skewed, nullable key: a 1-based integer, or ``prefix`` followed by a 0-based index."""
        if self.random.random() < 0.04:
            return None
        index = 0 if self.random.random() < 0.33 else self.random.randrange(cardinality)
        return index + 1 if prefix is None else f"{prefix}{index}"

    def flag(self) -> bool | None:
        return self.pick(True, False, None)

    def money(self) -> Decimal:
        return Decimal(self.pick(0, -300, 100, 100, 250, 1999, 123_456)).scaleb(-2)

    def past(self) -> datetime:
        return datetime(2024, 3, 10, 2, 30) + timedelta(
            hours=self.pick(0, 0, 10, 22, 900), microseconds=self.pick(0, 250)
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def log(self, num_events: int, make_event: Callable[[float], dict]) -> list[dict]:
        rows = []
        for seq in [self.free_seqs.pop() for _ in range(num_events)]:
            ts = LOG_START + timedelta(
                minutes=seq // 100 + self.pick(0, 0, 0, -20),
                microseconds=self.mostly(0, 500),
            )
            rows.append({"seq": seq, "ts": ts, **make_event(seq / LAST_SEQ)})
        return self.with_copies(rows)

    def recent(self, prefix: str, progress: float, num_keys: int) -> str | None:
        """Return a key that is active near this position in the log, the hot key, or occasionally null."""
        active_key = f"{prefix}{int(progress * num_keys) + self.random.randrange(3)}"
        return self.pick(active_key, active_key, self.mostly(prefix, None))

    def sale(self, index: int) -> dict:
        return {
            "sale_id": self.mostly(f"S{index}", None, "", "S1"),
            "sale_date": self.mostly(
                date(
                    self.pick(2021, 2023, 2024),
                    self.pick(1, 2, 4, 12),
                    self.pick(1, 15, 28),
                ),
                None,
            ),
            "product": self.mostly(self.key(14, "item "), *TEXTS),
            "category": self.pick(*NAMES, None, ""),
            "quantity": self.mostly(self.pick(1, 2), None, -3),
            "unit_price": self.mostly(self.money(), None),
            "revenue": self.mostly(self.money(), None),
            "customer_id": self.mostly(self.key(30, "K"), ""),
            "region": self.pick("North", "north", "South ", "", None),
        }

    def stored_files(self) -> list[dict]:
        generators = {
            "sales_csv": self.sales_csv,
            "expense_csv": self.expense_csv,
            "weather": self.weather,
            "shop_state": self.snapshot,
        }
        kinds = [kind for _ in range(60) for kind in generators]
        return [
            {
                "file_id": file_id,
                "kind": kind,
                "saved_at": LOG_START,
                "content": self.damaged(generators[kind]()),
            }
            for file_id, kind in enumerate(kinds)
        ]

    def damaged(self, text: str) -> str:
        return self.mostly(
            text,
            "",
            text[: len(text) // 2],
            text + '"open',
            text + '\n"a"b',
            f"[{text}]",
        )

    def csv_text(self, records: list[list]) -> str:
        buffer = io.StringIO()
        newline = self.pick("\n", "\r\n")
        writer = csv.writer(
            buffer,
            lineterminator=newline,
            quoting=self.mostly(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
        )
        for record in records:
            buffer.write(self.mostly("", newline))
            writer.writerow(record)
        return buffer.getvalue().removesuffix(self.pick("", newline))

    def sales_csv(self) -> str:
        header = self.mostly(
            SALES_HEADER, SALES_HEADER[1:], [*SALES_HEADER, "Note"], SALES_HEADER[::-1]
        )
        records = []
        for _ in range(self.random.randrange(8)):
            fields = {
                "Date": self.mostly(f"2024-0{self.pick(1, 2, 5)}-28", "", "N/A"),
                "Quantity": self.mostly(self.pick(*INTEGERS), "null"),
                "Unit_Price": self.mostly(self.pick(*DECIMALS), "NaN"),
                "Revenue": self.mostly(self.pick(*DECIMALS), "NA", "0.004"),
            }
            if self.random.random() < 0.05:
                fields[self.pick(*fields)] = self.pick(
                    "2023-02-29", "2024-1-1", " ", "1,5"
                )
            record = [
                fields.get(column_name, self.pick(*TEXTS)) for column_name in header
            ]
            records.append(
                self.mostly(record, record[:-1], record[:3], record[:7], [*record, ""])
            )
        return self.csv_text([header, *records])

    def expense_csv(self) -> str:
        records = []
        for _ in range(self.random.randrange(6)):
            raw_date = self.mostly(
                "2024-05-06", "6/5/24", " 2024-05-06", "", "\ufeff2024", "#1", "a\r\nb"
            )
            record = [
                raw_date,
                self.pick(*DECIMALS, *INVALID_NUMBERS),
                self.pick(*TEXTS),
                self.pick(*TEXTS),
            ]
            records.append(self.mostly(record, record[:1], [*record, "more"]))
        return self.csv_text(records)

    def patchy(self, **fields) -> dict:
        """Return a JSON object with a few fields randomly dropped or set to null."""
        retained_fields = {
            name: value for name, value in fields.items() if self.random.random() > 0.03
        }
        return {
            name: value if self.random.random() > 0.02 else None
            for name, value in retained_fields.items()
        }

    def weather(self) -> str:
        conditions = [
            self.patchy(
                description=self.pick("sleet/snow MIX", "éclat d'été", "2nd 雲 front")
            ),
            7,
        ]
        response = self.patchy(
            weather=self.mostly(conditions, [], "none"),
            main=self.patchy(
                temp=self.mostly(self.pick(-3, 21.5), "21", True),
                humidity=self.mostly(40, 40.5, "40"),
            ),
            sys=self.mostly(self.patchy(country="XA"), "XA"),
            name=self.pick(*NAMES),
            cod=self.mostly(200, "200", 404, [200]),
        )
        return json.dumps(response)

    def snapshot(self) -> str:
        def make_timestamps() -> dict:
            return {
                "created_at": self.mostly(self.pick(*ISO_TIMES), "soon"),
                "updated_at": self.pick(*ISO_TIMES),
            }

        def make_entry(**extra) -> dict:
            return self.patchy(
                id="e",
                name=self.pick(*NAMES),
                description=self.pick(*TEXTS),
                **make_timestamps(),
                **extra,
            )

        def make_product() -> dict:
            price = self.mostly(self.pick(*DECIMALS, 4.5), "on request")
            stock = self.mostly(3, 2.5)
            return make_entry(
                price=price,
                stock=stock,
                category_id="c",
                metadata=self.pick({}, {"é": "1", "b": 'x"', "B": ""}),
            )

        def make_order() -> dict:
            items = [
                self.patchy(
                    product_id=f"k{self.pick(0, 1)}",
                    quantity=self.mostly(2, -1, 0, 1.5),
                )
                for _ in range(self.pick(0, 1, 3))
            ]
            status = self.mostly("paid", "Paid", "shipped")
            return self.patchy(
                id="o",
                user_id="u",
                items=items,
                status=status,
                payment_reference="R",
                subtotal="1.00",
                **make_timestamps(),
            )

        def make_user() -> dict:
            return self.patchy(
                id="u",
                username="ann",
                full_name=self.pick(*NAMES),
                _password_hash="made-up-hash",
                active=self.mostly(self.flag(), "yes"),
                role=self.pick("admin", "Admin", "customer", "support", 3),
                shipping_address="1 Test Row",
                failed_attempts=self.mostly(2, "2", 2.5),
                locked_until=self.pick(*ISO_TIMES, "", "never"),
            )

        def render_section(make_record: Callable[[], dict]) -> str:
            keys = ["k0", "k1", "", "k1", "k0"][: self.random.randrange(6)]
            return (
                "{"
                + ",\n".join(
                    f'"{key}": {json.dumps(self.mostly(make_record(), make_record(), None, 5))}'
                    for key in keys
                )
                + "}"
            )

        sections = {
            "users": make_user,
            "categories": make_entry,
            "products": make_product,
            "orders": make_order,
        }
        return (
            "{"
            + ",\n".join(
                f'"{name}": {render_section(factory)}'
                for name, factory in sections.items()
                if self.mostly(True, False)
            )
            + "}"
        )

    def console_entry(self, progress: float) -> dict:
        return {
            "kind": self.kind(
                add_book=2,
                add_member=2,
                borrow=8,
                add_expense=2,
                add_contact=3,
                find_contact=3,
                add_marks=2,
                **{"return": 8},
            ),
            "isbn": self.key(5 + int(progress * 10), "isbn-"),
            "member_id": self.key(3 + int(progress * 4), "m"),
            "marks": self.pick(
                "39",
                "40",
                "59",
                "60",
                "74",
                "75",
                "89",
                "90",
                "101",
                "-1",
                *INVALID_NUMBERS,
            ),
            "amount": self.pick(*DECIMALS, *INVALID_NUMBERS),
            "name": self.pick("Ann", self.pick(*TEXTS), self.pick(*TEXTS)),
            **{
                field: self.pick(*TEXTS)
                for field in ("title", "author", "phone", "category", "note")
            },
        }

    def inventory_product(self, product_id: int) -> dict:
        return {
            "product_id": product_id,
            "sku": f"SKU{product_id}",
            "name": self.pick(*NAMES),
            "category": self.pick("Tools", "Tools", "", None),
            "cost_price": self.money(),
            "selling_price": self.money(),
            "created_at": self.mostly(self.past(), None),
            "stock_quantity": self.pick(
                0, 5, 6, 20, -1, 8 if product_id == 1 else None
            ),
            "stock_updated_at": self.mostly(self.past(), None),
        }

    def inventory_form(self, progress: float) -> dict:
        kind = self.kind(create=4, update=30, delete=1, sale=30, set=8, adjust=20)
        sku = self.key(30 + int(progress * 30), "SKU")
        return {
            "kind": kind,
            "product_id": (
                self.random.randrange(2, 28) if kind == "delete" else self.key(28)
            ),
            "sku": sku and self.mostly(sku, f" {sku}\t", sku.lower(), " "),
            "name": self.mostly(self.pick(*NAMES), *TEXTS),
            "category": self.pick(*TEXTS),
            "quantity": self.mostly(self.pick(*INTEGERS), *INVALID_NUMBERS),
            **{
                field: self.mostly(self.pick(*DECIMALS), *INVALID_NUMBERS)
                for field in ("cost_price", "selling_price", "unit_price")
            },
        }

    def prose(self) -> str:
        words = [
            "Spark",
            "spark",
            "abc",
            "a_c",
            "50%",
            "É",
            "é",
            "c:\\dir",
            "a\nc",
            "🌿",
            "(x)",
            "x" * 199,
        ]
        return " ".join(self.random.choices(words, k=self.random.randrange(4)))

    def post(self, post_id: int) -> dict:
        return {
            "post_id": post_id,
            "title": self.prose(),
            "content": self.prose(),
            "author": self.pick("Ann", "", " ", None),
            "author_id": self.key(14),
            "status": self.pick(
                "published", "published", "draft", self.pick("PUBLISHED", "", None)
            ),
            "scheduled_for": self.pick(
                None, self.past(), datetime(2025, 1, 1), datetime(2030, 1, 1)
            ),
            "is_deleted": False if post_id == 1 else self.mostly(False, True, None),
            **{
                field: self.mostly(self.past(), None)
                for field in ("created_at", "updated_at")
            },
            "published_at": self.pick(None, None, self.past()),
            "views": self.pick(0, 3, 3, None),
            "category": self.pick("News", "news", "", None),
            "tags": self.pick(
                None, [], ["sql", "SQL", None, "sql"], ["é", "", "spark"]
            ),
        }

    def blog_request(self, progress: float) -> dict:
        kind = self.kind(
            view=15, comment=15, create=5, edit=25, delete=3, feed=15, dashboard=2
        )
        search_terms = [
            None,
            " ",
            "spark",
            " SPARK ",
            "a_c",
            "50%",
            "%",
            "_",
            "___",
            "é",
            "\\",
            "c:\\d",
            "a%c%k",
            "(x",
            "🌿",
            "_🌿",
            "k s",
            "nope",
        ]
        return {
            "kind": kind,
            "user_id": self.key(22),
            "post_id": (
                self.random.randrange(2, 60) if kind == "delete" else self.key(60)
            ),
            **{
                field: self.mostly(f" {field} {progress}\n", *TEXTS)
                for field in ("title", "content")
            },
            "author": self.pick(None, None, None, "", " ", " Bob "),
            "status": self.pick(
                None, None, "published", "draft", "draft", " published", ""
            ),
            "scheduled_for": self.pick(*SCHEDULES),
            "category": self.pick(*TEXTS),
            "tags": self.pick(
                None, " ", " Spark, spark,,SQL ", "É,\xa0new\t", f"t{int(progress * 5)}"
            ),
            "term": self.pick(*search_terms),
            "page": self.pick(None, -1, 0, 1, 2, 3, 2**63 - 1),
        }

    def account(self, user_id: int) -> dict:
        return {
            "user_id": user_id,
            "username": {11: "e3", 12: ""}.get(user_id, f"u{user_id - 1}"),
            "email": self.mostly(f"e{user_id - 1}", None, "", "e1"),
            "full_name": self.pick(*TEXTS),
            "role": (
                "admin"
                if user_id in (1, 12)
                else self.pick("admin", "Admin", "customer", "support", None)
            ),
            "active": True if user_id == 1 else self.mostly(True, False, None),
            "shipping_address": self.pick(*TEXTS),
            "failed_attempts": self.pick(0, 4, 9, -1, None),
            "locked_until": self.pick(
                None, self.past(), LOG_START + timedelta(hours=2, minutes=30)
            ),
            "created_at": self.mostly(self.past(), None),
        }

    def auth_event(self, progress: float) -> dict:
        kind = self.kind(
            signup=15,
            login=45,
            request=15,
            logout=3,
            reset_request=5,
            reset_use=6,
            unlock=1,
            delete_user=3,
        )
        username = self.key(80 if kind == "signup" else 18, "u")
        return {
            "kind": kind,
            "username": username
            and self.mostly(
                username, f" {username}", username.upper(), "", f"e{username[1:]}"
            ),
            "email": self.mostly(self.key(80, "e"), " ", " e40 "),
            "role": self.pick("admin", "customer", "chief", None),
            "password_given": self.mostly(True, False, None),
            "confirm_ok": self.mostly(True, False, None),
            "password_ok": self.pick(True, False, False, False, None),
            "token_id": self.recent("t", progress, 40),
            "actor_id": self.mostly(self.key(14), None),
        }

    def catalog_entry(self, entry_id: str) -> dict:
        entry = {
            "entry_id": entry_id,
            "kind": "category",
            "name": self.pick(*NAMES),
            "description": self.pick(*TEXTS),
        }
        entry |= {"created_at": self.past(), "updated_at": self.past()}
        product = {
            "price": self.mostly(self.money(), None),
            "stock": self.pick(0, 3, 9, 40, -2, None),
            "category_id": self.key(6, "c"),
        }
        if entry_id.startswith("p"):
            return (
                entry
                | product
                | {
                    "kind": "product",
                    "metadata": self.pick(None, "{}", '{"size": "2\\""}', "{broken"),
                }
            )
        return entry | self.pick({}, product)

    def order(self, index: int) -> dict:
        items = [
            {
                "product_id": self.key(14, "p"),
                "quantity": self.mostly(2, 1, -1, 0, None),
            }
            for _ in range(self.pick(0, 1, 2, 3, 5, 9))
        ]
        return {
            "order_id": f"{index * 7919 % 1000:03d}-order-id",
            "user_id": self.key(14) or 1,
            "order_items": items
            + self.mostly([], [None], [{"product_id": "c0", "quantity": 1}]),
            "status": self.pick("paid", "shipped", "paid", "created", "Paid"),
            "payment_reference": self.key(40, "r"),
            "created_at": self.past(),
            "updated_at": self.past(),
        }

    def shop_event(self, progress: float) -> dict:
        transaction_kind = self.kind(
            add=45, remove=8, restock=6, checkout=16, confirm=18
        )
        kind = self.mostly(
            transaction_kind,
            self.kind(
                view_payment=4,
                list_orders=1,
                create_category=4,
                delete_category=1,
                add_product=8,
                remove_product=1,
                register_method=3,
                remove_method=1,
            ),
        )
        return {
            "kind": kind,
            "user_id": self.key(16),
            "product_id": self.key(14, "p"),
            "quantity": self.mostly(self.pick(1, 1, 2, 3, 5), 0, -1, None),
            "method": self.pick(
                "card",
                "card",
                "cod",
                "cod",
                "upi",
                "bank_transfer",
                "wallet",
                self.pick("Card", None),
            ),
            "reference": self.recent("r", progress, 70),
            "code_ok": self.flag(),
            "transaction_id": self.pick(None, "", "T1"),
            "delivered": self.flag(),
            "category_id": self.key(6, "c"),
            "name": self.mostly(self.pick(*NAMES), None, ""),
            "price": self.mostly(self.money(), None),
            "initial_status": self.pick("pending", "success", "failed", "odd", None),
            "confirm_rule": self.pick("code", "always", "delivered", "none", None),
        }

    def shop_request(self, progress: float) -> dict:
        event = self.shop_event(progress)
        del event["user_id"]
        auth_kind = self.kind(
            login=30,
            logout=3,
            signup=8,
            unlock=3,
            delete_user=3,
            reset_request=4,
            reset_use=5,
        )
        return event | {
            "kind": self.pick(
                event["kind"], event["kind"], "view_payment", auth_kind, auth_kind
            ),
            "session_token": self.key(8),
            "username": self.key(16, "u"),
            "role": self.pick("admin", "customer", "Admin", None),
            "password_ok": self.flag(),
            "reset_token": self.key(3),
        }
