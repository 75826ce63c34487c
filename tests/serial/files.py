from __future__ import annotations

import csv
import io
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

from tests.serial.reading import (
    nullify_unless,
    round_to_cents,
    integer,
    parse_iso_time,
    money,
)

TITLES = "Sale_ID Date Product Category Quantity Unit_Price Revenue Customer_ID Region".split()
SALE_COLUMNS = "sale_id sale_date product category quantity unit_price revenue customer_id region".split()


def parse_csv_records(content):
    """Parse CSV content into non-empty records, or return None if the quoting is malformed."""
    try:
        return [
            record
            for record in csv.reader(io.StringIO(content, newline=""), strict=True)
            if record
        ]
    except csv.Error:
        return None


def real_date(text):
    timestamp = parse_iso_time(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
    return timestamp and timestamp.date()


def parse_sales_records(content):
    """Parse a sales CSV into typed records and a list of (record number, reason) errors."""
    rows = parse_csv_records(content)
    header, *records = rows or [[]]
    if set(TITLES) - set(header):
        return [], [(None, "broken_quoting" if rows is None else "missing_column")]
    parsers = {
        "sale_date": real_date,
        "quantity": integer,
        "unit_price": money,
        "revenue": money,
    }
    sales, errors = [], []
    for record_no, record in enumerate(records, 1):
        fields = {
            column: text
            for column, text in zip(header, record)
            if text not in ("", "NA", "N/A", "NaN", "null")
        }
        raw_values = {
            name: fields[column]
            for name, column in zip(SALE_COLUMNS, TITLES)
            if column in fields
        }
        parsed_values = {
            name: parsers.get(name, str)(text) for name, text in raw_values.items()
        }
        errors += [(record_no, "surplus_field")] * (len(record) > len(header))
        errors += [
            (record_no, f"unreadable_{name}")
            for name, value in parsed_values.items()
            if value is None
        ]
        sales.append(dict.fromkeys(SALE_COLUMNS) | parsed_values)
    return sales, errors


def sales_csv_ingest(data):
    for file in data.rows("stored_files", "sales_csv"):
        sales, errors = parse_sales_records(file.content)
        for record_no, sale in enumerate(sales, 1):
            if (sale["revenue"] or 0) > 0 and not errors:
                yield {"file_id": file.file_id, "record_no": record_no, **sale}


def sales_file_audit(data):
    for file in data.rows("stored_files", "sales_csv"):
        sales, errors = parse_sales_records(file.content)
        counts = {
            "records": len(sales),
            "dropped": sum((sale["revenue"] or 0) <= 0 for sale in sales),
        }
        record_no, reason = errors[0] if errors else (None, None)
        yield {
            "file_id": file.file_id,
            **counts,
            "record_no": record_no,
            "reason": reason,
        }


def sales_analysis_report(data):
    sales = list(sales_csv_ingest(data))
    if not sales:
        return
    product_revenue = Counter()
    monthly_revenue = Counter()
    for sale in sales:
        product_revenue[sale["product"]] += sale["revenue"]
        monthly_revenue[sale["sale_date"] and f"{sale['sale_date']:%Y-%m}"] += sale[
            "revenue"
        ]
    total_revenue = product_revenue.total()
    dates = [sale["sale_date"] for sale in sales if sale["sale_date"]]
    del product_revenue[None], monthly_revenue[None]
    top_products = sorted(
        product_revenue, key=lambda name: (-product_revenue[name], name)
    )[:10]
    sections = {
        "summary": [
            f"Total Revenue: ${total_revenue:,}",
            f"Total Transactions: {len(sales):,}",
            f"Average Transaction Value: ${round_to_cents(total_revenue / len(sales))}",
            *([f"Date Range: {min(dates)} to {max(dates)}"] if dates else []),
        ],
        "products": [
            f"{rank}. {name}: ${product_revenue[name]:,}"
            for rank, name in enumerate(top_products, 1)
        ],
        "months": [
            f"{month}: ${monthly_revenue[month]:,}" for month in sorted(monthly_revenue)
        ],
    }
    for section, lines in sections.items():
        yield from (
            {"section": section, "position": position, "line": line}
            for position, line in enumerate(lines, 1)
        )


def expense_ledger_scan(data):
    for file in data.rows("stored_files", "expense_csv"):
        for record_no, record in enumerate(parse_csv_records(file.content) or [], 1):
            fields = zip(
                ("date_text", "amount_text", "category", "note"),
                record if len(record) == 4 else [None] * 4,
            )
            yield {
                "file_id": file.file_id,
                "record_no": record_no,
                "field_count": len(record),
                **dict(fields),
            }


def expense_tracker_report(data):
    amounts_by_month = defaultdict(list)
    for record in expense_ledger_scan(data):
        if record["field_count"] == 4:
            amounts_by_month[record["date_text"][:7]].append(
                money(record["amount_text"])
            )
    for entry in data.log("console_entries", "add_expense"):
        amounts_by_month[f"{entry.ts:%Y-%m}"].append(money(entry.amount))
    for month, amounts in amounts_by_month.items():
        yield {
            "month": month,
            "entries": len(amounts),
            "total": sum(filter(None, amounts)),
            "bad_amounts": amounts.count(None),
        }


def ledger_report(records):
    columns = ("date_text", "amount_text", "category", "note")
    monthly_totals = Counter()
    rows = [
        {
            "record_no": record_no,
            **dict(zip(columns, record)),
            "month": record[0][:7],
            "amount": money(record[1]),
        }
        for record_no, record in enumerate(records, 1)
        if len(record) == 4
    ]
    for row in rows:
        monthly_totals[row["month"]] += row["amount"] or 0
    return [row | {"month_total": monthly_totals[row["month"]]} for row in rows]


def as_object(value):
    return defaultdict(lambda: None, value if isinstance(value, dict) else {})


def document(content):
    try:
        return as_object(json.loads(content))
    except ValueError:
        return as_object(None)


def weather_response_ingest(data):
    for file in data.rows("stored_files", "weather"):
        response = document(file.content)
        main = as_object(response["main"])
        conditions = response["weather"]
        description = as_object(conditions[0] if conditions else None)["description"]
        observation = {
            "city": response["name"],
            "country": as_object(response["sys"])["country"],
            "temperature": (
                float(main["temp"]) if type(main["temp"]) in (int, float) else None
            ),
            "humidity": main["humidity"] if type(main["humidity"]) is int else None,
            "condition": description
            and re.sub(r"[^\W\d_]+", lambda match: match[0].capitalize(), description),
        }
        outcome = "incomplete" if None in observation.values() else "ok"
        if response["cod"] != 200:
            outcome = "malformed" if response["cod"] is None else "not_found"
        yield {
            "file_id": file.file_id,
            "outcome": outcome,
            **nullify_unless(observation, outcome == "ok"),
        }


def members(data, section):
    for file in data.rows("stored_files", "shop_state"):
        snapshot = document(file.content)
        for key, record in as_object(snapshot[section]).items():
            yield file.file_id, key, as_object(record), snapshot


def times(record):
    return {name: parse_iso_time(record[name]) for name in ("created_at", "updated_at")}


def shop_catalog_import(data):
    for section in ("categories", "products"):
        for file_id, key, record, _ in members(data, section):
            product_fields = {
                "price": money(str(record["price"])),
                "stock": integer(str(record["stock"])),
                "category_id": record["category_id"],
                "metadata": ";".join(
                    f"{name}={value}"
                    for name, value in sorted(as_object(record["metadata"]).items())
                ),
            }
            required = [
                record["id"],
                record["name"],
                *times(record).values(),
                *(product_fields.values() if section == "products" else []),
            ]
            values = {
                "name": record["name"],
                "description": record["description"] or "",
            }
            values |= nullify_unless(product_fields, section == "products") | times(
                record
            )
            outcome = "invalid" if None in required else "ok"
            audit_fields = {
                "file_id": file_id,
                "section": section,
                "record_key": key,
                "outcome": outcome,
            }
            yield audit_fields | nullify_unless(values, outcome == "ok")


def shop_orders_import(data):
    for file_id, key, order, snapshot in members(data, "orders"):
        items = [as_object(item) for item in order["items"] or []]
        products = as_object(snapshot["products"])
        prices = [
            money(str(as_object(products[item["product_id"]])["price"]))
            for item in items
        ]
        required = [
            order["id"],
            order["user_id"],
            order["items"],
            order["status"],
            *times(order).values(),
        ]
        subtotal = None
        if None in required or any(
            item["product_id"] is None or type(item["quantity"]) is not int
            for item in items
        ):
            outcome = "invalid"
        elif None in prices:
            outcome = "missing_product"
        elif order["status"] not in ("created", "paid", "failed", "shipped"):
            outcome = "bad_status"
        else:
            outcome = "ok"
            subtotal = sum(
                (item["quantity"] * price for item, price in zip(items, prices)),
                Decimal(0),
            )
        values = {
            name: order[name] for name in ("user_id", "status", "payment_reference")
        }
        values |= {"item_count": len(items), "subtotal": subtotal} | times(order)
        yield {
            "file_id": file_id,
            "record_key": key,
            "outcome": outcome,
        } | nullify_unless(values, outcome == "ok")


def shop_users_import(data):
    for file_id, key, user, _ in members(data, "users"):
        role = (
            user["role"]
            if user["role"] in ("admin", "support", "fulfillment")
            else "customer"
        )
        values = {name: user[name] for name in ("id", "username", "full_name")}
        has_required_fields = None not in values.values()
        values |= {
            "role": role,
            "active": True if user["active"] is None else user["active"],
            "shipping_address": (
                (user["shipping_address"] or "") if role == "customer" else None
            ),
            "failed_attempts": (
                0 if user["failed_attempts"] is None else user["failed_attempts"]
            ),
            "locked_until": parse_iso_time(user["locked_until"]),
        }
        has_valid_types = (
            type(values["active"]) is bool and type(values["failed_attempts"]) is int
        )
        is_valid = (
            has_required_fields
            and has_valid_types
            and bool(user["locked_until"]) == bool(values["locked_until"])
        )
        yield {
            "file_id": file_id,
            "record_key": key,
            "outcome": "ok" if is_valid else "invalid",
        } | nullify_unless(values, is_valid)
