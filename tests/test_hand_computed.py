"""Tests that check reports on small synthetic datasets against hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support.datasets import START, make_event_log
from tests.support.expected import JOBS

ACCOUNTS = [
    {"user_id": 1, "username": "boss", "role": "admin"},
    {"user_id": 2, "username": "ann", "role": "Admin"},
]

POSTS = [
    {
        "post_id": post_id,
        "title": title,
        "author_id": 2,
        "status": "published",
        "is_deleted": deleted,
        "views": views,
    }
    | {"created_at": START - timedelta(days=post_id), "tags": tags}
    for post_id, title, deleted, views, tags in [
        (1, "new", False, None, ["a", "a", "b"]),
        (2, "old", False, 7, ["a"]),
        (3, "gone", True, 100, ["a"]),
    ]
]
VISITS = make_event_log(
    {
        "kind": "comment",
        "post_id": 1,
        "content": " second ",
        "ts": START + timedelta(hours=13),
    },
    {
        "kind": "comment",
        "post_id": 1,
        "content": "first",
        "ts": START + timedelta(minutes=5),
    },
    {"kind": "comment", "post_id": 1, "content": " "},
    {"kind": "comment", "post_id": 3, "content": "too late"},
    {"kind": "view", "post_id": 2},
)

SALES = [
    {
        "sale_id": "s",
        "sale_date": sale_date,
        "product": product,
        "category": "Home",
        "quantity": quantity,
    }
    | {"revenue": Decimal(revenue), "customer_id": customer, "region": region}
    for sale_date, product, quantity, revenue, customer, region in [
        (date(2024, 1, 1), "Mug", 5, 10, "x", "North"),
        (date(2024, 1, 2), "Pan", 1, 50, "y", "South"),
        (date(2024, 4, 1), "Mug", 2, 20, "x", "North"),
        (date(2024, 4, 1), None, 1, 20, "z", None),
        (date(2024, 4, 9), "Pan", 1, -50, "y", "South"),
    ]
]


@pytest.fixture
def run(spark, folder):
    return lambda job, **tables: sorted(
        map(tuple, JOBS[job](spark, folder(**tables)).collect())
    )


def test_region_shares_include_null_region_sales_in_total(run):
    assert run("region_revenue", sale_records=SALES) == [
        ("North", 2, 30, 30.0),
        ("South", 1, 50, 50.0),
    ]


def test_refunds_do_not_count_toward_retention(run):
    assert run("customer_retention_cohorts", sale_records=SALES) == [
        ("2024-01", 0, 2, 2, 100.0, 60),
        ("2024-01", 3, 1, 2, 50.0, 20),
        ("2024-04", 0, 1, 1, 100.0, 20),
    ]


def test_sales_dashboard_returns_all_nine_series(run):
    charts = {}
    for chart, _, label, value in run("sales_dashboard_series", sale_records=SALES):
        charts.setdefault(chart, []).append((label, value))
    assert charts == {
        "product_revenue": [("Pan", 50), ("Mug", 30)],
        "product_quantity": [("Mug", 7), ("Pan", 1)],
        "category_revenue": [("Home", 100)],
        "region_revenue": [("South", 50), ("North", 30)],
        "monthly_revenue": [("2024-01", 60), ("2024-04", 40)],
        "monthly_sales": [("2024-01", 2), ("2024-04", 2)],
        "monthly_average": [("2024-01", 30), ("2024-04", 20)],
        "quarterly_revenue": [("2024Q1", 60), ("2024Q2", 40)],
        "weekday_revenue": [("Monday", 50), ("Tuesday", 50)],
    }


def test_margin_report_ranks_products_within_category(run):
    products = [
        {"product_id": n, "sku": f"S{n}", "category": "c", "cost_price": Decimal(3)}
        for n in (1, 2, 3)
    ]
    sales = [(1, "2", "2.00"), (2, "4", "5"), (2, "-1", "5"), (2, "many", "5")]
    forms = make_event_log(
        *(
            {"kind": "sale", "product_id": n, "quantity": qty, "unit_price": price}
            for n, qty, price in sales
        )
    )
    assert run(
        "inventory_margin_report",
        inventory_products=products,
        inventory_forms=forms + forms[:1],
    ) == [
        (1, "S1", "c", 2, 4, -2, -50.0, 3),
        (2, "S2", "c", 3, 15, 6, 40.0, 1),
        (3, "S3", "c", 0, 0, 0, None, 2),
    ]


def test_tags_count_each_visible_post_once(run):
    assert run("tag_engagement", blog_posts=POSTS, blog_requests=VISITS) == [
        ("a", 2, 11, 2, 2),
        ("b", 1, 3, 2, 1),
    ]


def test_dashboard_counts_views_of_soft_deleted_posts_without_listing_them(run):
    assert run("blog_admin_dashboard", blog_posts=POSTS, blog_requests=VISITS) == [
        (1, 1, "new", None, "published", None, 2, 2, 107, 2),
        (2, 2, "old", None, "published", 7, 0, 2, 107, 2),
    ]


def test_threads_are_ordered_by_timestamp_and_skip_blank_comments(run):
    assert run(
        "comment_threads", blog_posts=POSTS, blog_requests=VISITS + VISITS[:1]
    ) == [
        (1, 1, 2, "first", "January 01, 2025 12:05 AM", 2),
        (1, 2, 1, "second", "January 01, 2025 01:00 PM", 2),
    ]


def test_permission_audit_requires_ownership_or_exact_admin_role(run):
    blog = [
        ("edit", 2, 1),
        ("delete", 1, 9),
        ("edit", None, 1),
        ("dashboard", 2, None),
        ("view", 2, 1),
    ]
    auth = [
        ("delete_user", 1, "boss"),
        ("delete_user", 1, "ann"),
        ("signup", None, "new"),
        ("signup", 2, "new"),
    ]
    audit = run(
        "permission_audit",
        accounts=ACCOUNTS,
        blog_posts=POSTS,
        blog_requests=make_event_log(
            *(
                {"kind": kind, "user_id": user, "post_id": post}
                for kind, user, post in blog
            )
        ),
        shop_events=make_event_log(
            *({"kind": "confirm", "user_id": user} for user in (1, 2)),
            {"kind": "add", "user_id": 2},
        ),
        auth_events=make_event_log(
            *(
                dict(zip(("kind", "actor_id", "username"), event), role="admin")
                for event in auth
            )
        ),
    )
    assert [outcome for *_, outcome in audit] == [
        *["denied", "allowed", "allowed", "denied"],
        *["allowed", "not_found", "denied", "denied"],
        *["allowed", "denied"],
    ]


def test_duplicate_payment_reference_matches_oldest_order(run):
    orders = [
        {
            "order_id": order_id,
            "user_id": age_days,
            "status": "paid",
            "payment_reference": reference,
        }
        | {"created_at": START - timedelta(days=age_days)}
        for order_id, age_days, reference in [
            ("a", 1, "r"),
            ("b", 2, "r"),
            ("c", 3, None),
        ]
    ]
    views = make_event_log(
        *(
            {"kind": "view_payment", "reference": reference}
            for reference in ("r", "R", None)
        )
    )
    assert run("payment_order_match", shop_orders=orders, shop_events=views) == [
        (1, "r", 2, "b", 2, "paid"),
        (2, "R", 0, None, None, None),
        (3, None, 0, None, None, None),
    ]


def test_loan_lookup_returns_first_book_with_matching_isbn(run):
    books = (
        {"kind": "add_book", "isbn": "1", "title": title, "author": "A"}
        for title in ("First", "Second")
    )
    entries = make_event_log(
        *books, {"kind": "borrow", "isbn": "1"}, {"kind": "return", "isbn": "2"}
    )
    assert run("library_book_lookup", console_entries=entries) == [
        (3, "borrow", "1", True, "First", "A"),
        (4, "return", "2", False, None, None),
    ]
