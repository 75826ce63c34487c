"""DuckDB SQL queries that reproduce the final results of streaming jobs from the input tables."""

from tillhouse.plans.blog.sql import POST_VIEW_COUNTS
from tillhouse.plans.inventory.sql import STOCK_LEDGER
from tillhouse.plans.sales.sql import MONTHLY_SUMMARY
from tillhouse.plans.sql_parts import distinct_events_sql, money

STREAM_MONTHLY_SALES = MONTHLY_SUMMARY

STREAM_VIEW_COUNTS = f"SELECT post_id, hits, views, updated_at AS last_hit_at FROM ({POST_VIEW_COUNTS}) WHERE hits > 0"

STREAM_EXPENSE_LEDGER = f"""
SELECT strftime(ts, '%Y-%m') AS month, count(*) AS entries, coalesce(sum(amount), 0) AS total,
    count(*) - count(amount) AS bad_amounts
FROM (SELECT ts, {money("amount")} AS amount FROM {distinct_events_sql("console_entries", "add_expense")}) GROUP BY ALL"""

STREAM_LOW_STOCK_ALERTS = f"""
SELECT seq, product_id, sku, ts, balance - change AS stock_before, balance AS stock_after
FROM ({STOCK_LEDGER}) JOIN inventory_products USING (product_id) WHERE balance - change > 5 AND balance <= 5"""
