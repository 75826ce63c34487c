"""DuckDB SQL reference queries for the shop jobs, run against the input tables."""

from tillhouse.plans.sql_parts import distinct_events_sql


def _format_iso_timestamp(expr: str) -> str:
    return f"replace(strftime({expr}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"


STOREFRONT_LISTING = """
SELECT p.entry_id AS product_id, row_number() OVER (ORDER BY p.created_at, p.entry_id) AS position, p.name,
    coalesce(c.name, '') AS category_name, coalesce(nullif(p.description, ''), 'No description') AS description,
    '₹ ' || p.price::VARCHAR AS price_text, p.stock, coalesce(p.stock > 0, false) AS in_stock
FROM shop_catalog p LEFT JOIN shop_catalog c ON c.kind = 'category' AND c.entry_id = p.category_id
WHERE p.kind = 'product'"""

ORDER_LINES = """
WITH items AS (
    SELECT order_id, generate_subscripts(order_items, 1) AS line_no, unnest(order_items) AS item FROM shop_orders)
SELECT order_id, line_no, item.product_id AS product_id, item.quantity AS quantity,
    CASE WHEN entry_id IS NULL THEN 'missing_product' ELSE 'ok' END AS outcome, name, price,
    price::DECIMAL(38, 2) * item.quantity AS line_total
FROM items LEFT JOIN shop_catalog ON kind = 'product' AND entry_id = item.product_id"""

CUSTOMER_ORDER_HISTORY = f"""
SELECT order_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS position,
    left(order_id, 8) AS short_id, status,
    CASE WHEN count(name || quantity) = count(line_no)
        THEN coalesce(string_agg(name || ' x' || quantity, ', ' ORDER BY line_no), '') END AS summary,
    CASE WHEN count(line_total) = count(line_no) THEN coalesce(sum(line_total), 0) END AS subtotal
FROM shop_orders LEFT JOIN ({ORDER_LINES}) USING (order_id) GROUP BY order_id, user_id, created_at, status"""

PAYMENT_ORDER_MATCH = f"""
SELECT seq, reference, count(order_id) OVER (PARTITION BY seq) AS candidates,
    order_id, o.user_id AS order_user_id, status
FROM {distinct_events_sql("shop_events", "view_payment")} LEFT JOIN shop_orders o ON payment_reference = reference
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY created_at, order_id) = 1"""

SHOP_STATE_EXPORT = f"""
SELECT 'users' AS section, username AS record_key, full_name AS name, NULL::VARCHAR AS amount_text,
    NULL::BIGINT AS item_count, NULL::VARCHAR AS created_text, {_format_iso_timestamp("locked_until")} AS locked_text
FROM accounts
UNION ALL
SELECT 'categories', entry_id, name, NULL, NULL, {_format_iso_timestamp("created_at")}, NULL
FROM shop_catalog WHERE kind = 'category'
UNION ALL
SELECT 'products', entry_id, name, price::VARCHAR, NULL, {_format_iso_timestamp("created_at")}, NULL
FROM shop_catalog WHERE kind = 'product'
UNION ALL
SELECT 'orders', order_id, NULL, subtotal::VARCHAR, len(order_items), {_format_iso_timestamp("created_at")}, NULL
FROM shop_orders JOIN ({CUSTOMER_ORDER_HISTORY}) USING (order_id)"""

FREQUENT_PRODUCT_BUNDLES = """
WITH baskets AS (SELECT * FROM shop_orders WHERE status IN ('paid', 'shipped')),
items AS (
    SELECT DISTINCT order_id, item.product_id AS id FROM (SELECT order_id, unnest(order_items) AS item FROM baskets)),
twos AS (
    SELECT order_id, a.id || ',' || b.id AS ids, b.id FROM items a JOIN items b USING (order_id) WHERE a.id < b.id),
threes AS (
    SELECT order_id, ids || ',' || b.id AS ids, b.id FROM twos a JOIN items b USING (order_id) WHERE a.id < b.id),
fours AS (
    SELECT order_id, ids || ',' || b.id AS ids FROM threes a JOIN items b USING (order_id) WHERE a.id < b.id)
SELECT ids AS product_ids, size::BIGINT AS size, count(*) AS orders,
    count(*) / (SELECT count(*) FROM baskets) AS support
FROM (SELECT ids, 2 AS size FROM twos UNION ALL SELECT ids, 3 FROM threes UNION ALL SELECT ids, 4 FROM fours)
GROUP BY ids, size HAVING count(*) >= 3"""

SHOP_ADMIN_LISTS = f"""
WITH records AS (
    SELECT 'categories' AS section, created_at, entry_id AS record_key, name AS label, description AS detail
    FROM shop_catalog WHERE kind = 'category'
    UNION ALL BY NAME
    SELECT 'orders' AS section, created_at, order_id AS record_key, '#' || short_id AS label, summary AS detail,
        status, subtotal
    FROM ({CUSTOMER_ORDER_HISTORY}) JOIN (SELECT order_id, created_at FROM shop_orders) USING (order_id)
    UNION ALL BY NAME
    SELECT 'users' AS section, created_at, username AS record_key, full_name AS label, role AS detail FROM accounts)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY created_at NULLS LAST, record_key) AS position,
    record_key, label, detail, status, subtotal
FROM records"""

STORED_STATE_INTEGRITY_AUDIT = """
WITH items AS (
    SELECT order_id, unnest(order_items).product_id AS product_id, generate_subscripts(order_items, 1) AS item_no
    FROM shop_orders)
SELECT 'missing_email' AS rule, user_id::VARCHAR AS record_key, 0::BIGINT AS item_no, email AS value
FROM accounts WHERE email IS NULL
UNION ALL SELECT 'shared_email', user_id::VARCHAR, 0, email
FROM accounts QUALIFY count(email) OVER (PARTITION BY email) > 1
UNION ALL SELECT 'unknown_author', post_id::VARCHAR, 0, author_id::VARCHAR
FROM blog_posts ANTI JOIN accounts ON author_id = user_id WHERE author_id IS NOT NULL
UNION ALL SELECT 'unknown_category', p.entry_id, 0, p.category_id
FROM shop_catalog p ANTI JOIN shop_catalog c ON c.entry_id = p.category_id AND c.kind = 'category'
WHERE p.kind = 'product'
UNION ALL SELECT 'unknown_user', order_id, 0, user_id::VARCHAR FROM shop_orders ANTI JOIN accounts USING (user_id)
UNION ALL SELECT 'bad_status', order_id, 0, status
FROM shop_orders WHERE status NOT IN ('created', 'paid', 'failed', 'shipped')
UNION ALL SELECT 'shared_reference', order_id, 0, payment_reference
FROM shop_orders QUALIFY count(payment_reference) OVER (PARTITION BY payment_reference) > 1
UNION ALL SELECT 'empty_order', order_id, 0, NULL FROM shop_orders WHERE len(order_items) = 0
UNION ALL SELECT 'unknown_product', order_id, item_no, product_id
FROM items ANTI JOIN shop_catalog ON entry_id = product_id AND kind = 'product'"""
