"""DuckDB SQL equivalents of the inventory jobs, run against the input tables."""

from tillhouse.plans.sql_parts import integer, distinct_events_sql, money, strip_sql


def _or_zero(expr: str) -> str:
    return f"coalesce(nullif({expr}, ''), '0')"


_FORMS = f"""cleaned AS (
    SELECT seq, ts, kind, product_id, {strip_sql("sku")} AS sku, {strip_sql("name")} AS name,
        {strip_sql("category")} AS category, {money(_or_zero("cost_price"))} AS cost_price,
        {money(_or_zero("selling_price"))} AS selling_price, {integer(_or_zero("quantity"))} AS quantity
    FROM {distinct_events_sql("inventory_forms", "create", "update")}
), forms AS (
    SELECT *, CASE WHEN cost_price IS NULL OR selling_price IS NULL OR quantity IS NULL THEN 'bad_number'
        WHEN sku = '' OR name = '' THEN 'missing_text' ELSE 'ok' END AS outcome
    FROM cleaned)"""

_STOCK_MOVEMENTS = f"""moves AS (
    SELECT * FROM (
        SELECT seq, ts, kind, product_id, {integer("quantity")} AS quantity, {money("unit_price")} AS unit_price
        FROM {distinct_events_sql("inventory_forms", "sale", "set", "adjust")})
    WHERE quantity IS NOT NULL AND (kind <> 'sale' OR unit_price IS NOT NULL))"""

_REMAINING_PRODUCTS = """remaining AS (
    SELECT * FROM inventory_products p
    WHERE NOT EXISTS (SELECT 1 FROM inventory_forms f WHERE f.kind = 'delete' AND f.product_id = p.product_id))"""

STOCK_LEDGER = f"""
WITH {_STOCK_MOVEMENTS}, counted AS (
    SELECT *, count(*) FILTER (kind = 'set') OVER (PARTITION BY product_id ORDER BY seq) AS counts
    FROM moves JOIN inventory_products USING (product_id) WHERE stock_quantity IS NOT NULL
), balances AS (
    SELECT *, (CASE WHEN counts = 0 THEN stock_quantity ELSE 0 END
        + sum(CASE WHEN kind = 'sale' THEN -quantity ELSE quantity END)
            OVER (PARTITION BY product_id, counts ORDER BY seq))::BIGINT AS balance
    FROM counted)
SELECT seq, product_id, kind, ts,
    balance - coalesce(lag(balance) OVER (PARTITION BY product_id ORDER BY seq), stock_quantity) AS change, balance
FROM balances"""

STOCK_BALANCE = f"""
SELECT product_id, coalesce(arg_max(balance, seq), p.stock_quantity) AS stock_quantity,
    coalesce(arg_max(ts, seq), p.stock_updated_at) AS stock_updated_at
FROM inventory_products p LEFT JOIN ({STOCK_LEDGER}) USING (product_id) WHERE p.stock_quantity IS NOT NULL
GROUP BY product_id, p.stock_quantity, p.stock_updated_at"""

_PRODUCTS_WITH_STOCK = f"""{_REMAINING_PRODUCTS}, stocked AS (
    SELECT remaining.*, coalesce(closing.stock_quantity, 0) AS quantity
    FROM remaining LEFT JOIN ({STOCK_BALANCE}) closing USING (product_id))"""

INVENTORY_REPORT = f"""
WITH {_PRODUCTS_WITH_STOCK}
SELECT product_id, row_number() OVER (ORDER BY name, product_id) AS position, sku, name, category, cost_price,
    selling_price, quantity
FROM stocked"""

LOW_STOCK_REPORT = f"""
WITH {_PRODUCTS_WITH_STOCK}
SELECT product_id, row_number() OVER (ORDER BY name, product_id) AS position, sku, name, quantity
FROM stocked WHERE quantity <= 5"""

PRODUCT_FORMS_VALIDATE = f"""
WITH {_FORMS} SELECT seq, kind, outcome, sku, name, category, cost_price, selling_price, quantity FROM forms"""

PRODUCT_BULK_INSERT = f"""
WITH {_FORMS}, inserted AS (
    SELECT * FROM forms WHERE kind = 'create' AND outcome = 'ok' AND sku NOT IN (SELECT sku FROM inventory_products)
    QUALIFY seq = min(seq) OVER (PARTITION BY sku))
SELECT sku, product_id, NULL::BIGINT AS create_seq, name, category, cost_price, selling_price,
    stock_quantity, created_at
FROM inventory_products
UNION ALL
SELECT sku, (SELECT greatest(max(product_id), 0) FROM inventory_products) + row_number() OVER (ORDER BY seq), seq,
    name, category, cost_price, selling_price, quantity, ts
FROM inserted"""

PRODUCT_BULK_UPDATE = f"""
WITH {_FORMS}, {_REMAINING_PRODUCTS}, candidates AS (
    SELECT * FROM forms
    WHERE kind = 'update' AND outcome = 'ok' AND product_id IN (SELECT product_id FROM inventory_products)
    QUALIFY seq = max(seq) OVER (PARTITION BY product_id)
), winners AS (
    SELECT c.* FROM candidates c LEFT JOIN inventory_products holder USING (sku)
    WHERE holder.product_id = c.product_id OR holder.product_id IS NULL
        AND NOT EXISTS (SELECT 1 FROM candidates rival WHERE rival.sku = c.sku AND rival.seq < c.seq))
SELECT product_id, coalesce(w.sku, p.sku) AS sku, coalesce(w.name, p.name) AS name,
    coalesce(w.category, p.category) AS category, coalesce(w.cost_price, p.cost_price) AS cost_price,
    coalesce(w.selling_price, p.selling_price) AS selling_price, stock_quantity, w.seq IS NOT NULL AS updated
FROM remaining p LEFT JOIN winners w USING (product_id)"""

INVENTORY_SALES_HISTORY = f"""
WITH {_STOCK_MOVEMENTS}, {_REMAINING_PRODUCTS}
SELECT seq, row_number() OVER (ORDER BY ts DESC, seq) AS position, product_id, sku, name, quantity, unit_price,
    quantity * unit_price::DECIMAL(38, 2) AS total_price, ts AS sold_at
FROM moves JOIN remaining USING (product_id) WHERE kind = 'sale'"""

INVENTORY_MARGIN_REPORT = f"""
WITH {_STOCK_MOVEMENTS}, sold AS (
    SELECT p.product_id, sku, category, cost_price, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(quantity * unit_price::DECIMAL(38, 2)), 0) AS revenue
    FROM inventory_products p LEFT JOIN moves m ON m.product_id = p.product_id AND kind = 'sale' GROUP BY ALL
), earned AS (SELECT *, revenue - units * cost_price::DECIMAL(38, 2) AS margin FROM sold)
SELECT product_id, sku, category, units, revenue, margin,
    100 * margin::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_pct,
    row_number() OVER (PARTITION BY category ORDER BY margin DESC, product_id) AS category_rank
FROM earned"""
