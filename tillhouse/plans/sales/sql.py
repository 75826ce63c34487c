"""DuckDB SQL reference queries for the sales jobs, run against the input tables."""

_SALES = """sales AS (
    SELECT *, strftime(sale_date, '%Y-%m') AS year_month, year(sale_date) || 'Q' || quarter(sale_date) AS year_quarter
    FROM sale_records WHERE revenue > 0)"""
_TOTALS = "sum(revenue) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS quantity, count(sale_id) AS sales"
_TOTAL_REVENUE = "(SELECT sum(revenue) FROM sales)"
_MONTHS = f"""months AS (
    SELECT year_month, {_TOTALS}, avg(revenue) AS avg_transaction, avg(unit_price) AS avg_price
    FROM sales WHERE sale_date IS NOT NULL GROUP BY year_month)"""
_YEARS = f"""years AS (
    SELECT year(sale_date) AS year, {_TOTALS} FROM sales WHERE sale_date IS NOT NULL GROUP BY year(sale_date))"""


def _ranked(key: str, measure: str = "revenue") -> str:
    return f"""(
    SELECT row_number() OVER (ORDER BY {measure} DESC, {key}) AS rank, *
    FROM (SELECT {key}, {_TOTALS}, avg(unit_price) AS avg_price FROM sales WHERE {key} IS NOT NULL GROUP BY {key}))"""


def _trend(key: str) -> str:
    return f"""(
    SELECT *, CASE WHEN recent > baseline THEN 'increasing' ELSE 'decreasing' END AS trend,
        abs(100 * (recent - baseline)::DOUBLE / baseline::DOUBLE) AS trend_pct
    FROM (
        SELECT *, list_sum(list_reverse(totals)[1:3]) AS recent,
            list_sum(CASE WHEN months < 6 THEN totals[1:3] ELSE list_reverse(totals)[4:6] END) AS baseline
        FROM (
            SELECT subject, count(*) AS months, list(total ORDER BY year_month) AS totals,
                first(year_month ORDER BY total DESC, year_month) AS best_month
            FROM (
                SELECT {key} AS subject, year_month, sum(revenue) AS total
                FROM sales WHERE {key} IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
            GROUP BY subject)))"""


def _rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for ``scale * abs(numerator) / denominator``, rounded half up to an integer."""
    dividend = f"(abs({numerator}) * 100)::HUGEINT"
    divisor = f"({denominator} * 100)::HUGEINT"
    return f"(({dividend} * {2 * scale} + {divisor}) // (2 * {divisor}))::BIGINT"


def _format_dollars(numerator: str, denominator: str = "1") -> str:
    cents = _rounded_ratio(numerator, denominator, 100)
    return f"format('${{:,}}.{{:02d}}', {cents} // 100, {cents} % 100)"


def _format_percent(numerator: str, denominator: str) -> str:
    tenths = _rounded_ratio(numerator, denominator, 1000)
    sign = f"CASE WHEN {numerator} < 0 AND {tenths} > 0 THEN '-' ELSE '' END"
    return f"format('{{}}{{}}.{{}}%', {sign}, {tenths} // 10, {tenths} % 10)"


SALES_VALID_ROWS = "SELECT * FROM sale_records WHERE revenue > 0"

SALES_CALENDAR_TABLE = f"""
WITH {_SALES}
SELECT * EXCLUDE (year_month, year_quarter), year(sale_date) AS year, month(sale_date) AS month, year_month,
    monthname(sale_date) AS month_name, quarter(sale_date) AS quarter, year_quarter, dayname(sale_date) AS day_name
FROM sales"""

SALES_CSV_EXPORT = """
SELECT nullif(sale_id, '') AS sale_id, sale_date, nullif(product, '') AS product, nullif(category, '') AS category,
    quantity, unit_price, revenue, nullif(customer_id, '') AS customer_id, nullif(region, '') AS region
FROM sale_records"""

TOP_PRODUCTS_BY_REVENUE = f"""
WITH {_SALES} SELECT rank, product, revenue, quantity, sales FROM {_ranked("product")} WHERE rank <= 10"""

TOP_PRODUCTS_BY_QUANTITY = f"""
WITH {_SALES} SELECT rank, product, quantity, revenue, sales FROM {_ranked("product", "quantity")} WHERE rank <= 10"""

REGIONAL_TOP_PRODUCTS = f"""
WITH {_SALES}, products AS (
    SELECT region, year_quarter, product, {_TOTALS}
    FROM sales WHERE region IS NOT NULL AND sale_date IS NOT NULL GROUP BY region, year_quarter, product
), shares AS (
    SELECT *, 100 * revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY region, year_quarter))::DOUBLE AS share_pct
    FROM products)
SELECT region, year_quarter,
    row_number() OVER (PARTITION BY region, year_quarter ORDER BY revenue DESC, product) AS rank,
    product, revenue, quantity, sales, share_pct
FROM shares WHERE product IS NOT NULL QUALIFY rank <= 10"""

PRODUCT_CONCENTRATION_CURVE = f"""
WITH {_SALES}, curve AS (
    SELECT product, rank, revenue, sum(revenue) OVER (ORDER BY rank) AS cumulative_revenue FROM {_ranked("product")})
SELECT *, 100 * revenue::DOUBLE / {_TOTAL_REVENUE}::DOUBLE AS share_pct,
    100 * cumulative_revenue::DOUBLE / {_TOTAL_REVENUE}::DOUBLE AS cumulative_pct
FROM curve"""

CATEGORY_PERFORMANCE = f"""
WITH {_SALES}
SELECT category, rank, revenue, quantity, sales, avg_price,
    100 * revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS share_pct
FROM {_ranked("category")}"""

REGION_REVENUE = f"""
WITH {_SALES}
SELECT region, rank, revenue, 100 * revenue::DOUBLE / {_TOTAL_REVENUE}::DOUBLE AS share_pct FROM {_ranked("region")}"""

MONTHLY_SUMMARY = f"WITH {_SALES}, {_MONTHS} SELECT * FROM months"

MONTHLY_TRENDS = f"""
WITH {_SALES}, {_MONTHS}
SELECT *, 100 * (revenue - lag(revenue) OVER w)::DOUBLE / (lag(revenue) OVER w)::DOUBLE AS revenue_growth,
    100 * (sales - lag(sales) OVER w) / nullif(lag(sales) OVER w, 0) AS sales_growth,
    row_number() OVER (ORDER BY revenue DESC, year_month) = 1 AS is_best,
    row_number() OVER (ORDER BY revenue, year_month) = 1 AS is_worst,
    avg(revenue) OVER () AS avg_monthly_revenue
FROM months WINDOW w AS (ORDER BY year_month)"""

YEARLY_GROWTH = f"""
WITH {_SALES}, {_YEARS}
SELECT *, 100 * (revenue - lag(revenue) OVER w)::DOUBLE / (lag(revenue) OVER w)::DOUBLE AS growth_pct,
    year = max(year) OVER () AS is_latest
FROM years WINDOW w AS (ORDER BY year)"""

QUARTERLY_REVENUE = f"""
WITH {_SALES} SELECT year_quarter, sum(revenue) AS revenue FROM sales WHERE sale_date IS NOT NULL GROUP BY ALL"""

WEEKDAY_REVENUE = f"""
WITH {_SALES}
SELECT isodow(sale_date) AS weekday, dayname(sale_date) AS day_name, sum(revenue) AS revenue
FROM sales WHERE sale_date IS NOT NULL GROUP BY ALL"""

PRODUCT_REVENUE_TRENDS = f"""
WITH {_SALES}
SELECT subject AS product, months, best_month, recent::DOUBLE / least(months, 3) AS recent_avg,
    baseline::DOUBLE / least(months, 3) AS baseline_avg, trend, trend_pct
FROM {_trend("product")}"""

SALES_KPIS = f"""
WITH {_SALES}
SELECT count(*) AS transactions, coalesce(sum(revenue), 0) AS revenue, avg(revenue) AS avg_transaction,
    count(DISTINCT customer_id) AS customers, count(DISTINCT product) AS products,
    min(sale_date) AS first_date, max(sale_date) AS last_date
FROM sales"""

SALES_EXECUTIVE_SUMMARY = f"""
WITH {_SALES}, overall AS {_trend("'all'")}, products AS {_ranked("product")}, regions AS {_ranked("region")}
SELECT coalesce((SELECT trend FROM overall), 'stable') AS trend,
    coalesce((SELECT trend_pct FROM overall), 0) AS trend_pct,
    100 * (SELECT revenue FROM products WHERE rank = 1)::DOUBLE / {_TOTAL_REVENUE}::DOUBLE AS top_product_pct,
    100 * (SELECT sum(revenue) FROM products WHERE rank <= 5)::DOUBLE / {_TOTAL_REVENUE}::DOUBLE AS top5_pct,
    (SELECT region FROM regions WHERE rank = 1) AS top_region,
    100 * (SELECT revenue FROM regions WHERE rank = 1)::DOUBLE / {_TOTAL_REVENUE}::DOUBLE AS top_region_pct,
    (SELECT category FROM {_ranked("category")} WHERE rank = 1) AS top_category"""

SALES_INSIGHTS = f"""
WITH {_SALES}, {_MONTHS}, {_YEARS}
SELECT 'Top Product by Revenue' AS metric, product AS value,
    'Generated ' || {_format_dollars("revenue")} || ' in revenue' AS details
FROM {_ranked("product")} WHERE rank = 1
UNION ALL
SELECT 'Top Category by Revenue', category, 'Generated ' || {_format_dollars("revenue")} || ' in revenue'
FROM {_ranked("category")} WHERE rank = 1
UNION ALL
SELECT 'Revenue Concentration (Top 5)', {_format_percent("best", "total")},
    'Top 5 products account for ' || {_format_percent("best", "total")} || ' of total revenue'
FROM (SELECT sum(revenue) AS best, {_TOTAL_REVENUE} AS total FROM {_ranked("product")} WHERE rank <= 5) WHERE best > 0
UNION ALL
SELECT 'Year-over-Year Growth', {_format_percent("(revenue - earlier)", "earlier")},
    'Revenue growth from ' || earlier_year || ' to ' || year
FROM (
    SELECT *, lag(revenue) OVER w AS earlier, lag(year) OVER w AS earlier_year
    FROM years WINDOW w AS (ORDER BY year) ORDER BY year DESC LIMIT 1)
WHERE earlier > 0
UNION ALL
SELECT 'Average Monthly Revenue', {_format_dollars("total", "n")}, 'Average revenue per month across all periods'
FROM (SELECT sum(revenue) AS total, count(*) AS n FROM months) WHERE n > 0"""

SALES_DASHBOARD_SERIES = f"""
WITH {_SALES}, {_MONTHS}, timeline AS (SELECT *, row_number() OVER (ORDER BY year_month) AS rank FROM months)
SELECT 'product_revenue' AS chart, rank AS position, product AS label, revenue::DOUBLE AS value
FROM {_ranked("product")} WHERE rank <= 10
UNION ALL SELECT 'product_quantity', rank, product, quantity FROM {_ranked("product", "quantity")} WHERE rank <= 10
UNION ALL SELECT 'category_revenue', rank, category, revenue FROM {_ranked("category")}
UNION ALL SELECT 'region_revenue', rank, region, revenue FROM {_ranked("region")}
UNION ALL SELECT 'monthly_revenue', rank, year_month, revenue FROM timeline
UNION ALL SELECT 'monthly_sales', rank, year_month, sales FROM timeline
UNION ALL SELECT 'monthly_average', rank, year_month, avg_transaction FROM timeline
UNION ALL
SELECT 'quarterly_revenue', row_number() OVER (ORDER BY year_quarter), year_quarter, revenue FROM ({QUARTERLY_REVENUE})
UNION ALL SELECT 'weekday_revenue', row_number() OVER (ORDER BY weekday), day_name, revenue FROM ({WEEKDAY_REVENUE})"""

CUSTOMER_RETENTION_COHORTS = f"""
WITH {_SALES}, dated AS (
    SELECT *, min(sale_date) OVER (PARTITION BY customer_id) AS first_date
    FROM sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), members AS (SELECT *, strftime(first_date, '%Y-%m') AS cohort FROM dated),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY cohort)
SELECT cohort, date_diff('month', first_date, sale_date) AS months_since, count(DISTINCT customer_id) AS customers,
    cohort_size, 100 * count(DISTINCT customer_id) / cohort_size AS retention_pct, sum(revenue) AS revenue
FROM members JOIN sizes USING (cohort) GROUP BY cohort, months_since, cohort_size"""

CATEGORY_PRICE_ELASTICITY = """
WITH centred AS (
    SELECT category, product, ln(unit_price) - avg(ln(unit_price)) OVER own AS x,
        ln(quantity) - avg(ln(quantity)) OVER own AS y, min(unit_price) OVER own < max(unit_price) OVER own AS varies
    FROM sale_records
    WHERE revenue > 0 AND quantity > 0 AND unit_price > 0 AND category IS NOT NULL AND product IS NOT NULL
    WINDOW own AS (PARTITION BY category, product))
SELECT category, count(*) AS transactions, count(DISTINCT product) AS products,
    CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY category"""
