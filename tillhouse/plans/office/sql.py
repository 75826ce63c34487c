"""DuckDB SQL equivalents of the office jobs, run against the input tables."""

from tillhouse.plans.sql_parts import integer, distinct_events_sql, money

EXPENSE_CURRENCY_CONVERT = f"""
SELECT seq, amount, amount::DOUBLE / 83.2 AS inr_to_usd, amount::DOUBLE * 83.2 AS usd_to_inr
FROM (SELECT seq, {money("amount")} AS amount FROM {distinct_events_sql("console_entries", "add_expense")})"""

CONTACT_BOOK_UPSERT = f"""
SELECT name, last(phone ORDER BY seq) AS phone, count(*) AS writes, row_number() OVER (ORDER BY min(seq)) AS position
FROM {distinct_events_sql("console_entries", "add_contact")} WHERE name IS NOT NULL GROUP BY name"""

CONTACT_LOOKUP = f"""
SELECT s.seq, s.name, w.seq IS NOT NULL AS found, w.phone
FROM {distinct_events_sql("console_entries", "find_contact")} s
ASOF LEFT JOIN {distinct_events_sql("console_entries", "add_contact")} w ON s.name = w.name AND s.seq > w.seq"""

GRADE_SHEET = f"""
SELECT seq, row_number() OVER (ORDER BY seq) AS position, name, marks,
    CASE WHEN marks >= 90 THEN 'A+' WHEN marks >= 75 THEN 'A' WHEN marks >= 60 THEN 'B'
        WHEN marks >= 40 THEN 'C' WHEN marks < 40 THEN 'F' END AS grade,
    CASE WHEN marks >= 90 THEN 'Excellent' WHEN marks >= 75 THEN 'Very Good' WHEN marks >= 60 THEN 'Good'
        WHEN marks >= 40 THEN 'Needs Improvement' WHEN marks < 40 THEN 'Failed' END AS comment
FROM (SELECT seq, name, {integer("marks")} AS marks FROM {distinct_events_sql("console_entries", "add_marks")})"""

LIBRARY_BOOK_LOOKUP = f"""
SELECT r.seq, r.kind, isbn, b.seq IS NOT NULL AS found, b.title, b.author
FROM {distinct_events_sql("console_entries", "borrow", "return")} r LEFT JOIN {distinct_events_sql("console_entries", "add_book")} b USING (isbn)
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY b.seq) = 1"""
