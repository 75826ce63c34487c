"""DuckDB SQL equivalents of the account jobs, run against the input tables."""

from tillhouse.plans.sql_parts import distinct_events_sql, strip_sql

_ADMINS = "(SELECT user_id FROM accounts WHERE role = 'admin')"
_SHOP_ACTIONS = "create_category delete_category add_product remove_product list_orders view_payment confirm".split()

LOGIN_IDENTIFIER_RESOLVE = f"""
WITH typed AS (SELECT seq, {strip_sql("username")} AS identifier FROM {distinct_events_sql("auth_events", "login")}), matches AS (
    SELECT seq, user_id, 'username' AS field FROM typed JOIN accounts ON identifier = username AND identifier <> ''
    UNION ALL
    SELECT seq, user_id, 'email' FROM typed JOIN accounts ON identifier = email AND identifier <> '')
SELECT seq, identifier, user_id, coalesce(field, 'none') AS matched_on
FROM typed LEFT JOIN matches USING (seq)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY user_id, field DESC) = 1"""

PERMISSION_AUDIT = f"""
SELECT 'blog' AS source, seq, kind, user_id AS actor_id,
    CASE WHEN a.username IS NULL THEN 'denied'
        WHEN kind <> 'dashboard' AND p.title IS NULL THEN 'not_found'
        WHEN a.role = 'admin' OR kind <> 'dashboard' AND p.author_id = user_id THEN 'allowed'
        ELSE 'denied' END AS outcome
FROM {distinct_events_sql("blog_requests", "dashboard", "edit", "delete")}
LEFT JOIN accounts a USING (user_id) LEFT JOIN blog_posts p USING (post_id)
UNION ALL
SELECT 'shop', seq, kind, user_id, CASE WHEN user_id IN {_ADMINS} THEN 'allowed' ELSE 'denied' END
FROM {distinct_events_sql("shop_events", *_SHOP_ACTIONS)}
UNION ALL
SELECT 'auth', seq, kind, actor_id,
    CASE WHEN kind = 'delete_user' AND a.username = e.username THEN 'denied'
        WHEN a.role = 'admin' OR kind = 'signup' AND actor_id IS NULL THEN 'allowed' ELSE 'denied' END
FROM {distinct_events_sql("auth_events", "signup", "unlock", "delete_user")} e LEFT JOIN accounts a ON a.user_id = actor_id
WHERE kind <> 'signup' OR e.role = 'admin'"""
