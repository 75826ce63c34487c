"""DuckDB SQL equivalents of the blog jobs, run against the input tables."""

from tillhouse.plans.sql_parts import distinct_events_sql, strip_sql

_VISIBLE = """visible AS (
    SELECT * FROM blog_posts WHERE NOT is_deleted
        AND (status = 'published' OR status = 'draft' AND scheduled_for <= TIMESTAMP '2025-01-01 00:00:00'))"""
_NEWEST_FIRST = "ORDER BY created_at DESC NULLS LAST, post_id"
_HITS = f"""hit_counts AS (
    SELECT post_id, count(*) AS hits, max(ts) AS last_hit_at
    FROM {distinct_events_sql("blog_requests", "view", "comment")}
    WHERE post_id IN (SELECT post_id FROM blog_posts WHERE NOT is_deleted) GROUP BY post_id)"""
_COMMENTS = f"""accepted AS (
    SELECT seq, ts, post_id, {strip_sql("content")} AS body FROM {distinct_events_sql("blog_requests", "comment")}
    WHERE {strip_sql("content")} <> '' AND post_id IN (SELECT post_id FROM blog_posts WHERE NOT is_deleted))"""

BLOG_HOME_FEED = f"""
WITH {_VISIBLE}, paged AS (
    SELECT *, (row_number() OVER w + 4) // 5 AS page, (row_number() OVER w - 1) % 5 + 1 AS slot,
        (count(*) OVER () + 4) // 5 AS pages
    FROM visible WINDOW w AS ({_NEWEST_FIRST}))
SELECT post_id, page, slot, pages, page > 1 AS has_prev, page < pages AS has_next, title, author,
    left(content, 200) || CASE WHEN length(content) > 200 THEN '...' ELSE '' END AS excerpt,
    strftime(created_at, '%B %d, %Y') AS date_text
FROM paged"""

POST_FEED_PAGE = f"""
WITH {_VISIBLE}
SELECT post_id, title, author, created_at, 1::BIGINT AS page, count(*) OVER () AS total, (total + 4) // 5 AS pages,
    false AS has_prev, total > 5 AS has_next
FROM visible {_NEWEST_FIRST} LIMIT 5"""

POST_DETAIL_PAGES = """
SELECT post_id, title, coalesce(category, '') AS category,
    coalesce(array_to_string(list_sort(list_distinct(tags)), ', '), '') AS tag_list,
    replace(content, chr(10), '<br>') AS content_html, upper(left(status, 1)) || lower(status[2:]) AS status_label,
    strftime(created_at, '%B %d, %Y at %I:%M %p') AS created_text,
    strftime(scheduled_for, '%b %d, %Y %H:%M') AS schedule_text, updated_at IS DISTINCT FROM created_at AS edited
FROM blog_posts WHERE NOT is_deleted"""

COMMENT_THREADS = f"""
WITH {_COMMENTS}
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY ts, seq) AS position, seq, body,
    strftime(ts, '%B %d, %Y %I:%M %p') AS posted_text, count(*) OVER (PARTITION BY post_id) AS thread_size
FROM accepted"""

COMMENT_INGEST = f"""
WITH {_COMMENTS}, submitted AS {distinct_events_sql("blog_requests", "comment")}
SELECT seq, c.post_id, 'accepted' AS outcome, a.user_id,
    coalesce(nullif(author, ''), username, 'Anonymous') AS author_name, body, c.ts AS created_at
FROM accepted c JOIN submitted s USING (seq) LEFT JOIN accounts a ON a.user_id = s.user_id
UNION ALL
SELECT seq, post_id,
    CASE WHEN post_id IN (SELECT post_id FROM blog_posts WHERE NOT is_deleted) THEN 'empty_body' ELSE 'not_found' END,
    NULL, NULL, NULL, NULL
FROM submitted WHERE seq NOT IN (SELECT seq FROM accepted)"""

BLOG_ADMIN_DASHBOARD = f"""
WITH {_COMMENTS}
SELECT row_number() OVER ({_NEWEST_FIRST}) AS position, post_id, title, author, status, views,
    (SELECT count(*) FROM accepted c WHERE c.post_id = p.post_id) AS comments, count(*) OVER () AS total_posts,
    (SELECT coalesce(sum(views), 0)::BIGINT FROM blog_posts) AS total_views,
    (SELECT count(*) FROM accepted) AS total_comments
FROM blog_posts p WHERE NOT is_deleted QUALIFY position <= 10"""

TAG_ENGAGEMENT = f"""
WITH {_VISIBLE}, {_HITS}, {_COMMENTS}, tagged AS (
    SELECT unnest(list_distinct(tags)) AS tag, post_id, coalesce(views, 0) + coalesce(hits, 0) AS post_views,
        (SELECT count(*) FROM accepted c WHERE c.post_id = visible.post_id) AS post_comments
    FROM visible LEFT JOIN hit_counts USING (post_id))
SELECT tag, count(*) AS posts, sum(post_views)::BIGINT AS views, sum(post_comments)::BIGINT AS comments,
    first(post_id ORDER BY post_views DESC, post_id) AS top_post_id
FROM tagged GROUP BY tag"""

POST_VIEW_COUNTS = f"""
WITH {_HITS}
SELECT post_id, coalesce(h.hits, 0) AS hits, coalesce(coalesce(views, 0) + h.hits, views) AS views,
    coalesce(last_hit_at, updated_at) AS updated_at
FROM blog_posts LEFT JOIN hit_counts h USING (post_id)"""

POST_SOFT_DELETE = """
WITH permitted AS (
    SELECT post_id, min(seq) AS delete_seq, arg_min(ts, seq) AS deleted_at
    FROM blog_requests JOIN blog_posts USING (post_id) JOIN accounts USING (user_id)
    WHERE kind = 'delete' AND (role = 'admin' OR author_id = user_id) AND is_deleted IS NOT TRUE GROUP BY post_id)
SELECT post_id, CASE WHEN delete_seq IS NULL THEN is_deleted ELSE true END AS is_deleted, delete_seq,
    coalesce(deleted_at, updated_at) AS updated_at, views
FROM blog_posts LEFT JOIN permitted USING (post_id)"""
