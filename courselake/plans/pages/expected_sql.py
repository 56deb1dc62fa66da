"""DuckDB SQL defining the expected results of the page queries that do not parse HTML."""

from courselake.plans.expected_sql import NEWEST_LOAD_FIRST

_LAST_FETCHES = """
SELECT * FROM course_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

PLAN_PAGE_REFETCH = f"""
SELECT link,
    CASE WHEN url IS NULL THEN 'never_fetched'
        WHEN http_status IS NULL OR http_status = 429 OR http_status >= 500 THEN 'failed'
        WHEN fetched_at < (SELECT max(fetched_at) FROM course_pages) - INTERVAL 168 HOURS
            THEN 'stale' END AS reason,
    fetched_at AS last_fetched_at, http_status AS last_status, listings
FROM (SELECT link, count(DISTINCT record_id) AS listings FROM course_loads GROUP BY link)
LEFT JOIN ({_LAST_FETCHES}) ON url = link
WHERE link IS NOT NULL AND reason IS NOT NULL
"""

RESOLVE_REDIRECTS = f"""
WITH RECURSIVE replies AS (
    SELECT url, http_status,
        CASE WHEN http_status IN (301, 302, 303, 307, 308) THEN redirect_url END AS next_url
    FROM ({_LAST_FETCHES})
), walk AS (
    SELECT url, url AS reached, 0 AS hops FROM replies
    UNION ALL
    SELECT walk.url, next_url, hops + 1 FROM walk JOIN replies ON replies.url = reached
    WHERE next_url IS NOT NULL AND hops <= 30
), ends AS (
    SELECT url, CASE WHEN max(hops) <= 30 THEN arg_max(reached, hops) END AS final_url,
        CASE WHEN max(hops) <= 30 THEN max(hops) END AS hops
    FROM walk GROUP BY url
)
SELECT ends.url,
    CASE WHEN final_url IS NULL THEN 'too_many' WHEN replies.url IS NULL THEN 'unfetched'
        ELSE 'resolved' END AS outcome,
    final_url, hops, http_status AS final_status
FROM ends LEFT JOIN replies ON replies.url = final_url
"""

MERGE_MOVED_COURSES = """
WITH RECURSIVE moves AS (
    SELECT url, redirect_url FROM course_pages
    WHERE http_status IN (301, 308) AND redirect_url IS NOT NULL
), ties AS (
    SELECT url AS one, redirect_url AS other FROM moves UNION SELECT redirect_url, url FROM moves
), addresses AS (
    SELECT one AS link FROM ties UNION SELECT link FROM course_loads WHERE link IS NOT NULL
), reach AS (
    SELECT link, link AS reached FROM addresses
    UNION
    SELECT link, other FROM reach JOIN ties ON one = reached
), keyed AS (
    SELECT link, min(reached) AS course_key FROM reach GROUP BY link
), counted AS (
    SELECT link, course_key, count(DISTINCT record_id) AS records
    FROM keyed LEFT JOIN course_loads USING (link) GROUP BY ALL
)
SELECT link, course_key, count(*) OVER course AS group_size,
    (sum(records) OVER course)::BIGINT AS group_records
FROM counted
WINDOW course AS (PARTITION BY course_key)
"""

DEDUPLICATE_MOVED_COURSES = f"""
SELECT course_key, course_loads.*,
    count(DISTINCT link) OVER (PARTITION BY course_key) AS listed_links
FROM course_loads JOIN ({MERGE_MOVED_COURSES}) USING (link)
QUALIFY row_number() OVER (PARTITION BY course_key {NEWEST_LOAD_FIRST}) = 1
"""

HISTORY_BY_IDENTITY = f"""
WITH moments AS (
    SELECT course_key, course_loads.* FROM course_loads JOIN ({MERGE_MOVED_COURSES}) USING (link)
    QUALIFY row_number() OVER (PARTITION BY course_key, exported_at ORDER BY record_id DESC) = 1
), starts AS (
    SELECT * FROM moments
    WINDOW in_time AS (PARTITION BY course_key ORDER BY exported_at)
    QUALIFY row_number() OVER in_time = 1
        OR title IS DISTINCT FROM lag(title) OVER in_time
        OR stars IS DISTINCT FROM lag(stars) OVER in_time
)
SELECT course_key, (row_number() OVER in_time)::INTEGER AS version, link, title, stars,
    exported_at AS valid_from, lead(exported_at) OVER in_time AS valid_to,
    lead(exported_at) OVER in_time IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY course_key ORDER BY exported_at)
"""
