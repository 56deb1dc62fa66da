"""DuckDB reference SQL for the bronze history queries."""

from courselake.plans.expected_sql import NEWEST_LOAD_FIRST, as_int

CAP_ROWS_PER_SOURCE = f"""
SELECT record_id, course_index, title, summary, enrollment, stars, rating, link, category
FROM course_loads
QUALIFY row_number() OVER (PARTITION BY category ORDER BY {as_int("course_index")}, record_id) <= 40
"""

DISTINCT_LISTINGS = "SELECT DISTINCT link, category, title, summary FROM course_loads"

DEDUPLICATE_RECORDS = f"""
SELECT *, count(*) OVER copies AS copies
FROM course_loads
WINDOW copies AS (
    PARTITION BY link, category, exported_at::DATE, CASE WHEN link IS NULL THEN record_id END)
QUALIFY row_number() OVER (copies {NEWEST_LOAD_FIRST}) = 1
"""

RELOAD_AS_OF = f"""
SELECT * FROM course_loads
WHERE link IS NOT NULL AND loaded_at <= TIMESTAMP '2024-03-10 00:00:00'
QUALIFY row_number() OVER (PARTITION BY link {NEWEST_LOAD_FIRST}) = 1
"""

_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in ("category", "title", "summary", "enrollment", "stars", "rating")
)

CAPTURE_CHANGES = f"""
WITH days AS (
    SELECT export_date, row_number() OVER (ORDER BY export_date) AS day_no
    FROM (SELECT DISTINCT exported_at::DATE AS export_date FROM course_loads)
), snapshots AS (
    SELECT * FROM course_loads JOIN days ON exported_at::DATE = export_date
    WHERE link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link, day_no {NEWEST_LOAD_FIRST}) = 1
), pairs AS (
    SELECT coalesce(n.day_no, o.day_no + 1) AS day_no, coalesce(n.link, o.link) AS link,
        CASE WHEN o.link IS NULL THEN 'insert' WHEN n.link IS NULL THEN 'delete' ELSE 'update' END
            AS change_type,
        concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS differing,
        o.record_id AS old_record_id, n.record_id AS new_record_id
    FROM snapshots o FULL JOIN snapshots n ON o.link = n.link AND o.day_no + 1 = n.day_no
)
SELECT export_date, link, change_type,
    CASE WHEN change_type = 'update' THEN differing END AS changed_columns,
    old_record_id, new_record_id
FROM pairs JOIN days USING (day_no)
WHERE change_type <> 'update' OR differing <> ''
"""

COURSE_HISTORY = """
WITH moments AS (
    SELECT * FROM course_loads WHERE link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link, exported_at ORDER BY record_id DESC) = 1
), starts AS (
    SELECT * FROM moments
    WINDOW in_time AS (PARTITION BY link ORDER BY exported_at)
    QUALIFY row_number() OVER in_time = 1
        OR title IS DISTINCT FROM lag(title) OVER in_time
        OR stars IS DISTINCT FROM lag(stars) OVER in_time
)
SELECT link, (row_number() OVER in_time)::INTEGER AS version, title, stars,
    exported_at AS valid_from, lead(exported_at) OVER in_time AS valid_to,
    lead(exported_at) OVER in_time IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY link ORDER BY exported_at)
"""

ARCHIVE_OLD_LOADS = f"""
WITH marked AS (
    SELECT *, loaded_at::DATE AS load_date,
        link IS NOT NULL
            AND record_id = first(record_id) OVER (PARTITION BY link {NEWEST_LOAD_FIRST}) AS latest
    FROM course_loads
)
SELECT CASE WHEN load_date < '2024-03-08' AND NOT latest THEN 'archive' ELSE 'active' END AS tier,
    load_date, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
    count(DISTINCT link) AS link_count
FROM marked GROUP BY ALL
"""
