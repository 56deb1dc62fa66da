"""DuckDB reference SQL for the ad hoc queries that do not parse HTML."""

from courselake.plans.expected_sql import IS_COMPLETE, as_double, as_int, lower
from courselake.plans.silver.expected_sql import latest_metrics_sql
from courselake.schemas import BRONZE_COLUMNS, INPUT_TABLES

ROW_COUNT = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in INPUT_TABLES
)

TAG_SOURCE = """
SELECT file_name, source_name, count(*) AS line_count, category
FROM landing_lines LEFT JOIN course_sources USING (source_name) GROUP BY ALL
"""

WRITE_TABLE = f"SELECT {', '.join(BRONZE_COLUMNS)} FROM course_loads"

LENIENT_CAST = f"""
SELECT enrollment AS text, count(*) AS row_count, {as_int("enrollment")} AS as_int,
    {as_double("enrollment")} AS as_double
FROM course_loads GROUP BY enrollment
"""

DROP_INCOMPLETE = f"""
SELECT record_id, course_index, title, summary, {as_int("enrollment")} AS enrollment, stars, rating,
    link, category
FROM (SELECT * FROM course_loads WHERE {IS_COMPLETE})
"""

APPLY_SCHEMA = f"""
SELECT {as_int("course_index")} AS course_index, title, summary, enrollment,
    {as_double("stars")} AS stars, {as_int("rating")} AS rating, link, category
FROM course_scrapes
"""

UNION_ALL = f"""
SELECT link, category, enrollment, 'courses' AS table_name FROM courses
UNION ALL SELECT link, category, enrollment, 'course_changes' FROM course_changes
UNION ALL SELECT link, category, enrollment, 'course_scrapes' FROM course_scrapes
UNION ALL SELECT link, category, {as_int("enrollment")}, 'course_loads' FROM course_loads
"""

PROJECT = """
SELECT category, course_index, link, latest_enroll::BIGINT - enrollment AS increased_count,
    round(rating / nullif(enrollment, 0) * 100, 2) AS percent_rating,
    course_rating - stars AS improvement
FROM courses
"""

FILTER_ABOVE = "SELECT * FROM courses WHERE written_course_rating > 100"

FILTER_ANY = "SELECT * FROM courses WHERE enrollment <= 0 OR latest_enroll <= 0 OR author_name = ''"

FILTER_LIKE = f"SELECT * FROM courses WHERE {lower('title')} LIKE '%data%for%'"

_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in ("title", "enrollment", "stars", "rating")
)

COMPARE_SILVER_WITH_EXPORTS = f"""
WITH standing AS (
    SELECT * FROM courses
    QUALIFY row_number() OVER (PARTITION BY link
        ORDER BY created_timestamp DESC, title DESC, enrollment DESC, stars DESC, rating DESC) = 1
), listed AS (
    SELECT * FROM course_loads
    QUALIFY exported_at::DATE = max(exported_at::DATE) OVER (PARTITION BY category)
)
SELECT coalesce(o.link, n.link) AS link,
    CASE WHEN o.link IS NULL THEN 'insert' WHEN n.link IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    CASE WHEN change_type = 'update' THEN concat_ws(',', {_CHANGED_COLUMNS_SQL}) END AS changed_columns
FROM standing o FULL JOIN ({latest_metrics_sql("listed")}) n ON o.link = n.link
WHERE changed_columns IS DISTINCT FROM ''
    AND (n.link IS NOT NULL OR NOT EXISTS (FROM listed WHERE listed.link = o.link))
"""
