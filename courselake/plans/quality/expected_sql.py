"""DuckDB SQL defining the expected results of the data quality queries."""

from courselake.plans.expected_sql import as_double, as_int, header_names
from courselake.schemas import EXPORT_COLUMNS

CHECK_LANDING_HEADERS = f"""
WITH files AS (
    SELECT file_name, coalesce(max(raw_line) FILTER (line_no = 1), '') AS header,
        count(*) FILTER (line_no <> 1 AND trim(raw_line, ' ') <> '') AS data_lines
    FROM landing_lines WHERE file_format = 'csv' GROUP BY file_name
), named AS (
    SELECT *, list_filter({header_names("header")}, lambda n: n <> '') AS names,
        ['index', 'title', 'summary', 'enrollment', 'stars', 'rating', 'link'] AS expected
    FROM files
), compared AS (
    SELECT *, list_filter(expected, lambda n: NOT list_contains(names, n)) AS missing,
        list_filter(names, lambda n: NOT list_contains(expected, n)) AS extra
    FROM named
)
SELECT file_name,
    CASE WHEN missing <> [] THEN 'rejected' WHEN names = expected THEN 'ok' ELSE 'drifted' END
        AS verdict,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(extra, ','), '') AS extra_columns, data_lines
FROM compared
"""

_TYPED = {name: f"l.{name}" for name in EXPORT_COLUMNS} | {
    "course_index": as_int("l.course_index"),
    "enrollment": as_int("l.enrollment"),
    "stars": as_double("l.stars"),
    "rating": as_int("l.rating"),
}
_TYPED_COLUMNS = ", ".join(f"{expr} AS {name}" for name, expr in _TYPED.items())
_VIOLATIONS = ", ".join(
    f"CASE WHEN l.{name} IS NULL THEN '{name}:null' WHEN {expr} IS NULL THEN '{name}:type' END"
    for name, expr in _TYPED.items()
)

ENFORCE_SCHEMA = f"""
SELECT record_id, {_TYPED_COLUMNS}, concat_ws(',', {_VIOLATIONS}) AS violations
FROM course_loads l
"""

_RULES = {
    "enrollment_valid": "enrollment >= 0",
    "stars_valid": "stars BETWEEN 0 AND 5",
    "rating_plausible": "rating <= enrollment",
    "link_secure": "starts_with(link, 'https://')",
    "month_valid": "regexp_full_match(last_modified, '(0[1-9]|1[0-2])/[0-9]{4}')",
}
_REASONS = ", ".join(
    f"CASE WHEN ({rule}) IS NOT TRUE THEN '{name}' END" for name, rule in _RULES.items()
)

CHECK_QUALITY = " UNION ALL ".join(f"""
    SELECT '{name}' AS rule_name, count(*) AS checked_rows,
        count(*) FILTER (({rule}) IS NOT TRUE) AS failed_rows, failed_rows = 0 AS passed
    FROM (SELECT *, count(*) OVER (PARTITION BY category, course_index) AS key_rows FROM courses)
    """ for name, rule in (_RULES | {"key_unique": "key_rows = 1"}).items())

QUARANTINE_ROWS = f"""
SELECT category, course_index, link, enrollment, stars, rating, last_modified,
    reasons = '' AS accepted, reasons
FROM (SELECT *, concat_ws(',', {_REASONS}) AS reasons FROM courses)
"""

FIND_REPEATED_KEYS = """
SELECT category, course_index, count(*) AS row_count, count(DISTINCT courses) AS distinct_rows,
    count(DISTINCT link) AS distinct_links, distinct_rows > 1 AS conflicting
FROM courses GROUP BY category, course_index HAVING count(*) > 1
"""

_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT category, '{name}' AS column_name, {name} AS value, count(*) AS n
    FROM course_loads GROUP BY ALL""" for name in EXPORT_COLUMNS
)

PROFILE_BRONZE_COLUMNS = f"""
SELECT category, column_name, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_count
FROM ({_VALUE_COUNTS}) GROUP BY ALL
"""

LOAD_COMPLETENESS = """
WITH expected AS (
    SELECT category, unnest((
        SELECT generate_series(min(exported_at)::DATE, max(exported_at)::DATE, INTERVAL 1 DAY)
        FROM course_loads))::DATE AS export_date
    FROM course_sources
)
SELECT e.category, export_date, count(DISTINCT record_id) AS record_count,
    count(record_id) - record_count AS redelivered,
    count(DISTINCT record_id) FILTER (loaded_at::DATE > export_date) AS late_records,
    max(loaded_at) AS last_loaded_at, record_count = 0 AS missing
FROM expected e
LEFT JOIN course_loads l ON l.category = e.category AND exported_at::DATE = export_date
GROUP BY e.category, export_date
"""
