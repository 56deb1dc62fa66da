"""DuckDB SQL for the expected results of the streaming queries once all input is processed."""

from courselake.plans.expected_sql import LATEST_VALID_CHANGES, IS_COMPLETE
from courselake.plans.search.expected_sql import BEST_MATCHES, SEARCHES
from courselake.plans.silver.expected_sql import APPLY_CHANGE_FEED

STREAM_DEDUPLICATE = "SELECT DISTINCT * FROM course_loads"

STREAM_DAILY_QUALITY = f"""
SELECT exported_at::DATE AS export_date, category, count(*) AS row_count,
    count(*) FILTER (NOT {IS_COMPLETE}) AS incomplete_rows,
    count(*) FILTER (loaded_at::DATE > exported_at::DATE) AS late_rows,
    incomplete_rows / row_count AS incomplete_share
FROM course_loads GROUP BY 1, 2
"""

STREAM_APPLY_CHANGES = APPLY_CHANGE_FEED

STREAM_TOP_COURSES = f"""
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY enrollment DESC, link))::INTEGER AS rank,
    link, title, enrollment
FROM ({LATEST_VALID_CHANGES})
WHERE change_type <> 'delete' AND category IS NOT NULL AND enrollment IS NOT NULL
QUALIFY rank <= 5
"""

STREAM_SEARCH_SUGGESTIONS = f"""
SELECT search_id, coalesce(rank, 0) AS rank, link, latest_enroll
FROM ({SEARCHES}) LEFT JOIN ({BEST_MATCHES}) USING (term)
"""
