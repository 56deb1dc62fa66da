"""Expected results of the silver queries that do not parse HTML, in DuckDB SQL."""

from courselake.plans.expected_sql import (
    LATEST_VALID_CHANGES,
    NEWEST_LOAD_FIRST,
    as_double,
    as_int,
)


def latest_metrics_sql(loads: str) -> str:
    """Build SQL for each course's typed metrics from its latest valid row in table ``loads``."""
    return f"""
SELECT link, category, title, {as_int("l.enrollment")} AS enrollment,
    {as_double("l.stars")} AS stars, {as_int("l.rating")} AS rating
FROM {loads} l
WHERE link IS NOT NULL AND title IS NOT NULL AND {as_int("l.enrollment")} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY link {NEWEST_LOAD_FIRST}) = 1
"""


UPSERT_SILVER = f"""
WITH source AS ({latest_metrics_sql("course_loads")})
SELECT link, c.category, s.title, s.enrollment, s.stars, s.rating, author_name, latest_enroll,
    CASE WHEN (c.title, c.enrollment, c.stars, c.rating)
        IS DISTINCT FROM (s.title, s.enrollment, s.stars, s.rating)
        THEN 'updated' ELSE 'kept' END AS action
FROM courses c JOIN source s USING (link)
UNION ALL
SELECT link, category, title, enrollment, stars, rating, author_name, latest_enroll, 'kept'
FROM courses ANTI JOIN source USING (link)
UNION ALL
SELECT *, NULL, NULL, 'inserted' FROM source ANTI JOIN courses USING (link)
"""

APPLY_CHANGE_FEED = f"""
WITH decisions AS ({LATEST_VALID_CHANGES})
SELECT link, title, category, enrollment, stars, rating, change_id
FROM decisions WHERE change_type <> 'delete'
UNION ALL
SELECT link, title, category, enrollment, stars, rating, NULL
FROM courses ANTI JOIN decisions USING (link)
"""

EXPORT_SILVER_CSV = "SELECT * FROM courses"
