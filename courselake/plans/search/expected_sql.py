"""Expected results of the search queries, in DuckDB SQL."""

from courselake.plans.expected_sql import lower

SEARCHES = f"SELECT DISTINCT search_id, {lower('trim(term, chr(32))')} AS term FROM course_searches"

BEST_MATCHES = f"""
SELECT term, link, max(latest_enroll) AS latest_enroll,
    count(*) OVER (PARTITION BY term) AS matches,
    (row_number() OVER (PARTITION BY term ORDER BY max(latest_enroll) DESC, link))::INTEGER AS rank
FROM (SELECT DISTINCT term FROM ({SEARCHES}) WHERE term <> '')
JOIN (SELECT link, latest_enroll, {lower("title")} AS title FROM courses) ON contains(title, term)
GROUP BY term, link
QUALIFY rank <= 5
"""

SEARCH_COURSES_BATCH = f"""
SELECT term, coalesce(rank, 0) AS rank, searches, coalesce(matches, 0) AS matches, link,
    latest_enroll
FROM (SELECT term, count(*) AS searches FROM ({SEARCHES}) WHERE term <> '' GROUP BY term)
LEFT JOIN ({BEST_MATCHES}) USING (term)
"""

RELATED_COURSES = """
WITH listings AS (
    SELECT category, link, max(latest_enroll) AS students,
        row_number() OVER (PARTITION BY category ORDER BY students DESC, link) AS place
    FROM courses GROUP BY category, link
)
SELECT own.category, own.link,
    (row_number() OVER (PARTITION BY own.category, own.link ORDER BY other.place))::INTEGER AS rank,
    other.link AS related_link, other.students AS related_enroll
FROM listings own
JOIN listings other ON own.category = other.category AND own.link <> other.link AND other.place <= 6
QUALIFY rank <= 5
"""
