"""DuckDB reference SQL for the gold queries. DuckDB sorts nulls last in both directions."""

from courselake.plans.expected_sql import (
    IS_VALID_CHANGE,
    NEWEST_CHANGE_FIRST,
    NEWEST_LOAD_FIRST,
    as_double,
    as_int,
    lower,
)
from courselake.schemas import SILVER_COLUMNS

_ALL_COLUMNS = ", ".join(SILVER_COLUMNS)
_GROWTH = "latest_enroll::BIGINT - enrollment"
_RATING_SHARE = "round(rating / nullif(enrollment, 0) * 100, 2)"

TOP_ENROLLMENT_GROWTH = f"""
SELECT link, title, enrollment, category, latest_enroll, {_GROWTH} AS increased_count
FROM courses
ORDER BY increased_count DESC, category, course_index, link, title, enrollment, latest_enroll
LIMIT 10
"""

CATEGORY_ENROLLMENT_GROWTH = f"""
SELECT category, sum({_GROWTH})::BIGINT AS increase_in_enrollment FROM courses GROUP BY category
"""

TOP_AUTHORS_PER_CATEGORY = """
SELECT author_name, latest_enroll, category FROM courses
QUALIFY row_number() OVER (
    PARTITION BY category ORDER BY latest_enroll DESC, course_index, author_name) <= 5
ORDER BY latest_enroll DESC, category, author_name
"""

CATEGORY_LEADER = """
SELECT author_name, category,
    (sum(latest_enroll) OVER (PARTITION BY category ORDER BY latest_enroll DESC))::BIGINT
        AS total_st,
    (row_number() OVER (
        PARTITION BY category ORDER BY latest_enroll DESC, course_index, author_name))::INTEGER
        AS rn
FROM courses
QUALIFY rn = 1
ORDER BY total_st DESC, category
"""

MOST_RATED_COURSES = """
SELECT title, category, rating FROM courses
ORDER BY rating DESC, category, course_index, title LIMIT 10
"""

CATEGORY_SUMMARY = """
SELECT category, sum(enrollment)::BIGINT AS total_enrollments, avg(stars) AS avg_stars
FROM courses GROUP BY category
"""

BEST_RATING_SHARE_PER_CATEGORY = f"""
SELECT title, stars, {_RATING_SHARE} AS percent_rating, category, img_url, 1 AS rank
FROM courses
QUALIFY row_number() OVER (
    PARTITION BY category ORDER BY percent_rating DESC, course_index, title, stars, img_url) = 1
"""

TOP_RATING_SHARE = f"""
SELECT title, stars, {_RATING_SHARE} AS percent_rating FROM courses
ORDER BY percent_rating DESC, category, course_index, title, stars LIMIT 10
"""

MOST_PROLIFIC_AUTHORS = """
SELECT author_name, category, sum(total_courses)::BIGINT AS total_courses
FROM courses GROUP BY author_name, category ORDER BY 3 DESC, author_name, category LIMIT 5
"""

_RANKED_BOTH_WAYS = f"""
SELECT *, (row_number() OVER (
        PARTITION BY category ORDER BY enrollment DESC, {_ALL_COLUMNS}))::INTEGER
        AS enrollment_rank_desc,
    (count(*) OVER (PARTITION BY category) + 1 - enrollment_rank_desc)::INTEGER
        AS enrollment_rank_asc
FROM courses
"""

CATEGORY_TOP_AND_BOTTOM = f"""
SELECT * FROM ({_RANKED_BOTH_WAYS}) WHERE enrollment_rank_desc = 1 OR enrollment_rank_asc = 1
ORDER BY enrollment DESC, category, enrollment_rank_desc
"""

CATEGORY_TOP_COURSE = f"""
SELECT * FROM ({_RANKED_BOTH_WAYS}) WHERE enrollment_rank_desc = 1
ORDER BY enrollment DESC, category
"""

RATING_CHANGE = """
SELECT title, stars, course_rating AS latest_rating, course_rating - stars AS improvement
FROM courses ORDER BY improvement NULLS FIRST
"""

SEARCH_COURSES = f"""
SELECT * FROM courses WHERE {lower("title")} LIKE '%data%'
ORDER BY latest_enroll DESC, category, {_ALL_COLUMNS} LIMIT 5
"""

COURSES_BY_UPDATE_MONTH = """
SELECT category,
    CASE WHEN regexp_full_match(last_modified, '(0?[1-9]|1[0-2])/[0-9]{4}')
        AND last_modified NOT LIKE '%/0000' THEN try_strptime(last_modified, '%m/%Y')::DATE END
        AS update_month,
    count(*) AS course_count, sum(latest_enroll)::BIGINT AS total_latest_enroll
FROM courses GROUP BY ALL
"""

RANK_COURSES_IN_CATEGORY = """
SELECT category, course_index, link, author_name, latest_enroll,
    row_number() OVER (
        PARTITION BY category ORDER BY latest_enroll DESC, course_index, link, author_name) AS rank
FROM courses
"""

RUNNING_ENROLLMENT = """
SELECT category, course_index, link, latest_enroll,
    (sum(latest_enroll) OVER (PARTITION BY category ORDER BY latest_enroll DESC))::BIGINT
        AS running_total,
    running_total / nullif(sum(latest_enroll) OVER (PARTITION BY category), 0) AS running_share
FROM courses
"""

TOP_DISTINCT_AUTHORS = """
WITH authors AS (
    SELECT category, author_name, count(*) AS course_count, sum(students)::BIGINT AS students
    FROM (SELECT category, author_name, link, max(latest_enroll) AS students
        FROM courses GROUP BY ALL)
    GROUP BY ALL
)
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY students DESC, author_name))::INTEGER
        AS rank,
    author_name, course_count, students
FROM authors QUALIFY rank <= 5
"""

_STANDARD_REPORTS = {
    "top_enrollment_growth": (TOP_ENROLLMENT_GROWTH, 6),
    "category_enrollment_growth": (CATEGORY_ENROLLMENT_GROWTH, 2),
    "top_authors_per_category": (TOP_AUTHORS_PER_CATEGORY, 3),
    "category_leader": (CATEGORY_LEADER, 4),
    "most_rated_courses": (MOST_RATED_COURSES, 3),
    "category_summary": (CATEGORY_SUMMARY, 3),
    "best_rating_share_per_category": (BEST_RATING_SHARE_PER_CATEGORY, 6),
    "most_prolific_authors": (MOST_PROLIFIC_AUTHORS, 3),
    "category_top_and_bottom": (CATEGORY_TOP_AND_BOTTOM, 22),
    "category_top_course": (CATEGORY_TOP_COURSE, 22),
    "rating_change": (RATING_CHANGE, 4),
    "search_courses": (SEARCH_COURSES, 20),
}

PUBLISH_GOLD = " UNION ALL ".join(f"""
    SELECT '{name}' AS report, {column_count} AS column_count, count(*) AS row_count,
        count(*) FILTER (has_null) AS null_rows
    FROM (SELECT greatest(*COLUMNS(*)) AS has_null FROM (SELECT COLUMNS(*) IS NULL FROM ({sql})))
    """ for name, (sql, column_count) in _STANDARD_REPORTS.items())

BUILD_STAR = """
SELECT course_index, link, enrollment, latest_enroll, rating, stars, course_rating,
    sha256(author_name) AS author_key, author_name,
    max(total_courses) OVER author AS total_courses,
    max(total_students_author) OVER author AS total_students_author,
    sha256(category) AS category_key, category, division
FROM courses LEFT JOIN course_sources USING (category)
WINDOW author AS (PARTITION BY author_name)
"""

DENORMALIZE_COURSES = """
WITH newest AS (
    SELECT * FROM author_profiles
    QUALIFY row_number() OVER (
        PARTITION BY author_name ORDER BY observed_at DESC, profile_id DESC) = 1
)
SELECT course_index, link, title, category, enrollment, latest_enroll, author_name, division,
    profile_id, p.instructor_tag AS profile_tag, p.instructor_rating AS profile_rating,
    p.total_students_author AS profile_students, p.total_courses AS profile_courses
FROM courses LEFT JOIN course_sources USING (category) LEFT JOIN newest p USING (author_name)
"""

AUTHOR_MART = """
WITH per_course AS (
    SELECT author_name, link, max(latest_enroll) AS students, max(course_rating) AS score,
        max(written_course_rating) AS ratings
    FROM courses GROUP BY ALL
), counted AS (
    SELECT author_name, sum(students)::BIGINT AS students,
        sum(score * ratings) / nullif(sum(ratings) FILTER (score IS NOT NULL), 0) AS weighted_rating
    FROM per_course GROUP BY ALL
)
SELECT author_name, count(DISTINCT link) AS course_count,
    count(DISTINCT category) AS category_count, students, weighted_rating,
    max(total_courses) AS stated_courses, count(DISTINCT total_courses) > 1 AS stated_conflict
FROM courses JOIN counted USING (author_name) GROUP BY ALL
"""

AUTHOR_MONTHLY_SNAPSHOT = """
WITH dated AS (
    SELECT *, date_trunc('month', observed_at)::TIMESTAMP AS seen_in FROM author_profiles
), months AS (
    SELECT author_name,
        unnest(generate_series(min(seen_in), (SELECT max(seen_in) FROM dated), INTERVAL 1 MONTH))
            AS month_start
    FROM dated WHERE author_name IS NOT NULL GROUP BY author_name
), snapshots AS (
    SELECT author_name, month_start::DATE AS month_start,
        count(*) FILTER (seen_in = month_start) OVER author_month AS observations,
        instructor_rating, total_students_author, total_courses
    FROM months JOIN dated USING (author_name) WHERE seen_in <= month_start
    WINDOW author_month AS (PARTITION BY author_name, month_start)
    QUALIFY row_number() OVER (author_month ORDER BY observed_at DESC, profile_id DESC) = 1
)
SELECT *, total_students_author::BIGINT
    - lag(total_students_author) OVER (PARTITION BY author_name ORDER BY month_start)
    AS student_gain
FROM snapshots
"""

CATEGORY_ROLLUP = f"""
SELECT ['category', 'division', NULL, 'total'][grouping(division, category) + 1] AS level,
    coalesce(category, division, 'all') AS group_name, count(*) AS row_count,
    count(DISTINCT link) AS course_count, count(DISTINCT author_name) AS author_count,
    sum(enrollment)::BIGINT AS total_enrollments,
    sum({_GROWTH})::BIGINT AS increase_in_enrollment, avg(stars) AS avg_stars
FROM (SELECT courses.*, coalesce(division, 'unknown') AS division
    FROM courses LEFT JOIN course_sources USING (category))
GROUP BY ROLLUP (division, category)
"""

_DAILY_LISTINGS = f"""
SELECT exported_at::DATE AS export_date, category, link, {as_int("l.enrollment")} AS enrollment,
    {as_double("l.stars")} AS stars
FROM course_loads l WHERE link IS NOT NULL AND {as_int("l.enrollment")} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY export_date, category, link {NEWEST_LOAD_FIRST}) = 1
"""

APPEND_DAILY_GOLD = f"""
WITH totals AS (
    SELECT export_date, category, count(*) AS course_count,
        sum(enrollment)::BIGINT AS total_enrollments, avg(stars) AS avg_stars
    FROM ({_DAILY_LISTINGS}) GROUP BY ALL
)
SELECT t.*, t.total_enrollments - y.total_enrollments AS enrollment_change
FROM totals t LEFT JOIN totals y ON y.category = t.category AND y.export_date + 1 = t.export_date
"""

TOP_DAILY_GROWTH = f"""
WITH listings AS ({_DAILY_LISTINGS}), gains AS (
    SELECT t.*, t.enrollment::BIGINT - y.enrollment AS gain
    FROM listings t JOIN listings y
        ON y.category = t.category AND y.link = t.link AND y.export_date + 1 = t.export_date
)
SELECT export_date, category,
    (row_number() OVER (PARTITION BY export_date, category ORDER BY gain DESC, link))::INTEGER
        AS rank,
    link, enrollment, gain
FROM gains QUALIFY rank <= 5
"""

REFRESH_CATEGORY_SUMMARY = f"""
WITH days AS (
    SELECT DISTINCT received_at::DATE AS as_of_date FROM course_changes
), decisions AS (
    SELECT * FROM days JOIN course_changes ON received_at::DATE <= as_of_date
    WHERE {IS_VALID_CHANGE}
    QUALIFY row_number() OVER (PARTITION BY as_of_date, link {NEWEST_CHANGE_FIRST}) = 1
), states AS (
    SELECT as_of_date, category, enrollment, stars FROM decisions WHERE change_type <> 'delete'
    UNION ALL
    SELECT as_of_date, category, enrollment, stars
    FROM (SELECT *, unnest((SELECT list(as_of_date) FROM days)) AS as_of_date FROM courses)
    ANTI JOIN decisions USING (as_of_date, link)
)
SELECT as_of_date, coalesce(category, 'unknown') AS category, count(*) AS row_count,
    sum(enrollment)::BIGINT AS total_enrollments, avg(stars) AS avg_stars
FROM states GROUP BY 1, 2
"""
