"""Ranking, growth and search reports on the silver table.

Rankings are deterministic: they sort by the measure descending with nulls last, and break ties by
category, course index and then the output columns.
Category has low cardinality, so reports avoid shuffling a whole category to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.dates import parse_month
from courselake.functions.numbers import difference, percent
from courselake.functions.text import contains_pattern
from courselake.operators.ordered import add_row_number, running_sum
from courselake.operators.ranking import (
    top_n_candidates,
    group_extremes,
    ranking_order,
    sort_rows,
    top_k,
    top_n_per_group,
)

ROW_KEY = ("category", "course_index")

_MAX_RANKING_SIZE = 10
_DEFAULT_SEARCH_TERM = "data"


def enrollment_growth() -> Column:
    """Compute a course's enrolment growth between the export and its page."""
    return difference("latest_enroll", "enrollment")


def select_ranking_candidates(courses: DataFrame) -> DataFrame:
    """Prefilter to rows that can appear in the standard rankings, preserving their results."""
    measures = [
        F.col("latest_enroll"),
        F.col("rating"),
        enrollment_growth(),
        _rating_share(),
    ]
    students, *other_measures = (
        F.coalesce(measure, F.lit(float("-inf"))) for measure in measures
    )
    search_measure = F.when(contains_pattern("title", _DEFAULT_SEARCH_TERM), students)
    return top_n_candidates(
        courses,
        ["category"],
        [students, *other_measures, search_measure],
        _MAX_RANKING_SIZE,
    )


def top_enrollment_growth(courses: DataFrame, k: int = _MAX_RANKING_SIZE) -> DataFrame:
    """Return the top ``k`` courses by enrolment growth."""
    output_columns = ["link", "title", "enrollment", "category", "latest_enroll"]
    with_growth = courses.withColumn("increased_count", enrollment_growth())
    top_courses = top_k(
        with_growth, ranking_order("increased_count", *ROW_KEY, *output_columns), k
    )
    return top_courses.select(*output_columns, "increased_count")


def category_enrollment_growth(courses: DataFrame) -> DataFrame:
    """Sum enrolment growth per category, ignoring courses whose page has no enrolment count."""
    growth = F.sum(enrollment_growth()).alias("increase_in_enrollment")
    return courses.groupBy("category").agg(growth)


def top_authors_per_category(courses: DataFrame, n: int = 5) -> DataFrame:
    """Return the authors of each category's top ``n`` courses by current enrolment.

    An author can appear more than once.
    """
    order = ranking_order("latest_enroll", "course_index", "author_name")
    return (
        top_n_per_group(courses, ["category"], order, n)
        .select("author_name", "latest_enroll", "category")
        .orderBy(ranking_order("latest_enroll", "category", "author_name"))
    )


def category_leader(courses: DataFrame) -> DataFrame:
    """Return the author of each category's top course by current enrolment.

    ``total_st`` sums enrolment over the courses tied for first place, not the whole category.
    Only each input partition's top-ranked rows are shuffled, and ties stay split by partition.
    """
    partition_window = Window.partitionBy("category", "_origin").orderBy(
        ranking_order("latest_enroll")
    )
    candidates = (
        courses.select("category", "course_index", "author_name", "latest_enroll")
        .withColumn("_origin", F.spark_partition_id())
        .withColumn("_place", F.rank().over(partition_window))
        .filter(F.col("_place") == 1)
    )
    first_course = F.min(
        F.struct(F.isnull("course_index"), "course_index", "author_name")
    )
    tie_groups = candidates.groupBy("category", "latest_enroll").agg(
        first_course["author_name"].alias("author_name"),
        F.sum("latest_enroll").alias("total_st"),
    )
    return (
        top_n_per_group(tie_groups, ["category"], ranking_order("latest_enroll"), 1)
        .select("author_name", "category", "total_st", F.col("rank").alias("rn"))
        .orderBy(ranking_order("total_st", "category"))
    )


def most_rated_courses(courses: DataFrame, k: int = _MAX_RANKING_SIZE) -> DataFrame:
    """Return the ``k`` courses with the most ratings in the export."""
    top_courses = top_k(courses, ranking_order("rating", *ROW_KEY, "title"), k)
    return top_courses.select("title", "category", "rating")


def category_summary(courses: DataFrame) -> DataFrame:
    """Compute total enrolment and unweighted mean star rating per category."""
    return courses.groupBy("category").agg(
        F.sum("enrollment").alias("total_enrollments"),
        F.avg("stars").alias("avg_stars"),
    )


def best_rating_share_per_category(courses: DataFrame, n: int = 1) -> DataFrame:
    """Return each category's top ``n`` courses by ratio of rating count to enrolment."""
    order = ranking_order("percent_rating", "course_index", "title", "stars", "img_url")
    top_courses = top_n_per_group(_with_rating_share(courses), ["category"], order, n)
    return top_courses.select(
        "title", "stars", "percent_rating", "category", "img_url", "rank"
    )


def top_rating_share(courses: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` courses overall by ratio of rating count to enrolment."""
    order = ranking_order("percent_rating", *ROW_KEY, "title", "stars")
    return top_k(_with_rating_share(courses), order, k).select(
        "title", "stars", "percent_rating"
    )


def most_prolific_authors(courses: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` (author, category) pairs by summed ``total_courses``.

    ``total_courses`` is an author-level value repeated on each of the author's rows, so the sum is
    inflated for authors with many rows. See the author mart for distinct course counts.
    """
    totals = courses.groupBy("author_name", "category").agg(
        F.sum("total_courses").alias("total_courses")
    )
    return top_k(totals, ranking_order("total_courses", "author_name", "category"), k)


def category_top_and_bottom(courses: DataFrame) -> DataFrame:
    """Return each category's top and bottom course by enrolment, ranked in both directions."""
    return (
        group_extremes(courses, ["category"], "enrollment")
        .select(
            *courses.columns,
            F.col("rank_desc").cast("int").alias("enrollment_rank_desc"),
            F.col("rank_asc").cast("int").alias("enrollment_rank_asc"),
        )
        .orderBy(ranking_order("enrollment", "category", "enrollment_rank_desc"))
    )


def category_top_course(courses: DataFrame) -> DataFrame:
    """Return each category's top course by enrolment; its ascending rank is the category size."""
    return category_top_and_bottom(courses).filter(F.col("enrollment_rank_desc") == 1)


def rating_change(courses: DataFrame) -> DataFrame:
    """Compute each course's rating change from export to page, sorted ascending, nulls first."""
    changes = courses.select(
        "title",
        "stars",
        F.col("course_rating").alias("latest_rating"),
        (F.col("course_rating") - F.col("stars")).alias("improvement"),
    )
    return sort_rows(changes, F.asc_nulls_first("improvement"))


def search_courses(
    courses: DataFrame,
    term: str = _DEFAULT_SEARCH_TERM,
    k: int = 5,
    literal: bool = False,
) -> DataFrame:
    """Return the top ``k`` courses by current enrolment whose title contains ``term``.

    See ``contains_pattern`` for the matching rules.
    """
    matches = courses.filter(contains_pattern("title", term, literal))
    return top_k(matches, ranking_order("latest_enroll", *ROW_KEY, *courses.columns), k)


def courses_by_update_month(courses: DataFrame) -> DataFrame:
    """Aggregate course count and enrolment by category and last update month (null if unknown)."""
    month = parse_month(F.col("last_modified")).alias("update_month")
    return courses.groupBy("category", month).agg(
        F.count("*").alias("course_count"),
        F.sum("latest_enroll").alias("total_latest_enroll"),
    )


def rank_courses_in_category(courses: DataFrame) -> DataFrame:
    """Rank the courses in each category by current enrolment."""
    tiebreakers = ["course_index", "link", "author_name"]
    projected = courses.select("category", *tiebreakers, "latest_enroll")
    return add_row_number(
        projected, ["category"], ranking_order("latest_enroll", *tiebreakers)
    )


def running_enrollment(courses: DataFrame) -> DataFrame:
    """Compute the running total of current enrolment and its share of the category total.

    Courses are ordered by enrolment descending, and ties share the same running total.
    """
    projected = courses.select("category", "course_index", "link", "latest_enroll")
    totals = running_sum(
        projected, ["category"], "latest_enroll", "latest_enroll", descending=True
    )
    share = F.try_divide("running_total", "group_total")
    return totals.withColumn("running_share", share).drop("group_total")


def top_distinct_authors(courses: DataFrame, n: int = 5) -> DataFrame:
    """Return each category's top ``n`` distinct authors by enrolment, deduplicating courses."""
    authors = (
        courses.groupBy("category", "author_name", "link")
        .agg(F.max("latest_enroll").alias("students"))
        .groupBy("category", "author_name")
        .agg(F.count("*").alias("course_count"), F.sum("students").alias("students"))
    )
    top_authors = top_n_per_group(
        authors, ["category"], ranking_order("students", "author_name"), n
    )
    return top_authors.select(
        "category", "rank", "author_name", "course_count", "students"
    )


def _rating_share() -> Column:
    return percent("rating", "enrollment")


def _with_rating_share(courses: DataFrame) -> DataFrame:
    return courses.withColumn("percent_rating", _rating_share())
