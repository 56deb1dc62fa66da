"""Entry points that run the gold reports and jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from courselake.plans.gold import daily, estimates, marts, publish, reports, summary
from courselake.sources.catalogue import init_table_from_input, read_input
from courselake.sources.lake import Lake


def top_enrollment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten courses by enrolment growth between the export and the course page."""
    return reports.top_enrollment_growth(read_input(spark, data_dir, "courses"))


def category_enrollment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum enrolment growth per category between the export and the course pages."""
    return reports.category_enrollment_growth(read_input(spark, data_dir, "courses"))


def top_authors_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors of each category's top five courses by current enrolment."""
    return reports.top_authors_per_category(read_input(spark, data_dir, "courses"))


def category_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author of each category's top course, with current enrolment summed over ties."""
    return reports.category_leader(read_input(spark, data_dir, "courses"))


def most_rated_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten courses with the most ratings in the export."""
    return reports.most_rated_courses(read_input(spark, data_dir, "courses"))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total enrolment and mean star rating per category."""
    return reports.category_summary(read_input(spark, data_dir, "courses"))


def best_rating_share_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top course by ratio of rating count to enrolment."""
    return reports.best_rating_share_per_category(
        read_input(spark, data_dir, "courses")
    )


def most_prolific_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (author, category) pairs by summed course count."""
    return reports.most_prolific_authors(read_input(spark, data_dir, "courses"))


def category_top_and_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the courses with the highest and lowest enrolment in each category."""
    return reports.category_top_and_bottom(read_input(spark, data_dir, "courses"))


def category_top_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the course with the highest enrolment in each category."""
    return reports.category_top_course(read_input(spark, data_dir, "courses"))


def rating_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's rating change between the export and its page, sorted ascending."""
    return reports.rating_change(read_input(spark, data_dir, "courses"))


def search_courses(spark: SparkSession, data_dir: str, term: str = "data") -> DataFrame:
    """Return the top five courses by current enrolment whose title contains ``term``."""
    return reports.search_courses(read_input(spark, data_dir, "courses"), term)


def top_rating_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten courses by ratio of rating count to enrolment."""
    return reports.top_rating_share(read_input(spark, data_dir, "courses"))


def courses_by_update_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate course count and current enrolment by category and month of last update."""
    return reports.courses_by_update_month(read_input(spark, data_dir, "courses"))


def rank_courses_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the courses in each category by current enrolment."""
    return reports.rank_courses_in_category(read_input(spark, data_dir, "courses"))


def running_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of current enrolment per category, largest course first."""
    return reports.running_enrollment(read_input(spark, data_dir, "courses"))


def top_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five distinct authors by current enrolment."""
    return reports.top_distinct_authors(read_input(spark, data_dir, "courses"))


def publish_gold(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate and publish the twelve standard reports, and return statistics for each table."""
    lake = lake or Lake.temporary(spark)
    init_table_from_input(lake.silver.table("courses"), data_dir, "courses")
    return publish.describe_reports(publish.publish_reports(lake))


def build_star(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish a course fact table with author and category dimensions, and return them joined."""
    star_schema = marts.build_star_schema(
        read_input(spark, data_dir, "courses"),
        read_input(spark, data_dir, "course_sources"),
    )
    return marts.publish_star_schema(lake or Lake.temporary(spark), star_schema)


def denormalize_courses(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish courses joined to their division and author profile as ``gold.courses_wide``."""
    return marts.publish_wide_courses(
        lake or Lake.temporary(spark),
        read_input(spark, data_dir, "courses"),
        read_input(spark, data_dir, "course_sources"),
        read_input(spark, data_dir, "author_profiles"),
    )


def author_mart(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish distinct course count, enrolment and rating per author as ``gold.author_mart``."""
    lake = lake or Lake.temporary(spark)
    authors = marts.aggregate_author_metrics(read_input(spark, data_dir, "courses"))
    return lake.gold.table("author_mart").replace(authors)


def author_monthly_snapshot(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish month-end snapshots of author metrics as ``gold.author_monthly_snapshot``."""
    lake = lake or Lake.temporary(spark)
    snapshots = marts.build_monthly_author_snapshots(
        read_input(spark, data_dir, "author_profiles")
    )
    return lake.gold.table("author_monthly_snapshot").replace(snapshots)


def category_rollup(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish metrics per category, per division and in total as ``gold.category_rollup``."""
    lake = lake or Lake.temporary(spark)
    metrics = marts.rollup_metrics(
        read_input(spark, data_dir, "courses"),
        read_input(spark, data_dir, "course_sources"),
    )
    return lake.gold.table("category_rollup").replace(metrics)


def append_daily_gold(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the category totals for every export date into ``gold.category_daily``."""
    lake = lake or Lake.temporary(spark)
    return daily.append_days(lake, read_input(spark, data_dir, "course_loads"))


def top_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five courses per category and day by day-over-day enrolment growth."""
    return daily.top_daily_growth(read_input(spark, data_dir, "course_loads"))


def refresh_category_summary(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Refresh the category summary and return a snapshot for each day with changes."""
    summaries = summary.refresh(
        lake or Lake.temporary(spark),
        read_input(spark, data_dir, "courses"),
        read_input(spark, data_dir, "course_changes"),
    )
    return summaries.select(summary.SUMMARY_COLUMNS)


def approx_distinct_links(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate daily and overall distinct links per source from ``gold.daily_link_summaries``."""
    lake = lake or Lake.temporary(spark)
    summaries = estimates.save_link_summaries(
        lake, read_input(spark, data_dir, "course_loads")
    )
    return estimates.distinct_links(summaries)


def approx_enrollment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of enrolment and its growth in each category."""
    return estimates.estimate_enrollment_quantiles(
        read_input(spark, data_dir, "courses")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the search terms that account for at least one percent of all searches."""
    return estimates.estimate_frequent_terms(
        read_input(spark, data_dir, "course_searches")
    )
