"""Entry points that run the streaming jobs with the input tables as file sources.

When rerun against the same lake, each job processes only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from courselake.plans.silver.merge import LISTING_COLUMNS
from courselake.sources.catalogue import init_table_from_input, read_input, stream_input
from courselake.sources.lake import Lake
from courselake.streaming import bronze, gold, silver


def stream_deduplicate(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Deduplicate bronze records from a source with at-least-once delivery."""
    loads = stream_input(spark, data_dir, "course_loads")
    return bronze.deduplicate(lake or Lake.temporary(spark), loads)


def stream_daily_quality(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Monitor the bronze stream's volume and completeness per source and export date."""
    loads = stream_input(spark, data_dir, "course_loads")
    return bronze.monitor_load_quality(lake or Lake.temporary(spark), loads)


def stream_silver(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the bronze stream into silver, keeping one current row per course."""
    return silver.upsert_current_courses(
        lake or Lake.temporary(spark),
        stream_input(spark, data_dir, "course_loads"),
        read_input(spark, data_dir, "course_pages"),
    )


def stream_apply_changes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally apply the change feed to the lake's copy of the existing silver table."""
    lake = lake or Lake.temporary(spark)
    init_table_from_input(lake.silver.table("courses"), data_dir, "courses")
    courses = silver.apply_changes(
        lake, stream_input(spark, data_dir, "course_changes")
    )
    return courses.select(LISTING_COLUMNS)


def stream_page_growth(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Track each course's enrollment growth between its first and latest fetched pages."""
    pages = stream_input(spark, data_dir, "course_pages")
    return gold.track_page_growth(lake or Lake.temporary(spark), pages)


def stream_top_courses(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain the change feed's top five courses per category by enrollment."""
    changes = stream_input(spark, data_dir, "course_changes")
    return gold.keep_top_courses(lake or Lake.temporary(spark), changes)


def stream_search_suggestions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Suggest the top five matching courses by enrollment for each incoming search."""
    return gold.generate_search_suggestions(
        lake or Lake.temporary(spark),
        stream_input(spark, data_dir, "course_searches"),
        read_input(spark, data_dir, "courses"),
    )
