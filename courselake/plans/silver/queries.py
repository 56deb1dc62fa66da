"""Silver jobs that run on a directory of input tables."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from courselake.plans.silver import build, daily, merge, transform
from courselake.sources.catalogue import init_table_from_input, read_input
from courselake.sources.exports import read_csv_export, write_csv_export
from courselake.sources.lake import Lake


def build_silver_raw(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Drop incomplete bronze rows, join the raw page fields, and write ``silver.courses_raw``."""
    lake = lake or Lake.temporary(spark)
    init_table_from_input(lake.bronze.table("courses"), data_dir, "course_loads")
    raw = build.save_raw(lake, read_input(spark, data_dir, "course_pages"))
    return raw.drop("exported_at", "loaded_at", "process_id", "source_file")


def build_silver(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Clean, enrich and cast bronze rows, and publish the rated courses to ``silver.courses``."""
    lake = lake or Lake.temporary(spark)
    init_table_from_input(lake.bronze.table("courses"), data_dir, "course_loads")
    return build.build(lake, read_input(spark, data_dir, "course_pages"))


def resume_silver_from_raw(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Resume the silver build from a previous run's packed page records, without reading pages.

    Returns all typed rows with a ``published`` flag.
    """
    lake = lake or Lake.temporary(spark)
    build.resume_from_raw(lake, read_input(spark, data_dir, "course_scrapes"))
    typed = lake.silver.table("courses_typed").read()
    return typed.withColumn("published", transform.is_published().eqNullSafe(True))


def append_daily_silver(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Backfill ``silver.courses_daily`` using the pages available as of each load date."""
    return daily.append_days(
        lake or Lake.temporary(spark),
        read_input(spark, data_dir, "course_loads"),
        read_input(spark, data_dir, "course_pages"),
        run_id or uuid.uuid4().hex,
    )


def enrich_as_of_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bronze record to its page as of the export time, ignoring later fetches."""
    return transform.enrollment_as_of_export(
        read_input(spark, data_dir, "course_loads"),
        read_input(spark, data_dir, "course_pages"),
    )


def upsert_silver(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the latest exported metrics into the lake's copy of the existing silver table."""
    lake = lake or Lake.temporary(spark)
    init_table_from_input(lake.silver.table("courses"), data_dir, "courses")
    merged = merge.upsert_exports(lake, read_input(spark, data_dir, "course_loads"))
    return merged.select(
        "link",
        "category",
        *merge.EXPORT_METRIC_COLUMNS,
        "author_name",
        "latest_enroll",
        "action",
    )


def apply_change_feed(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to the lake's copy of the existing silver table."""
    lake = lake or Lake.temporary(spark)
    init_table_from_input(lake.silver.table("courses"), data_dir, "courses")
    courses = merge.apply_feed(lake, read_input(spark, data_dir, "course_changes"))
    return courses.select(merge.LISTING_COLUMNS)


def enrich_merged_courses(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    enriched_at: datetime = datetime(2024, 3, 19),
) -> DataFrame:
    """Apply the change feed, enrich changed courses from their pages, and publish rated courses."""
    lake = lake or Lake.temporary(spark)
    init_table_from_input(lake.silver.table("courses"), data_dir, "courses")
    changes, pages = (
        read_input(spark, data_dir, n) for n in ("course_changes", "course_pages")
    )
    return merge.apply_feed_and_enrich(lake, changes, pages, enriched_at)


def export_silver_csv(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Export silver to CSV, one directory per category, then read back and return the export."""
    lake = lake or Lake.temporary(spark)
    courses = read_input(spark, data_dir, "courses")
    location = f"{lake.root}/exports/courses"
    write_csv_export(courses, location, folder_by="category")
    return read_csv_export(spark, location, courses.schema)
