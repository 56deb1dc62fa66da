"""Bronze history jobs that run against a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from courselake.plans.bronze import history, ingest
from courselake.schemas import BRONZE_COLUMNS
from courselake.sources.catalogue import read_input
from courselake.sources.lake import Lake


def cap_rows_per_source(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """Limit bronze to a deterministic sample of ``n`` rows per source, for trial runs."""
    loads = read_input(spark, data_dir, "course_loads")
    return ingest.cap_rows(loads.select("record_id", *BRONZE_COLUMNS), n)


def distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of link, category, title and summary across all loads."""
    loads = read_input(spark, data_dir, "course_loads")
    return loads.select("link", "category", "title", "summary").distinct()


def deduplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by course, category and export date, with the row count in ``copies``."""
    return history.deduplicate(read_input(spark, data_dir, "course_loads"))


def reload_as_of(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: datetime = datetime(2024, 3, 10),
) -> DataFrame:
    """Write a point-in-time snapshot of the catalogue to ``bronze.courses_as_of``."""
    lake = lake or Lake.temporary(spark)
    catalogue = history.get_catalogue_as_of(
        read_input(spark, data_dir, "course_loads"), as_of
    )
    return lake.bronze.table("courses_as_of").replace(
        catalogue, as_of=as_of.isoformat()
    )


def capture_changes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each export date's inserts, updates and deletes to ``bronze.captured_changes``."""
    lake = lake or Lake.temporary(spark)
    changes = history.compute_daily_changes(read_input(spark, data_dir, "course_loads"))
    saved_changes = lake.bronze.table("captured_changes").replace(
        changes, ["export_date"]
    )
    return saved_changes.select(
        "export_date",
        "link",
        "change_type",
        "changed_columns",
        "old_record_id",
        "new_record_id",
    )


def course_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of course titles and stars to ``silver.course_history``."""
    lake = lake or Lake.temporary(spark)
    versions = history.build_course_versions(
        read_input(spark, data_dir, "course_loads")
    )
    return lake.silver.table("course_history").replace(versions)


def archive_old_loads(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cut_off: date = date(2024, 3, 8),
) -> DataFrame:
    """Archive superseded rows loaded before ``cut_off`` and return counts per storage tier.

    If the lake has no bronze history yet, it is first seeded from the input.
    """
    lake = lake or Lake.temporary(spark)
    history_table = lake.bronze.table(history.HISTORY_TABLE)
    if not history_table.exists():
        loads = history.with_load_date(read_input(spark, data_dir, "course_loads"))
        history_table.replace(loads, ["load_date"])
    history.archive_superseded(lake, cut_off)
    return history.count_by_storage_tier(lake)
