"""Data quality checks that run on a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselake.operators import quality
from courselake.plans.gold.reports import ROW_KEY
from courselake.plans.quality import audits, landing
from courselake.plans.quality.rules import (
    PRODUCTION_SCHEMA,
    course_rules,
    quarantine_courses,
)
from courselake.schemas import EXPORT_COLUMNS, EXPORT_FIELDS
from courselake.sources.catalogue import read_input
from courselake.sources.lake import Lake


def check_landing_headers(
    spark: SparkSession,
    data_dir: str,
    expected: Sequence[str] = tuple(EXPORT_FIELDS.values()),
) -> DataFrame:
    """Compare each CSV landing file's header with the expected column names."""
    return landing.check_headers(read_input(spark, data_dir, "landing_lines"), expected)


def quarantine_corrupt_lines(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine invalid landing lines and return them with their raw text and failure reason."""
    corrupt = landing.quarantine_lines(
        lake or Lake.temporary(spark),
        read_input(spark, data_dir, "landing_lines"),
        read_input(spark, data_dir, "course_sources"),
    )
    return corrupt.select("file_name", "line_no", "file_format", "raw_line", "reason")


def enforce_schema(
    spark: SparkSession, data_dir: str, schema: StructType = PRODUCTION_SCHEMA
) -> DataFrame:
    """Cast bronze to the production schema, flagging nullability violations and failed casts."""
    typed = quality.enforce_schema(read_input(spark, data_dir, "course_loads"), schema)
    return typed.select("record_id", *schema.names, "violations")


def check_quality(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    rules: quality.Rules | None = None,
    key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Count each rule's failures on silver and write the counts to ``silver.quality_results``."""
    lake = lake or Lake.temporary(spark)
    courses = read_input(spark, data_dir, "courses")
    results = quality.count_failures(
        courses, course_rules() if rules is None else rules, key
    )
    return lake.silver.table("quality_results").replace(results)


def quarantine_rows(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    rules: quality.Rules | None = None,
) -> DataFrame:
    """Split silver into accepted and quarantined rows; return each with its validation result."""
    rows = quarantine_courses(
        lake or Lake.temporary(spark),
        read_input(spark, data_dir, "courses"),
        course_rules() if rules is None else rules,
    )
    checked_columns = ["link", "enrollment", "stars", "rating", "last_modified"]
    return rows.select(*ROW_KEY, *checked_columns, "accepted", "reasons")


def find_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate row keys in silver, distinguishing exact duplicates from conflicting rows."""
    courses = read_input(spark, data_dir, "courses")
    duplicates = quality.find_duplicate_keys(
        courses, ROW_KEY, distinct_links=F.count_distinct("link")
    )
    return duplicates.withColumn("conflicting", F.col("distinct_rows") > 1)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze with silver, accounting for published rows and rows dropped at each step."""
    return audits.reconcile(
        read_input(spark, data_dir, "course_loads"),
        read_input(spark, data_dir, "course_pages"),
    )


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's raw columns for nulls, blanks, cardinality and most frequent values."""
    loads = read_input(spark, data_dir, "course_loads")
    return quality.profile_columns(loads, "category", EXPORT_COLUMNS)


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source's daily export arrived, and whether it was late or duplicated."""
    return audits.check_completeness(
        read_input(spark, data_dir, "course_loads"),
        read_input(spark, data_dir, "course_sources"),
    )
