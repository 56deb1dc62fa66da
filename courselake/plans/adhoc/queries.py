"""Ad hoc queries that run individual pipeline steps on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.numbers import percent, parse_double, parse_int
from courselake.functions.text import contains_pattern
from courselake.operators import relational
from courselake.operators.changes import compare_states
from courselake.operators.ranking import latest_per_key
from courselake.operators.sizing import with_accurate_size_stats
from courselake.plans.bronze import history, ingest
from courselake.plans.gold.reports import ROW_KEY, enrollment_growth
from courselake.plans.pages.fields import parse_latest_course_fields, cast_page_fields
from courselake.plans.silver import merge, transform
from courselake.schemas import BRONZE_COLUMNS, EXPORT_TYPES, INPUT_TABLES
from courselake.sources.catalogue import read_input
from courselake.sources.lake import Lake


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every input table."""
    return relational.union_all(
        read_input(spark, data_dir, name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in INPUT_TABLES
    )


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files with their target category, or null if the source is unknown."""
    lines_df = read_input(spark, data_dir, "landing_lines")
    files_df = lines_df.groupBy("file_name", "source_name").agg(
        F.count("*").alias("line_count")
    )
    return ingest.tag_source(
        files_df, read_input(spark, data_dir, "course_sources"), True
    )


def write_table(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Create the lake layers, write the exports to ``bronze.courses`` and read it back by name."""
    lake = lake or Lake.temporary(spark)
    lake.create_layers()
    table = lake.bronze.table("courses")
    table.replace(read_input(spark, data_dir, "course_loads").select(BRONZE_COLUMNS))
    return spark.table(table.name)


def lenient_cast(
    spark: SparkSession, data_dir: str, column: str = "enrollment"
) -> DataFrame:
    """Count each distinct value of a bronze column and show how it parses as int and double."""
    loads_df = read_input(spark, data_dir, "course_loads")
    counts_df = loads_df.groupBy(F.col(column).alias("text")).agg(
        F.count("*").alias("row_count")
    )
    return counts_df.withColumns(
        {"as_int": parse_int("text"), "as_double": parse_double("text")}
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the bronze rows that are complete enough to be enriched."""
    loads_df = read_input(spark, data_dir, "course_loads")
    return transform.drop_incomplete(loads_df.select("record_id", *BRONZE_COLUMNS))


def apply_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the export columns of the legacy raw table to their production types."""
    scrapes_df = read_input(spark, data_dir, "course_scrapes")
    return relational.apply_schema(scrapes_df.select(BRONZE_COLUMNS), EXPORT_TYPES)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the enrollment counts from all course tables, tagged with the source table name."""

    def read_enrollments(table_name: str) -> DataFrame:
        df = read_input(spark, data_dir, table_name).select(
            "link", "category", "enrollment"
        )
        typed_df = relational.apply_schema(
            df, {"enrollment": EXPORT_TYPES["enrollment"]}
        )
        return typed_df.withColumn("table_name", F.lit(table_name))

    tables = ["courses", "course_changes", "course_scrapes", "course_loads"]
    return relational.union_all(map(read_enrollments, tables), by_name=False)


def enrich_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each silver course's stored enrollment and rating to those on its latest page."""
    pages_df = cast_page_fields(
        parse_latest_course_fields(read_input(spark, data_dir, "course_pages"))
    ).select(
        "link",
        F.col("latest_enroll").alias("page_enroll"),
        F.col("course_rating").alias("page_rating"),
    )
    courses_df = read_input(spark, data_dir, "courses")
    stored_metrics_df = courses_df.select(
        *ROW_KEY, "link", "latest_enroll", "course_rating"
    )
    return transform.enrich_by_url(
        stored_metrics_df, with_accurate_size_stats(pages_df)
    )


def join_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each link's page fields into the single-column format used by legacy raw tables."""
    page_fields_df = parse_latest_course_fields(
        read_input(spark, data_dir, "course_pages")
    )
    return transform.pack_page_texts(page_fields_df).select("link", "packed_data")


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the derived measures that the reports rank by, for every course."""
    return read_input(spark, data_dir, "courses").select(
        *ROW_KEY,
        "link",
        enrollment_growth().alias("increased_count"),
        percent("rating", "enrollment").alias("percent_rating"),
        (F.col("course_rating") - F.col("stars")).alias("improvement"),
    )


def filter_above(
    spark: SparkSession, data_dir: str, rating_count_threshold: int = 100
) -> DataFrame:
    """Return the silver courses that would pass a stricter rating count threshold."""
    return read_input(spark, data_dir, "courses").filter(
        transform.is_published(rating_count_threshold)
    )


def filter_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely abandoned courses: exported or latest enrollment <= 0, or an empty author."""
    has_no_enrollment = (F.col("enrollment") <= 0) | (F.col("latest_enroll") <= 0)
    return read_input(spark, data_dir, "courses").filter(
        has_no_enrollment | (F.col("author_name") == "")
    )


def filter_like(
    spark: SparkSession, data_dir: str, pattern: str = "data%for"
) -> DataFrame:
    """List all courses whose title matches ``pattern``, without the search's five-result limit."""
    return read_input(spark, data_dir, "courses").filter(
        contains_pattern("title", pattern)
    )


def compare_silver_with_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge: list the inserts, updates and deletes between silver and the latest exports.

    Uses the exports from each category's latest export date. A course that appears in them only
    with invalid metrics is reported as neither deleted nor updated.
    """
    metric_cols = merge.EXPORT_METRIC_COLUMNS
    courses_df = read_input(spark, data_dir, "courses").select(
        "link", "created_timestamp", *metric_cols
    )
    current_df = latest_per_key(
        courses_df, ["link"], ["created_timestamp", *metric_cols]
    )
    latest_exports_df = history.get_latest_exports(
        read_input(spark, data_dir, "course_loads")
    )
    ignored_deletes_df = latest_exports_df.select(
        "link", F.lit("delete").alias("change_type")
    ).distinct()
    changes_df = compare_states(
        current_df, merge.get_latest_metrics(latest_exports_df), ["link"], metric_cols
    )
    return changes_df.join(
        ignored_deletes_df, ignored_deletes_df.columns, "anti"
    ).select(*ignored_deletes_df.columns, "changed_columns")
