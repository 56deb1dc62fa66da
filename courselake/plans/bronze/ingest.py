"""Ingestion of landing files into bronze."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.functions.numbers import parse_int
from courselake.functions.text import empty_as_null, file_extension, is_blank
from courselake.operators.joins import lookup_join
from courselake.operators.ranking import top_n_per_group
from courselake.operators.records import (
    csv_fields,
    json_value_kinds,
    parse_json,
    parse_xml,
)
from courselake.operators.sizing import (
    coalesce_small_files,
    with_accurate_size_stats,
    repartition_small_input,
)
from courselake.schemas import BRONZE_COLUMNS, EXPORT_COLUMNS, EXPORT_FIELDS
from courselake.sources.lake import Lake
from courselake.sources.landing import FILE_COLUMNS, Landing, read_parquet_drops

FORMATS = ("csv", "json", "xml")
XML_RECORD_TAG = "course"


def parse_header_names(header: Column) -> Column:
    """Parse a CSV header into trimmed, lowercase names, stripping any leading byte-order mark."""
    fields = csv_fields(F.regexp_replace(header, r"\A\x{FEFF}", ""))
    return F.transform(fields, lambda name: F.lower(F.trim(name)))


def is_csv() -> Column:
    """Return a predicate that matches CSV landing files."""
    return F.col("file_format") == "csv"


def parse_csv_by_position(lines: DataFrame) -> DataFrame:
    """Parse headerless CSV lines, mapping the leading fields to columns by position.

    Empty and missing fields become null. Lines that are empty or contain only spaces are skipped.
    """
    columns = [
        empty_as_null(F.get("fields", position)).alias(name)
        for position, name in enumerate(EXPORT_COLUMNS)
    ]
    parsed = lines.filter(~is_blank("raw_line")).withColumn(
        "fields", csv_fields(F.col("raw_line"))
    )
    return parsed.select(*FILE_COLUMNS, *columns)


def parse_csv_by_header(lines: DataFrame) -> DataFrame:
    """Parse CSV lines, mapping fields to columns using each file's header."""
    line = F.col("raw_line")
    is_header = F.col("is_header")
    expected_names = F.lit([name.lower() for name in EXPORT_FIELDS.values()])
    positions = F.transform(
        expected_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    header_positions = (
        lines.filter(is_header)
        .groupBy("file_name")
        .agg(parse_header_names(F.min(line)).alias("names"))
        .select("file_name", positions.alias("places"))
    )
    columns = [
        empty_as_null(F.get("fields", F.col("places")[index])).alias(name)
        for index, name in enumerate(EXPORT_COLUMNS)
    ]
    return (
        lookup_join(
            lines.filter(~is_header & ~is_blank(line)),
            with_accurate_size_stats(header_positions),
            ["file_name"],
        )
        .withColumn("fields", csv_fields(line))
        .select(*FILE_COLUMNS, *columns)
    )


def json_records(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into records, skipping lines that are not a single object."""
    return parse_json(lines, "raw_line", EXPORT_FIELDS).select(
        *FILE_COLUMNS, *EXPORT_COLUMNS
    )


def xml_records(lines: DataFrame) -> DataFrame:
    """Parse XML lines into records, skipping lines that are not one well-formed course element."""
    records = parse_xml(lines, "raw_line", XML_RECORD_TAG, EXPORT_FIELDS)
    return records.select(*FILE_COLUMNS, *EXPORT_COLUMNS)


def read_records(
    landing: Landing, file_format: str, file_filter: Column | None = None
) -> DataFrame:
    """Read records from landing files of one format, optionally restricted by ``file_filter``."""
    predicate = F.col("file_format") == file_format
    if file_filter is not None:
        predicate &= file_filter
    if file_format == "csv":
        return parse_csv_by_header(landing.headed_lines(predicate))
    parse = {"json": json_records, "xml": xml_records}[file_format]
    return parse(repartition_small_input(landing.lines().filter(predicate)))


def tag_source(
    df: DataFrame, sources: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add the ``category`` of each row's source.

    Rows from unknown sources are dropped, or get a null category if ``keep_unknown`` is set.
    """
    categories = with_accurate_size_stats(sources.select("source_name", "category"))
    return lookup_join(
        df, categories, ["source_name"], "left" if keep_unknown else "inner"
    )


def cap_rows(bronze: DataFrame, n: int = 40) -> DataFrame:
    """Keep the ``n`` lowest-index rows per category, as a deterministic sample for trial runs."""
    order = [F.asc_nulls_last(name) for name in ("_index", *bronze.columns)]
    indexed = bronze.withColumn("_index", parse_int("course_index"))
    return top_n_per_group(indexed, ["category"], order, n).select(bronze.columns)


def load_courses(
    lake: Lake, landing: Landing, sources: DataFrame, rows_per_source: int | None = None
) -> int:
    """Overwrite ``bronze.courses`` with CSV records from known sources, parsed by position.

    Returns the table's row count. ``rows_per_source`` is for trial runs; by default all rows load.
    """
    records = parse_csv_by_position(
        landing.headed_lines(is_csv()).filter("NOT is_header")
    )
    courses = tag_source(records, sources).select(BRONZE_COLUMNS)
    if rows_per_source is not None:
        courses = cap_rows(courses, rows_per_source)
    return lake.bronze.table("courses").replace(courses).count()


def load_format(
    lake: Lake, landing: Landing, sources: DataFrame, file_format: str
) -> DataFrame:
    """Overwrite ``bronze.courses_FORMAT`` with all records of that format, mapped by field name."""
    records = tag_source(read_records(landing, file_format), sources, keep_unknown=True)
    table = lake.bronze.table(f"courses_{file_format}")
    return table.replace(records.select("file_name", *BRONZE_COLUMNS))


def load_parquet_drops(lake: Lake, folder: str) -> DataFrame:
    """Overwrite ``bronze.course_drops`` with a folder's Parquet drops, regardless of schema."""
    return lake.bronze.table("course_drops").replace(
        read_parquet_drops(lake.spark, folder)
    )


def load_raw_files(lake: Lake, landing: Landing) -> DataFrame:
    """Overwrite ``bronze.raw_files`` with non-empty landing files, their content and SHA-256."""
    files = coalesce_small_files(landing.raw_files()).select(
        "file_name",
        file_extension("file_name").alias("extension"),
        "size_bytes",
        F.sha2("content", 256).alias("sha256"),
        "arrived_at",
        "content",
    )
    return lake.bronze.table("raw_files").replace(files)


def count_duplicate_files(raw_files: DataFrame) -> DataFrame:
    """Return each file's metadata with the number of files that share its checksum."""
    files = raw_files.select("file_name", "extension", "size_bytes", "sha256")
    counts = files.groupBy("sha256").agg(F.count("*").alias("copies"))
    duplicates = with_accurate_size_stats(counts.filter(F.col("copies") > 1))
    return lookup_join(files, duplicates, ["sha256"]).fillna({"copies": 1})


def infer_json_fields(lines: DataFrame) -> DataFrame:
    """Infer a common type for each top-level key in JSON lines and count its values."""
    value_types = F.col("kinds")
    inferred_type = (
        F.when(F.size(value_types) == 1, F.get(value_types, 0))
        .when(value_types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        json_value_kinds(lines, "raw_line")
        .groupBy("field_name")
        .agg(
            F.sort_array(F.collect_set("kind")).alias("kinds"),
            F.count("kind").alias("filled"),
        )
        .select("field_name", inferred_type.alias("inferred_type"), "filled")
    )
