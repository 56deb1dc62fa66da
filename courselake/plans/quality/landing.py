"""Pre-load validation of numbered landing lines, such as those from ``Landing.numbered_lines``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.text import is_blank
from courselake.operators.joins import lookup_join
from courselake.operators.records import csv_field_count, is_json_object, is_xml_element
from courselake.operators.sizing import (
    with_accurate_size_stats,
    repartition_small_input,
)
from courselake.plans.bronze.ingest import (
    FORMATS,
    XML_RECORD_TAG,
    parse_header_names,
    tag_source,
)
from courselake.session import run_concurrently
from courselake.sources.lake import Lake
from courselake.sources.scratch import materialize

# XML declaration and root element lines, which contain no records.
_XML_DECLARATION = "<?xml"
_XML_WRAPPERS = ("<courses>", "</courses>")


def check_headers(lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Classify each CSV header as ``ok``, ``drifted``, or ``rejected`` if a column is missing."""
    expected_names = F.lit([name.lower() for name in expected])
    is_header = F.col("line_no") == 1
    files = (
        lines.filter(F.col("file_format") == "csv")
        .groupBy(
            "file_name",
            F.when(is_header, F.col("raw_line")).otherwise("").alias("header"),
        )
        .agg(F.count_if(~is_header & ~is_blank("raw_line")).alias("data_lines"))
        .groupBy("file_name")
        .agg(F.max("header").alias("header"), F.sum("data_lines").alias("data_lines"))
        .withColumn("names", F.array_remove(parse_header_names(F.col("header")), ""))
    )
    missing = F.array_except(expected_names, "names")
    extra = F.filter("names", lambda name: ~F.array_contains(expected_names, name))
    status = F.when(F.size(missing) > 0, "rejected").when(
        F.col("names") == expected_names, "ok"
    )
    return files.select(
        "file_name",
        status.otherwise("drifted").alias("verdict"),
        F.array_join(missing, ",").alias("missing_columns"),
        F.array_join(extra, ",").alias("extra_columns"),
        "data_lines",
    )


def validate_lines(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the data lines with their first validation failure in ``reason`` (null if valid)."""
    line = F.col("raw_line")
    file_format = F.col("file_format")
    is_header = (file_format == "csv") & (F.col("line_no") == 1)
    is_wrapper = (file_format == "xml") & (
        line.startswith(_XML_DECLARATION) | line.isin(*_XML_WRAPPERS)
    )
    headers = lines.filter(is_header).select(
        "file_name", line.alias("header"), csv_field_count(line).alias("header_fields")
    )
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    csv_error = (
        F.when(quote_count % 2 == 1, "open_quote")
        .when(line == F.col("header"), "repeated_header")
        .when(~csv_field_count(line).eqNullSafe(F.col("header_fields")), "field_count")
    )
    reason = (
        F.when(F.isnull("category"), "unknown_source")
        .when(~file_format.isin(*FORMATS), "unknown_format")
        .when(file_format == "csv", csv_error)
        .when(file_format == "json", F.when(~is_json_object(line), "bad_json"))
        .when(~is_xml_element(line, XML_RECORD_TAG), "bad_xml")
    )
    data_lines = repartition_small_input(
        lines.filter(~(is_blank(line) | is_header | is_wrapper))
    )
    tagged = tag_source(data_lines, sources, keep_unknown=True)
    with_headers = lookup_join(tagged, with_accurate_size_stats(headers), ["file_name"])
    return with_headers.select(*lines.columns, reason.alias("reason"))


def quarantine_lines(lake: Lake, lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Split lines into ``bronze.accepted_lines`` and ``bronze.corrupt_lines``; return the latter.

    Both tables are written from the materialized results, so each line is validated only once.
    """
    validated = materialize(validate_lines(lines, sources))
    is_valid = F.isnull("reason")
    accepted = lake.bronze.table("accepted_lines")
    corrupt = lake.bronze.table("corrupt_lines")
    run_concurrently(
        lake.spark,
        [
            lambda: accepted.replace(validated.filter(is_valid).drop("reason")),
            lambda: corrupt.replace(validated.filter(~is_valid)),
        ],
    )
    return corrupt.read()
