"""Bronze-to-silver transformations shared by the batch, daily and streaming jobs."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.functions.numbers import extract_first_int, parse_int
from courselake.functions.text import split_fields, trim_whitespace
from courselake.operators.joins import lookup_join
from courselake.operators.ordered import as_of_join
from courselake.operators.relational import apply_schema, add_created_timestamp
from courselake.operators.sizing import with_accurate_size_stats
from courselake.plans.pages.fields import (
    parse_selected_course_fields,
    filter_successful_fetches,
    cast_page_fields,
)
from courselake.schemas import (
    EXPORT_COLUMNS,
    EXPORT_TYPES,
    FETCH_ORDER,
    INT,
    PAGE_COLUMNS,
)
from courselake.sources.scratch import materialize

# A course is published only if the rating count on its page exceeds this threshold.
RATING_COUNT_THRESHOLD = 4


def is_complete() -> Column:
    """Check that all export columns are non-null and ``enrollment`` parses as an integer."""
    not_null_checks = [F.isnotnull(name) for name in EXPORT_COLUMNS]
    return reduce(and_, not_null_checks) & parse_int("enrollment").isNotNull()


def drop_incomplete(bronze_df: DataFrame) -> DataFrame:
    """Drop incomplete rows and cast ``enrollment`` to an integer."""
    return apply_schema(bronze_df.filter(is_complete()), {"enrollment": INT})


def enrich_by_url(
    df: DataFrame,
    page_fields: DataFrame,
    source_df: DataFrame | None = None,
    link_counts: DataFrame | None = None,
) -> DataFrame:
    """Left join the page fields on ``link``, preserving the row count.

    If ``source_df`` (the table ``df`` derives from) is given, only its ``link`` column is scanned
    to detect skewed keys. Pass ``link_counts`` (``link``, ``count``) to skip that scan too.
    """
    if link_counts is None and source_df is not None:
        link_counts = source_df.groupBy("link").count()
    return lookup_join(
        df, page_fields.drop("fetch_id"), ["link"], key_counts=link_counts
    )


def cast_course_columns(
    raw_df: DataFrame, created_at: datetime | None = None
) -> DataFrame:
    """Cast the export and page columns and add ``created_timestamp``. No rows are dropped."""
    return add_created_timestamp(
        cast_page_fields(apply_schema(raw_df, EXPORT_TYPES)), created_at
    )


def is_published(threshold: int = RATING_COUNT_THRESHOLD) -> Column:
    """Check that a typed row's page rating count exceeds ``threshold``; null if it is missing."""
    return F.col("written_course_rating") > threshold


def drop_reason(completeness_check: Column) -> Column:
    """Return the first rejection reason for an enriched, untyped row, or null if it is valid."""
    rating_count = F.zeroifnull(extract_first_int("written_course_rating"))
    return (
        F.when(~completeness_check, "incomplete")
        .when(F.isnull("page_usable"), "no_page")
        .when(~F.col("page_usable"), "unusable_page")
        .when(rating_count <= RATING_COUNT_THRESHOLD, "few_ratings")
    )


def split_valid_and_rejected(enriched_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split enriched bronze rows into valid rows for silver and rejected rows with a ``reason``."""
    checked_df = enriched_df.withColumn("reason", drop_reason(is_complete())).drop(
        "page_usable"
    )
    valid_df = checked_df.filter(F.isnull("reason")).drop("reason")
    return valid_df, checked_df.filter(F.isnotnull("reason")).drop(*PAGE_COLUMNS)


def pack_page_texts(df: DataFrame, column: str = "packed_data") -> DataFrame:
    """Replace the eleven page columns with the single packed string used by legacy raw tables."""
    joined = F.array_join(F.array(*PAGE_COLUMNS), ", ", null_replacement="null")
    return df.withColumn(column, F.concat(F.lit("["), joined, F.lit("]"))).drop(
        *PAGE_COLUMNS
    )


def unpack_page_texts(raw_df: DataFrame, column: str = "packed_data") -> DataFrame:
    """Replace a page record packed as ``[a, b, ...]`` with its eleven string columns.

    Two fields may contain commas, which produce extra tokens. The image URL consumes these up to
    the next token that starts with a space, and the final field, ``last_modified``, consumes the
    rest. Malformed records yield nulls.
    """
    packed = F.col(column)
    num_fields = len(PAGE_COLUMNS)
    url_index = PAGE_COLUMNS.index("img_url")
    total_extra = F.greatest(F.size("pieces") - num_fields, F.lit(0))
    url_extra = F.col("in_url")
    is_valid = (
        packed.startswith("[") & packed.endswith("]") & (F.size("pieces") >= num_fields)
    )
    ends_url = F.transform(
        F.slice("pieces", url_index + 2, total_extra), lambda x: x.startswith(" ")
    )
    url_end = F.array_position(F.array_append(ends_url, True), True)

    def extract_field(index: int) -> Column:
        extra = {url_index: url_extra, num_fields - 1: total_extra - url_extra}.get(
            index, F.lit(0)
        )
        start = url_extra + index + 1 if index > url_index else F.lit(index + 1)
        value = F.array_join(F.slice("pieces", start, extra + 1), ",")
        return F.when(is_valid, F.nullif(trim_whitespace(value), F.lit("null")))

    return (
        raw_df.withColumn(
            "pieces", split_fields(packed.substr(F.lit(2), F.length(packed) - 2))
        )
        .withColumn("in_url", url_end.cast("int") - 1)
        .withColumns(
            {name: extract_field(index) for index, name in enumerate(PAGE_COLUMNS)}
        )
        .drop(column, "pieces", "in_url")
    )


def enrollment_as_of_export(loads: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each record to the latest page as of its export time and add that page's enrollment.

    The as-of join uses only fetch metadata, so only the matched pages are parsed.
    """
    records = loads.select("record_id", "link", "exported_at").distinct()
    fetches = filter_successful_fetches(pages).select(
        F.col("url").alias("link"), "fetch_id", "fetched_at"
    )
    matched = materialize(
        as_of_join(records, fetches, "link", "exported_at", FETCH_ORDER)
    )
    enrollments = parse_selected_course_fields(pages, matched).select(
        "fetch_id", "latest_enroll"
    )
    return lookup_join(
        matched, with_accurate_size_stats(cast_page_fields(enrollments)), ["fetch_id"]
    )
