"""Full refresh of the silver tables.

Each step reads the table written by the previous one, so pages are read once and later steps can be
rerun independently. ``silver.courses``, which the reports read, is published last.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from courselake.operators.sizing import (
    with_accurate_size_stats,
    repartition_small_input,
)
from courselake.plans.pages.fields import parse_latest_course_fields
from courselake.plans.silver import transform
from courselake.schemas import SILVER_COLUMNS
from courselake.sources.lake import Lake


def save_raw(
    lake: Lake, pages: DataFrame, link_counts: DataFrame | None = None
) -> DataFrame:
    """Overwrite ``silver.courses_raw`` with the complete bronze rows and their raw page fields.

    See :func:`transform.enrich_by_url` for ``link_counts``.
    """
    bronze = lake.bronze.table("courses").read()
    page_fields = with_accurate_size_stats(
        parse_latest_course_fields(pages).drop("page_usable")
    )
    complete_rows = transform.drop_incomplete(repartition_small_input(bronze))
    raw = transform.enrich_by_url(complete_rows, page_fields, bronze, link_counts)
    return lake.silver.table("courses_raw").replace(raw)


def publish(
    lake: Lake, raw: DataFrame, created_at: datetime | None = None
) -> DataFrame:
    """Cast raw rows into ``silver.courses_typed``; publish the rated ones to ``silver.courses``."""
    rows = transform.cast_course_columns(raw, created_at).select(SILVER_COLUMNS)
    typed = lake.silver.table("courses_typed").replace(rows)
    return lake.silver.table("courses").replace(typed.filter(transform.is_published()))


def resume_from_raw(
    lake: Lake, packed_raw: DataFrame, created_at: datetime | None = None
) -> DataFrame:
    """Run :func:`publish` on a raw table whose page fields are packed into one column."""
    return publish(
        lake,
        transform.unpack_page_texts(repartition_small_input(packed_raw)),
        created_at,
    )


def build(
    lake: Lake,
    pages: DataFrame,
    created_at: datetime | None = None,
    link_counts: DataFrame | None = None,
) -> DataFrame:
    """Build all three silver tables from ``bronze.courses`` and return ``silver.courses``."""
    return publish(lake, save_raw(lake, pages, link_counts), created_at)
