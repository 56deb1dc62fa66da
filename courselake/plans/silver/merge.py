"""Merge new exports or a change feed into the existing silver table.

A merge reads the published table and replaces it, so an interrupted merge leaves it unchanged. The
schema is preserved, and existing courses keep their values in columns the source does not supply.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.dates import utc_literal
from courselake.operators.changes import apply_changes, merge_by_key, upsert
from courselake.operators.joins import lookup_join
from courselake.operators.quality import quarantine
from courselake.operators.ranking import latest_per_key
from courselake.operators.relational import apply_schema
from courselake.operators.sizing import with_accurate_size_stats
from courselake.plans.bronze.history import latest_per_link
from courselake.plans.pages.fields import parse_latest_course_fields, cast_page_fields
from courselake.plans.silver.transform import enrich_by_url, is_published
from courselake.schemas import (
    CHANGE_ORDER,
    DOUBLE,
    INT,
    LOAD_ORDER,
    PAGE_COLUMNS,
    SILVER_COLUMNS,
)
from courselake.sources.lake import Lake
from courselake.sources.scratch import materialize

EXPORT_METRIC_COLUMNS = ["title", "enrollment", "stars", "rating"]
LISTING_COLUMNS = [
    "link",
    "title",
    "category",
    "enrollment",
    "stars",
    "rating",
    "change_id",
]


def get_latest_metrics(loads: DataFrame) -> DataFrame:
    """Return each course's typed metrics from its latest export with a title and enrollment."""
    metrics = loads.select("link", "category", *EXPORT_METRIC_COLUMNS, *LOAD_ORDER)
    valid = apply_schema(metrics, {"enrollment": INT}).dropna(
        subset=["title", "enrollment"]
    )
    return apply_schema(latest_per_link(valid), {"stars": DOUBLE, "rating": INT}).drop(
        *LOAD_ORDER
    )


def upsert_exports(lake: Lake, loads: DataFrame) -> DataFrame:
    """Upsert the latest exports into ``silver.courses`` and return the table.

    The result includes an ``action`` column with each row's merge outcome. That column is stored
    in the data files but excluded from the table schema.
    """
    table = lake.silver.table("courses")
    merged = upsert(
        table.read(),
        materialize(get_latest_metrics(loads)),
        "link",
        EXPORT_METRIC_COLUMNS,
    )
    staged_files = table.stage(merged)
    table.publish(replace(staged_files, schema=merged.drop("action").schema))
    return staged_files.read(lake.spark)


def validate_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a change feed into valid changes and rejected changes with their ``reasons``."""
    rules = {
        "link_present": F.isnotnull("link"),
        "type_known": F.col("change_type").isin("insert", "update", "delete"),
    }
    return quarantine(changes, rules)


def deciding_changes(valid_changes: DataFrame) -> DataFrame:
    """Return each course's latest change by event time, regardless of arrival order."""
    return latest_per_key(valid_changes, ["link"], CHANGE_ORDER)


def apply_latest_changes(courses: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply each course's latest change; ``change_id`` is null for courses without one.

    Columns absent from a change come from the course's first row, ordered by category and index.
    """
    order = [
        F.asc_nulls_last(name) for name in ("category", "course_index", *SILVER_COLUMNS)
    ]
    return apply_changes(
        courses, latest_changes.select("change_type", *LISTING_COLUMNS), "link", order
    )


def with_change_ids(courses: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Add the ``change_id`` of each course's latest change, or null if it never changed."""
    return lookup_join(courses, latest_changes.select("link", "change_id"), ["link"])


def apply_feed(lake: Lake, changes: DataFrame) -> DataFrame:
    """Apply a full or partial change feed to ``silver.courses``. Every step is idempotent.

    Returns the table's rows, each with its ``change_id``.
    """
    courses = lake.silver.table("courses")
    latest_changes = _upsert_latest_changes(lake, changes)
    updated = courses.replace(
        apply_latest_changes(courses.read(), latest_changes).drop("change_id")
    )
    return with_change_ids(updated, latest_changes)


def apply_feed_and_enrich(
    lake: Lake, changes: DataFrame, pages: DataFrame, enriched_at: datetime
) -> DataFrame:
    """Apply a feed, enrich changed courses from their pages, and publish those with enough ratings.

    Writes all rows to ``silver.courses_merged`` and returns it, so a later run can enrich rows not
    yet ``published`` to ``silver.courses``. ``page_state`` is ``kept`` for unchanged courses,
    ``enriched`` (timestamped ``enriched_at``) if a usable page exists, ``carried`` if the previous
    page fields were carried forward, and ``pending`` if the course has never had page fields.
    """
    courses = lake.silver.table("courses")
    merged = lake.silver.table("courses_merged")

    def publish() -> None:
        courses.replace(merged.read().filter("published").select(SILVER_COLUMNS))

    if merged.exists() and merged.files().notes["merged_from"] == courses.files().path:
        publish()
    existing = courses.read().withColumn("page_state", F.lit("kept"))
    if merged.exists():
        existing = existing.union(
            merged.read().filter("NOT published").select(existing.columns)
        )
    latest_changes = _upsert_latest_changes(lake, changes)
    rows = _enrich_changed(existing, latest_changes, pages, enriched_at)
    merged.replace(rows, merged_from=courses.files().path)
    publish()
    return merged.read()


def _enrich_changed(
    existing: DataFrame,
    latest_changes: DataFrame,
    pages: DataFrame,
    enriched_at: datetime,
) -> DataFrame:
    changed_urls = latest_changes.filter(F.col("change_type") != "delete").select(
        F.col("link").alias("url")
    )
    raw_fields = parse_latest_course_fields(
        lookup_join(pages, changed_urls, ["url"], "semi")
    ).filter("page_usable")
    utc_string = F.concat(utc_literal(enriched_at).cast("string"), F.lit("Z"))
    timestamp = utc_string.cast(existing.schema["created_timestamp"].dataType).alias(
        "created_timestamp"
    )
    page_fields = cast_page_fields(raw_fields).select(
        "link", F.struct(*PAGE_COLUMNS, timestamp).alias("page")
    )
    has_page = F.isnotnull("page")
    page_state = (
        F.when(F.isnull("change_id"), "kept")
        .when(has_page, "enriched")
        .when(F.col("page_state") != "pending", "carried")
        .otherwise("pending")
    )
    column_updates = {
        name: F.when(has_page, F.col("page")[name]).otherwise(F.col(name))
        for name in (*PAGE_COLUMNS, "created_timestamp")
    }
    return (
        enrich_by_url(
            apply_latest_changes(existing, latest_changes),
            with_accurate_size_stats(page_fields),
            existing,
        )
        .withColumns(column_updates | {"page_state": page_state})
        .withColumn("published", is_published().eqNullSafe(True))
        .select(*SILVER_COLUMNS, "change_id", "page_state", "published")
    )


def _upsert_latest_changes(lake: Lake, changes: DataFrame) -> DataFrame:
    """Upsert a batch of changes into ``silver.deciding_changes`` and return that table.

    The table stores each course's latest change, including deletes, so an older change in a later
    batch cannot overwrite it. Invalid changes are appended to ``silver.rejected_changes``.
    """
    valid, invalid = validate_changes(changes)
    rejected_table = lake.silver.table("rejected_changes")
    new_rejects = invalid.distinct()
    if rejected_table.exists():
        new_rejects = new_rejects.join(rejected_table.read(), "change_id", "anti")
    rejected_table.append(new_rejects)

    state_table = lake.silver.table("deciding_changes")
    if state_table.exists():
        latest_changes = merge_by_key(
            state_table.read(), valid, "link", deciding_changes
        )
    else:
        latest_changes = deciding_changes(valid)
    return state_table.replace(latest_changes)
