"""Incremental daily silver loads, using only the pages fetched as of each load date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.dates import ALL_DAYS, DayRange
from courselake.operators.joins import lookup_join
from courselake.operators.ranking import latest_per_key
from courselake.operators.relational import get_distinct_dates
from courselake.plans.bronze.history import with_load_date
from courselake.plans.pages.fields import (
    parse_selected_course_fields,
    filter_successful_fetches,
)
from courselake.plans.silver.transform import (
    split_valid_and_rejected,
    cast_course_columns,
)
from courselake.schemas import BRONZE_COLUMNS, FETCH_ORDER
from courselake.sources.lake import Lake
from courselake.sources.scratch import materialize


def append_days(
    lake: Lake,
    loads: DataFrame,
    pages: DataFrame,
    run_id: str,
    days: DayRange = ALL_DAYS,
    days_per_step: int = 31,
) -> DataFrame:
    """Process the load ``days`` into ``silver.courses_daily`` and return that table.

    Rejected records go to ``silver.courses_daily_quarantine`` with their reason. Both tables are
    partitioned by load date, and a run overwrites the partitions it processes. Rerunning with the
    same ``run_id`` resumes the unfinished days; a new ``run_id`` reprocesses all of them.
    """
    table = lake.silver.table("courses_daily")
    quarantine = lake.silver.table("courses_daily_quarantine")
    progress = lake.progress("courses_daily", run_id)
    dated_loads = with_load_date(loads).filter(days.covers("load_date"))
    finished = progress.finished()
    pending = [
        day
        for day in get_distinct_dates(dated_loads, "load_date")
        if str(day) not in finished
    ]
    batches = [
        pending[start:][:days_per_step]
        for start in range(0, len(pending), days_per_step)
    ]
    if not batches and not table.exists():
        batches = [[]]
    for batch in batches:
        valid, rejected = split_valid_and_rejected(
            materialize(_enrich_days(dated_loads, pages, batch))
        )
        quarantine.replace_partitions(rejected, ["load_date"], batch)
        table.replace_partitions(cast_course_columns(valid), ["load_date"], batch)
        progress.finish(map(str, batch))
    return table.read()


def _enrich_days(loads: DataFrame, pages: DataFrame, days: list[date]) -> DataFrame:
    """Deduplicate the records loaded on ``days`` and join page fields as of each load date."""
    batch_loads = loads.filter(F.col("load_date").isin(days))
    records = batch_loads.select("record_id", "load_date", *BRONZE_COLUMNS)
    page_ranges = materialize(_get_page_validity_ranges(records, pages))
    fields = materialize(
        parse_selected_course_fields(pages, page_ranges).join(page_ranges, "fetch_id")
    )
    is_current = F.col("load_date").between(F.col("first_day"), F.col("last_day"))
    link_counts = records.groupBy("link").count()
    enriched = lookup_join(
        records.distinct(), fields, ["link"], "left", is_current, link_counts
    )
    return enriched.drop("fetch_id", "first_day", "last_day")


def _get_page_validity_ranges(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the page fetches the records need, with the date range in which each was current.

    Only the last fetch of each day is kept, so a link's window has at most one row per day.
    """
    fetches = filter_successful_fetches(pages).select(
        F.col("url").alias("link"),
        F.to_date("fetched_at").alias("first_day"),
        *FETCH_ORDER
    )
    next_fetch_day = F.lead("first_day").over(
        Window.partitionBy("link").orderBy("first_day")
    )
    load_ranges = records.groupBy("link").agg(
        F.min("load_date").alias("first_load"), F.max("load_date").alias("last_load")
    )
    return (
        latest_per_key(fetches, ["link", "first_day"], FETCH_ORDER)
        .withColumn("next_day", next_fetch_day)
        .join(load_ranges, "link")
        .withColumn("last_day", F.least(F.date_sub("next_day", 1), "last_load"))
        .filter(F.greatest("first_day", "first_load") <= F.col("last_day"))
        .select("link", "fetch_id", "first_day", "last_day")
    )
