"""Maintain the category summary incrementally from a change feed.

Each change subtracts the course's previous values from its old category and adds the new values
to its new category. A running sum of these deltas gives the summary for each day without
reconstructing historical snapshots of the course table.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.dates import ALL_DAYS, DayRange
from courselake.operators.joins import lookup_join
from courselake.operators.ranking import latest_per_key
from courselake.operators.relational import get_distinct_dates, union_all
from courselake.operators.sizing import with_accurate_size_stats
from courselake.plans.silver.merge import validate_changes
from courselake.schemas import CHANGE_ORDER
from courselake.sources.lake import Lake
from courselake.sources.scratch import materialize

SUMMARY_COLUMNS = [
    "as_of_date",
    "category",
    "row_count",
    "total_enrollments",
    "avg_stars",
]

# Sum star ratings as decimals so that retracting a value leaves no rounding error. To fit any
# finite rating without overflow, bucket ratings by magnitude and sum each bucket in its own units.
_EXACT_DECIMAL_TYPE = "decimal(38, 15)"
_MAGNITUDE_STEP = 1e6
_SUM_COLUMNS = [
    "row_count",
    "enrollment_sum",
    "enrollment_count",
    "stars_sum",
    "stars_count",
]


def refresh(
    lake: Lake, courses: DataFrame, changes: DataFrame, through: date | None = None
) -> DataFrame:
    """Update ``gold.category_summary_daily`` with the days on which changes were received.

    ``courses`` is the snapshot from before the feed began and ``changes`` is the full feed to date.
    Stored days are kept and their totals carried forward. Only the latest stored day is
    recomputed, as more of its changes may have arrived since the last run.
    """
    table = lake.gold.table("category_summary_daily")
    stored_days = (
        get_distinct_dates(table.read(), "as_of_date") if table.exists() else []
    )
    if stored_days and through and through < stored_days[-1]:
        return table.read()
    dated_changes = changes.withColumn("as_of_date", F.to_date("received_at"))
    feed = dated_changes.filter(DayRange(last=through).covers("as_of_date"))
    if len(stored_days) < 2:
        baseline = courses.select(
            F.lit(None).cast("date").alias("as_of_date"), *_delta_columns(1)
        )
        return table.replace(_build_daily_summaries(baseline, courses, feed, ALL_DAYS))

    last_finalized_day = stored_days[-2]
    refresh_days = DayRange(first=last_finalized_day + timedelta(days=1))
    needs_refresh = refresh_days.covers("as_of_date")
    finalized = table.read().filter(~needs_refresh)
    last_snapshot = finalized.filter(F.col("as_of_date") == last_finalized_day)
    baseline = last_snapshot.select("as_of_date", "category", F.inline("sums"))
    changed_links = with_accurate_size_stats(
        feed.filter(needs_refresh).select("link").distinct()
    )
    prior_changes = lookup_join(
        feed.filter(~needs_refresh), changed_links, ["link"], "semi"
    )
    refreshed = _build_daily_summaries(
        baseline,
        courses,
        feed.filter(needs_refresh).unionByName(prior_changes),
        refresh_days,
    )
    return table.replace(finalized.unionByName(refreshed))


def _build_daily_summaries(
    baseline: DataFrame, courses: DataFrame, feed: DataFrame, days: DayRange
) -> DataFrame:
    """Build a summary for each feed date in ``days`` from the baseline plus cumulative deltas."""
    in_range = days.covers("as_of_date")
    snapshot_dates = F.lit(
        get_distinct_dates(feed.filter(in_range), "as_of_date")
    ).cast("array<date>")
    running_window = Window.partitionBy("category", "magnitude").orderBy("since")
    enrollments = F.when(F.sum("enrollment_count") > 0, F.sum("enrollment_sum"))
    rated_count = F.sum("stars_count").over(
        Window.partitionBy("as_of_date", "category")
    )
    scale = F.pow(F.lit(_MAGNITUDE_STEP), "magnitude")

    def is_valid_on(day: Column) -> Column:
        return ~((day < F.col("since")) | (day >= F.col("until"))).eqNullSafe(True)

    return (
        baseline.unionByName(_compute_daily_deltas(courses, feed).filter(in_range))
        .groupBy("category", "magnitude", F.col("as_of_date").alias("since"))
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .withColumns({name: F.sum(name).over(running_window) for name in _SUM_COLUMNS})
        .withColumn("until", F.lead("since").over(running_window))
        .filter(F.col("row_count") > 0)
        .withColumn("as_of_date", F.explode(F.filter(snapshot_dates, is_valid_on)))
        .withColumn(
            "share_of_mean",
            F.try_divide(F.col("stars_sum").cast("double"), rated_count) * scale,
        )
        .groupBy("as_of_date", "category")
        .agg(
            F.sum("row_count").alias("row_count"),
            enrollments.alias("total_enrollments"),
            F.sum("share_of_mean").alias("avg_stars"),
            F.sort_array(F.collect_list(F.struct("magnitude", *_SUM_COLUMNS))).alias(
                "sums"
            ),
        )
    )


def _compute_daily_deltas(courses: DataFrame, feed: DataFrame) -> DataFrame:
    """Return signed deltas for the rows added to and removed from each category on each day."""
    effective_changes = materialize(_get_effective_changes(feed))
    upserts = effective_changes.filter(F.col("change_type") != "delete")
    superseded_upserts = upserts.dropna(subset="replaced_on").withColumn(
        "as_of_date", F.col("replaced_on")
    )
    first_changes = effective_changes.filter("is_first").select("link", "as_of_date")
    superseded_courses = lookup_join(courses, first_changes, ["link"], "inner")
    signed_dfs = [(upserts, 1), (superseded_upserts, -1), (superseded_courses, -1)]
    return union_all(
        df.select("as_of_date", *_delta_columns(sign)) for df, sign in signed_dfs
    )


def _get_effective_changes(feed: DataFrame) -> DataFrame:
    """Return the changes that were the latest for their course at the end of their arrival day.

    Changes are first deduplicated per course and day to keep window partitions small.
    """
    valid_changes, _ = validate_changes(feed.drop("title", "received_at"))
    arrival_window = Window.partitionBy("link").orderBy("as_of_date")
    sequence_key = F.struct(*CHANGE_ORDER)
    return (
        latest_per_key(valid_changes, ["link", "as_of_date"], CHANGE_ORDER)
        .withColumn(
            "is_newest", sequence_key == F.max(sequence_key).over(arrival_window)
        )
        .filter("is_newest")
        .withColumn("is_first", F.row_number().over(arrival_window) == 1)
        .withColumn("replaced_on", F.lead("as_of_date").over(arrival_window))
    )


def _delta_columns(sign: int) -> list[Column]:
    """Return a row's category, magnitude and signed delta for each of ``_SUM_COLUMNS``."""
    magnitude = F.floor(F.log(_MAGNITUDE_STEP, F.greatest(F.abs("stars"), F.lit(1.0))))
    deltas = [
        F.lit(1).cast("long"),
        F.zeroifnull("enrollment").cast("long"),
        F.isnotnull("enrollment").cast("long"),
        (F.zeroifnull("stars") / F.pow(F.lit(_MAGNITUDE_STEP), magnitude)).cast(
            _EXACT_DECIMAL_TYPE
        ),
        F.isnotnull("stars").cast("long"),
    ]
    return [
        F.coalesce("category", F.lit("unknown")).alias("category"),
        magnitude.alias("magnitude"),
        *(
            (delta if sign > 0 else -delta).alias(name)
            for name, delta in zip(_SUM_COLUMNS, deltas)
        ),
    ]
