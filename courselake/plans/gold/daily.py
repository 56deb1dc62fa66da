"""Daily metrics by export date. Late-arriving rows can restate past dates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.dates import ALL_DAYS, DayRange
from courselake.operators.ranking import ranking_order, latest_per_key, top_n_per_group
from courselake.operators.relational import apply_schema, get_distinct_dates
from courselake.plans.bronze.history import with_export_date, with_load_date
from courselake.schemas import DOUBLE, INT, LOAD_ORDER
from courselake.sources.lake import Lake

_LISTING_KEY = ["export_date", "category", "link"]


def daily_listings(loads: DataFrame) -> DataFrame:
    """Return the latest valid metrics per course, category and export date."""
    exports = with_export_date(loads).select(
        *_LISTING_KEY, *LOAD_ORDER, "enrollment", "stars"
    )
    typed = apply_schema(exports, {"enrollment": INT, "stars": DOUBLE})
    return latest_per_key(
        typed.dropna(subset=["link", "enrollment"]), _LISTING_KEY, LOAD_ORDER
    )


def compute_daily_totals(listings: DataFrame) -> DataFrame:
    """Aggregate totals per category and export date, with the day-over-day enrollment change."""
    totals = listings.groupBy("export_date", "category").agg(
        F.count("*").alias("course_count"),
        F.sum("enrollment").alias("total_enrollments"),
        F.avg("stars").alias("avg_stars"),
    )
    return totals.withColumn(
        "enrollment_change", _day_over_day_change("total_enrollments", "category")
    )


def top_daily_growth(loads: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` courses per category and date by day-over-day enrollment gain."""
    gain = _day_over_day_change("enrollment", "category", "link")
    gains = daily_listings(loads).withColumn("gain", gain).dropna(subset="gain")
    ranked = top_n_per_group(
        gains, ["export_date", "category"], ranking_order("gain", "link"), n
    )
    return ranked.select(
        "export_date", "category", "rank", "link", "enrollment", "gain"
    )


def append_days(lake: Lake, loads: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Update ``gold.category_daily`` with the rows loaded on ``days`` and return the table.

    Processed listings are stored in ``silver.daily_listings``, partitioned by export date, to avoid
    rereading older loads. Only the export dates of the new rows are recomputed, along with the day
    after each, whose day-over-day change depends on it. Days can be run in any order and rerun.
    """
    silver = lake.silver.table("daily_listings")
    gold = lake.gold.table("category_daily")
    batch = with_load_date(loads).filter(days.covers("load_date"))
    affected_dates = get_distinct_dates(with_export_date(batch), "export_date")

    def build_date_filter(*offsets: int) -> Column:
        shifted_dates = {
            day + timedelta(offset) for day in affected_dates for offset in offsets
        }
        return F.col("export_date").isin(sorted(shifted_dates))

    new_listings = daily_listings(batch)
    if silver.exists():
        new_listings = new_listings.join(
            silver.read().filter(build_date_filter(0)), "record_id", "anti"
        )
    silver.append(new_listings.hint("rebalance", "export_date"), ["export_date"])
    listings = latest_per_key(
        silver.read().filter(build_date_filter(-1, 0, 1)), _LISTING_KEY, LOAD_ORDER
    )
    gold.replace_partitions(
        compute_daily_totals(listings).filter(build_date_filter(0, 1)), ["export_date"]
    )
    return gold.read()


def _day_over_day_change(metric: str, *partition_by: str) -> Column:
    """Return the day-over-day change in ``metric``, or null if the previous day is missing.

    Assumes at most one row per day in each window partition.
    """
    window = Window.partitionBy(*partition_by).orderBy("export_date")
    has_previous_day = F.lag("export_date").over(window) == F.date_sub("export_date", 1)
    return F.when(
        has_previous_day, F.col(metric).cast("long") - F.lag(metric).over(window)
    )
