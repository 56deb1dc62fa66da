"""Reconciliation and completeness audits of the bronze history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.plans.bronze.history import with_export_date
from courselake.plans.pages.fields import parse_latest_course_fields
from courselake.plans.silver.transform import drop_reason, is_complete

_OUTCOMES = ["incomplete", "no_page", "unusable_page", "few_ratings", "published"]


def reconcile(loads: DataFrame, pages: DataFrame) -> DataFrame:
    """Count, per category, the bronze rows that reach silver and those dropped at each step.

    Rows are pre-aggregated by link before the page join, so a frequently listed course joins once.
    """
    link_counts = loads.groupBy(
        "category", "link", is_complete().alias("complete")
    ).count()
    outcome_counts = [
        F.sum(F.when(F.col("outcome") == outcome, F.col("count")).otherwise(0)).alias(
            outcome
        )
        for outcome in _OUTCOMES
    ]
    return (
        link_counts.join(parse_latest_course_fields(pages), "link", "left")
        .withColumn(
            "outcome", F.coalesce(drop_reason(F.col("complete")), F.lit("published"))
        )
        .groupBy("category")
        .agg(F.sum("count").alias("bronze_rows"), *outcome_counts)
    )


def check_completeness(loads: DataFrame, sources: DataFrame) -> DataFrame:
    """Count received, late and redelivered records per source and day, and flag missing days."""
    dated_loads = with_export_date(loads)
    delivery_counts = dated_loads.groupBy(
        "record_id", "category", "export_date", "loaded_at"
    ).count()
    daily_stats = delivery_counts.groupBy("category", "export_date").agg(
        F.count("*").alias("record_count"),
        F.sum(F.col("count") - 1).alias("redelivered"),
        F.count_if(F.to_date("loaded_at") > F.col("export_date")).alias("late_records"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    date_range = dated_loads.agg(
        F.sequence(F.min("export_date"), F.max("export_date"))
    ).scalar()
    expected_exports = sources.withColumn("days", date_range).select(
        "category", F.explode("days").alias("export_date")
    )
    return (
        expected_exports.join(daily_stats, ["category", "export_date"], "left")
        .fillna(0, ["record_count", "redelivered", "late_records"])
        .withColumn("missing", F.isnull("last_loaded_at"))
    )
