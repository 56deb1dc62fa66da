"""Quality gate steps, which either accept or quarantine every landed row.

Each step is idempotent: it overwrites its tables, so a rerun neither loses nor duplicates rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.operators.quality import Rules, quarantine
from courselake.operators.relational import union_all
from courselake.operators.sizing import (
    with_accurate_size_stats,
    repartition_small_input,
)
from courselake.plans.bronze.ingest import is_csv, parse_csv_by_position, tag_source
from courselake.plans.pages.fields import parse_latest_course_fields
from courselake.plans.quality.landing import quarantine_lines
from courselake.plans.silver import transform
from courselake.schemas import BRONZE_COLUMNS, SILVER_COLUMNS
from courselake.session import run_concurrently
from courselake.sources.lake import Lake
from courselake.sources.landing import Landing
from courselake.sources.scratch import materialize

OUTCOMES = (
    "corrupt incomplete no_page unusable_page few_ratings failed_rules accepted".split()
)


def validate_landing(lake: Lake, landing: Landing, sources: DataFrame) -> None:
    """Split the CSV lines into accepted and corrupt, and write both to ``bronze.courses``."""
    corrupt_lines = quarantine_lines(lake, landing.numbered_lines(is_csv()), sources)
    lines = (
        lake.bronze.table("accepted_lines")
        .read()
        .unionByName(corrupt_lines.drop("reason"))
    )
    lake.bronze.table("courses").replace(
        _parse_records(lines, sources).select(BRONZE_COLUMNS)
    )


def validate_courses(
    lake: Lake, sources: DataFrame, pages: DataFrame, rules: Rules
) -> None:
    """Split the accepted lines' rows into ``silver.gate_accepted`` and ``silver.gate_rejected``.

    Rejected rows keep their raw values, along with a ``reason`` and any ``failed_rules``.
    """
    records = _parse_records(
        repartition_small_input(lake.bronze.table("accepted_lines").read()), sources
    )
    page_fields = with_accurate_size_stats(parse_latest_course_fields(pages))
    bronze = lake.bronze.table("courses").read()
    valid_df, dropped_df = transform.split_valid_and_rejected(
        materialize(transform.enrich_by_url(records, page_fields, bronze))
    )
    typed_df = transform.cast_course_columns(
        valid_df.withColumn("as_landed", F.struct(*records.columns))
    )
    accepted_df, failed_df = quarantine(typed_df, rules)
    failed_df = failed_df.select(
        "as_landed.*",
        F.lit("failed_rules").alias("reason"),
        F.col("reasons").alias("failed_rules"),
    )
    rejected_df = failed_df.unionByName(dropped_df, allowMissingColumns=True)
    run_concurrently(
        lake.spark,
        [
            lambda: lake.silver.table("gate_accepted").replace(
                accepted_df.select(SILVER_COLUMNS)
            ),
            lambda: lake.silver.table("gate_rejected").replace(rejected_df),
        ],
    )


def save_gate_result(
    lake: Lake, sources: DataFrame, max_failed_share: float
) -> DataFrame:
    """Write ``OUTCOMES`` counts per category and the gate result to ``silver.gate_verdict``."""
    corrupt_lines = tag_source(lake.bronze.table("corrupt_lines").read(), sources)
    outcome_dfs = [
        corrupt_lines.withColumn("reason", F.lit("corrupt")),
        lake.silver.table("gate_rejected").read(),
        lake.silver.table("gate_accepted")
        .read()
        .withColumn("reason", F.lit("accepted")),
    ]
    outcome_counts = (
        F.count_if(F.col("reason") == outcome).alias(outcome) for outcome in OUTCOMES
    )
    total_failed, total_accepted = (
        F.sum(c).over(Window.partitionBy()) for c in ("failed_rules", "accepted")
    )
    gate_passed = (total_accepted > 0) & (
        F.try_divide(total_failed, total_accepted + total_failed) <= max_failed_share
    )
    return lake.silver.table("gate_verdict").replace(
        union_all(df.select("category", "reason") for df in outcome_dfs)
        .groupBy("category")
        .agg(F.count("*").alias("landed_rows"), *outcome_counts)
        .withColumn("gate_passed", gate_passed)
    )


def _parse_records(lines: DataFrame, sources: DataFrame) -> DataFrame:
    return tag_source(parse_csv_by_position(lines), sources).select(
        "file_name", *BRONZE_COLUMNS
    )
