"""Streaming jobs for bronze ingestion, deduplication and data quality monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.plans.bronze.history import with_export_date
from courselake.plans.bronze.ingest import is_csv, parse_csv_by_position, tag_source
from courselake.plans.silver.transform import is_complete
from courselake.schemas import BRONZE_COLUMNS
from courselake.sources.files import BATCH_BYTES
from courselake.sources.lake import Lake
from courselake.sources.landing import Landing
from courselake.streaming.batches import BATCH_COLUMN, deduplicate_batch, for_each_batch

# Use few shuffle partitions: each has a state store that writes files every batch, even when empty.
_STATE_STORE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def ingest_files(
    lake: Lake,
    landing: Landing,
    sources: DataFrame,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> DataFrame:
    """Append the CSV files that landed since the last run to ``bronze.streamed_courses``.

    The table is partitioned by file arrival date and batch number. Returns the full table.
    """
    table = lake.bronze.table("streamed_courses")
    lines = landing.stream_headed_lines(is_csv(), batch_bytes).filter("NOT is_header")
    records = tag_source(parse_csv_by_position(lines), sources)
    bronze_rows = records.select(
        *BRONZE_COLUMNS, F.to_date("arrived_at").alias("load_date")
    )

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        table.replace_partitions(
            batch.withColumn(BATCH_COLUMN, F.lit(batch_no)), ["load_date", BATCH_COLUMN]
        )

    for_each_batch(
        bronze_rows, write_batch, lake.checkpoint("streamed_courses"), table, every
    )
    return table.read().drop(BATCH_COLUMN)


def deduplicate(lake: Lake, loads: DataFrame, every: str | None = None) -> DataFrame:
    """Append unique records to ``bronze.unique_loads``, dropping duplicates however late they arrive."""
    table = lake.bronze.table("unique_loads")

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        new_records = deduplicate_batch(batch, batch_no, table, "record_id")
        table.replace_partition(new_records, batch_no=batch_no)

    for_each_batch(loads, write_batch, lake.checkpoint("unique_loads"), table, every)
    return table.read().drop(BATCH_COLUMN)


def monitor_load_quality(
    lake: Lake, loads: DataFrame, every: str | None = None
) -> DataFrame:
    """Track volume and completeness per source and export date in ``gold.daily_load_quality``.

    The aggregation state has one row per date and source, so it stays small without a watermark,
    and late rows still count towards their export date.
    """
    table = lake.gold.table("daily_load_quality")
    metrics = (
        with_export_date(loads)
        .groupBy("export_date", "category")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_complete()).alias("incomplete_rows"),
            F.count_if(F.to_date("loaded_at") > F.col("export_date")).alias(
                "late_rows"
            ),
        )
        .withColumn("incomplete_share", F.col("incomplete_rows") / F.col("row_count"))
    )

    def write_batch(all_metrics: DataFrame, batch_no: int) -> None:
        table.replace(all_metrics.hint("rebalance"))

    checkpoint = lake.checkpoint("daily_load_quality")
    for_each_batch(
        metrics,
        write_batch,
        checkpoint,
        table,
        every,
        "complete",
        _STATE_STORE_SETTINGS,
    )
    return table.read()
