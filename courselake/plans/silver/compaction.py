"""Compaction of the small files produced by repeated appends."""

from pyspark.sql import DataFrame

from courselake.operators.layout import repartition_for_write
from courselake.operators.quality import require_same_rows
from courselake.sources.tables import Table


def compact(
    table: Table, partition_by: str = "category", file_bytes: int = 256 * 2**20
) -> DataFrame:
    """Rewrite the table partitioned by one column, in files of up to about ``file_bytes``.

    Each partition's file count scales with its row count, even when partitions are skewed. The
    new files are published only after verifying that they contain the same rows as the old ones.
    """
    rows = table.read()
    repartitioned = repartition_for_write(
        rows, partition_by, table.rows_filling(file_bytes)
    )
    staged_files = table.stage(repartitioned, [partition_by], **table.files().notes)
    require_same_rows(
        rows, staged_files.read(table.spark), f"the compacted {table.name}"
    )
    table.publish(staged_files)
    return table.read()
