"""Repartitioning so that partitioned writes produce a small number of evenly sized files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.operators.joins import lookup_join
from courselake.sources.scratch import materialize


def repartition_for_write(
    df: DataFrame, partition_by: str, rows_per_file: float
) -> DataFrame:
    """Repartition to one task per output file, spreading each table partition's rows evenly."""
    file_count = F.ceil(F.count("*") / rows_per_file).alias("_files")
    # This global window only processes one row per table partition.
    first_file_id = F.sum("_files").over(Window.orderBy(partition_by)) - F.col("_files")
    file_plan = materialize(
        df.groupBy(partition_by).agg(file_count).withColumn("_first", first_file_id)
    )
    total_files = file_plan.agg(F.sum("_files")).first()[0] or 1
    # Include the input partition id in the hash so duplicate rows do not all land in one file.
    file_offset = F.pmod(
        F.xxhash64(F.spark_partition_id(), *df.columns), F.col("_files")
    )
    return (
        lookup_join(df, file_plan, [partition_by])
        .withColumn("_file", (F.col("_first") + file_offset).cast("int"))
        .repartitionById(total_files, "_file")
        .select(df.columns)
    )
