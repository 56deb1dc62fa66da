"""DataFrame size estimation, and the join and partitioning decisions based on it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.sources.scratch import materialize

_MIN_PARTITION_BYTES = 32 * 2**10
_MIN_RANGE_BYTES = 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is known to be within ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate does not see rows multiplied by ``explode``; materialize such a frame first.
    """
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def fits_hash_join(df: DataFrame) -> bool:
    """Check whether each shuffle partition fits the broadcast threshold, assuming no skew."""
    bytes_per_partition = estimate_size_bytes(df) // get_shuffle_partitions(df)
    return bytes_per_partition <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def with_accurate_size_stats(df: DataFrame) -> DataFrame:
    """Return ``df`` with size statistics that are reliable for join planning.

    Spark estimates an aggregate from its input, so it overestimates small aggregates of large
    tables. It also overestimates DataFrames created in Python. Unless the estimate already fits the
    broadcast threshold, ``df`` is materialized to obtain its actual size.
    """
    return df if fits_broadcast(df) else materialize(df)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Spark reads a few megabytes in a single task regardless of compression ratio. Larger inputs
    already use every core and are not shuffled.
    """
    size_bytes = estimate_size_bytes(df)
    parallelism = _get_default_parallelism(df)
    num_partitions = min(parallelism, size_bytes // _MIN_PARTITION_BYTES)
    if (
        num_partitions < 2
        or size_bytes > parallelism * _get_sql_conf(df).filesOpenCostInBytes()
    ):
        return df
    return df.repartition(num_partitions)


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce many small files into fewer partitions based on total size, without a shuffle."""
    num_partitions = (
        estimate_size_bytes(df) // _get_sql_conf(df).filesMaxPartitionBytes()
    )
    return df.coalesce(max(_get_default_parallelism(df), num_partitions))


def repartition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` into partitions with balanced row counts.

    The input partition ID is the last key, so even identical rows can be split. The partition count
    is explicit, because Spark would otherwise coalesce partitions that compress well. Range
    boundaries are sampled, so materialize any result that depends on them before reading it twice.
    """
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(
        get_range_partition_count(df), *order_by, "_origin"
    ).drop("_origin")


def get_range_partition_count(df: DataFrame) -> int:
    """Return the number of partitions that :func:`repartition_by_range` creates."""
    target_partitions = max(
        _get_default_parallelism(df), estimate_size_bytes(df) // _MIN_RANGE_BYTES
    )
    return min(target_partitions, get_shuffle_partitions(df))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    return _get_sql_conf(df).numShufflePartitions()


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
