"""Skew-tolerant joins between a large table and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.operators.sizing import (
    fits_broadcast,
    fits_hash_join,
    get_shuffle_partitions,
)

_SALT = "_salt"
_MAX_SALTS = 1024
_MAX_HOT_KEYS = 1024
_MIN_HOT_KEY_ROWS = 1000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``rows`` without sending all rows of a hot key to a single task.

    The lookup is broadcast if it passes a size check. Otherwise ``rows`` is scanned for hot keys
    and both sides are shuffled. Hot keys are salted, and only their lookup rows are replicated.
    If ``rows`` is expensive to compute, pass ``key_counts`` to skip the scan: the join keys with
    an approximate ``count``, taken from a narrow or already materialized table.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. ``condition`` is an additional join
    predicate. Null keys never match. The columns of ``rows`` come first.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    join_keys = list(on)
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    else:
        # A shuffle hash join avoids sorting, but unlike a sort-merge join it cannot spill.
        strategy = "shuffle_hash" if fits_hash_join(lookup) else "merge"
        if not rows.isStreaming and (
            hot_hashes := _hot_key_hashes(rows, join_keys, key_counts)
        ):
            rows, lookup = _salt_hot_keys(
                rows, lookup, F.xxhash64(*join_keys).isin(hot_hashes)
            )
            join_keys.append(_SALT)
        lookup = lookup.hint(strategy)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    joined = rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined.drop(_SALT, *key_aliases.values())


def denormalize(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Add each dimension's columns to the fact rows. A dimension must be unique on its key."""
    for key, dimension in dimensions.items():
        fact = lookup_join(fact, dimension, [key])
    return fact


def _hot_key_hashes(
    rows: DataFrame, join_keys: list[str], key_counts: DataFrame | None
) -> list[int]:
    """Return the hashes of the most frequent join keys.

    Every other key has few rows, fills at most half an average shuffle partition, or accounts
    for under 0.1% of the rows. Any remaining skew is left to Spark's own skew join handling.
    """
    key_hash = F.xxhash64(*join_keys).alias("key")
    counts = (
        rows.groupBy(key_hash).count()
        if key_counts is None
        else key_counts.select(key_hash, "count")
    )
    hot_keys = counts.filter(F.col("count") >= _MIN_HOT_KEY_ROWS).orderBy(
        F.desc("count")
    )
    return [
        row.key
        for row in hot_keys.take(min(2 * get_shuffle_partitions(rows), _MAX_HOT_KEYS))
    ]


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of hot keys and replicate their lookup rows across all salts.

    The salt is derived from the input partition id: unlike a random number it is stable across
    task retries, and unlike a row hash it also spreads out duplicate rows.
    """
    num_salts = min(4 * get_shuffle_partitions(rows), _MAX_SALTS)
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return rows.withColumn(_SALT, row_salt), lookup.withColumn(_SALT, lookup_salts)
