"""Window functions for groups that are too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. These operators instead
range-partition the table into evenly sized sorted blocks, process each block separately, and
carry over a small amount of state from the preceding blocks. Only a block's first and last keys
can span blocks, so that state has at most two rows per block and is broadcast. The number of
blocks never exceeds the number of shuffle partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courselake.operators.joins import lookup_join
from courselake.operators.sizing import (
    fits_broadcast,
    with_accurate_size_stats,
    get_range_partition_count,
    repartition_by_range,
)
from courselake.sources.scratch import materialize

_BLOCK = "_block"
_POSITION = "_position"


def add_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "rank",
) -> DataFrame:
    """Add a 1-based bigint row number within each group by ``order_by``, like ``row_number``.

    With few groups, the sort is the only shuffle because row numbers are derived from positions.
    """
    blocks = _sort_into_blocks(df, [*partition_by, *order_by]).withColumn(
        "_group", F.struct(*partition_by)
    )
    block_offsets = with_accurate_size_stats(
        blocks.groupBy("_group", _BLOCK)
        .agg(F.count("*").alias("_rows"), F.min(_POSITION).alias("_start"))
        .withColumn(
            "_rows_before", F.sum("_rows").over(_preceding_blocks_window("_group"))
        )
    )
    if fits_broadcast(block_offsets):
        block_row_number = F.col(_POSITION) - F.col("_start") + 1
    else:
        blocks = _repartition_by_block(blocks)
        block_offsets = block_offsets.dropna(subset="_rows_before")
        block_row_number = F.count("*").over(_running_block_window("_group"))
    joined = blocks.join(F.broadcast(block_offsets), ["_group", _BLOCK], "left")
    return joined.select(
        *df.columns, (F.zeroifnull("_rows_before") + block_row_number).alias(output_col)
    )


def running_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    column: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``running_total`` and ``group_total`` of ``column``, ordered by ``order_by``, nulls last.

    Rows that tie on ``order_by`` share one total, as in a RANGE frame. Only the distinct values of
    ``order_by`` are sorted; the totals are then joined back to the rows.
    """
    sort_order = (
        F.desc_nulls_last(order_by) if descending else F.asc_nulls_last(order_by)
    )
    subtotals = df.groupBy(*partition_by, order_by).agg(F.sum(column).alias("_amount"))
    blocks = _sort_into_blocks(subtotals, [*partition_by, sort_order]).withColumn(
        "_group", F.struct(*partition_by)
    )
    group_window = Window.partitionBy("_group")
    carryover = (
        blocks.groupBy("_group", _BLOCK)
        .agg(F.sum("_amount").alias("_piece"))
        .withColumn("_before", F.sum("_piece").over(_preceding_blocks_window("_group")))
        .withColumns(
            {
                "_whole": F.sum("_piece").over(group_window),
                "_pieces": F.count("*").over(group_window),
            }
        )
        .filter(F.col("_pieces") > 1)
    )
    block_cumsum = F.sum("_amount").over(_running_block_window("_group"))
    block_total = F.sum("_amount").over(Window.partitionBy("_group", _BLOCK))
    totals = (
        _repartition_by_block(blocks)
        .join(F.broadcast(carryover), ["_group", _BLOCK], "left")
        .select(
            F.struct(*partition_by, order_by).alias("_step"),
            F.coalesce(block_cumsum + F.col("_before"), block_cumsum, "_before").alias(
                "running_total"
            ),
            F.coalesce("_whole", block_total).alias("group_total"),
        )
    )
    keyed_df = df.withColumn("_step", F.struct(*partition_by, order_by))
    return lookup_join(keyed_df, materialize(totals), ["_step"]).drop("_step")


def as_of_join(
    df: DataFrame, events: DataFrame, on: str, time_col: str, event_order: Sequence[str]
) -> DataFrame:
    """Join each row to the latest event with the same key at or before its ``time_col``.

    ``event_order`` lists the event time column followed by tie-breakers; these and ``time_col``
    must be non-null. Unmatched rows are kept with null event columns. Both sides are merged into
    one sorted timeline, which avoids a per-key cross product of rows and events.
    """
    event_cols = [name for name in events.columns if name != on]
    event = F.struct(
        *event_order, *(name for name in event_cols if name not in event_order)
    )
    timeline = df.withColumn("_time", F.col(time_col)).unionByName(
        events.dropna(subset=on).select(
            on, F.col(event_order[0]).alias("_time"), event.alias("_event")
        ),
        allowMissingColumns=True,
    )
    blocks = _sort_into_blocks(timeline, [on, "_time", F.isnull("_event")])
    keyed_event = F.when(
        F.isnotnull("_event"), F.struct(F.col(on).alias("key"), "_event")
    )
    carryover = (
        blocks.filter(F.isnotnull("_event") | (F.col(_POSITION) == 0))
        .groupBy(_BLOCK)
        .agg(F.max(keyed_event).alias("last"))
        .select(
            _BLOCK, F.max("last").over(_preceding_blocks_window()).alias("_carried")
        )
    )
    latest_event = F.coalesce(
        F.max("_event").over(_running_block_window(on)),
        F.when(F.col("_carried.key") == F.col(on), F.col("_carried._event")),
    )
    return (
        _repartition_by_block(blocks)
        .join(F.broadcast(carryover), _BLOCK)
        .withColumn("_current", latest_event)
        .filter(F.isnull("_event"))
        .select(
            *df.columns, *(F.col("_current")[name].alias(name) for name in event_cols)
        )
    )


def versions(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from observations unique on non-null ``key`` and ``time_col``.

    A new version starts whenever ``tracked_cols`` differ from the previous observation. The
    result has ``key``, ``version``, the tracked columns, ``valid_from`` and ``valid_to``, which
    is null for a key's latest version.
    """
    observations = df.select(
        key,
        F.col(time_col).alias("valid_from"),
        F.struct(*tracked_cols).alias("_state"),
    )
    block_window = Window.partitionBy(key, _BLOCK).orderBy("valid_from")
    runs = materialize(
        repartition_by_range(observations, [key, "valid_from"])
        .withColumn(_BLOCK, F.spark_partition_id())
        .repartitionById(get_range_partition_count(observations), _BLOCK)
        .withColumn(
            "_unchanged", F.lag("_state").over(block_window).eqNullSafe(F.col("_state"))
        )
        .filter(~F.col("_unchanged"))
        .withColumn("_run", F.row_number().over(block_window))
        .withColumn("_run_end", F.lead("valid_from").over(block_window))
    )
    boundary_keys = runs.groupBy(_BLOCK).agg(
        F.array(F.min(key), F.max(key)).alias("keys")
    )
    boundary_runs = runs.join(
        F.broadcast(boundary_keys.select(F.explode("keys").alias(key))), key, "semi"
    )
    block_version = F.col("_run") - F.zeroifnull("_continued")
    return (
        runs.join(
            F.broadcast(_resolve_block_boundaries(boundary_runs, key)),
            [key, _BLOCK],
            "left",
        )
        .filter(block_version > 0)
        .select(
            key,
            (F.zeroifnull("_versions_before") + block_version).alias("version"),
            "_state.*",
            "valid_from",
            F.coalesce("_run_end", "_next_start").alias("valid_to"),
        )
    )


def _resolve_block_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """For each key and block, return whether its first run continues the previous block (1 or 0),
    the version count of earlier blocks, and the start of the first version in later blocks.
    """
    summary = runs.groupBy(key, _BLOCK).agg(
        F.count("*").alias("runs"),
        F.min_by("_state", "valid_from").alias("first_state"),
        F.max_by("_state", "valid_from").alias("last_state"),
        F.min("valid_from").alias("first_start"),
        F.min("_run_end").alias("second_start"),
    )
    prev_state = F.lag("last_state").over(Window.partitionBy(key).orderBy(_BLOCK))
    summary = summary.withColumn(
        "_continued", prev_state.eqNullSafe(F.col("first_state")).cast("int")
    )
    new_version_count = F.col("runs") - F.col("_continued")
    version_start = F.when(F.col("_continued") == 1, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    following_blocks_window = _preceding_blocks_window(key).orderBy(F.desc(_BLOCK))
    return summary.select(
        key,
        _BLOCK,
        "_continued",
        F.sum(new_version_count)
        .over(_preceding_blocks_window(key))
        .alias("_versions_before"),
        F.min(version_start).over(following_blocks_window).alias("_next_start"),
    )


def _sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort and materialize the rows, adding a block id and a 0-based position within the block."""
    # The low 33 bits of monotonically_increasing_id hold the row index within the partition.
    block_cols = {
        _BLOCK: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id() % 2**33,
    }
    return materialize(
        repartition_by_range(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(block_cols)
    )


def _repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Put each materialized block in its own partition; hash partitioning would collide."""
    return blocks.repartitionById(max(len(blocks.inputFiles()), 1), _BLOCK)


def _preceding_blocks_window(*partition_by: str) -> WindowSpec:
    """Return a window over all preceding blocks, for summaries with one row per block."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_block_window(*partition_by: str) -> WindowSpec:
    """Return a window over a group's rows within one block, up to and including the current row."""
    block_window = Window.partitionBy(*partition_by, _BLOCK).orderBy(_POSITION)
    return block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
