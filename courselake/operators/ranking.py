"""Top-N, ranking and latest-record selection. Rows are reduced map-side before any shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.operators.joins import lookup_join
from courselake.operators.ordered import add_row_number
from courselake.operators.sizing import with_accurate_size_stats, repartition_by_range

_BUCKETS_PER_RANK = 4


def ranking_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Build a sort order: ``measure`` descending, then ``tiebreakers`` ascending, nulls last."""
    return [
        F.desc_nulls_last(measure),
        *(F.asc_nulls_last(name) for name in tiebreakers),
    ]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, using a per-task heap instead of a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based ``rank``.

    Spark pushes the limit below the shuffle, so a group's task receives at most ``n`` rows from
    each input partition. The pushdown does not apply to a large ``n``, in which case groups are
    ranked in blocks.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked_df = add_row_number(df, group_cols, order_by)
    return ranked_df.filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_n_candidates(
    df: DataFrame, group_cols: Sequence[str], scores: Sequence[Column], n: int
) -> DataFrame:
    """Return a small superset of each group's top ``n`` rows for each score, including ties.

    Null scores are ignored. Takes two passes and no sort, regardless of the number of scores.
    The first buckets each group's rows and finds the maximum per bucket. At least ``n`` rows reach
    the ``n``-th highest maximum, so the second pass filters out rows below that threshold.
    """
    scores_by_alias = {f"_floor_{i}": score for i, score in enumerate(scores)}
    bucket_max_df = (
        df.withColumn("_lot", F.monotonically_increasing_id() % (_BUCKETS_PER_RANK * n))
        .groupBy(*group_cols, "_lot")
        .agg(*(F.max(score).alias(name) for name, score in scores_by_alias.items()))
    )
    thresholds_df = bucket_max_df.groupBy(F.struct(*group_cols).alias("_group")).agg(
        *(
            F.get(F.sort_array(F.collect_list(name), asc=False), n - 1).alias(name)
            for name in scores_by_alias
        )
    )
    meets_threshold = (
        score >= F.coalesce(name, score) for name, score in scores_by_alias.items()
    )
    return (
        lookup_join(
            df.withColumn("_group", F.struct(*group_cols)),
            with_accurate_size_stats(thresholds_df),
            ["_group"],
            "inner",
        )
        .filter(reduce(or_, meets_threshold))
        .select(df.columns)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values.

    ``extra_aggs`` adds aggregates over all rows of each key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    output_cols = [name if name in keys else f"_latest.{name}" for name in df.columns]
    return latest_df.select(*output_cols, *extra_aggs)


def group_extremes(df: DataFrame, group_cols: Sequence[str], measure: str) -> DataFrame:
    """Return the first and last row of each group, ranked by ``measure`` descending, nulls last.

    Ties are broken by the other columns in schema order, ascending with nulls last. ``rank_desc``
    and ``rank_asc`` give the rank in each direction. A single-row group appears once. To avoid a
    full ranking, a narrow aggregate finds each group's bounds, and whole rows are compared only
    if they match a bound.
    """
    keyed_df = df.withColumn("_group", F.struct(*group_cols))
    value = F.col(measure)
    bounds_df = keyed_df.groupBy("_group").agg(
        F.max(value).alias("_highest"),
        F.min(value).alias("_lowest"),
        F.count("*").alias("_rows"),
    )
    sort_priority = (
        F.when(value == F.col("_highest"), 1)
        .when(value == F.col("_lowest"), 2)
        .when(value.isNull(), 3)
    )
    sort_key = F.struct(
        sort_priority, *(part for name in df.columns for part in (F.isnull(name), name))
    )
    extremes_df = (
        lookup_join(keyed_df, with_accurate_size_stats(bounds_df), ["_group"], "inner")
        .filter(sort_priority.isNotNull())
        .groupBy("_group", "_rows")
        .agg(F.array(F.min(sort_key), F.max(sort_key)).alias("_ends"))
    )
    exploded_extremes = F.posexplode(
        F.slice("_ends", 1, F.least("_rows", F.lit(2)).cast("int"))
    )
    rank_desc = F.when(F.col("_end") == 0, 1).otherwise(F.col("_rows"))
    return extremes_df.select("_rows", exploded_extremes.alias("_end", "_row")).select(
        *(f"_row.{name}" for name in df.columns),
        rank_desc.alias("rank_desc"),
        (F.col("_rows") + 1 - rank_desc).alias("rank_asc"),
    )


def sort_rows(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort rows globally, splitting rows with equal sort keys across tasks to avoid skew."""
    return repartition_by_range(df, order_by).sortWithinPartitions(*order_by)
