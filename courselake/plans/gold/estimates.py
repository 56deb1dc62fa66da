"""Approximate aggregates from mergeable sketches, where exact results would need a full shuffle."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.dates import ALL_DAYS, DayRange
from courselake.plans.bronze.history import with_export_date
from courselake.plans.gold.reports import enrollment_growth
from courselake.plans.search.matching import normalize_searches
from courselake.sources.lake import Lake

# 2^14 registers: at most 16 KB per sketch, and a standard error below 1%.
_REGISTER_BITS = 14
# KLL sketches of this size have a rank error well under 0.1%.
_QUANTILE_SKETCH_SIZE = 4_096
# Sketches are pre-aggregated into this many groups before the final merge in a single task.
_MERGE_GROUPS = 256


def build_link_summaries(loads: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of links per export date and category."""
    link_hash = F.when(F.isnotnull("link"), F.xxhash64("link"))
    return (
        with_export_date(loads)
        .groupBy("export_date", "category")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(link_hash, _REGISTER_BITS).alias("links"),
        )
    )


def save_link_summaries(
    lake: Lake, loads: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Overwrite the export ``days`` in ``gold.daily_link_summaries`` and return the table."""
    table = lake.gold.table("daily_link_summaries")
    summaries = build_link_summaries(loads).filter(days.covers("export_date"))
    if table.exists():
        summaries = summaries.unionByName(
            table.read().filter(~days.covers("export_date"))
        )
    return table.replace(summaries)


def distinct_links(summaries: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Estimate distinct courses per category for each date in ``days`` and overall (``all``)."""
    period = F.explode(F.array(F.col("export_date").cast("string"), F.lit("all")))
    return (
        summaries.filter(days.covers("export_date"))
        .withColumn("period", period)
        .groupBy("category", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("links")).alias("link_estimate"),
        )
    )


def estimate_enrollment_quantiles(
    courses: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of exported enrollment, current enrollment and growth per category."""
    measures = courses.select(
        "category", "enrollment", "latest_enroll", enrollment_growth().alias("growth")
    ).withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    sketch = F.kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_SIZE)
    merged = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_bigint(
        merged, F.lit([p / 100 for p in percentiles])
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        measures.unpivot(["category", "merge_group"], None, "measure", "value")
        .dropna(subset="value")
        .groupBy("category", "measure", "merge_group")
        .agg(F.count("*").alias("values"), sketch.alias("sketch"))
        .groupBy("category", "measure")
        .agg(F.sum("values").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.explode(estimates_by_percentile).alias("percent", "estimate"))
        .select("category", "measure", "percent", "value_count", "estimate")
    )


def estimate_frequent_terms(searches: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the terms that make up at least ``min_share`` of searches, with estimated counts.

    The frequent-items sketch has a maximum error of about 10% of ``min_share``. The reporting
    threshold is 75% of ``min_share``, so there are no false negatives and no false positives
    below half of ``min_share``.
    """
    top_k = ceil(2 / min_share)
    max_items_tracked = 20 * top_k
    sketches = (
        normalize_searches(searches)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("searches"),
            F.expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_terms = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    # Group by a constant so that an empty search log yields no rows instead of failing the merge.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(F.sum("searches").alias("total_searches"), top_terms.alias("top"))
        .select(F.inline("top").alias("term", "count_estimate"), "total_searches")
        .filter(F.col("count_estimate") >= 0.75 * min_share * F.col("total_searches"))
    )
