"""Test that approximate aggregations match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

from pyspark.sql import functions as F

from courselake.functions.dates import DayRange
from courselake.plans.gold import estimates, queries
from tests.support import read_rows, values


def test_distinct_links_are_within_five_percent(spark, data_dir):
    links = defaultdict(list)
    for row in read_rows(data_dir, "course_loads"):
        for period in (str(row["exported_at"].date()), "all"):
            links[row["category"], period].append(row["link"])
    rows = queries.approx_distinct_links(spark, data_dir).collect()
    assert sorted((row.category, row.period) for row in rows) == sorted(links)
    for category, period, row_count, estimate in rows:
        exact = len(set(links[category, period]) - {None})
        assert row_count == len(links[category, period])
        assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_sketches_have_bounded_size_and_merge_over_date_range(spark, lake):
    day = F.col("id") % 3
    loads = spark.range(900_000).select(
        F.lit("tech").alias("category"),
        F.date_add(F.lit(date(2024, 3, 1)), day.cast("int")).alias("exported_at"),
        (F.floor(F.col("id") / 3) + day * 100_000).cast("string").alias("link"),
    )
    for date_range in (
        DayRange(last=date(2024, 3, 2)),
        DayRange(first=date(2024, 3, 2)),
    ):
        sketches = estimates.save_link_summaries(lake, loads, date_range)
    assert values(sketches, "row_count") == [300_000] * 3
    assert max(map(len, values(sketches, "links"))) < 17_000
    two_day_estimates = estimates.distinct_links(
        sketches, DayRange(last=date(2024, 3, 2))
    )
    assert (
        abs(two_day_estimates.filter("period = 'all'").first().link_estimate - 400_000)
        < 20_000
    )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in read_rows(data_dir, "courses"):
        values_by_group[row["category"], "enrollment"].append(row["enrollment"])
        if row["latest_enroll"] is not None:
            values_by_group[row["category"], "latest_enroll"].append(
                row["latest_enroll"]
            )
            values_by_group[row["category"], "growth"].append(
                row["latest_enroll"] - row["enrollment"]
            )
    rows = values(queries.approx_enrollment_quantiles(spark, data_dir))
    expected_keys = [
        (*group, percent)
        for group in sorted(values_by_group)
        for percent in (25, 50, 75, 90, 99)
    ]
    assert [row[:3] for row in rows] == expected_keys
    for category, measure, percent, count, estimate in rows:
        sorted_values = sorted(values_by_group[category, measure])
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        rank_tolerance = 0.005 * count + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percent / 100
            <= max_rank + rank_tolerance
        )


def assert_frequency_estimates(rows, counts):
    total = counts.total()
    assert {term for term in counts if counts[term] >= 0.01 * total} <= {
        row.term for row in rows
    }
    for term, estimate, total_searches in rows:
        assert total_searches == total
        assert counts[term] >= 0.005 * total >= abs(estimate - counts[term])


def test_frequent_terms(spark, data_dir):
    searches = read_rows(data_dir, "course_searches")
    terms = ((row["term"] or "").strip(" ").lower() for row in searches)
    rows = queries.approx_frequent_terms(spark, data_dir).collect()
    assert_frequency_estimates(rows, Counter(filter(None, terms)))


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    term = (
        F.when(bucket < 333, "hot")
        .when(bucket < 343, "just enough")
        .when(bucket < 347, "too few")
    )
    searches = spark.range(300_000).select(
        term.otherwise(F.col("id").cast("string")).alias("term")
    )
    assert_frequency_estimates(
        estimates.estimate_frequent_terms(searches).collect(),
        Counter(values(searches, "term")),
    )
