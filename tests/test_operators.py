"""Tests comparing the operators with plain Spark or Python equivalents on skewed data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselake.operators import graph, ordered, quality, ranking
from courselake.operators.changes import merge_by_key
from courselake.operators.joins import lookup_join
from courselake.operators.relational import union_all
from courselake.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    with_accurate_size_stats,
)
from courselake.operators.substring import SubstringIndex
from courselake.sources.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan, values

ROW_COUNT = 9000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return data where two thirds of the rows have key ``hot``, half of them identical."""
    row_id = F.col("id")
    key = F.when(row_id % 3 < 2, "hot").when(
        row_id % 7 > 0, (row_id % 50).cast("string")
    )
    amount = F.when(row_id % 3 == 0, 7).when(row_id % 11 > 0, row_id * 37 % 1009 - 100)
    df = spark.range(ROW_COUNT, numPartitions=16).select(
        key.alias("key"), amount.alias("amount")
    )
    return materialize(df)


def rank_with_window(df, order):
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(order))
    )


def max_partition_size(df):
    partitions_df = materialize(df.withColumn("partition", F.spark_partition_id()))
    return max(values(partitions_df.groupBy("partition").count(), "count"))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, skewed, any_size, how):
    rows = [("hot", 1), ("hot", 2), ("2", 3), (None, 4), ("unused", 5)]
    lookup_df = materialize(spark.createDataFrame(rows, "key string, detail int"))
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_splits_hot_key_when_too_large_to_broadcast(skewed, as_if_large):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max_partition_size(joined_df) < ROW_COUNT / 2


def test_lookup_join_uses_shuffled_hash_join_for_small_partitions(skewed, configure):
    lookup_df = materialize(skewed.groupBy("key").count())
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": estimate_size_bytes(lookup_df) // 2}
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"])
    assert "ShuffledHashJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))


def test_lookup_join_rejects_join_types_that_would_duplicate_lookup_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")


def test_accurate_size_stats_make_small_aggregate_broadcastable(spark):
    counts_df = spark.range(5_000_000).groupBy((F.col("id") % 9).alias("key")).count()
    assert not fits_broadcast(counts_df)
    assert fits_broadcast(with_accurate_size_stats(counts_df))


def test_add_row_number_matches_window_function(skewed, any_size):
    order = ranking.ranking_order("amount")
    expected = rank_with_window(skewed, order)
    assert_same_rows(ordered.add_row_number(skewed, ["key"], order), expected)


def test_sorting_spreads_identical_rows_across_partitions(skewed, any_size):
    assert (
        max_partition_size(ordered.add_row_number(skewed, ["key"], ["amount"]))
        < ROW_COUNT / 4
    )
    sorted_df = ranking.sort_rows(skewed.dropna(), "amount")
    assert max_partition_size(sorted_df) < ROW_COUNT / 4
    assert [row.amount for row in sorted_df.collect()] == values(
        skewed.dropna(), "amount"
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_sum_matches_range_frame_window(skewed, as_if_large, descending):
    window = Window.partitionBy("key")
    order = F.desc_nulls_last("amount") if descending else F.asc_nulls_last("amount")
    expected = skewed.withColumns(
        {
            "running_total": F.sum("amount").over(window.orderBy(order)),
            "group_total": F.sum("amount").over(window),
        }
    )
    assert_same_rows(
        ordered.running_sum(skewed, ["key"], "amount", "amount", descending), expected
    )


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_per_group_matches_window_function(skewed, n):
    order = ranking.ranking_order("amount")
    expected = rank_with_window(skewed, order).filter(F.col("rank") <= n)
    assert_same_rows(ranking.top_n_per_group(skewed, ["key"], order, n), expected)


def test_group_extremes_match_first_and_last_window_rows(skewed, any_size):
    ranked_df = rank_with_window(skewed, ranking.ranking_order("amount"))
    reverse_rank = F.count("*").over(Window.partitionBy("key")) + 1 - F.col("rank")
    both_ranks_df = ranked_df.withColumn("rank_asc", reverse_rank).withColumnRenamed(
        "rank", "rank_desc"
    )
    expected = both_ranks_df.filter("rank_desc = 1 OR rank_asc = 1")
    assert_same_rows(ranking.group_extremes(skewed, ["key"], "amount"), expected)


def test_as_of_join_forward_fills_events_across_blocks(spark, as_if_large):
    rows = [(key, time) for key in ("hot", "late", "none", None) for time in range(200)]
    events = [
        ("hot", 3, 1),
        ("hot", 3, 2),
        ("hot", 190, 3),
        ("late", 150, 4),
        (None, 0, 5),
    ]
    joined_df = ordered.as_of_join(
        spark.createDataFrame(rows, "key string, time int"),
        spark.createDataFrame(events, "key string, since int, event int"),
        "key",
        "time",
        ["since", "event"],
    )

    def get_event_as_of(key, time):
        matches = [
            n
            for event_key, since, n in events
            if key and event_key == key and since <= time
        ]
        return max(matches, default=None)

    expected = [
        {"key": key, "time": time, "event": get_event_as_of(key, time)}
        for key, time in rows
    ]
    assert_same_rows(joined_df.drop("since"), expected)


@pytest.mark.parametrize("change_chance", [0.0, 0.005, 0.6])
def test_scd2_versions_are_merged_across_blocks(spark, as_if_large, change_chance):
    rng, rows, expected = random.Random(3), [], []
    for key, length in {"a": 5, "hot": 900, "z": 1}.items():
        state, starts = None, []
        for time in range(length):
            if rng.random() < change_chance:
                state = rng.choice([None, "x", "y"])
            rows.append((key, time, state))
            if not starts or starts[-1][1] != state:
                starts.append((time, state))
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            {
                "key": key,
                "version": n,
                "state": state,
                "valid_from": start,
                "valid_to": end,
            }
            for n, ((start, state), end) in enumerate(zip(starts, ends), 1)
        ]
    observations_df = spark.createDataFrame(rows, "key string, time int, state string")
    assert_same_rows(
        ordered.versions(observations_df, "key", "time", ["state"]), expected
    )


@pytest.mark.parametrize("max_hops", [1, 4, 7])
def test_follow_chains_resolves_only_within_max_hops(spark, max_hops):
    chain = [(n, n - 1) for n in range(1, 11)]
    edges_df = spark.createDataFrame(
        [*chain, (20, 21), (21, 20), (22, 22)], "source int, target int"
    )
    resolved = [(n, 0, n) for n in range(1, max_hops + 1)]
    unresolved = [(n, None, None) for n in [*range(max_hops + 1, 11), 20, 21, 22]]
    assert values(graph.follow_chains(edges_df, max_hops)) == resolved + unresolved


def test_connected_components_on_path_star_and_random_graphs(spark, any_size):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((n, 5000) for n in range(1000, 2500)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(170)]
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert values(components_df) == sorted(roots.items())


def test_substring_index_matches_brute_force_search(spark, any_size):
    rng = random.Random(7)

    def generate_strings(count, lengths):
        return {
            "".join(rng.choices("ab 🚀", k=rng.choice(lengths))) for _ in range(count)
        }

    texts = generate_strings(150, range(14))
    terms = generate_strings(150, range(1, 8))
    index = SubstringIndex(
        spark.createDataFrame([(t,) for t in texts], "text string"), "text"
    )
    matches_df = index.matches(
        spark.createDataFrame([(t,) for t in terms], "term string")
    )
    expected = {(term, text) for term in terms for text in texts if term in text}
    assert set(values(matches_df, "term", "text")) == expected


def test_merge_by_key_aggregates_incoming_keys_and_preserves_others(spark, any_size):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    existing_df = materialize(
        spark.createDataFrame([("a", 1), ("b", 2)], "key string, n long")
    )
    new_df = materialize(
        spark.createDataFrame([("b", 5), ("c", 1), ("c", 1)], existing_df.schema)
    )
    assert values(merge_by_key(existing_df, new_df, "key", sum_by_key)) == [
        ("a", 1),
        ("b", 7),
        ("c", 2),
    ]


def test_union_by_name_or_position(spark):
    dfs = [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 2 AS b, 1 AS a")]
    assert values(union_all(dfs)) == [(1, 2), (1, 2)]
    assert values(union_all(dfs, by_name=False)) == [(1, 2), (2, 1)]


def test_enforce_schema_reports_missing_columns_and_respects_nullability(spark):
    df = spark.createDataFrame(
        [("x", None), (None, "2024-13-01")], "n string, day string"
    )
    schema = StructType().add("n", "integer", nullable=False).add("day", "date")
    violations = values(quality.enforce_schema(df, schema), "violations")
    assert violations == ["n:null,day:type", "n:type"]
    with pytest.raises(quality.ValidationError, match="columns day"):
        quality.enforce_schema(df.drop("day"), schema)


@pytest.mark.parametrize(
    "require", [quality.require_same_rows, quality.require_contained]
)
@pytest.mark.parametrize("last", [[], [(None, "x")], [("x", "")]])
def test_row_checks_detect_missing_duplicates_and_null_mismatches(spark, require, last):
    expected = spark.createDataFrame([("x", None)] * 2, "a string, b string")
    require(expected, expected.select("b", "a"), "the copy")
    with pytest.raises(quality.ValidationError, match="the copy"):
        require(
            expected,
            spark.createDataFrame([("x", None), *last], expected.schema),
            "the copy",
        )
