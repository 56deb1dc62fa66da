"""Test the physical plan properties that determine job cost at scale."""

import re
from datetime import datetime

import pytest

from courselake.plans.bronze import history
from courselake.plans.bronze import queries as bronze
from courselake.plans.gold import queries as gold
from courselake.plans.pages import queries as pages
from courselake.plans.quality import queries as quality
from courselake.plans.silver import queries as silver
from courselake.sources.catalogue import read_input
from courselake.sources.tables import Table
from tests.support import get_physical_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        gold.top_enrollment_growth,
        gold.most_rated_courses,
        gold.search_courses,
        gold.top_rating_share,
    ],
)
def test_top_k_reports_avoid_global_sort_and_shuffle(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert count_shuffles(plan) == 0


@pytest.mark.parametrize(
    "query",
    [
        gold.top_authors_per_category,
        gold.best_rating_share_per_category,
        gold.category_leader,
        gold.top_distinct_authors,
        gold.top_daily_growth,
        bronze.cap_rows_per_source,
    ],
)
def test_window_group_limit_applies_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query", [gold.category_top_and_bottom, bronze.deduplicate_records]
)
def test_row_selection_uses_aggregation_instead_of_window(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_reports_prune_unused_columns(spark, sample_dir):
    plan = get_physical_plan(gold.category_enrollment_growth(spark, sample_dir))
    assert (
        "ReadSchema: struct<enrollment:int,category:string,latest_enroll:int>" in plan
    )


def test_schema_enforcement_avoids_python_udfs_and_shuffles(spark, sample_dir):
    plan = get_physical_plan(quality.enforce_schema(spark, sample_dir))
    assert count_shuffles(plan) == 0
    assert not re.search("Python|Arrow", plan)


def test_large_page_input_is_parsed_once_without_shuffle(spark, sample_dir, configure):
    configure({"spark.sql.files.openCostInBytes": "1"})
    plan = get_physical_plan(
        pages.extract_course_fields(spark, sample_dir).filter("author_name <> ''")
    )
    assert "EqualTo(http_status,200)" in plan
    assert (plan.count("MapInArrow"), count_shuffles(plan)) == (1, 0)


def test_silver_pushes_down_filter_and_detects_skew_from_link_column_only(
    spark, sample_dir, as_if_large, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    take, stage = df_class.take, Table.stage
    monkeypatch.setattr(
        df_class,
        "take",
        lambda df, n: plans.append(get_physical_plan(df)) or take(df, n),
    )
    monkeypatch.setattr(
        Table,
        "stage",
        lambda *args: plans.append(get_physical_plan(args[1])) or stage(*args),
    )
    silver.build_silver_raw(spark, sample_dir)
    hot_keys_plan, write_plan = plans
    assert "ReadSchema: struct<link:string>" in hot_keys_plan
    assert (
        "PushedFilters: [IsNotNull(" in write_plan and "IsNotNull(title)" in write_plan
    )


def test_daily_silver_writes_reuse_materialized_join(spark, sample_dir, monkeypatch):
    plans, write = [], Table.replace_partitions
    monkeypatch.setattr(
        Table,
        write.__name__,
        lambda *args: plans.append(get_physical_plan(args[1])) or write(*args),
    )
    silver.append_daily_silver(spark, sample_dir)
    assert len(plans) == 2 and not any(
        "Join" in plan or count_shuffles(plan) for plan in plans
    )


def test_approx_quantiles_preserve_scan_parallelism(spark, sample_dir):
    assert "Coalesce" not in get_physical_plan(
        gold.approx_enrollment_quantiles(spark, sample_dir)
    )


def test_as_of_query_prunes_later_load_date_partitions(spark, sample_dir, lake):
    history_df = history.append_days(
        lake, read_input(spark, sample_dir, "course_loads")
    )
    plan = get_physical_plan(
        history.get_catalogue_as_of(history_df, datetime(2024, 3, 2, 6))
    )
    assert re.search(r"PartitionFilters: \[.*load_date#\d+ <= 2024-03-02", plan)


def test_rating_changes_are_sorted_by_improvement(spark, sample_dir, any_size):
    changes = [
        row.improvement for row in gold.rating_change(spark, sample_dir).collect()
    ]
    assert changes == sorted(changes, key=lambda change: (change is not None, change))
