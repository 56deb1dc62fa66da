"""Test that incremental, out-of-order, repeated and restarted batch runs give the same tables."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.sql import functions as F

from courselake.functions.dates import DayRange
from courselake.operators.quality import ValidationError
from courselake.plans.adhoc.queries import compare_silver_with_exports
from courselake.plans.bronze import expected_sql as bronze_sql
from courselake.plans.bronze import history
from courselake.plans.gold import daily as gold_daily
from courselake.plans.gold import expected_sql as gold_sql
from courselake.plans.gold import marts, publish, summary
from courselake.plans.silver import build, compaction, merge
from courselake.plans.silver import daily as silver_daily
from courselake.plans.silver import expected_sql as silver_sql
from courselake.plans.silver import queries as silver_queries
from courselake.schemas import PAGE_COLUMNS
from courselake.sources.catalogue import init_table_from_input, read_input
from courselake.sources.tables import Table
from courselake.streaming.queries import stream_apply_changes
from tests.awkward import make_course_page
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    assert_same_rows,
    march_datetime,
    inject_failure,
    table,
    values,
    write_tables,
)

EARLY_RANGE = DayRange(last=date(2024, 3, 5))
MIDDLE_RANGE = DayRange(date(2024, 3, 6), date(2024, 3, 7))
LATE_RANGE = DayRange(first=date(2024, 3, 8))


@pytest.fixture
def given(spark, awkward_dir):
    return lambda name: read_input(spark, awkward_dir, name)


@pytest.fixture
def silver(lake, awkward_dir):
    init_table_from_input(lake.silver.table("courses"), awkward_dir, "courses")
    return lake.silver.table("courses")


def stat_parquet_files(lake_table):
    table_dir = Path(urlsplit(lake_table.files().path).path)
    return {
        path.relative_to(table_dir): path.stat()
        for path in table_dir.rglob("*.parquet")
    }


def test_bronze_rerun_overwrites_only_its_date_partition(lake, given):
    loads = given("course_loads")
    history_table = lake.bronze.table(history.HISTORY_TABLE)
    for days in (LATE_RANGE, EARLY_RANGE, MIDDLE_RANGE):
        history.append_days(lake, loads, days)
    files_before = stat_parquet_files(history_table)
    history_df = history.append_days(lake, loads, DayRange.only(date(2024, 3, 7)))
    changed_partitions = {
        path.parent.name
        for path in files_before.keys() ^ stat_parquet_files(history_table)
    }
    assert changed_partitions == {"load_date=2024-03-07"}
    assert_same_rows(history_df.drop("load_date"), loads)


@pytest.mark.parametrize("step", ["append", "stage", "publish"])
def test_archive_retry_does_not_lose_or_duplicate_rows(
    lake, given, awkward_dir, monkeypatch, step
):
    all_loads = history.with_load_date(given("course_loads"))
    history.append_days(lake, all_loads)
    inject_failure(monkeypatch, Table, step, after=True)
    with pytest.raises(InjectedFailure):
        history.archive_superseded(lake, date(2024, 3, 3))
    for _ in range(2):
        history.archive_superseded(lake, date(2024, 3, 8))
    tiers = [
        lake.bronze.table(name).read()
        for name in (history.HISTORY_TABLE, history.ARCHIVE_TABLE)
    ]
    assert_same_rows(tiers[0].unionByName(tiers[1]), all_loads)
    assert_matches_sql(
        history.count_by_storage_tier(lake), awkward_dir, bronze_sql.ARCHIVE_OLD_LOADS
    )


def test_rows_stay_active_if_archive_is_incomplete(lake, given, monkeypatch):
    row_count = history.append_days(lake, given("course_loads")).count()
    append = Table.append
    monkeypatch.setattr(
        Table,
        "append",
        lambda self, df, partition_by, **_: append(self, df.offset(1), partition_by),
    )
    with pytest.raises(ValidationError, match="lacks rows"):
        history.archive_superseded(lake, date(2024, 3, 8))
    assert lake.bronze.table(history.HISTORY_TABLE).read().count() == row_count


def test_failed_silver_build_preserves_previous_table(spark, lake, monkeypatch):
    pages = table(spark, "course_pages", {"html": make_course_page()})
    lake.bronze.table("courses").replace(table(spark, "course_loads", {"title": "old"}))
    build.build(lake, pages)
    loads = table(
        spark, "course_loads", {"title": "new"}, {"link": "no page"}, {"title": None}
    )
    lake.bronze.table("courses").replace(loads)
    inject_failure(monkeypatch, Table, "publish", call=3)
    with pytest.raises(InjectedFailure):
        build.build(lake, pages)
    assert values(spark.table(lake.silver.table("courses").name), "title") == ["old"]
    assert lake.silver.table("courses_typed").read().count() == 2
    assert values(
        build.publish(lake, lake.silver.table("courses_raw").read()), "title"
    ) == ["new"]


def test_daily_silver_handles_out_of_order_dates(spark, lake, given, awkward_dir):
    loads = given("course_loads")
    for run_id, days in enumerate([LATE_RANGE, EARLY_RANGE, MIDDLE_RANGE, LATE_RANGE]):
        incremental_df = silver_daily.append_days(
            lake, loads, given("course_pages"), str(run_id), days
        )
    full_load_df = silver_queries.append_daily_silver(spark, awkward_dir)
    assert_same_rows(
        incremental_df.drop("created_timestamp"), full_load_df.drop("created_timestamp")
    )
    quarantine_df = lake.silver.table("courses_daily_quarantine").read()
    processed_ids = incremental_df.select("record_id").union(
        quarantine_df.dropna(subset="reason").select("record_id")
    )
    assert_same_rows(processed_ids, loads.select("record_id").distinct())


def test_silver_backfill_resumes_from_unfinished_dates(spark, lake, monkeypatch):
    loads = table(
        spark,
        "course_loads",
        {"loaded_at": march_datetime(1)},
        {"loaded_at": march_datetime(2)},
    )
    no_pages = table(spark, "course_pages")
    pages = table(spark, "course_pages", {"html": make_course_page()})
    inject_failure(monkeypatch, Table, "replace_partitions", call=4)
    with pytest.raises(InjectedFailure):
        silver_daily.append_days(lake, loads, no_pages, "backfill", days_per_step=1)
    quarantine = lake.silver.table("courses_daily_quarantine")
    assert values(
        silver_daily.append_days(lake, loads, pages, "backfill"), "record_id"
    ) == [2]
    assert values(quarantine.read(), "record_id", "reason") == [(1, "no_page")]
    assert values(
        silver_daily.append_days(lake, loads, pages, "rerun"), "record_id"
    ) == [1, 2]
    assert quarantine.read().isEmpty()


def test_upsert_exports_is_idempotent(lake, silver, given, monkeypatch):
    inject_failure(monkeypatch, Table, "publish")
    with pytest.raises(InjectedFailure):
        merge.upsert_exports(lake, given("course_loads"))
    assert_same_rows(silver.read(), given("courses"))
    first_df, second_df = (
        merge.upsert_exports(lake, given("course_loads")) for _ in range(2)
    )
    assert_same_rows(second_df, first_df.withColumn("action", F.lit("kept")))


def test_change_feed_handles_out_of_order_and_replayed_batches(
    lake, silver, given, awkward_dir, monkeypatch
):
    changes = given("course_changes")
    inject_failure(
        monkeypatch, Table, "publish", when=lambda self, files: self is silver
    )
    with pytest.raises(InjectedFailure):
        merge.apply_feed(lake, changes.filter("change_id % 3 = 2"))
    assert_same_rows(silver.read(), given("courses"))
    for batch_id in (2, 0, 1, 0):
        courses = merge.apply_feed(
            lake, changes.filter(F.col("change_id") % 3 == batch_id)
        )
    listings = courses.select(merge.LISTING_COLUMNS)
    assert_matches_sql(listings, awkward_dir, silver_sql.APPLY_CHANGE_FEED)
    rejected_df = lake.silver.table("rejected_changes").read()
    assert_same_rows(rejected_df, merge.validate_changes(changes)[1].distinct())


@pytest.mark.parametrize(
    "query",
    [
        silver_queries.upsert_silver,
        silver_queries.apply_change_feed,
        stream_apply_changes,
    ],
)
def test_merges_preserve_silver_schema_and_page_fields(
    spark, lake, silver, given, awkward_dir, query
):
    query(spark, awkward_dir, lake)
    assert spark.table(silver.name).dtypes == given("courses").dtypes
    page_fields = ["link", "summary", *PAGE_COLUMNS]
    matched_df = (
        silver.read().join(given("courses"), "link", "semi").select(page_fields)
    )
    assert (
        not matched_df.isEmpty()
        and matched_df.subtract(given("courses").select(page_fields)).isEmpty()
    )
    reports = [report for report in publish.STANDARD_REPORTS if "*" in report.columns]
    tables = publish.publish_reports(lake, reports).values()
    assert [len(gold_table.read().columns) for gold_table in tables] == [22, 22, 20]


@pytest.mark.parametrize(
    "drift",
    [
        lambda df: df.withColumn("action", F.lit("kept")),
        lambda df: df.withColumn("rating", F.col("rating").cast("string")),
        lambda df: df.drop("summary"),
    ],
)
def test_silver_schema_drift_blocks_publishing(lake, silver, drift):
    silver.replace(drift(silver.read()))
    with pytest.raises(ValidationError, match="retyped"):
        publish.publish_reports(lake)
    assert lake.gold.stored_tables() == []


def test_pending_course_is_enriched_by_later_run(spark, lake, monkeypatch):
    def run_enrichment(links, *pages):
        changes = table(spark, "course_changes", *({"link": link} for link in links))
        pages = table(spark, "course_pages", *pages)
        merged_df = merge.apply_feed_and_enrich(
            lake, changes, pages, march_datetime(19)
        )
        return values(merged_df, "link", "page_state", "published")

    courses = lake.silver.table("courses")
    courses.replace(
        table(spark, "courses", {}, {"link": "c", "written_course_rating": 1})
    )
    inject_failure(
        monkeypatch, Table, "publish", when=lambda self, files: self is courses
    )
    with pytest.raises(InjectedFailure):
        run_enrichment("ab")
    for _ in range(2):
        assert run_enrichment("ab") == [
            ("a", "carried", True),
            ("b", "pending", False),
            ("c", "kept", False),
        ]
    assert values(courses.read(), "link") == ["a"]
    assert ("b", "enriched", True) in run_enrichment(
        "", {"url": "b", "html": make_course_page()}
    )
    assert (values(courses.read(), "link"), len(courses.read().columns)) == (
        ["a", "b"],
        20,
    )


def test_course_missing_from_latest_export_is_reported_as_deleted(spark, tmp_path):
    latest_export = {"exported_at": march_datetime(9), "enrollment": "20"}
    loads = [
        {"link": "gone"},
        latest_export | {"link": "unreadable", "enrollment": "free"},
        latest_export,
    ]
    loads += [{"link": "left again"}, {"link": "new", "category": "silent since"}]
    courses = [
        {"link": link, "stars": 4.5, "rating": 3}
        for link in ("a", "gone", "unreadable")
    ]
    data_dir = write_tables(tmp_path, course_loads=loads, courses=courses)
    assert values(compare_silver_with_exports(spark, data_dir)) == [
        ("a", "update", "enrollment"),
        ("gone", "delete", None),
        ("new", "insert", None),
    ]


def test_compaction_balances_file_sizes_for_skewed_categories(spark, lake):
    category = F.when(F.col("id") % 10 > 1, "tech").when(F.col("id") % 10 == 1, "music")
    df = spark.range(40_000, numPartitions=30).select(
        F.sha2(F.col("id").cast("string"), 256).alias("title"),
        category.otherwise("").alias("category"),
    )
    silver_table = lake.silver.table("courses")
    silver_table.replace(df)
    target_bytes = silver_table.size_in_bytes() / 7.4
    for _ in range(2):
        assert_same_rows(compaction.compact(silver_table, file_bytes=target_bytes), df)
    file_stats = stat_parquet_files(silver_table)
    sizes = [
        stat.st_size
        for path, stat in file_stats.items()
        if path.parent.name == "category=tech"
    ]
    assert (len(file_stats), len(sizes)) == (8, 6)
    assert max(sizes) < 1.1 * min(sizes)
    scanned_files = (
        silver_table.read()
        .filter("category = 'music'")
        .select(F.input_file_name())
        .distinct()
    )
    assert [
        "category=music" in unquote(name) for (name,) in scanned_files.collect()
    ] == [True]


def test_compaction_that_changes_rows_is_not_published(silver, given, monkeypatch):
    stage = Table.stage
    monkeypatch.setattr(
        Table,
        "stage",
        lambda self, df, partition_by: stage(self, df.distinct(), partition_by),
    )
    with pytest.raises(ValidationError, match="compacted"):
        compaction.compact(silver)
    assert_same_rows(silver.read(), given("courses"))


@pytest.mark.parametrize(
    "fault", [{"key": ("category",)}, {"types": {"latest_enroll": "string"}}]
)
def test_one_invalid_report_leaves_all_gold_tables_unchanged(lake, silver, fault):
    valid_report, _, authors_report = publish.STANDARD_REPORTS[:3]
    tables = publish.publish_reports(lake, [valid_report, authors_report])
    files_before = [gold_table.files() for gold_table in tables.values()]
    with pytest.raises(ValidationError, match=authors_report.name):
        publish.publish_reports(lake, [valid_report, replace(authors_report, **fault)])
    assert [gold_table.files() for gold_table in tables.values()] == files_before


def test_failed_quality_gate_blocks_publishing(lake, silver):
    report = publish.STANDARD_REPORTS[0]
    with pytest.raises(ValidationError, match="has_students"):
        publish.publish_reports(
            lake, [report], gate={"has_students": F.col("enrollment") > 0}
        )
    assert not lake.gold.table(report.name).exists()
    publish.publish_reports(lake, [report], gate={"has_link": F.isnotnull("link")})
    assert lake.gold.table(report.name).exists()


def test_publish_reports_is_idempotent(lake, silver, awkward_dir):
    for _ in range(2):
        tables = publish.publish_reports(lake)
    for name, gold_table in tables.items():
        assert_matches_sql(
            gold_table.read(), awkward_dir, getattr(gold_sql, name.upper())
        )


@pytest.mark.parametrize("damage", [lambda df: df.union(df), lambda df: df.limit(1)])
def test_invalid_star_schema_is_not_published(lake, given, damage):
    star_schema = marts.build_star_schema(given("courses"), given("course_sources"))
    assert not {"author_name", "category"} & set(star_schema["fact_course"].columns)
    with pytest.raises(ValidationError, match="dim_author"):
        marts.publish_star_schema(
            lake, star_schema | {"dim_author": damage(star_schema["dim_author"])}
        )
    assert not any(lake.gold.table(name).exists() for name in star_schema)


def test_wide_table_with_join_fanout_is_not_published(lake, given):
    duplicated_sources = given("course_sources").union(given("course_sources"))
    with pytest.raises(ValidationError, match="rows for"):
        marts.publish_wide_courses(
            lake, given("courses"), duplicated_sources, given("author_profiles")
        )
    assert not lake.gold.table("courses_wide").exists()


def test_daily_gold_handles_out_of_order_dates(lake, given, awkward_dir):
    for days in (LATE_RANGE, MIDDLE_RANGE, EARLY_RANGE, MIDDLE_RANGE):
        totals = gold_daily.append_days(lake, given("course_loads"), days)
    assert_matches_sql(totals, awkward_dir, gold_sql.APPEND_DAILY_GOLD)


def test_late_row_rewrites_only_its_date_partition_and_the_next(spark, lake):
    on_time_rows = [
        {"exported_at": march_datetime(day), "loaded_at": march_datetime(day)}
        for day in (1, 2, 3, 4)
    ]
    late_row = {
        "exported_at": march_datetime(2, 13),
        "loaded_at": march_datetime(9),
        "enrollment": "25",
    }
    loads = table(spark, "course_loads", *on_time_rows, late_row)
    gold_table = lake.gold.table("category_daily")
    gold_daily.append_days(lake, loads, EARLY_RANGE)
    files_before = stat_parquet_files(gold_table)
    totals = gold_daily.append_days(lake, loads, LATE_RANGE)
    rewritten_days = {
        path.parent.name[-2:]
        for path in files_before.keys() ^ stat_parquet_files(gold_table)
    }
    assert rewritten_days == {"02", "03"}
    changes = [
        change for _, change in values(totals, "export_date", "enrollment_change")
    ]
    assert changes == [None, 15, -15, 0]


def test_summary_refreshes_incrementally(lake, given, awkward_dir, any_size):
    courses = given("courses")
    changes = given("course_changes")
    early_changes = changes.filter("received_at < TIMESTAMP_NTZ '2024-03-07 12:00:00'")
    summary.refresh(lake, courses, changes, through=date(2024, 3, 1))
    summary.refresh(lake, courses, early_changes)
    for end_date in (date(2024, 3, 8), date(2024, 3, 2), None, None):
        refreshed_df = summary.refresh(lake, courses, changes, end_date)
    summaries = refreshed_df.select(summary.SUMMARY_COLUMNS)
    assert_matches_sql(summaries, awkward_dir, gold_sql.REFRESH_CATEGORY_SUMMARY)


def test_summary_preserves_precision_after_deleting_extreme_scores(spark, lake):
    scores = {"a": 1.7e308, "b": 1e25, "c": 4.5}
    courses = table(
        spark, "courses", *({"link": k, "stars": v} for k, v in scores.items())
    )
    deletes = [
        {"link": link, "change_type": "delete", "received_at": march_datetime(day)}
        for day, link in enumerate(["unknown", "a", "b"], 1)
    ]
    refreshed_df = summary.refresh(
        lake, courses, table(spark, "course_changes", *deletes)
    )
    means = [mean for _, mean in values(refreshed_df, "as_of_date", "avg_stars")]
    assert means == pytest.approx([1.7e308 / 3, 1e25 / 2, 4.5], rel=1e-12)
