"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from courselake.sources.catalogue import stream_input
from courselake.sources.tables import Table
from courselake.streaming import gold, queries
from courselake.streaming.batches import MergedTable
from tests.awkward import make_course_page
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    march_datetime,
    inject_failure,
    values,
    write_tables,
)

STREAMED_TABLES = {
    queries.stream_deduplicate: "course_loads",
    queries.stream_daily_quality: "course_loads",
    queries.stream_silver: "course_loads",
    queries.stream_apply_changes: "course_changes",
    queries.stream_page_growth: "course_pages",
    queries.stream_top_courses: "course_changes",
    queries.stream_search_suggestions: "course_searches",
}


def make_input_writer(data_dir, table_name):
    """Replace an input table with an empty directory and return a function that adds a file to it."""
    input_dir = data_dir / f"{table_name}.parquet"
    input_dir.unlink()
    input_dir.mkdir()

    def write_batch(rows):
        pq.write_table(rows, input_dir / ".unfinished")
        (input_dir / ".unfinished").rename(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )

    return write_batch


@pytest.mark.parametrize("query", STREAMED_TABLES, ids=lambda query: query.__name__)
def test_result_is_independent_of_batching_and_restarts(
    spark, lake, awkward_dir, tmp_path, monkeypatch, query
):
    table_name = STREAMED_TABLES[query]
    rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    write_batch = make_input_writer(data_dir, table_name)
    batch_size = len(rows) // 3

    write_batch(rows[2 * batch_size :])
    query(spark, data_dir, lake)
    for writes_before_failure, batch in [
        (1, rows[:batch_size]),
        (2, rows[batch_size : 2 * batch_size]),
    ]:
        write_batch(batch)
        with monkeypatch.context() as patch:
            inject_failure(
                patch, Table, "_register", call=writes_before_failure, after=True
            )
            try:
                query(spark, data_dir, lake)
                assert writes_before_failure > 1, "the stream was not stopped"
            except StreamingQueryException as exc:
                assert "stopped by the test" in str(exc)
        result_df = query(spark, data_dir, lake)

    single_batch_df = query(spark, awkward_dir)
    assert_same_rows(
        result_df.drop("created_timestamp"), single_batch_df.drop("created_timestamp")
    )


def test_stream_leaves_session_state_unchanged(spark, awkward_dir):
    original_conf = spark.conf.getAll
    queries.stream_daily_quality(spark, awkward_dir)
    assert (spark.conf.getAll, spark.streams.active) == (original_conf, [])


def test_late_update_does_not_restore_deleted_course(spark, lake, tmp_path):
    write_tables(tmp_path, courses=[{"link": "a"}, {"link": "b"}])
    write_batch = make_input_writer(tmp_path, "course_changes")
    steps = [
        (
            {"change_id": 1, "change_type": "delete", "changed_at": march_datetime(5)},
            ["b"],
        ),
        ({"change_id": 2, "changed_at": march_datetime(4)}, ["b"]),
        (
            {"change_id": 3, "change_type": "INSERT", "changed_at": march_datetime(9)},
            ["b"],
        ),
        ({"change_id": 4, "changed_at": march_datetime(6)}, ["a", "b"]),
    ]
    for change, expected_links in steps:
        write_batch(make_arrow_table("course_changes", [change]))
        assert (
            values(queries.stream_apply_changes(spark, tmp_path, lake), "link")
            == expected_links
        )
    rejected_df = lake.silver.table("courses_rejected_changes").read()
    assert values(rejected_df, "change_id", "reasons") == [(3, "type_known")]


def test_running_leaderboard_replaces_leader_when_enrollment_drops(
    spark, lake, tmp_path
):
    write_tables(tmp_path)
    write_batch = make_input_writer(tmp_path, "course_changes")
    leaderboard = lake.gold.table("top_courses")
    changes = stream_input(spark, tmp_path, "course_changes")
    steps = [
        ([{"link": "a", "enrollment": 9}, {"link": "b", "enrollment": 5}], "a"),
        ([{"change_id": 3, "link": "a", "enrollment": 1}], "b"),
    ]
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            gold.keep_top_courses, lake, changes, n=1, every="100 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for rows, expected_leader in steps:
                write_batch(make_arrow_table("course_changes", rows))
                # The first call can return based on a listing that began before the file was written.
                query.processAllAvailable()
                query.processAllAvailable()
                assert values(leaderboard.read(), "link") == [expected_leader]
        finally:
            query.stop()
    assert values(future.result(), "link") == ["b"]


def test_leaderboard_rescans_courses_only_when_needed(
    spark, lake, tmp_path, monkeypatch
):
    write_tables(tmp_path)
    write_batch = make_input_writer(tmp_path, "course_changes")
    ids = count()

    def update_leaderboard(**enrollments):
        rows = [
            {"change_id": next(ids), "link": k, "enrollment": v}
            for k, v in enrollments.items()
        ]
        write_batch(make_arrow_table("course_changes", rows))
        changes = stream_input(spark, tmp_path, "course_changes")
        return values(gold.keep_top_courses(lake, changes, n=1, reserve=1), "link")

    assert update_leaderboard(a=9, b=8, c=7, d=6, e=5) == ["a"]
    with monkeypatch.context() as patch:
        inject_failure(patch, gold, "_leading")
        assert update_leaderboard(e=4, f=1) == ["a"]
    assert update_leaderboard(a=1) == ["b"]
    assert update_leaderboard(b=2, c=None) == ["d"]
    assert update_leaderboard(f=20) == ["f"]


def test_titles_are_searched_only_for_new_terms(spark, lake, tmp_path, monkeypatch):
    write_tables(tmp_path, courses=[{"title": "Big Data"}])
    write_batch = make_input_writer(tmp_path, "course_searches")
    ids = count()

    def run_searches(*terms):
        rows = [{"search_id": next(ids), "term": term} for term in terms]
        write_batch(make_arrow_table("course_searches", rows))
        suggestions = queries.stream_search_suggestions(spark, tmp_path, lake)
        return [link for _, link in values(suggestions, "search_id", "link")][
            -len(terms) :
        ]

    assert run_searches("data", "cake") == ["a", None]
    with monkeypatch.context() as patch:
        inject_failure(patch, gold, "title_matches")
        assert run_searches("CAKE", " data") == [None, "a"]
    assert run_searches("big", "data") == ["a", "a"]


def test_merge_does_not_reread_merged_batches(spark, lake, tmp_path):
    write_tables(tmp_path, courses=[{}])
    write_batch = make_input_writer(tmp_path, "course_changes")
    write_batch(
        make_arrow_table(
            "course_changes", [{"changed_at": march_datetime(5), "title": "newer"}]
        )
    )
    queries.stream_apply_changes(spark, tmp_path, lake)
    merged_batch_files = list(
        Path(urlsplit(lake.root).path).glob("silver/*_increments/*/*/*.parquet")
    )
    for file in merged_batch_files:
        file.write_text("deliberately unreadable")
    write_batch(
        make_arrow_table("course_changes", [{"change_id": 2, "title": "older"}])
    )
    assert values(queries.stream_apply_changes(spark, tmp_path, lake), "title") == [
        "newer"
    ]
    assert merged_batch_files


def test_invalid_rows_are_quarantined_with_reason(spark, lake, tmp_path):
    pages = {
        "a": make_course_page(),
        "gate": "<p>Wait",
        "new": make_course_page(ratings="(4 ratings)"),
    }
    links = ["a", "gate", "new", "unknown"]
    write_tables(
        tmp_path,
        course_pages=[{"url": url, "html": html} for url, html in pages.items()],
        course_loads=[*({"link": link} for link in links), {"enrollment": "free"}],
    )
    assert values(queries.stream_silver(spark, tmp_path, lake), "record_id") == [1]
    quarantine_df = lake.silver.table("courses_current_quarantine").read()
    expected = [
        (2, "unusable_page"),
        (3, "few_ratings"),
        (4, "no_page"),
        (5, "incomplete"),
    ]
    assert values(quarantine_df, "record_id", "reason") == expected


def totals(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


@pytest.fixture
def ones(spark):
    return lambda num_rows: totals(spark.range(num_rows).withColumn("n", F.lit(1)))


def test_partially_written_batch_is_not_merged(lake, ones):
    merged_table = MergedTable.keyed(lake.gold, "totals", "id", totals)
    merged_table.add(ones(2), 0)
    merged_table.increments.replace_partition(ones(1), batch_no=1)
    assert values(merged_table.merge_pending(), "n") == [1, 1]
    merged_table.add(ones(2), 1)
    assert values(merged_table.merge_pending(), "n") == [2, 2]


def test_small_batch_does_not_rewrite_large_table(spark, lake, ones):
    merged_table = MergedTable.keyed(lake.gold, "totals", "id", totals)
    merged_table.add(ones(100_000), 0)
    files_before = merged_table.table.files()
    for batch_no in (1, 2, 2):
        merged_table.add(ones(1), batch_no)
    assert merged_table.table.files() == files_before
    assert values(merged_table.read().filter("n > 1")) == [(0, 3)]
    merged_table.merge_pending()
    merged_table.add(ones(1), 2)
    assert values(spark.table(merged_table.table.name).filter("n > 1")) == [(0, 3)]
    assert values(merged_table.read().filter("n > 1")) == [(0, 3)]
