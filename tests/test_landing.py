"""Tests for landing folder ingestion jobs: reruns, failure recovery and late-arriving files."""

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from courselake import cli
from courselake.plans import layers
from courselake.plans.bronze import incremental, ingest
from courselake.sources.lake import Lake
from courselake.sources.landing import Landing
from courselake.sources.tables import Table
from courselake.sources.web import FetchPolicy, Response
from courselake.streaming.bronze import ingest_files
from tests.awkward import HEADER, make_course_page
from tests.support import InjectedFailure, inject_failure, table, values, write_tables

SOURCES = [
    {"source_name": "tech", "category": "tech"},
    {"source_name": "biz", "category": "trade"},
]
DAY = date(2024, 3, 19)


@pytest.fixture
def sources(spark):
    return table(spark, "course_sources", *SOURCES)


@pytest.fixture
def root(tmp_path):
    folder = tmp_path / "länding 100%"
    folder.mkdir()
    return folder


@pytest.fixture
def landing(spark, root):
    return Landing(spark, root)


def write_landing_file(root, name, *lines, day=15, line_end="\n"):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(line_end.join(lines).encode())
    arrival_time = datetime(2024, 3, day, tzinfo=timezone.utc).timestamp()
    os.utime(path, (arrival_time, arrival_time))


def record(number, link="a"):
    return f"{number},Data {number},Summary,100,4.5,3,{link}"


def test_line_numbers_are_continuous_across_file_splits(root, landing, configure):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    write_landing_file(
        root, "tech/day 1/long+.CSV", *map(str, range(1, 501)), line_end="\r\n"
    )
    write_landing_file(root, "biz/short.json", "1", "2", day=16)
    lines_df = landing.numbered_lines()
    assert lines_df.count() == 502
    assert all(int(row.raw_line) == row.line_no for row in lines_df.collect())
    assert values(lines_df.drop("line_no", "raw_line").distinct()) == [
        ("biz/short.json", "biz", "json", datetime(2024, 3, 16)),
        ("tech/day 1/long+.CSV", "tech", "csv", datetime(2024, 3, 15)),
    ]


def test_full_load_overwrites_bronze_and_supports_row_limit(
    lake, root, landing, sources
):
    write_landing_file(root, "tech/a.csv", HEADER, record(10), record(9), record("x"))
    write_landing_file(root, "biz/b.csv", "any,header", record(1))
    write_landing_file(root, "other/c.csv", HEADER, record(2))
    write_landing_file(root, "tech/d.json", "{}", "{}")
    assert [ingest.load_courses(lake, landing, sources) for _ in range(2)] == [4, 4]
    assert ingest.load_courses(lake, landing, sources, rows_per_source=1) == 2
    bronze_df = lake.bronze.table("courses").read()
    assert values(bronze_df, "category", "course_index") == [
        ("tech", "9"),
        ("trade", "1"),
    ]


def test_csv_readers_parse_fields_consistently(lake, root, landing, sources, configure):
    configure({"spark.sql.files.maxPartitionBytes": "40"})
    write_landing_file(
        root, "tech/a.csv", HEADER, "\t", '2,a,b,1,2,3,""""', " ", '"a"x,,,,,,"', HEADER
    )
    expected = [("\t", None), ("2", '"'), ("ax", None), ("index", "Link")]
    assert (
        values(ingest.read_records(landing, "csv"), "course_index", "link") == expected
    )
    write_landing_file(root, "tech/blank header.csv", "", record("last"))
    ingest.load_courses(lake, landing, sources)
    for df in (
        lake.bronze.table("courses").read(),
        ingest_files(lake, landing, sources),
    ):
        assert values(df, "course_index", "link") == [*expected, ("last", "a")]


def test_incremental_load_skips_files_from_other_hours(
    lake, root, landing, sources, monkeypatch
):
    write_landing_file(root, "tech/old.csv", HEADER, record(1), day=15)
    write_landing_file(root, "tech/same hour.csv", HEADER, record(2), day=16)
    incremental.load_new_files(lake, landing, sources, DAY, "first")
    write_landing_file(root, "tech/new.csv", HEADER, record(3), day=16)
    store_load = incremental._store_load
    old_file = root / "tech/old.csv"
    monkeypatch.setattr(
        incremental,
        "_store_load",
        lambda *a, **k: old_file.unlink() or store_load(*a, **k),
    )
    loaded_df = incremental.load_new_files(lake, landing, sources, DAY, "second")
    assert values(loaded_df, "course_index", "load_no") == [
        ("1", 1),
        ("2", 1),
        ("3", 2),
    ]


def test_incremental_load_ingests_each_file_once(lake, root, landing, sources):
    write_landing_file(root, "tech/a.csv", HEADER, record(1))
    write_landing_file(root, "tech/header only.csv", HEADER)
    write_landing_file(root, "biz/b.json", '{"index": 2}')
    incremental.load_new_files(lake, landing, sources, DAY, "first")
    write_landing_file(root, "tech/c.xml", "<course><index>3</index></course>", day=1)
    for process_id in ("second", "third"):
        loaded_df = incremental.load_new_files(lake, landing, sources, DAY, process_id)
    expected = [("1", "first"), ("2", "first"), ("3", "second")]
    assert values(loaded_df, "course_index", "process_id") == expected
    assert values(lake.bronze.table("landed_files").read(), "load_no") == [1, 1, 1, 2]


@pytest.mark.parametrize("writes_done", [1, 2])
def test_interrupted_load_is_resumed_first(
    lake, root, landing, sources, monkeypatch, writes_done
):
    write_landing_file(root, "tech/a.csv", HEADER, record(1))
    inject_failure(
        monkeypatch, Table, "replace_partition", call=writes_done, after=True
    )
    with pytest.raises(InjectedFailure):
        incremental.load_new_files(lake, landing, sources, DAY, "first")
    write_landing_file(root, "tech/b.csv", HEADER, record(2))
    loaded_df = incremental.load_new_files(
        lake, landing, sources, date(2024, 3, 20), "second"
    )
    assert values(loaded_df, "course_index", "load_date") == [
        ("1", DAY),
        ("2", date(2024, 3, 20)),
    ]


def test_stream_ingests_on_time_and_late_files_once(
    lake, root, landing, sources, monkeypatch
):
    write_landing_file(root, "tech/a.csv", HEADER, record(1), record(1), day=20)
    write_landing_file(root, "biz/b.csv", HEADER, record(2), day=20)
    inject_failure(monkeypatch, Table, "replace_partitions", call=2, after=True)
    with pytest.raises(Exception, match="stopped by the test"):
        ingest_files(lake, landing, sources, batch_bytes=1)
    write_landing_file(root, "tech/late.csv", HEADER, record(3), day=1)
    for _ in range(2):
        loaded_df = ingest_files(lake, landing, sources)
    on_time = date(2024, 3, 20)
    late = date(2024, 3, 1)
    expected = [("1", on_time), ("1", on_time), ("2", on_time), ("3", late)]
    assert values(loaded_df, "course_index", "load_date") == expected


def test_parquet_schemas_are_merged_by_column_name(spark, lake, tmp_path):
    spark.sql("SELECT 1 AS id, 'r' AS rating").write.parquet(
        f"{tmp_path}/day=2024-03-01"
    )
    spark.sql("SELECT 's' AS stars, 2 AS id").write.parquet(
        f"{tmp_path}/day=2024-03-19"
    )
    loaded_df = ingest.load_parquet_drops(lake, str(tmp_path))
    expected = [(1, "r", None, date(2024, 3, 1)), (2, None, "s", DAY)]
    assert values(loaded_df, "id", "rating", "stars", "day") == expected


def test_raw_files_are_stored_with_their_content(lake, root, landing):
    write_landing_file(root, "tech/résumé 1.TXT", "same")
    write_landing_file(root, "biz/copy", "same")
    write_landing_file(root, "tech/empty")
    files_df = ingest.load_raw_files(lake, landing)
    assert values(files_df, "content") == [b"same", b"same"]
    expected = [("biz/copy", "", 2), ("tech/résumé 1.TXT", "txt", 2)]
    assert (
        values(
            ingest.count_duplicate_files(files_df), "file_name", "extension", "copies"
        )
        == expected
    )


def test_resumed_run_skips_completed_layers(
    spark, lake, root, landing, sources, monkeypatch
):
    write_landing_file(root, "tech/a.csv", HEADER, record(1), record(2, link="no page"))
    pages_df = table(spark, "course_pages", {"html": make_course_page("150 students")})
    inject_failure(monkeypatch, layers, "publish_reports")
    with pytest.raises(InjectedFailure):
        layers.run_layers(lake, landing, sources, pages_df, "monday")

    write_landing_file(
        root, "biz/after bronze was built.csv", HEADER, record(3, link="no page")
    )
    reopened_lake = Lake(spark, lake.root, "restarted_")
    tech_row = ("tech", 2, 1, 100, 4.5, 50)
    assert values(
        layers.run_layers(reopened_lake, landing, sources, pages_df, "monday")
    ) == [tech_row]
    assert reopened_lake.silver.table("courses").versions.unused() == []
    next_run_df = layers.run_layers(
        reopened_lake, landing, sources, pages_df, "tuesday"
    )
    assert values(next_run_df) == [tech_row, ("trade", 1, 0, None, None, None)]


def make_fake_client(student_count, down=""):
    html = make_course_page(f"{student_count} students")
    return lambda request, *_: (
        Response(503) if request["url"] == down else Response(200, html=html)
    )


def test_each_run_refetches_pages(lake, root, landing, sources):
    write_landing_file(root, "tech/a.csv", HEADER, record(1))
    for run_id, student_count in {"monday": 130, "tuesday": 170}.items():
        overview_df = layers.run_layers(
            lake, landing, sources, make_fake_client(student_count), run_id
        )
        assert values(overview_df) == [("tech", 1, 1, 100, 4.5, student_count - 100)]


def test_failed_request_is_retried_in_next_run(spark, lake, monkeypatch):
    def run(run_id, client):
        policy = FetchPolicy(backoff_seconds=0)
        return values(layers.run_with_fresh_pages(lake, run_id, client, policy=policy))

    lake.bronze.table("courses").replace(
        table(spark, "course_loads", {}, {}, {"link": "b"})
    )
    assert run("1", make_fake_client(11, down="a")) == [("1", "tech", 1, 1, 0, 1)]
    inject_failure(monkeypatch, layers, "build", after=True)
    with pytest.raises(InjectedFailure):
        run("2", make_fake_client(15, down="b"))
    assert run("2", make_fake_client(999)) == [("2", "tech", 2, 2, 1, 10)]
    assert run("1", make_fake_client(999)) == [("1", "tech", 1, 1, 0, 1)]
    assert lake.bronze.table("page_replies").read().count() == 4


def test_failed_quality_gate_quarantines_without_publishing(
    spark, lake, root, landing, sources
):
    def run(run_id):
        pages_df = table(
            spark, "course_pages", {"html": make_course_page("150 students")}
        )
        rules = {"small_index": F.col("course_index") < 5}
        return values(
            layers.run_gated_layers(
                lake, landing, sources, pages_df, run_id, rules, 0.2
            )
        )

    write_landing_file(
        root,
        "tech/a.csv",
        HEADER,
        *map(record, range(1, 6)),
        "too,few",
        record(0, "no page"),
    )
    assert run("monday") == [("tech", 7, 1, 0, 1, 0, 0, 1, 4, True, 200)]
    published_tables = [lake.silver.table("courses"), *lake.gold.stored_tables()]
    files_before = [tbl.files() for tbl in published_tables]
    write_landing_file(root, "tech/b.csv", HEADER, record(6), record(1), record(""))
    for run_id in ("tuesday", "tuesday"):
        assert run(run_id) == [("tech", 10, 1, 1, 1, 0, 0, 2, 5, False, 200)]
    assert [tbl.files() for tbl in published_tables] == files_before
    rejected_df = lake.silver.table("gate_rejected").read()
    assert values(rejected_df, "course_index", "reason", "failed_rules") == [
        (None, "incomplete", None),
        ("0", "no_page", None),
        ("5", "failed_rules", "small_index"),
        ("6", "failed_rules", "small_index"),
    ]
    corrupt_df = lake.bronze.table("corrupt_lines").read()
    assert values(corrupt_df, "file_name", "raw_line") == [("tech/a.csv", "too,few")]


def test_command_line(spark, root, tmp_path, capsys):
    write_landing_file(root, "tech/a.csv", HEADER, record(1), "2,too few")
    data_dir = write_tables(
        tmp_path,
        course_sources=SOURCES,
        course_pages=[{"html": make_course_page()}],
        course_loads=[{}],
    )

    def run_cli(*args):
        cli.main([*args, "--lake", str(tmp_path / "lake"), "--prefix", "cli_"])
        return capsys.readouterr().out

    input_args = ["--data", data_dir, "--landing", str(root)]
    assert "1134" in run_cli("run", *input_args, "--run-id", "1")
    assert "gate_passed" in run_cli(
        "run", *input_args, "--run-id", "2", "--gate", "0.2"
    )
    assert "Data 1" in run_cli("compact")
    assert "Data 1" in run_cli("search", "DATA")
    assert "field_count" in run_cli("check-landing", *input_args)
    assert "tech/a.csv" in run_cli(
        "ingest", *input_args, "--day", "2024-03-19", "--run-id", "1"
    )
    assert "2024-03-15" in run_cli("stream-landing", *input_args)
    assert "2024-03-01" in run_cli(
        "daily", "--data", data_dir, "--day", "2024-03-01", "--run-id", "1"
    )
    spark.sql("DROP VIEW cli_gold.most_rated_courses")
    assert "Data 1" in run_cli("sql", "SELECT title FROM cli_gold.most_rated_courses")
    run_cli(
        "query", "reload_as_of", "--data", data_dir, "--output", str(tmp_path / "out")
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
    cli.main(["list"])
    assert "category_leader" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run_cli("query", "no_such_query", "--data", data_dir)
