"""Test helpers for building small tables and comparing results."""

import inspect
from collections import Counter
from datetime import datetime
from functools import cache
from math import isclose

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from courselake.schemas import INPUT_TABLES


def march_datetime(day, hour=12):
    return datetime(2024, 3, day, hour)


DEFAULTS = {
    "course_sources": {"division": "commerce"},
    "landing_lines": {
        "source_name": "tech",
        "file_format": "csv",
        "arrived_at": march_datetime(15),
    },
    "course_assets": {"arrived_at": march_datetime(1)},
    "course_loads": {
        "course_index": "1",
        "title": "Title",
        "summary": "Summary",
        "enrollment": "10",
        "stars": "4.5",
        "rating": "3",
        "link": "a",
        "category": "tech",
        "exported_at": march_datetime(1),
        "loaded_at": march_datetime(1, 13),
        "process_id": "first",
        "source_file": "export.csv",
    },
    "course_pages": {
        "url": "a",
        "fetched_at": march_datetime(1, 0),
        "http_status": 200,
    },
    "course_scrapes": {
        "course_index": "1",
        "title": "Title",
        "summary": "Summary",
        "enrollment": 10,
        "stars": "4.5",
        "rating": "3",
        "link": "a",
        "category": "tech",
    },
    "courses": {
        "title": "Title",
        "summary": "Summary",
        "enrollment": 10,
        "link": "a",
        "category": "tech",
        "instructor_tag": "Teacher",
        "written_course_rating": 5,
        "author_name": "Ann",
        "created_timestamp": datetime(2024, 2, 1),
    },
    "course_changes": {
        "link": "a",
        "change_type": "update",
        "changed_at": march_datetime(1),
        "received_at": march_datetime(1),
        "title": "Title",
        "category": "tech",
        "enrollment": 10,
    },
    "author_profiles": {"author_name": "Ann", "observed_at": march_datetime(1)},
    "course_searches": {"searched_at": march_datetime(1)},
    "site_replies": {"url": "a", "http_status": 200},
}


def make_arrow_table(name, rows):
    """Build an input table from partial rows plus defaults. A leading integer ID is numbered from 1."""
    schema = to_arrow_schema(INPUT_TABLES[name])
    id_columns = [schema.names[0]] if pa.types.is_integer(schema.types[0]) else []
    rows_with_defaults = [
        dict.fromkeys(id_columns, n) | DEFAULTS[name] | row
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def table(spark, name, *rows):
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def write_tables(output_dir, **tables):
    """Write all input tables as Parquet files. Unspecified tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@cache
def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def collect_rows(result):
    """Collect a DataFrame as a list of dictionaries, or convert any other iterable to a list."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def values(df, *columns):
    """Collect the given columns (default: all) as sorted tuples, or scalars if one column is given."""
    rows = _sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows match by column name, within floating-point tolerance."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0])
    actual_rows, expected_rows = (
        [tuple(row[n] for n in sorted(row)) for row in r] for r in (actual, expected)
    )
    if not ordered:
        actual_rows = Counter(actual_rows)
        expected_rows = Counter(expected_rows)
        actual_rows, expected_rows = _sort_rows(
            (actual_rows - expected_rows).elements()
        ), _sort_rows((expected_rows - actual_rows).elements())
    rows_match = len(actual_rows) == len(expected_rows) and all(
        map(_rows_are_close, actual_rows, expected_rows)
    )
    assert (
        rows_match
    ), f"{len(actual_rows)} rows like {actual_rows[:3]}\ninstead of {len(expected_rows)} like {expected_rows[:3]}"


def assert_matches_sql(df, data_dir, sql, ordered=False):
    expected = run_sql(data_dir, sql)
    schema = to_arrow_schema(df.schema)
    assert (schema.names, schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(df, expected.to_pylist(), ordered)


def find_queries_with_sql(queries, expected_sql):
    """Return {name: (query, sql)} for each query function with a matching SQL constant."""
    return {
        name: (query, getattr(expected_sql, name.upper()))
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if hasattr(expected_sql, name.upper())
    }


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class InjectedFailure(Exception):
    """Raised by tests to simulate a job failure."""


def inject_failure(
    monkeypatch,
    target,
    method_name,
    call=1,
    after=False,
    when=lambda *args, **kwargs: True,
):
    """Patch a method to raise on the nth matching call, before or after the original runs."""
    original, calls = getattr(target, method_name), []

    def failing_wrapper(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        calls.append(args)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure("stopped by the test")

    monkeypatch.setattr(target, method_name, failing_wrapper)


def _sort_rows(rows):
    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def _rows_are_close(row, other):
    return all(
        a == b
        or isinstance(a, float)
        and isinstance(b, float)
        and isclose(a, b, abs_tol=1e-12)
        for a, b in zip(row, other, strict=True)
    )
