"""Test that task memory stays bounded regardless of page or line count. All data is synthetic."""

import tracemalloc
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courselake.operators.html import Selector, find_elements
from courselake.plans import layers
from courselake.plans.quality import audits, gate
from courselake.plans.silver import build
from courselake.schemas import EXPORT_FIELDS
from courselake.sources.catalogue import init_table_from_input, read_input
from courselake.sources.landing import Landing
from courselake.sources.web import Response
from tests.awkward import make_course_page
from tests.support import table, values, write_tables

LINKS = [f"https://c/{number}" for number in range(300)]
LARGE_PAGE = make_course_page() + f"<!--{' ' * 100_000}-->"
FEW_PAGES_BYTES = 2 * 2**20
SMALL_BATCH_BYTES = 3 * 2**20


@pytest.fixture
def long_pages_dir(tmp_path):
    return write_tables(
        tmp_path,
        course_loads=[{"link": link} for link in LINKS],
        course_pages=[{"url": link, "html": LARGE_PAGE} for link in LINKS],
    )


@pytest.fixture
def peak_bytes(spark, monkeypatch, tmp_path_factory):
    """Return a function that reports peak per-task Python memory in bytes, excluding task input."""
    df_class = type(spark.range(0))
    peaks_dir = tmp_path_factory.mktemp("peaks")
    map_in_arrow = df_class.mapInArrow

    def map_with_tracing(df, func, schema):
        def trace_memory(batches):
            # A worker's first Arrow array imports pandas; exclude that from the measurement.
            pa.array([])
            input_batches = list(batches)
            tracemalloc.start()
            try:
                yield from func(iter(input_batches))
                (peaks_dir / uuid4().hex).write_text(
                    str(tracemalloc.get_traced_memory()[1])
                )
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(df_class, "mapInArrow", map_with_tracing)
    return lambda: max(int(peak_file.read_text()) for peak_file in peaks_dir.iterdir())


@pytest.fixture
def run_inputs(spark, long_pages_dir, tmp_path_factory):
    """Return a landing zone listing every link, its sources, and a page log of large pages."""
    root = tmp_path_factory.mktemp("landing")
    lines = [f"1,Title,Summary,10,4.5,3,{link}" for link in LINKS]
    (root / "tech").mkdir()
    (root / "tech" / "a.csv").write_text(
        "\n".join([",".join(EXPORT_FIELDS.values()), *lines])
    )
    sources = table(
        spark, "course_sources", {"source_name": "tech", "category": "tech"}
    )
    return (
        Landing(spark, str(root)),
        sources,
        read_input(spark, long_pages_dir, "course_pages"),
    )


def test_pages_of_any_length_are_fully_parsed_and_stay_aligned_with_rows(spark):
    lengths = [None, 0, 3_000_000, None, 300_000, 300_000, 1, 700_000, None]
    rows = [
        (number, None if length is None else f"<b>{number}</b>{'é' * length}<b>end</b>")
        for number, length in enumerate(lengths)
    ]
    pages = spark.createDataFrame(rows, "number int, html string").coalesce(1)
    expected = [(number, [str(number), "end"] if page else []) for number, page in rows]
    assert values(find_elements(pages, {"bold": Selector("b")})) == expected


def test_run_with_fresh_pages_uses_bounded_memory(lake, long_pages_dir, peak_bytes):
    init_table_from_input(lake.bronze.table("courses"), long_pages_dir, "course_loads")
    summary = layers.run_with_fresh_pages(
        lake, "1", lambda *_: Response(200, html=LARGE_PAGE)
    )
    assert values(summary, "silver_rows") == [len(LINKS)]
    assert peak_bytes() < FEW_PAGES_BYTES


def test_quality_gate_uses_bounded_memory(spark, lake, long_pages_dir, peak_bytes):
    lines = [
        {
            "file_name": "a.csv",
            "line_no": line_no,
            "raw_line": f"1,Title,Summary,10,4.5,3,{link}",
        }
        for line_no, link in enumerate(LINKS, 2)
    ]
    lake.bronze.table("accepted_lines").replace(table(spark, "landing_lines", *lines))
    init_table_from_input(lake.bronze.table("courses"), long_pages_dir, "course_loads")
    sources = table(
        spark, "course_sources", {"source_name": "tech", "category": "tech"}
    )
    pages = read_input(spark, long_pages_dir, "course_pages")
    gate.validate_courses(lake, sources, pages, {"enrolled": F.col("enrollment") > 0})
    assert lake.silver.table("gate_accepted").read().count() == len(LINKS)
    assert peak_bytes() < FEW_PAGES_BYTES


def test_reconciliation_uses_bounded_memory(spark, long_pages_dir, peak_bytes):
    loads, pages = (
        read_input(spark, long_pages_dir, name)
        for name in ("course_loads", "course_pages")
    )
    assert values(audits.reconcile(loads, pages), "published") == [len(LINKS)]
    assert peak_bytes() < FEW_PAGES_BYTES


def test_silver_build_from_page_log_uses_bounded_memory(
    spark, lake, long_pages_dir, peak_bytes
):
    init_table_from_input(lake.bronze.table("courses"), long_pages_dir, "course_loads")
    silver_df = build.build(lake, read_input(spark, long_pages_dir, "course_pages"))
    assert values(silver_df, "link") == sorted(LINKS)
    assert peak_bytes() < FEW_PAGES_BYTES


@pytest.mark.parametrize(
    "count, length", [(12_000, 500), (4_000, 2_000), (40, 200_000)]
)
def test_arrow_batches_are_small_for_pages_of_any_length(
    spark, configure, largest_batch_bytes, count, length
):
    configure({"spark.sql.files.openCostInBytes": "1"})
    html = F.concat(
        F.repeat(F.lit(" "), length), F.lit("<b>"), F.col("id").cast("string")
    )
    pages = spark.range(count, numPartitions=1).withColumn("html", html)
    elements_df = find_elements(pages, {"bold": Selector("b")})
    assert values(elements_df) == [(number, [str(number)]) for number in range(count)]
    assert largest_batch_bytes() < SMALL_BATCH_BYTES


def test_find_elements_preserves_null_repeated_and_nested_values(spark):
    populated = ((1,), ["a", None], {"k": 2})
    nulls = (None, None, None)
    rows = [(*populated, " " * 1000 + "<b>x"), (*nulls, None), (*nulls, "")] * 2
    schema = "one struct<a: int not null>, items array<string>, keyed map<string, int>, html string"
    pages = spark.createDataFrame(rows, schema).coalesce(1)
    elements_df = find_elements(pages, {"bold": Selector("b")})
    assert elements_df.drop("bold").schema == pages.drop("html").schema
    assert (
        elements_df.collect() == [(*populated, ["x"]), (*nulls, []), (*nulls, [])] * 2
    )


def test_gated_pipeline_uses_small_arrow_batches(lake, run_inputs, largest_batch_bytes):
    rules = {"enrolled": F.col("enrollment") > 0}
    gate_result = layers.run_gated_layers(
        lake, *run_inputs, "1", rules, max_failed_share=0
    )
    assert values(gate_result, "accepted", "gate_passed") == [(len(LINKS), True)]
    assert largest_batch_bytes() < SMALL_BATCH_BYTES


def test_reconciliation_uses_small_arrow_batches(
    spark, long_pages_dir, largest_batch_bytes
):
    loads, pages = (
        read_input(spark, long_pages_dir, name)
        for name in ("course_loads", "course_pages")
    )
    assert values(audits.reconcile(loads, pages), "published") == [len(LINKS)]
    assert largest_batch_bytes() < SMALL_BATCH_BYTES


def test_full_pipeline_uses_small_arrow_batches(lake, run_inputs, largest_batch_bytes):
    summary = layers.run_layers(lake, *run_inputs, "1")
    assert values(summary, "bronze_rows", "silver_rows") == [(len(LINKS), len(LINKS))]
    assert largest_batch_bytes() < SMALL_BATCH_BYTES


def test_reconciliation_does_not_retain_large_tags_from_previous_pages(
    spark, tmp_path, peak_bytes
):
    def make_page_with_inline_image(link):
        return make_course_page() + f'<img src="data:,{link}{"A" * 50_000}">'

    data_dir = write_tables(
        tmp_path,
        course_loads=[{"link": link} for link in LINKS],
        course_pages=[
            {"url": link, "html": make_page_with_inline_image(link)} for link in LINKS
        ],
    )
    loads, pages = (
        read_input(spark, data_dir, name) for name in ("course_loads", "course_pages")
    )
    assert values(audits.reconcile(loads, pages), "published") == [len(LINKS)]
    assert peak_bytes() < FEW_PAGES_BYTES


def test_long_landing_lines_use_small_arrow_batches_without_truncation(
    spark, tmp_path, largest_batch_bytes
):
    lines = ["header", *(f"{number},{'é' * 5_000}" for number in range(800))]
    (tmp_path / "a.csv").write_text("\n".join(lines), encoding="utf-8")
    lines_df = Landing(spark, str(tmp_path)).headed_lines(F.lit(True))
    assert lines_df.select("raw_line", "is_header").collect() == [
        (line, line == "header") for line in lines
    ]
    assert largest_batch_bytes() < SMALL_BATCH_BYTES


def test_each_file_has_one_header_when_lines_exceed_batch_size(spark, tmp_path):
    lengths = [6_000_000, 0, 6_000_001, 1]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join("x" * length for length in lengths))
    lines_df = Landing(spark, str(tmp_path)).headed_lines(F.lit(True))
    assert values(
        lines_df.select("file_name", F.length("raw_line"), "is_header")
    ) == sorted(
        (name, length, length == lengths[0])
        for name in ("a.csv", "b.csv")
        for length in lengths
    )
