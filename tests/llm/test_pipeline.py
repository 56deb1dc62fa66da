"""Test each stage of the corpus pipeline. The toxic term and the password are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, values

BENCHMARK_ITEM = generate_text("item", 40)
CLEAN_ROWS = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(60)] + [
    (60, generate_text("original", 3000))
]
TOXIC_ROWS = [
    (doc_id, f"{generate_text(doc_id, 40)} vilzz {generate_text(-doc_id, 40)} vilzz")
    for doc_id in range(100, 120)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1]),
    (201, apply_random_edits(CLEAN_ROWS[60][1], 1)),
]
CONTAMINATED_ROWS = [
    (
        300,
        f"{generate_text(300, 50)} {apply_random_edits(BENCHMARK_ITEM, 3)} {generate_text(-300, 50)}",
    )
]
SECRET, REDACTED = (
    (400, f"Log in with password={value}") for value in ("made-up", "[REDACTED]")
)


def write_folder(spark, corpus_dir, rows):
    label_rows = [
        (doc_id, int((doc_id, text) in TOXIC_ROWS))
        for doc_id, text in CLEAN_ROWS + TOXIC_ROWS
        if doc_id % 4
    ]
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(label_rows, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    edge_cases = make_edge_case_rows(5000)
    deduped_edge_cases = [
        row for row in edge_cases if row[0] not in (-4, -3, 9001, 9002, 2**63 - 1)
    ]
    deduped_edge_cases += [
        min(row for row in edge_cases if row[0] == doc_id) for doc_id in (9001, 9002)
    ]
    corpus_dir = write_folder(
        spark,
        tmp_path,
        [
            *CLEAN_ROWS,
            *TOXIC_ROWS,
            *DUPLICATE_ROWS,
            *CONTAMINATED_ROWS,
            SECRET,
            *edge_cases,
        ],
    )
    expected_by_stage = [
        [*CLEAN_ROWS, *DUPLICATE_ROWS, *CONTAMINATED_ROWS, SECRET, *edge_cases],
        [*CLEAN_ROWS, *CONTAMINATED_ROWS, SECRET, *deduped_edge_cases],
        [*CLEAN_ROWS, SECRET, *deduped_edge_cases],
        [*CLEAN_ROWS, REDACTED, *deduped_edge_cases],
    ]
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (name, stage), rows in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        expected = documents(spark, rows)
        assert docs.dtypes == expected.dtypes
        assert_same_rows(docs, expected)
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert values(packed_df.filter("piece = 0"), "doc_id") == values(docs, "doc_id")


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_text(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, write_folder(spark, tmp_path, rows))
    assert [row.ids for row in packed_df.collect()] == [[0]] * len(rows)
