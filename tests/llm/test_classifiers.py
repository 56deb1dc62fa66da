"""Test the toxicity and quality models on held-out rows. The toxic terms are synthetic."""

import random
import zlib
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from courselake.llm import queries
from courselake.llm.corpus import read_table
from courselake.llm.fitting import bounded_sample
from courselake.llm.quality import extract_features, minimise_risk, train_quality_model
from courselake.llm.toxicity import train_severity_model
from tests.llm.samples import (
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, values


def make_graded_text(doc_id):
    """Generate text of grade ``doc_id % 4``. Each toxic grade has one stem with varied suffixes."""
    rng = random.Random(doc_id)
    words = generate_words(doc_id, 60)
    for pos in rng.sample(range(60), 4 * (doc_id % 4 > 0)):
        words[pos] = ["", "grumx", "snarq", "vilzz"][doc_id % 4] + words[pos]
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def severity(spark):
    docs = documents(
        spark,
        [(doc_id, make_graded_text(doc_id)) for doc_id in range(400)]
        + make_edge_case_rows(100),
    )
    edge_case_labels = [
        (None, 3),
        (0, None),
        (1, 0),
        (1, 1),
        (777_777, 3),
        (-5, 0),
        (9002, 0),
    ]
    return train_severity_model(
        docs,
        labels(
            spark, [(doc_id, doc_id % 4) for doc_id in range(400)] + edge_case_labels
        ),
    )


def test_predicts_grades_for_unseen_texts(spark, severity):
    assert severity.grades == [0, 1, 2, 3] and severity.thresholds == sorted(
        severity.thresholds
    )
    unseen_docs = documents(
        spark, [(doc_id, make_graded_text(doc_id)) for doc_id in range(1000, 1200)]
    )
    scored = severity.score(unseen_docs).collect()
    assert fmean(row.grade == row.doc_id % 4 for row in scored) > 0.95
    assert fmean(abs(row.expected_severity - row.doc_id % 4) for row in scored) < 0.15
    assert all(row.toxic == (row.doc_id % 4 > 0) for row in scored)


def test_scores_and_filters_edge_case_rows(spark, severity):
    text_with_toxic_suffix = generate_text("calm", 20_000) + " vilzz" * 2000
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (1, text_with_toxic_suffix),
            (None, make_graded_text(3)),
        ],
    )
    scored = severity.score(docs).collect()
    min_severity = min(row.expected_severity for row in scored)
    assert (
        len(scored) == len(make_edge_case_rows()) + 2
        and sum(row.toxic for row in scored) == 2
    )
    assert {row.expected_severity for row in scored if row.doc_id in (-5, -4)} == {
        min_severity
    }
    assert_same_rows(severity.drop_toxic(docs), documents(spark, make_edge_case_rows()))
    assert severity.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "given, grade", [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 2)], 2)]
)
def test_predicts_constant_grade_for_single_class_or_empty_labels(spark, given, grade):
    docs = documents(spark, [(1, "one"), (2, None)])
    model = train_severity_model(docs, labels(spark, given), top_grade_levels=3)
    assert values(model.score(docs), "toxic", "grade") == [(grade > 0, grade)] * 2


def test_predicts_base_rate_for_uninformative_features(spark):
    docs = documents(spark, [(doc_id, "") for doc_id in range(4)])
    model = train_severity_model(
        docs, labels(spark, [(0, 0), (1, 0), (2, 0), (3, 1)]), "grade", 3
    )
    assert (
        values(model.score(docs), "toxic_probability")
        == [pytest.approx(0.25, abs=0.01)] * 4
    )


def test_learns_toxic_stem_also_present_in_all_long_non_toxic_texts(spark):
    def make_text(doc_id):
        words = generate_words(doc_id, 1500 if doc_id % 4 else 60)
        for pos in range(1 if doc_id % 4 else 5):
            words[pos] = "grumxvilz" + words[pos]
        return " ".join(words)

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(160)])
    model = train_severity_model(
        docs, labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(80)])
    )
    predictions = dict(
        values(model.score(docs.filter("doc_id >= 80")), "doc_id", "toxic")
    )
    assert predictions == {doc_id: doc_id % 4 == 0 for doc_id in range(80, 160)}


def test_predicts_toxicity_of_held_out_sample_documents(spark, sample_dir):
    docs, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_severity_model(
        docs, labels_df.filter("doc_id % 4 != 0"), "toxic", top_grade_levels=3
    )
    ground_truth = dict(values(labels_df.filter("doc_id % 4 = 0"), "doc_id", "toxic"))
    scored = [row for row in model.score(docs).collect() if row.doc_id in ground_truth]
    assert model.grades == [0, 1, 2, 3]
    assert fmean(row.toxic for row in scored if ground_truth[row.doc_id]) >= 0.6
    assert fmean(row.toxic for row in scored if not ground_truth[row.doc_id]) <= 0.03


def test_sample_is_bounded_and_deterministic(spark):
    df = spark.range(5000)
    sample = values(bounded_sample(df, "id", 200), "id")
    assert len(sample) == 200 and max(sample) > 4000
    assert sample == values(bounded_sample(df.repartition(5), "id", 200), "id")


def test_negative_class_risk_stays_non_negative():
    rng = np.random.default_rng(0)
    positives, unlabelled = (
        np.c_[rng.normal(size=(row_count, 40)), np.ones(row_count)]
        for row_count in (10, 30)
    )
    weights = minimise_risk(positives, unlabelled, 0.7)
    risk = (
        np.logaddexp(0, unlabelled @ weights).mean()
        - 0.7 * np.logaddexp(0, positives @ weights).mean()
    )
    assert risk > -0.02


def make_web_text(doc_id):
    """Generate web text that is deliberately low quality for three in ten IDs."""
    words = generate_words(doc_id, 40 + doc_id % 90)
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ]
    return (
        low_quality_texts[doc_id % 10]
        if doc_id % 10 < 3
        else " ".join(words).capitalize() + "."
    )


def test_learns_quality_and_class_prior_without_negative_labels(spark):
    rows = [
        (doc_id, make_web_text(doc_id)) for doc_id in range(1500)
    ] + make_edge_case_rows()
    trusted_ids = [(doc_id,) for doc_id in range(600) if doc_id % 10 >= 3] + [
        (None,),
        (3,),
        (777_777,),
    ]
    features_df = extract_features(documents(spark, rows))
    model = train_quality_model(
        features_df, spark.createDataFrame(trusted_ids, "doc_id long"), max_rows=1000
    )
    scores = model.score(features_df).collect()
    assert model.prior == pytest.approx(0.7, abs=0.05)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[-5] == dict(scores)[-4]
    assert (
        fmean(
            (dict(scores)[doc_id] >= 0.5) == (doc_id % 10 >= 3)
            for doc_id in range(600, 900)
        )
        > 0.98
    )


def test_quality_training_uses_all_unlabelled_rows(spark):
    features_df = extract_features(
        documents(spark, [(doc_id, make_web_text(doc_id)) for doc_id in range(1500)])
    )
    trusted_df = features_df.filter("doc_id < 140 AND doc_id % 10 >= 3")
    in_memory_model, distributed_model = (
        train_quality_model(features_df, trusted_df, max_rows)
        for max_rows in (1500, 100)
    )
    expected = dict(values(in_memory_model.score(features_df)))
    assert (
        max(
            abs(score - expected[doc_id])
            for doc_id, score in values(distributed_model.score(features_df))
        )
        < 0.02
    )


@pytest.mark.parametrize("rows", [[], [(1, "One text."), (2, None)]])
def test_quality_score_is_neutral_without_trusted_documents(spark, rows):
    features_df = extract_features(documents(spark, rows))
    model = train_quality_model(features_df, features_df.filter(F.lit(False)))
    assert values(model.score(features_df), "score") == [0.5] * len(rows)


def test_predicts_quality_of_held_out_sample_documents(spark, sample_dir):
    ground_truth = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    scored = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    for label in (0, 1):
        class_rows = [
            row
            for row in scored
            if row.held_out and ground_truth.get(row.doc_id) == label
        ]
        assert fmean(row.predicted == label for row in class_rows) > 0.9
