"""Tests for the ML models, evaluated on held-out rows, and for search suggestions."""

import math
import random
from collections import Counter
from statistics import fmean

import pytest

from courselake.plans.models import category, queries
from courselake.plans.search.interests import suggest
from courselake.plans.search.queries import suggest_by_interest
from courselake.sources.catalogue import read_input
from tests.support import assert_same_rows, read_rows, table, values, write_tables


def test_category_model_beats_majority_class_baseline_on_held_out_rows(
    spark, sample_dir, lake
):
    rows = queries.predict_category(spark, sample_dir, lake).collect()
    ((majority_class, _),) = Counter(
        row.category for row in rows if not row.held_out
    ).most_common(1)
    held_out = [row for row in rows if row.held_out]
    accuracy = fmean(row.predicted_category == row.category for row in held_out)
    assert accuracy >= fmean(row.category == majority_class for row in held_out) + 0.25
    assert lake.gold.table(
        "category_evaluation"
    ).read().first().accuracy == pytest.approx(accuracy)

    unlabelled_df = read_input(spark, sample_dir, "courses").select("title", "summary")
    predictions_df = category.predict(unlabelled_df, lake.model("category"))
    assert values(predictions_df, "predicted_category") == sorted(
        row.predicted_category for row in rows
    )


def test_enrollment_model_beats_no_growth_baseline_on_held_out_rows(
    spark, sample_dir, lake
):
    predictions_df = queries.predict_latest_enroll(spark, sample_dir, lake)
    held_out = predictions_df.filter("held_out AND latest_enroll >= 0").collect()

    def mean_absolute_log_error(column):
        return fmean(
            abs(math.log1p(max(row[column], 0)) - math.log1p(row.latest_enroll))
            for row in held_out
        )

    assert mean_absolute_log_error("predicted_enroll") <= 0.6 * mean_absolute_log_error(
        "enrollment"
    )
    metrics = lake.gold.table("enrollment_evaluation").read().first()
    assert metrics.log_error == pytest.approx(
        mean_absolute_log_error("predicted_enroll")
    )


def test_every_edge_case_row_gets_a_valid_prediction(spark, awkward_dir):
    courses = read_rows(awkward_dir, "courses")
    category_predictions = queries.predict_category(spark, awkward_dir).collect()
    training_labels = {row.category for row in category_predictions if not row.held_out}
    assert len(category_predictions) == len(courses)
    assert {row.predicted_category for row in category_predictions} <= training_labels
    enroll_predictions = values(
        queries.predict_latest_enroll(spark, awkward_dir), "predicted_enroll"
    )
    assert len(enroll_predictions) == len(courses)
    assert all(0 <= prediction < math.inf for prediction in enroll_predictions)


@pytest.mark.parametrize(
    ("query", "answer"),
    [
        (queries.predict_category, {"category": "disguised"}),
        (queries.predict_latest_enroll, {"latest_enroll": 1}),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, answer
):
    def mask_label(row):
        is_held_out = row["course_index"] is not None and row["course_index"] % 5 == 0
        return row | answer if is_held_out else row

    masked_dir = write_tables(
        tmp_path, courses=map(mask_label, read_rows(awkward_dir, "courses"))
    )
    assert_same_rows(
        query(spark, awkward_dir).drop(*answer), query(spark, masked_dir).drop(*answer)
    )


@pytest.mark.parametrize(("index", "predicted"), [(5, (None, 10)), (1, ("tech", 30))])
def test_models_handle_zero_or_one_training_row(spark, tmp_path, index, predicted):
    courses = [
        {"course_index": index, "latest_enroll": 30},
        {"course_index": 0, "category": "new"},
    ]
    data_dir = write_tables(tmp_path, courses=courses)
    category_predictions = values(
        queries.predict_category(spark, data_dir), "predicted_category"
    )
    enroll_predictions = values(
        queries.predict_latest_enroll(spark, data_dir), "predicted_enroll"
    )
    assert category_predictions == [predicted[0]] * 2
    assert enroll_predictions == [pytest.approx(predicted[1])] * 2


def test_suggestions_tolerate_typos_accents_and_rephrasing(spark):
    catalogue = {
        "bread": ("Bread Baking", "Sourdough at home.", 50),
        "cake": ("Cake Baking", "No bread here.", 900),
        "coffee": ("Café Brewing", "", 10),
        "ships": ("Donaudampfschifffahrtsgesellschaftsrecht", "", 1),
        "go": ("Go", "", 1),
        "photos": ("Night Photography", "Long exposures.", None),
    }
    columns = ("title", "summary", "latest_enroll")
    rows = [
        {"link": link} | dict(zip(columns, course))
        for link, course in catalogue.items()
    ]
    expected = {
        "brea baking": "bread",
        "breadbaking": "bread",
        "baking": "cake",
        "bread": "bread",
        "how do i make sourdough": "bread",
        "cafe": "coffee",
        "photogarphy": "photos",
        "donaudampfschifffahrtsgeselschaftsrecht": "ships",
        "gp": "go",
        "quantum": None,
        "%": None,
    }
    searches_df = table(
        spark, "course_searches", *({"term": term} for term in [*expected, None, " "])
    )
    suggestions_df = suggest(searches_df, table(spark, "courses", *rows))
    assert dict(values(suggestions_df.filter("rank <= 1"), "term", "link")) == expected


def test_misspelt_terms_match_titles_containing_the_original_word(spark, sample_dir):
    rng = random.Random(1)
    titles = [row["title"].lower() for row in read_rows(sample_dir, "courses")]
    words = sorted(
        {w for title in titles for w in title.split() if w.isalpha() and len(w) > 8}
    )
    word_by_typo = {}
    for word in words:
        pos = rng.randrange(len(word))
        word_by_typo[
            word[:pos] + rng.choice(["", "x", "x" + word[pos]]) + word[pos + 1 :]
        ] = word
    searches_df = table(
        spark, "course_searches", *({"term": term} for term in word_by_typo)
    )
    top_hits = (
        suggest(searches_df, read_input(spark, sample_dir, "courses"))
        .filter("rank <= 1")
        .collect()
    )
    assert len(top_hits) == len(word_by_typo) > 20
    assert (
        fmean(word_by_typo[row.term] in (row.title or "").lower() for row in top_hits)
        > 0.9
    )


def test_suggestions_match_top_n_of_full_ranking(spark, awkward_dir, any_size):
    input_dfs = [
        read_input(spark, awkward_dir, name) for name in ("course_searches", "courses")
    ]
    full_ranking_df = suggest(*input_dfs, n=1000)
    assert_same_rows(
        suggest_by_interest(spark, awkward_dir), full_ranking_df.filter("rank <= 5")
    )
