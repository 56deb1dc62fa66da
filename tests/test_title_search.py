"""Tests that title search prunes candidates early and still returns the exact top matches."""

import random
from itertools import product

import pytest

from courselake.operators.sizing import estimate_size_bytes
from courselake.operators.substring import SubstringIndex
from courselake.plans.search.matching import best_matches, title_matches
from courselake.sources.scratch import materialize
from courselake.streaming import expected_sql, gold, queries
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    table,
    values,
    write_tables,
)


def test_common_term_matches_are_pruned_before_ranking(
    spark, lake, tmp_path, monkeypatch
):
    candidate_counts = []
    monkeypatch.setattr(
        gold,
        "best_matches",
        lambda *args: candidate_counts.append(args[0].count()) or best_matches(*args),
    )
    courses = [
        {"link": f"course-{n}", "title": "Big Data", "latest_enroll": n}
        for n in range(900)
    ]
    searches = [{"term": term} for term in ("data", " CAKE", "a", "nothing", "", None)]
    data_dir = write_tables(
        tmp_path,
        courses=[*courses, {"title": "Cake"}],
        course_searches=[*searches, {"search_id": 1, "term": "data"}],
    )
    suggestions_df = queries.stream_search_suggestions(spark, data_dir, lake)
    assert_matches_sql(suggestions_df, data_dir, expected_sql.STREAM_SEARCH_SUGGESTIONS)
    assert candidate_counts == [5 + 1 + 5]


@pytest.mark.parametrize("students", [[None, *range(-5, 60)], [7], [None]])
def test_popularity_pruning_matches_exhaustive_search(spark, students):
    rng = random.Random(11)
    words = ["data", "database", "cake", "é", *(f"topic{n}" for n in range(40))]

    def generate_title():
        return " ".join(
            rng.choices(words, [30, 5, 5, 5, *[1] * 40], k=rng.randrange(4))
        )

    rows = [
        {
            "link": rng.choice(
                [None, "", "hot", *[f"course-{rng.randrange(300)}"] * 6]
            ),
            "title": generate_title() if i % 20 else None,
            "latest_enroll": rng.choice(students),
        }
        for i in range(800)
    ]
    courses_df = table(spark, "courses", *rows, *rows[:100])
    terms_df = spark.createDataFrame(
        [(t,) for t in (*words, "a", "a c", "absent")], "term string"
    )
    pruned_df, exhaustive_df = (
        best_matches(title_matches(terms_df, courses_df, enough=n), 5)
        for n in (5, None)
    )
    assert_same_rows(pruned_df, exhaustive_df)


def test_unmatched_ngrams_are_filtered_before_shuffle_join(spark, configure):
    texts_df = materialize(
        spark.createDataFrame([("aaaabaabbababbbbaaa",), ("cake",)], "text string")
    )
    search_terms = ["".join(letters) for letters in product("ab", repeat=13)]
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": str(4 * estimate_size_bytes(texts_df))}
    )
    terms_df = spark.createDataFrame([(term,) for term in search_terms], "term string")
    matches_df = SubstringIndex(texts_df, "text").matches(terms_df)
    assert (
        "LeftSemi, BuildRight"
        in get_physical_plan(matches_df).partition("Exchange hashpartitioning(gram")[2]
    )
    assert values(matches_df, "term") == [
        term for term in search_terms if term in "aaaabaabbababbbbaaa"
    ]
