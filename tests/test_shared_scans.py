"""Test that pipeline steps share bronze and silver scans without changing their results."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from courselake.operators.ranking import top_n_candidates
from courselake.plans.gold import publish
from courselake.plans.layers import run_with_fresh_pages
from courselake.sources.web import Response
from tests.awkward import make_course_page
from tests.support import assert_same_rows, table, values


def run(lake, *loads):
    html = make_course_page("11 students")
    lake.bronze.table("courses").replace(table(lake.spark, "course_loads", *loads))
    return run_with_fresh_pages(lake, "1", lambda *_: Response(200, html=html)).drop(
        "run_id"
    )


def test_pipeline_steps_share_scans(lake, as_if_large, plans_run):
    run(lake, {}, {"link": "b"})
    plans = "\n".join(plans_run)
    assert plans.count(f"parquet spark_catalog.{lake.bronze.name}.courses__") == 2
    # Three scans each for top-N candidates and extremes, four for other reports, one for the summary.
    assert plans.count(f"parquet spark_catalog.{lake.silver.name}.courses__") == 11


def test_run_summary_handles_duplicates_category_changes_and_missing_keys(spark, lake):
    existing_rows = [
        {"category": "music"},
        {"link": "gone"},
        {"link": "gone"},
        {"link": None},
    ]
    lake.silver.table("courses").replace(table(spark, "courses", *existing_rows))
    summary = run(
        lake,
        {},
        *[{"record_id": 9, "link": "new"}] * 2,
        {"link": ""},
        {"link": None},
        {"link": "untitled", "title": None, "category": "music"},
        {"link": "unsorted", "category": None},
    )
    assert values(summary) == [
        (None, 0, 0, 0, None),
        ("music", 0, 0, 0, None),
        ("tech", 4, 3, 3, 4),
    ]
    assert values(lake.bronze.table("page_replies").read(), "url") == [
        "",
        "a",
        "new",
        "unsorted",
    ]


def test_top_n_candidates_include_top_rows_and_ties_with_few_extras(spark, any_size):
    df = spark.range(6000).selectExpr(
        "id",
        "if(id < 2, 9, nullif(id % 3, 0)) AS key",
        "pmod(hash(id), 500) AS tied",
        "if(id % 5 = 0, -id, NULL) AS sparse",
    )
    candidate_ids = set(
        values(top_n_candidates(df, ["key"], [F.col("tied"), F.col("sparse")], 3), "id")
    )
    for score_col in ("tied", "sparse"):
        rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc(score_col)))
        top_df = (
            df.dropna(subset=score_col).withColumn("place", rank).filter("place <= 3")
        )
        assert set(values(top_df, "id")) <= candidate_ids
    assert len(candidate_ids) < 100


def test_rankings_from_candidates_match_full_table_rankings(spark, lake):
    rng = random.Random(3)

    def random_nullable_int():
        return rng.choice([None, 0, rng.randrange(300), rng.randrange(300)])

    courses = [
        {
            "course_index": random_nullable_int(),
            "link": rng.choice([None, f"course-{i}"]),
            "title": rng.choice([None, "", "Big Data", "Baking"]),
            "category": rng.choice([None, "tech", "music"]),
            "author_name": rng.choice([None, "Ann", "Bo"]),
            "enrollment": random_nullable_int(),
            "rating": random_nullable_int(),
            "latest_enroll": random_nullable_int(),
        }
        for i in range(2000)
    ]
    unscored_courses = [
        {"category": "new", "title": "Data", "course_index": i} for i in range(60)
    ]
    tied_courses = [{"category": "copies", "latest_enroll": 7}] * 60
    silver_df = lake.silver.table("courses").replace(
        table(
            spark, "courses", *courses, *courses[:200], *unscored_courses, *tied_courses
        )
    )
    ranking_reports = [
        report for report in publish.STANDARD_REPORTS if report.shortlisted
    ]
    tables = publish.publish_reports(lake, ranking_reports)
    for report in ranking_reports:
        assert_same_rows(tables[report.name].read(), report.compute(silver_df))
