"""Test that daily changes shuffle the exports once and deduplicate hot keys before repartitioning."""

import re

from pyspark.sql import functions as F

from courselake.plans.bronze.history import compute_daily_changes
from courselake.sources.scratch import materialize
from tests.support import march_datetime, get_physical_plan, table, values


def test_exports_are_shuffled_and_sorted_once(spark):
    rows = [
        {"link": link, "exported_at": march_datetime(day)}
        for link in "abc"
        for day in (1, 2, 3)
    ]
    plan = get_physical_plan(
        compute_daily_changes(materialize(table(spark, "course_loads", *rows)))
    )
    assert re.findall(r"\b(Exchange|Sort) ", plan) == ["Sort", "Exchange"]


def test_hot_key_is_deduplicated_before_repartition(spark, as_if_large, monkeypatch):
    dataframe_cls = type(spark.range(0))
    repartition_inputs = []
    original_repartition = dataframe_cls.repartition
    monkeypatch.setattr(
        dataframe_cls,
        "repartition",
        lambda *args: repartition_inputs.append(args[0]) or original_repartition(*args),
    )
    hot_key_rows = [
        {"link": "hot", "exported_at": march_datetime(1 + n % 2)} for n in range(300)
    ]
    duplicate_rows = [
        {
            "record_id": 5000,
            "link": "hot",
            "exported_at": march_datetime(2),
            "title": "Last",
        }
    ] * 300
    other_rows = [{"link": f"course-{n}"} for n in range(1000)]
    changes = compute_daily_changes(
        table(spark, "course_loads", *hot_key_rows, *duplicate_rows, *other_rows)
    )
    assert [df.filter("link = 'hot'").count() for df in repartition_inputs] == [2]
    hot_key_changes = changes.filter("link = 'hot'")
    assert values(hot_key_changes, "change_type", "new_record_id") == [
        ("insert", 299),
        ("update", 5000),
    ]
    assert changes.count() == 2 + 2 * len(other_rows)


def test_handles_duplicates_nulls_and_days_without_links(spark, any_size):
    loads = table(
        spark,
        "course_loads",
        {"title": None},
        {"link": ""},
        {"exported_at": march_datetime(2), "title": None},
        {"exported_at": march_datetime(2), "link": "", "summary": None, "stars": ""},
        {"exported_at": march_datetime(2, 3), "title": "Exported earlier that day"},
        {"exported_at": march_datetime(4), "link": None},
        *[{"record_id": 7, "exported_at": march_datetime(5)}] * 2,
    )
    changes = compute_daily_changes(loads).withColumn("day", F.day("export_date"))
    output_columns = [
        "day",
        "link",
        "change_type",
        "changed_columns",
        "old_record_id",
        "new_record_id",
    ]
    assert values(changes, *output_columns) == [
        (1, "", "insert", None, None, 2),
        (1, "a", "insert", None, None, 1),
        (2, "", "update", "summary,stars", 2, 4),
        (4, "", "delete", None, 4, None),
        (4, "a", "delete", None, 3, None),
        (5, "a", "insert", None, None, 7),
    ]
