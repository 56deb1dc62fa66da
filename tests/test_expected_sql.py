"""Test queries against their reference SQL on typical, edge-case and empty tables."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, find_queries_with_sql

PACKAGES = [
    "courselake.plans.adhoc",
    "courselake.plans.bronze",
    "courselake.plans.gold",
    "courselake.plans.pages",
    "courselake.plans.quality",
    "courselake.plans.search",
    "courselake.plans.silver",
    "courselake.streaming",
]
QUERIES = {}
for package in PACKAGES:
    QUERIES |= find_queries_with_sql(
        import_module(f"{package}.queries"), import_module(f"{package}.expected_sql")
    )

ORDERED_QUERIES = {
    "top_enrollment_growth",
    "top_authors_per_category",
    "category_leader",
    "most_rated_courses",
    "most_prolific_authors",
    "category_top_and_bottom",
    "category_top_course",
    "search_courses",
    "top_rating_share",
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(
        query(spark, data_dir), data_dir, sql, ordered=name in ORDERED_QUERIES
    )
