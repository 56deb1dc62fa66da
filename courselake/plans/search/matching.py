"""Batch title search and related course recommendations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.operators.joins import lookup_join
from courselake.operators.ranking import ranking_order, top_n_per_group
from courselake.operators.sizing import with_accurate_size_stats
from courselake.operators.substring import SubstringIndex
from courselake.sources.scratch import materialize

_POPULAR_SHARE = 0.05


def normalized_term() -> Column:
    """Return the search term, trimmed and lowercased."""
    return F.lower(F.trim("term"))


def normalize_searches(searches: DataFrame) -> DataFrame:
    """Normalize search terms and drop searches with a null or empty term."""
    return searches.withColumn("term", normalized_term()).filter(F.col("term") != "")


def title_matches(
    terms: DataFrame,
    courses: DataFrame,
    persist: Callable[[DataFrame], DataFrame] = materialize,
    enough: int | None = None,
) -> DataFrame:
    """Match distinct normalized terms as literal title substrings, one row per term and course.

    ``persist`` is passed to :class:`SubstringIndex`. If ``enough`` is set, courses outside a term's
    top ``enough`` :func:`best_matches` may be pruned. The highest-enrollment courses are searched
    first. They outrank all others, so the rest are searched only for terms with too few matches.
    """
    listings = courses.select("link", F.lower("title").alias("title"), "latest_enroll")
    index = SubstringIndex(listings, "title", persist)
    if enough is None:
        return _deduplicate_matches(index.matches(terms))
    is_popular = _is_popular(listings)
    top_matches = materialize(
        best_matches(_deduplicate_matches(index.matches(terms, is_popular)), enough)
    )
    remaining_terms = materialize(
        terms.join(top_matches.filter(F.col("rank") == enough), "term", "anti")
    )
    fallback_matches = index.matches(remaining_terms, ~is_popular)
    return _deduplicate_matches(
        top_matches.drop("rank").unionByName(fallback_matches.drop("title"))
    )


def _is_popular(listings: DataFrame) -> Column:
    """Flag high-enrollment rows. The threshold affects only search cost, not results."""
    threshold = listings.agg(
        F.percentile_approx("latest_enroll", 1 - _POPULAR_SHARE, 1000)
    ).first()[0]
    return F.coalesce(F.col("latest_enroll") >= F.lit(threshold), F.lit(False))


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("term", "link").agg(
        F.max("latest_enroll").alias("latest_enroll")
    )


def best_matches(matches: DataFrame, n: int) -> DataFrame:
    """Return each term's top ``n`` courses by enrollment, with their ``rank``."""
    return top_n_per_group(matches, ["term"], ranking_order("latest_enroll", "link"), n)


def search_logged_terms(
    searches: DataFrame, courses: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` courses for each logged term; unmatched terms get rank 0."""
    terms = materialize(
        normalize_searches(searches)
        .groupBy("term")
        .agg(F.count_distinct("search_id").alias("searches"))
    )
    matches = materialize(title_matches(terms, courses))
    match_counts = matches.groupBy("term").agg(F.count("*").alias("matches"))
    return (
        terms.join(best_matches(matches, n).join(match_counts, "term"), "term", "left")
        .fillna(0, ["rank", "matches"])
        .select("term", "rank", "searches", "matches", "link", "latest_enroll")
    )


def related_courses(courses: DataFrame, n: int = 5) -> DataFrame:
    """For each course, return the top ``n`` other courses in its category by enrollment.

    These are always within the category's top ``n + 1``, so only those rows are joined.
    """
    listings = courses.groupBy("category", "link").agg(
        F.max("latest_enroll").alias("students")
    )
    top_courses = (
        top_n_per_group(
            listings, ["category"], ranking_order("students", "link"), n + 1
        )
        .groupBy("category")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "link", "students"))).alias(
                "leaders"
            )
        )
    )
    ranks_below_course = F.col("own_rank").between(1, F.col("leader.rank"))
    return (
        lookup_join(
            listings.select("category", "link"),
            with_accurate_size_stats(top_courses),
            ["category"],
        )
        .withColumn("own_rank", F.array_position(F.col("leaders.link"), F.col("link")))
        .withColumn("leader", F.explode("leaders"))
        .filter(F.col("leader.link") != F.col("link"))
        .select(
            "category",
            "link",
            (F.col("leader.rank") - ranks_below_course.cast("int")).alias("rank"),
            F.col("leader.link").alias("related_link"),
            F.col("leader.students").alias("related_enroll"),
        )
        .filter(F.col("rank") <= n)
    )
