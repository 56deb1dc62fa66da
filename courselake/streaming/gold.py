"""Streaming jobs that incrementally update gold tables."""

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.numbers import difference
from courselake.operators.joins import lookup_join
from courselake.operators.ranking import ranking_order, top_n_per_group
from courselake.plans.pages.fields import (
    parse_course_fields,
    filter_successful_fetches,
    cast_page_fields,
)
from courselake.plans.search.matching import (
    best_matches,
    normalized_term,
    title_matches,
)
from courselake.plans.silver.merge import deciding_changes, validate_changes
from courselake.schemas import FETCH_ORDER
from courselake.sources.lake import Lake
from courselake.sources.scratch import materialize
from courselake.streaming.batches import (
    BATCH_COLUMN,
    MergedTable,
    deduplicate_batch,
    for_each_batch,
)


def track_page_growth(
    lake: Lake, pages: DataFrame, every: str | None = None
) -> DataFrame:
    """Track each course's enrollment growth from first to latest fetch in ``gold.page_growth``.

    A course's readings are aggregated into one span: first reading, latest reading and count.
    Merging spans is order-independent, so late-arriving pages need no special handling.
    """
    growth = MergedTable.keyed(lake.gold, "page_growth", "url", _merge_spans)

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        growth.add(_merge_spans(_to_enrollment_spans(batch)), batch_no)

    for_each_batch(
        pages, write_batch, lake.checkpoint("page_growth"), growth.table, every
    )
    return growth.merge_pending().drop("first_reading", "latest_reading")


def _to_enrollment_spans(pages: DataFrame) -> DataFrame:
    """Convert each page with an enrollment count to a single-reading span."""
    raw_fields = parse_course_fields(
        filter_successful_fetches(pages).select("url", *FETCH_ORDER, "html")
    )
    reading = F.struct(*FETCH_ORDER, F.col("latest_enroll").alias("students"))
    return (
        cast_page_fields(raw_fields)
        .dropna(subset="latest_enroll")
        .select(
            "url",
            F.lit(1).alias("readings"),
            reading.alias("first_reading"),
            reading.alias("latest_reading"),
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    merged = spans.groupBy("url").agg(
        F.sum("readings").alias("readings"),
        F.min("first_reading").alias("first_reading"),
        F.max("latest_reading").alias("latest_reading"),
    )
    return merged.withColumns(
        {
            "first_at": F.col("first_reading.fetched_at"),
            "first_enroll": F.col("first_reading.students"),
            "latest_at": F.col("latest_reading.fetched_at"),
            "latest_enroll": F.col("latest_reading.students"),
            "increased_count": difference(
                "latest_reading.students", "first_reading.students"
            ),
        }
    )


def keep_top_courses(
    lake: Lake,
    changes: DataFrame,
    n: int = 5,
    every: str | None = None,
    reserve: int = 100,
) -> DataFrame:
    """Maintain the change feed's top ``n`` courses per category by enrollment in ``gold.top_courses``.

    If a top course is deleted or loses enrollment, any other course may replace it, so the latest
    change for every course is stored in ``silver.feed_courses``. The leaderboard is built from the
    top ``n + reserve`` courses cached in ``silver.feed_leaders``. Each batch looks up only changed
    courses that are in that cache or could enter it. The full ranking is recomputed only when a
    category has too few cached courses to determine its top ``n``.
    """
    latest_changes = MergedTable.keyed(
        lake.silver, "feed_courses", "link", deciding_changes
    )
    leaders = lake.silver.table("feed_leaders")
    leaderboard = lake.gold.table("top_courses")

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        batch_changes = materialize(deciding_changes(validate_changes(batch)[0]))
        latest_changes.add(batch_changes, batch_no)
        if (
            leaders.exists()
            and not (
                links := _get_links_to_rerank(leaders.read(), batch_changes)
            ).isEmpty()
        ):
            stale_keys = links.withColumn("is_cut_off", F.lit(False))
            unchanged = (
                leaders.read().join(stale_keys, stale_keys.columns, "anti").drop("rank")
            )
            refreshed = _get_ranking_candidates(
                lookup_join(latest_changes.read(), links, ["link"], "semi")
            )
            leaders.replace(_leading(unchanged.unionByName(refreshed), n + reserve))
        in_top_n = F.col("rank") <= n
        cutoff_in_top_n = in_top_n & F.col("is_cut_off")
        if not leaders.exists() or not leaders.read().filter(cutoff_in_top_n).isEmpty():
            leaders.replace(
                _leading(_get_ranking_candidates(latest_changes.read()), n + reserve)
            )
        top_courses = leaders.read().filter(in_top_n)
        leaderboard.replace(
            top_courses.select("category", "rank", "link", "title", "enrollment")
        )

    for_each_batch(
        changes, write_batch, lake.checkpoint("top_courses"), leaderboard, every
    )
    return leaderboard.read()


def _get_ranking_candidates(latest_changes: DataFrame) -> DataFrame:
    active = latest_changes.filter(F.col("change_type") != "delete")
    candidates = active.dropna(subset=["category", "enrollment"])
    return candidates.select(
        "category", "link", "title", "enrollment", F.lit(False).alias("is_cut_off")
    )


def _leading(candidates: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` ranked courses per category, plus a cutoff row if more may exist.

    The ranking is complete up to each category's cutoff row and unknown beyond it.
    """
    order = [*ranking_order("enrollment", "link"), F.desc("is_cut_off")]
    cutoff_rank = F.min(F.when(F.col("is_cut_off"), F.col("rank"))).over(
        Window.partitionBy("category")
    )
    return (
        top_n_per_group(candidates, ["category"], order, size + 1)
        .withColumn("is_cut_off", F.col("is_cut_off") | (F.col("rank") > size))
        .withColumn("last_rank", F.coalesce(cutoff_rank, F.lit(size)))
        .filter(F.col("rank") <= F.col("last_rank"))
        .drop("last_rank")
    )


def _get_links_to_rerank(leaders: DataFrame, batch_changes: DataFrame) -> DataFrame:
    """Return the links of changed courses that are in ``leaders`` or could now qualify for it."""
    thresholds = leaders.filter("is_cut_off").select(
        "category", F.col("enrollment").alias("floor")
    )
    qualifying = lookup_join(
        _get_ranking_candidates(batch_changes), thresholds, ["category"]
    ).filter(F.isnull("floor") | (F.col("enrollment") >= F.col("floor")))
    changed_leaders = batch_changes.join(leaders, "link", "semi")
    return materialize(
        qualifying.select("link").union(changed_leaders.select("link")).distinct()
    )


def generate_search_suggestions(
    lake: Lake,
    searches: DataFrame,
    courses: DataFrame,
    n: int = 5,
    every: str | None = None,
) -> DataFrame:
    """Append the top ``n`` matching courses to ``gold.search_suggestions``, once per search.

    A search with no matches gets one row with rank 0. Each term is matched against course titles
    only the first time it is seen. Its results are cached in ``silver.term_answers`` and stay
    valid until ``n`` or the input files of ``courses`` change.
    """
    table = lake.gold.table("search_suggestions")
    match_cache = lake.silver.table("term_answers")
    ngram_cache = lake.silver.table("title_grams")
    source_fingerprint = sorted(courses.inputFiles()) or courses.semanticHash()
    cache_version = hashlib.sha256(repr([n, source_fingerprint]).encode()).hexdigest()

    def cache_ngram_counts(counts: DataFrame) -> DataFrame:
        if (
            ngram_cache.exists()
            and ngram_cache.files().notes["edition"] == cache_version
        ):
            return ngram_cache.read()
        return ngram_cache.replace(counts, edition=cache_version)

    def read_cached_matches(max_batch_no: int) -> DataFrame:
        return match_cache.read().filter(
            (F.col(BATCH_COLUMN) <= max_batch_no) & (F.col("edition") == cache_version)
        )

    def get_or_compute_matches(terms: DataFrame, batch_no: int) -> DataFrame:
        new_terms = terms
        if match_cache.exists():
            new_terms = materialize(
                terms.join(read_cached_matches(batch_no - 1), "term", "anti")
            )
        if not match_cache.exists() or not new_terms.isEmpty():
            top_matches = best_matches(
                title_matches(new_terms, courses, cache_ngram_counts, enough=n), n
            )
            entries = new_terms.join(top_matches, "term", "left").withColumn(
                "edition", F.lit(cache_version)
            )
            match_cache.replace_partition(entries, batch_no=batch_no)
        return materialize(read_cached_matches(batch_no).join(terms, "term", "semi"))

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        normalized = batch.select("search_id", normalized_term().alias("term"))
        terms = materialize(
            normalized.select("term").filter(F.col("term") != "").distinct()
        )
        new_searches = deduplicate_batch(normalized, batch_no, table, "search_id")
        results = lookup_join(
            new_searches, get_or_compute_matches(terms, batch_no), ["term"]
        ).fillna({"rank": 0})
        suggestions = results.select("search_id", "rank", "link", "latest_enroll")
        table.replace_partition(suggestions, batch_no=batch_no)

    for_each_batch(
        searches, write_batch, lake.checkpoint("search_suggestions"), table, every
    )
    return table.read().drop(BATCH_COLUMN)
