"""Resolve redirects for moved courses and group the URLs that belong to the same course."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.operators.graph import connected_components, follow_chains
from courselake.operators.joins import lookup_join
from courselake.operators.ranking import latest_per_key
from courselake.operators.sizing import with_accurate_size_stats
from courselake.plans.bronze.history import latest_per_link, build_scd2_versions
from courselake.plans.pages.fetch import (
    get_latest_fetches,
    get_distinct_urls,
    count_records_per_link,
)
from courselake.plans.pages.fields import parse_latest_course_fields, cast_page_fields
from courselake.schemas import LOAD_ORDER
from courselake.sources.scratch import materialize
from courselake.sources.web import MAX_HOPS

PERMANENT_REDIRECTS = (301, 308)
REDIRECTS = (301, 302, 303, 307, 308)

_CURRENT_METRIC_COLUMNS = [
    "author_name",
    "latest_enroll",
    "course_rating",
    "written_course_rating",
]


def resolve_final_urls(pages: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Resolve each logged URL to its final URL, using the latest response at each hop."""
    latest_fetches = materialize(get_latest_fetches(pages))
    status_lookup = latest_fetches.select(
        F.col("url").alias("final_url"),
        F.col("http_status").alias("final_status"),
        F.lit("resolved").alias("outcome"),
    )
    unresolved_outcome = F.when(F.isnull("final_url"), "too_many").otherwise(
        "unfetched"
    )
    return (
        lookup_join(
            _resolve_destinations(latest_fetches, max_hops),
            status_lookup,
            ["final_url"],
        )
        .withColumn("outcome", F.coalesce("outcome", unresolved_outcome))
        .select("url", "outcome", "final_url", "hops", "final_status")
    )


def get_metrics_via_redirects(
    loads: DataFrame, pages: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return each link's metrics from the latest successful fetch of its final URL."""
    destinations = _resolve_destinations(
        materialize(get_latest_fetches(pages)), max_hops
    )
    raw_metrics = parse_latest_course_fields(pages).select(
        F.col("link").alias("final_url"), "fetch_id", *_CURRENT_METRIC_COLUMNS
    )
    links = (
        get_distinct_urls(loads)
        .join(destinations, "url", "left")
        .withColumnRenamed("url", "link")
    )
    return lookup_join(
        links, with_accurate_size_stats(cast_page_fields(raw_metrics)), ["final_url"]
    )


def course_identities(loads: DataFrame, pages: DataFrame) -> DataFrame:
    """Assign one ``course_key`` to each group of URLs ever connected by permanent redirects.

    The key is the group's minimum URL. Each row also includes its group's URL count and bronze
    record count. Most links were never redirected and are left out of the graph computation.
    """
    link_counts = _build_course_keys(pages).join(
        count_records_per_link(loads), "link", "full"
    )
    links = materialize(link_counts.fillna({"records": 0}))
    connected_links = links.filter(F.isnotnull("course_key"))
    group_stats = connected_links.groupBy("course_key").agg(
        F.count("*").alias("group_size"), F.sum("records").alias("group_records")
    )
    isolated_links = links.filter(F.isnull("course_key")).withColumns(
        {
            "course_key": F.col("link"),
            "group_size": F.lit(1),
            "group_records": F.col("records"),
        }
    )
    return (
        lookup_join(
            connected_links, with_accurate_size_stats(group_stats), ["course_key"]
        )
        .unionByName(isolated_links)
        .drop("records")
    )


def get_latest_per_course(loads: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each course's most recently exported row across all its URLs, with ``course_key``.

    ``listed_links`` is the number of distinct URLs the course has in the exports.
    """
    joined = latest_per_link(loads).join(_build_course_keys(pages), "link", "left")
    keyed_loads = joined.select(
        F.coalesce("course_key", "link").alias("course_key"), *loads.columns
    )
    return latest_per_key(
        keyed_loads, ["course_key"], LOAD_ORDER, listed_links=F.count("*")
    )


def build_versions_per_course(
    loads: DataFrame,
    pages: DataFrame,
    tracked_columns: tuple[str, ...] = ("title", "stars"),
) -> DataFrame:
    """Build the SCD Type 2 history of ``tracked_columns`` for each course across all its URLs.

    A version keeps the ``link`` it started with; a URL change alone does not create a version. Rows
    are deduplicated by link and export timestamp before the join to the course keys.
    """
    loads_with_link = loads.filter(F.isnotnull("link")).select(
        "link", *LOAD_ORDER, *tracked_columns
    )
    deduplicated = latest_per_key(
        loads_with_link, ["link", "exported_at"], ["record_id"]
    )
    course_keys = with_accurate_size_stats(_build_course_keys(pages))
    link_counts = loads_with_link.groupBy("link").count()
    keyed_loads = lookup_join(
        deduplicated, course_keys, ["link"], key_counts=link_counts
    )
    keyed_loads = keyed_loads.withColumn("course_key", F.coalesce("course_key", "link"))
    observations = materialize(
        latest_per_key(keyed_loads, ["course_key", "exported_at"], ["record_id"])
    )
    link_lookup = observations.select(
        "course_key", F.col("exported_at").alias("valid_from"), "link"
    )
    return (
        build_scd2_versions(observations, "course_key", tracked_columns)
        .join(link_lookup, ["course_key", "valid_from"])
        .select(
            "course_key",
            "version",
            "link",
            *tracked_columns,
            "valid_from",
            "valid_to",
            "is_current"
        )
    )


def _build_course_keys(pages: DataFrame) -> DataFrame:
    """Map each source or target ``link`` of any logged permanent redirect to its ``course_key``."""
    return connected_components(_get_redirect_edges(pages, PERMANENT_REDIRECTS)).toDF(
        "link", "course_key"
    )


def _get_redirect_edges(responses: DataFrame, statuses: tuple[int, ...]) -> DataFrame:
    redirects = responses.filter(
        F.col("http_status").isin(*statuses) & F.isnotnull("redirect_url")
    )
    return redirects.select(
        F.col("url").alias("source"), F.col("redirect_url").alias("target")
    )


def _resolve_destinations(latest_fetches: DataFrame, max_hops: int) -> DataFrame:
    """Return ``final_url`` and ``hops`` per fetched ``url``; both are null beyond ``max_hops``."""
    chains = follow_chains(_get_redirect_edges(latest_fetches, REDIRECTS), max_hops)
    not_redirected = F.isnull("source")
    return latest_fetches.join(chains, F.col("url") == F.col("source"), "left").select(
        "url",
        F.when(not_redirected, F.col("url"))
        .otherwise(F.col("target"))
        .alias("final_url"),
        F.when(not_redirected, 0).otherwise(F.col("hops")).alias("hops"),
    )
