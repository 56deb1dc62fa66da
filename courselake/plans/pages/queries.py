"""Page jobs that run on a directory of input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from courselake.operators.html import Selector
from courselake.plans.pages import fetch, fields, redirects
from courselake.plans.pages.profile import COURSE_PAGE, PAGE_OUTLINE, PageProfile
from courselake.sources.catalogue import read_input
from courselake.sources.lake import Lake


def extract_course_fields(
    spark: SparkSession, data_dir: str, profile: PageProfile = COURSE_PAGE
) -> DataFrame:
    """Extract course and author fields from each successful fetch; all are null if unusable."""
    pages = fields.filter_successful_fetches(
        read_input(spark, data_dir, "course_pages")
    )
    page_fields = fields.parse_course_fields(
        pages.select("fetch_id", "url", "html"), profile
    )
    return page_fields.drop("page_usable")


def extract_html_elements(
    spark: SparkSession, data_dir: str, selectors: Mapping[str, Selector] = PAGE_OUTLINE
) -> DataFrame:
    """List the elements matching any of the selectors in every stored page."""
    return fields.list_elements(read_input(spark, data_dir, "course_pages"), selectors)


def page_selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages missing each required element per day, to detect site layout changes."""
    return fields.compute_selector_health(read_input(spark, data_dir, "course_pages"))


def plan_page_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pages to fetch next: never fetched, failed on last fetch, or over a week old."""
    return fetch.find_links_to_refetch(
        read_input(spark, data_dir, "course_loads"),
        read_input(spark, data_dir, "course_pages"),
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each URL to its final destination by following the logged redirects."""
    return redirects.resolve_final_urls(read_input(spark, data_dir, "course_pages"))


def enrich_through_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each course link with the current metrics from its final URL after redirects."""
    return redirects.get_metrics_via_redirects(
        read_input(spark, data_dir, "course_loads"),
        read_input(spark, data_dir, "course_pages"),
    )


def merge_moved_courses(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Map a course's current and past URLs to one key, and write ``silver.course_identities``."""
    lake = lake or Lake.temporary(spark)
    identities = redirects.course_identities(
        read_input(spark, data_dir, "course_loads"),
        read_input(spark, data_dir, "course_pages"),
    )
    return lake.silver.table("course_identities").replace(identities)


def deduplicate_moved_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bronze row for each course, deduplicating across its URLs."""
    return redirects.get_latest_per_course(
        read_input(spark, data_dir, "course_loads"),
        read_input(spark, data_dir, "course_pages"),
    )


def history_by_identity(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each course's title and stars history across URLs to ``silver.identity_history``."""
    lake = lake or Lake.temporary(spark)
    versions = redirects.build_versions_per_course(
        read_input(spark, data_dir, "course_loads"),
        read_input(spark, data_dir, "course_pages"),
    )
    return lake.silver.table("identity_history").replace(versions)
