"""Extract course and author fields from the log of fetched pages.

Parsing a page costs far more than shuffling it, so pages are always filtered before parsing,
and only the small extracted fields are passed to downstream joins.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.functions.dates import extract_month_year, pad_month
from courselake.functions.numbers import extract_first_int, lenient_cast
from courselake.functions.text import (
    array_item,
    drop_empty_items,
    strip_commas,
    trim_whitespace,
)
from courselake.operators.html import Selector, find_elements
from courselake.operators.ranking import latest_per_key
from courselake.plans.pages.profile import COURSE_PAGE, PageField, PageProfile
from courselake.schemas import DOUBLE, FETCH_ORDER, INT, PAGE_TYPES

# Length of the numeric prefix in text such as "4.5 Instructor Rating".
_SCORE_LENGTH = 3


def filter_successful_fetches(pages: DataFrame) -> DataFrame:
    """Return the responses with HTTP status 200."""
    return pages.filter(F.col("http_status") == 200)


def parse_course_fields(
    pages: DataFrame, profile: PageProfile = COURSE_PAGE
) -> DataFrame:
    """Replace ``html`` with the profile's fields, as trimmed strings, and a ``page_usable`` flag.

    A missing element has probably shifted the positions of the others, so a page that lacks any
    required element is marked unusable and all its fields are null.
    """

    def extract_text(field: PageField) -> Column:
        text = strip_commas(array_item(field.element, field.position), field.commas)
        return F.when(F.col("page_usable"), trim_whitespace(text))

    field_columns = [
        extract_text(field).alias(name) for name, field in profile.fields.items()
    ]
    return (
        _extract_elements(pages, profile)
        .withColumn(
            "page_usable",
            F.least(F.lit(True), *_required_element_checks(profile).values()),
        )
        .select(*pages.drop("html").columns, *field_columns, "page_usable")
    )


def parse_latest_course_fields(
    pages: DataFrame, profile: PageProfile = COURSE_PAGE
) -> DataFrame:
    """Parse the latest successful fetch for each ``link``, even if that page is unusable."""
    latest_pages = latest_per_key(
        filter_successful_fetches(pages).select("url", *FETCH_ORDER, "html"),
        ["url"],
        FETCH_ORDER,
    )
    return parse_course_fields(
        latest_pages.select(F.col("url").alias("link"), "fetch_id", "html"), profile
    )


def parse_selected_course_fields(
    pages: DataFrame, selected_fetches: DataFrame
) -> DataFrame:
    """Parse only the successful fetches whose ``fetch_id`` appears in ``selected_fetches``."""
    selected_pages = filter_successful_fetches(pages).join(
        selected_fetches.select("fetch_id").distinct(), "fetch_id", "semi"
    )
    return parse_course_fields(selected_pages.select("fetch_id", "html"))


def cast_page_fields(df: DataFrame) -> DataFrame:
    """Cast the page fields present in ``df``. Unparseable values become null."""
    instructor_rating = F.substring("instructor_rating", 1, _SCORE_LENGTH)
    cast_exprs = {
        name: extract_first_int(name)
        for name, dtype in PAGE_TYPES.items()
        if dtype == INT
    } | {
        "instructor_rating": lenient_cast(instructor_rating, DOUBLE),
        "course_rating": lenient_cast(F.col("course_rating"), DOUBLE),
        "last_modified": pad_month(extract_month_year("last_modified")),
    }
    return df.withColumns(
        {name: cast_exprs[name] for name in df.columns if name in cast_exprs}
    )


def list_elements(pages: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Return one row per stored page, selector and match, numbered from 0 in document order."""
    pages_with_html = pages.filter(F.isnotnull("html")).select("fetch_id", "html")
    return (
        find_elements(pages_with_html, selectors)
        .unpivot("fetch_id", list(selectors), "selector", "matches")
        .select(
            "fetch_id",
            "selector",
            F.posexplode("matches").alias("match_no", "extracted"),
        )
    )


def compute_selector_health(
    pages: DataFrame, profile: PageProfile = COURSE_PAGE
) -> DataFrame:
    """Count the successfully fetched pages missing each profile element, per day."""
    dated_pages = filter_successful_fetches(pages).select(
        F.to_date("fetched_at").alias("fetch_date"), "html"
    )
    missing_counts = [
        F.count_if(~is_present).alias(name)
        for name, is_present in _required_element_checks(profile).items()
    ]
    return (
        _extract_elements(dated_pages, profile)
        .groupBy("fetch_date")
        .agg(F.count("*").alias("page_count"), *missing_counts)
        .unpivot(["fetch_date", "page_count"], None, "requirement", "missing_count")
        .select("fetch_date", "requirement", "page_count", "missing_count")
        .withColumn("missing_share", F.col("missing_count") / F.col("page_count"))
    )


def _extract_elements(pages: DataFrame, profile: PageProfile) -> DataFrame:
    elements = find_elements(pages, profile.elements)
    return elements.withColumns(
        {name: drop_empty_items(name) for name in profile.skip_empty}
    )


def _required_element_checks(profile: PageProfile) -> dict[str, Column]:
    return {
        name: F.size(name) >= profile.matches_needed(name) for name in profile.elements
    }
