"""Fetch course pages and plan refetches."""

from datetime import datetime, timedelta, timezone
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.functions.dates import utc_literal, utc_now
from courselake.operators.ranking import latest_per_key
from courselake.operators.relational import union_all
from courselake.schemas import FETCH_ORDER, INPUT_TABLES
from courselake.sources.lake import Lake
from courselake.sources.scratch import materialize
from courselake.sources.web import (
    Client,
    FetchPolicy,
    http_get,
    is_transient,
    fetch_pages,
)


def get_distinct_urls(bronze: DataFrame) -> DataFrame:
    """Return the distinct non-null links in bronze, as ``url``."""
    return bronze.select(F.col("link").alias("url")).dropna().distinct()


def fetch_missing_pages(
    lake: Lake,
    requests: DataFrame,
    client: Client = http_get,
    policy: FetchPolicy = FetchPolicy(),
    urls_per_wave: int = 1_000_000,
    run_id: str = "",
    request_details: DataFrame | None = None,
) -> DataFrame:
    """Fetch the URLs with no saved response for this run, and return all of the run's responses.

    ``requests`` and ``request_details`` each have one row per ``url``. The detail columns, such as
    headers, are passed to the client. Responses are appended to ``bronze.page_replies`` after each
    batch of about ``urls_per_wave`` URLs, so an interruption loses at most one batch. They include
    the page log columns that the silver jobs read. A new ``run_id`` refetches every page.
    """
    responses_table = lake.bronze.table("page_replies")
    is_current_run = F.col("run_id") == run_id
    if responses_table.exists():
        requests = requests.join(
            responses_table.read().filter(is_current_run), "url", "anti"
        )
    pending = materialize(
        requests
        if request_details is None
        else requests.join(request_details, "url", "left")
    )
    id_columns = {"fetch_id": F.xxhash64("url", "fetched_at"), "run_id": F.lit(run_id)}
    for batch in _split_into_batches(pending, urls_per_wave):
        responses = fetch_pages(batch, client, policy).withColumn(
            "fetched_at", utc_now()
        )
        responses_table.append(responses.withColumns(id_columns))
    return responses_table.read().filter(is_current_run)


def _split_into_batches(pending: DataFrame, urls_per_wave: int) -> list[DataFrame]:
    """Hash-partition the requests once, so that each batch reads only its own files."""
    num_batches = ceil(pending.count() / urls_per_wave)
    if num_batches <= 1:
        return [pending]
    with_batch_id = pending.withColumn("_wave", F.pmod(F.xxhash64("url"), num_batches))
    partitioned = materialize(with_batch_id.hint("rebalance", "_wave"), "_wave")
    return [
        partitioned.filter(F.col("_wave") == batch_id).drop("_wave")
        for batch_id in range(num_batches)
    ]


def refetch_due_pages(
    lake: Lake,
    loads: DataFrame,
    run_at: datetime,
    client: Client = http_get,
    **fetch_options,
) -> DataFrame:
    """Fetch the pages that are due according to ``bronze.page_log``, and append the responses.

    Returns the appended rows with their ``reason``, ``attempts`` and the URL's ``log_rows``.
    ``run_at`` identifies the run: a restart reuses its plan and skips URLs with a saved response.
    ``fetch_options`` are passed to :func:`fetch_missing_pages`.
    """
    log_table = lake.bronze.table("page_log")
    plans_table = lake.bronze.table("refetch_plans")
    run_at_utc = run_at.astimezone(timezone.utc) if run_at.tzinfo else run_at
    run_no = (run_at_utc.replace(tzinfo=None) - datetime.min) // timedelta(
        microseconds=1
    )
    is_current_run = F.col("fetched_at") == utc_literal(run_at)

    def write_plan() -> None:
        due_urls = find_links_to_refetch(loads, log_table.read()).select(
            F.col("link").alias("url"), "reason"
        )
        existing_ids = union_all(
            t.read().select("fetch_id") for t in (log_table, plans_table) if t.exists()
        )
        plans_table.replace_partition(
            due_urls.withColumn("fetch_id", _generate_unused_ids(existing_ids)),
            run_no=run_no,
        )

    lake.progress("refetch", str(run_no)).run({"plan": write_plan})
    plan = plans_table.read().filter(F.col("run_no") == run_no)
    responses = fetch_missing_pages(
        lake, plan.select("url"), client, run_id=f"refetch-{run_no}", **fetch_options
    ).drop("fetch_id")
    new_log_rows = plan.join(
        log_table.read().filter(is_current_run), "fetch_id", "anti"
    ).join(responses, "url")
    columns = INPUT_TABLES["course_pages"].names
    log_table.append(
        new_log_rows.withColumn("fetched_at", utc_literal(run_at)).select(columns)
    )
    return (
        plan.join(log_table.read().filter(is_current_run), ["url", "fetch_id"])
        .join(responses.select("url", "attempts"), "url")
        .join(
            log_table.read().groupBy("url").agg(F.count("*").alias("log_rows")), "url"
        )
        .select(
            "url", "reason", "attempts", *(c for c in columns if c != "url"), "log_rows"
        )
    )


def _generate_unused_ids(existing_ids: DataFrame) -> Column:
    """Generate unique IDs above the existing maximum, or below the minimum to avoid overflow."""
    min_id, max_id = (
        existing_ids.agg(F.min("fetch_id"), F.max("fetch_id")).fillna(0).first()
    )
    offset = F.monotonically_increasing_id() + 1
    return F.lit(max_id) + offset if max_id < 2**62 else F.lit(min_id) - offset


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest response for each URL, without the body."""
    responses = pages.select("url", *FETCH_ORDER, "http_status", "redirect_url")
    return latest_per_key(responses, ["url"], FETCH_ORDER)


def count_records_per_link(loads: DataFrame) -> DataFrame:
    """Count the distinct records for each non-null link, as ``records``."""
    loads_with_link = loads.filter(F.isnotnull("link"))
    return loads_with_link.groupBy("link").agg(
        F.count_distinct("record_id").alias("records")
    )


def find_links_to_refetch(
    loads: DataFrame, pages: DataFrame, max_age: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the links that were never fetched, last failed with a transient error, or are stale.

    Age is measured from the latest fetch in the log, so the plan is independent of wall-clock time.
    """
    max_fetched_at = pages.agg(F.max("fetched_at")).scalar()
    latest_fetches = get_latest_fetches(pages).select(
        F.col("url").alias("link"),
        F.col("fetched_at").alias("last_fetched_at"),
        F.col("http_status").alias("last_status"),
    )
    reason = (
        F.when(F.isnull("last_fetched_at"), "never_fetched")
        .when(is_transient(F.col("last_status")), "failed")
        .when(F.col("last_fetched_at") < max_fetched_at - F.lit(max_age), "stale")
    )
    return (
        count_records_per_link(loads)
        .join(latest_fetches, "link", "left")
        .withColumns({"reason": reason, "listings": F.col("records")})
        .filter(F.isnotnull("reason"))
        .select("link", "reason", "last_fetched_at", "last_status", "listings")
    )
