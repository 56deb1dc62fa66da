"""End-to-end pipelines from landing files or bronze to the gold reports.

Each step reads the tables written by the previous step. Rerunning with the same ``run_id`` skips
completed steps; a new ``run_id`` runs every step again, including page requests.
"""

from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.operators.quality import Rules
from courselake.operators.relational import union_all
from courselake.operators.sizing import get_shuffle_partitions
from courselake.plans.bronze.ingest import load_courses
from courselake.plans.gold.publish import publish_reports
from courselake.plans.pages.fetch import fetch_missing_pages, get_distinct_urls
from courselake.plans.quality import gate
from courselake.plans.silver.build import build
from courselake.plans.silver.transform import is_complete
from courselake.sources.lake import Lake
from courselake.sources.landing import Landing
from courselake.sources.scratch import materialize
from courselake.sources.web import Client


def run_layers(
    lake: Lake,
    landing: Landing,
    sources: DataFrame,
    pages: DataFrame | Client,
    run_id: str,
) -> DataFrame:
    """Set up the lake, build bronze, silver and gold, and return metrics per category.

    ``pages`` is either a log of fetched pages or a web client used to fetch them.
    """
    lake.create_layers()
    lake.progress("layers", run_id).run(
        {
            "bronze": lambda: load_courses(lake, landing, sources),
            "silver": lambda: build(lake, _resolve_page_log(lake, pages, run_id)),
            "gold": lambda: publish_reports(lake),
        }
    )
    return build_category_overview(lake)


def run_gated_layers(
    lake: Lake,
    landing: Landing,
    sources: DataFrame,
    pages: DataFrame | Client,
    run_id: str,
    rules: Rules,
    max_failed_share: float,
) -> DataFrame:
    """Run like :func:`run_layers`, but quarantine rejected rows and apply a quality gate.

    The final silver and gold tables are overwritten only if at least one row passes all ``rules``
    and at most ``max_failed_share`` of the rows that reach the rule checks fail. Returns outcome
    counts per category, the gate result, and the enrolment growth in gold after the run.
    """

    def run_quality_gate() -> None:
        gate.validate_courses(
            lake, sources, _resolve_page_log(lake, pages, run_id), rules
        )
        gate.save_gate_result(lake, sources, max_failed_share)

    def publish_silver() -> None:
        lake.silver.table("courses").replace(lake.silver.table("gate_accepted").read())

    lake.create_layers()
    progress = lake.progress("gated_layers", run_id)
    progress.run(
        {
            "bronze": lambda: gate.validate_landing(lake, landing, sources),
            "gate": run_quality_gate,
        }
    )
    gate_result = lake.silver.table("gate_verdict").read()
    if not gate_result.filter("gate_passed").isEmpty():
        progress.run({"silver": publish_silver, "gold": lambda: publish_reports(lake)})
    growth_table = lake.gold.table("category_enrollment_growth")
    if growth_table.exists():
        return gate_result.join(growth_table.read(), "category", "left")
    return gate_result.withColumn("increase_in_enrollment", F.lit(None).cast("long"))


def run_with_fresh_pages(
    lake: Lake, run_id: str, client: Client, **fetch_options
) -> DataFrame:
    """Refetch the pages for ``bronze.courses`` and build silver and gold using only those pages.

    Returns this run's rows in ``gold.run_summaries``: per category, the silver row count, the row
    counts for links added and removed since the previous run, and the enrolment growth.
    ``fetch_options`` are passed to :func:`fetch_missing_pages`.
    """
    bronze = lake.bronze.table("courses")
    silver = lake.silver.table("courses")
    previous_links = lake.silver.table("links_before_run")
    summaries = lake.gold.table("run_summaries")
    is_current_run = F.col("run_id") == run_id

    @cache
    def get_bronze_counts() -> DataFrame:
        """Count rows per category and link. Incomplete rows keep their category with a null link."""
        link = F.when(is_complete(), F.col("link")).alias("link")
        return materialize(bronze.read().groupBy("category", link).count())

    def get_silver_counts() -> DataFrame:
        courses = silver.read() if silver.exists() else bronze.read().limit(0)
        return courses.groupBy("category", "link").count()

    def build_silver() -> None:
        links = get_bronze_counts().dropna(subset="link")
        urls = materialize(get_distinct_urls(links))
        # Set the partition count explicitly, or Spark would coalesce these small partitions before
        # the page details are added.
        partitioned_urls = urls.repartition(get_shuffle_partitions(urls), "url")
        pages = _resolve_page_log(
            lake, client, run_id, partitioned_urls, **fetch_options
        )
        build(
            lake,
            pages,
            link_counts=links.groupBy("link").agg(F.sum("count").alias("count")),
        )

    def write_run_summary() -> None:
        summary = (
            get_bronze_counts()
            .select("category")
            .distinct()
            .join(
                _compute_row_churn(previous_links.read(), get_silver_counts()),
                "category",
                "left",
            )
            .fillna(0)
            .join(
                lake.gold.table("category_enrollment_growth").read(), "category", "left"
            )
            .select(F.lit(run_id).alias("run_id"), "*")
        )
        if summaries.exists():
            summary = summary.unionByName(summaries.read().filter(~is_current_run))
        summaries.replace(summary)

    lake.progress("fresh_pages", run_id).run(
        {
            "before": lambda: previous_links.replace(get_silver_counts()),
            "silver": build_silver,
            "gold": lambda: publish_reports(lake),
            "summary": write_run_summary,
        }
    )
    return summaries.read().filter(is_current_run)


def build_category_overview(lake: Lake) -> DataFrame:
    """Return the bronze and silver row counts and gold metrics for each bronze category."""

    def count_by_category(courses: DataFrame, alias: str) -> DataFrame:
        return courses.groupBy("category").agg(F.count("*").alias(alias))

    silver_counts = count_by_category(
        lake.silver.table("courses").read(), "silver_rows"
    )
    return (
        count_by_category(lake.bronze.table("courses").read(), "bronze_rows")
        .join(silver_counts, "category", "left")
        .join(lake.gold.table("category_summary").read(), "category", "left")
        .join(lake.gold.table("category_enrollment_growth").read(), "category", "left")
        .fillna({"silver_rows": 0})
    )


def _resolve_page_log(
    lake: Lake,
    pages: DataFrame | Client,
    run_id: str,
    urls: DataFrame | None = None,
    **fetch_options,
) -> DataFrame:
    """Return ``pages`` if it is a page log; otherwise fetch and return this run's responses.

    ``urls`` defaults to the URLs of the complete bronze rows. If provided, bronze is not read.
    """
    if isinstance(pages, DataFrame):
        return pages
    if urls is None:
        urls = get_distinct_urls(
            lake.bronze.table("courses").read().filter(is_complete())
        )
    return fetch_missing_pages(lake, urls, pages, run_id=run_id, **fetch_options)


def _compute_row_churn(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count current, added and removed rows per category from row counts by category and link."""
    combined = union_all(
        [
            before.withColumn("is_after", F.lit(False)),
            after.withColumn("is_after", F.lit(True)),
        ]
    )
    # Each link's window partition has at most two rows per category.
    is_after = F.col("is_after")
    link_window = Window.partitionBy("link")
    in_both_snapshots = F.min(is_after).over(link_window) != F.max(is_after).over(
        link_window
    )
    conditions = {
        "silver_rows": is_after,
        "gained_rows": is_after & ~F.col("stays"),
        "lost_rows": ~is_after & ~F.col("stays"),
    }
    return (
        combined.withColumn("stays", F.isnotnull("link") & in_both_snapshots)
        .groupBy("category")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
