"""Validate all standard reports, then publish them as gold tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.operators.quality import (
    Rules,
    ValidationError,
    count_failures,
    require_none,
    require_unique,
)
from courselake.operators.relational import union_all
from courselake.plans.gold import reports
from courselake.schemas import SILVER_COLUMNS, SILVER_TYPES
from courselake.session import run_concurrently
from courselake.sources.lake import Lake
from courselake.sources.scratch import materialize
from courselake.sources.tables import Table, TableFiles


@dataclass(frozen=True)
class Report:
    """A report definition and its data contract.

    ``columns`` lists the column names in order, where ``*`` expands to the twenty silver columns.
    Types default to the silver schema unless overridden in ``types``. ``key`` is the unique key.
    ``part_of`` gives a parent report name and a filter condition, used to derive this report from
    the parent's staged rows. ``shortlisted`` marks a report that only needs the rows returned by
    :func:`reports.select_ranking_candidates`.
    """

    compute: Callable[[DataFrame], DataFrame]
    columns: str
    types: dict[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    part_of: tuple[str, str] | None = None
    shortlisted: bool = False

    @property
    def name(self) -> str:
        """The name of the report's table."""
        return self.compute.__name__

    def require_columns(self, result: DataFrame, silver: DataFrame) -> None:
        """Raise unless ``result`` has the declared columns and types."""
        names = self.columns.replace("*", " ".join(SILVER_COLUMNS)).split()
        types = dict(silver.dtypes) | self.types
        expected = [(name, types.get(name)) for name in names]
        if result.dtypes != expected:
            raise ValidationError(
                f"{self.name} has the columns {result.dtypes}, not {expected}"
            )


_RANKS = {"enrollment_rank_desc": "int", "enrollment_rank_asc": "int"}

STANDARD_REPORTS = (
    Report(
        reports.top_enrollment_growth,
        "link title enrollment category latest_enroll increased_count",
        {"increased_count": "bigint"},
        shortlisted=True,
    ),
    Report(
        reports.category_enrollment_growth,
        "category increase_in_enrollment",
        {"increase_in_enrollment": "bigint"},
        key=("category",),
    ),
    Report(
        reports.top_authors_per_category,
        "author_name latest_enroll category",
        shortlisted=True,
    ),
    Report(
        reports.category_leader,
        "author_name category total_st rn",
        {"total_st": "bigint", "rn": "int"},
        key=("category",),
        shortlisted=True,
    ),
    Report(reports.most_rated_courses, "title category rating", shortlisted=True),
    Report(
        reports.category_summary,
        "category total_enrollments avg_stars",
        {"total_enrollments": "bigint", "avg_stars": "double"},
        key=("category",),
    ),
    Report(
        reports.best_rating_share_per_category,
        "title stars percent_rating category img_url rank",
        {"percent_rating": "double", "rank": "int"},
        key=("category",),
        shortlisted=True,
    ),
    Report(
        reports.most_prolific_authors,
        "author_name category total_courses",
        {"total_courses": "bigint"},
        key=("author_name", "category"),
    ),
    Report(
        reports.category_top_and_bottom,
        "* enrollment_rank_desc enrollment_rank_asc",
        _RANKS,
        key=("category", "enrollment_rank_desc"),
    ),
    Report(
        reports.category_top_course,
        "* enrollment_rank_desc enrollment_rank_asc",
        _RANKS,
        key=("category",),
        part_of=("category_top_and_bottom", "enrollment_rank_desc = 1"),
    ),
    Report(
        reports.rating_change,
        "title stars latest_rating improvement",
        {"latest_rating": "double", "improvement": "double"},
    ),
    Report(reports.search_courses, "*", shortlisted=True),
)


def publish_reports(
    lake: Lake,
    report_specs: Sequence[Report] = STANDARD_REPORTS,
    gate: Rules | None = None,
) -> dict[str, Table]:
    """Compute the reports from ``silver.courses`` and overwrite one gold table for each.

    All reports are staged and validated before any is published, so a failure at that point leaves
    every published table unchanged. Schema drift in silver, or a row that fails a rule in
    ``gate``, also blocks publishing. Returns the tables keyed by report name.
    """
    silver = _select_silver_columns(lake.silver.table("courses").read())
    if gate:
        require_none(
            count_failures(silver, gate).filter("NOT passed"), "silver fails the gate"
        )
    tables = {report.name: lake.gold.table(report.name) for report in report_specs}
    staged_files: dict[str, TableFiles] = {}
    # Selecting candidates scans silver twice, so it is only worthwhile for three or more rankings.
    use_candidates = sum(report.shortlisted for report in report_specs) > 2
    candidates = (
        materialize(reports.select_ranking_candidates(silver).hint("rebalance"))
        if use_candidates
        else silver
    )

    def stage_report(report: Report) -> None:
        parent_name, condition = report.part_of or (None, None)
        if parent_name in staged_files:
            result = staged_files[parent_name].read(lake.spark).filter(condition)
        else:
            result = report.compute(candidates if report.shortlisted else silver)
        report.require_columns(result, silver)
        staged_files[report.name] = files = tables[report.name].stage(result)
        if report.key:
            require_unique(files.read(lake.spark), report.key, report.name)

    for is_derived in (False, True):
        batch = [
            report for report in report_specs if bool(report.part_of) == is_derived
        ]
        run_concurrently(
            lake.spark, [partial(stage_report, report) for report in batch]
        )
    lake.gold.create()
    run_concurrently(
        lake.spark,
        [partial(tables[name].publish, files) for name, files in staged_files.items()],
    )
    return tables


def _select_silver_columns(silver: DataFrame) -> DataFrame:
    actual_types = {column.name: column.dataType for column in silver.schema}
    names = sorted(actual_types.keys() | SILVER_TYPES.keys())
    if drifted := [
        name
        for name in names
        if actual_types.get(name) not in SILVER_TYPES.get(name, [])
    ]:
        raise ValidationError(
            f"silver has missing, further or retyped columns: {drifted}"
        )
    return silver.select(SILVER_COLUMNS)


def describe_reports(tables: dict[str, Table]) -> DataFrame:
    """Count the columns, rows and rows containing a null in each published report."""

    def describe_report(name: str, df: DataFrame) -> DataFrame:
        has_null = F.greatest(
            F.lit(False), *(F.isnull(column) for column in df.columns)
        )
        return df.agg(
            F.lit(name).alias("report"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            F.count_if(has_null).alias("null_rows"),
        )

    return union_all(
        describe_report(name, table.read()) for name, table in tables.items()
    )
