"""Read-optimised models of the catalogue: a star schema, a wide table and author marts."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.operators.joins import denormalize, lookup_join
from courselake.operators.quality import ValidationError, require_none, require_unique
from courselake.operators.ranking import latest_per_key
from courselake.operators.sizing import with_accurate_size_stats
from courselake.plans.gold.reports import enrollment_growth
from courselake.schemas import PROFILE_ORDER
from courselake.session import run_concurrently
from courselake.sources.lake import Lake

FACT_COLUMNS = [
    "course_index",
    "link",
    "enrollment",
    "latest_enroll",
    "rating",
    "stars",
    "course_rating",
]
_DIMENSION_KEYS = {"dim_author": "author_key", "dim_category": "category_key"}
_AUTHOR_METRICS = ["instructor_rating", "total_students_author", "total_courses"]


def _surrogate_key(natural_key: str) -> Column:
    """Hash the natural key column into a surrogate key that is stable across runs."""
    return F.sha2(natural_key, 256)


def build_star_schema(courses: DataFrame, sources: DataFrame) -> dict[str, DataFrame]:
    """Build the course fact table and its author and category dimensions, keyed by table name."""
    author_key = _surrogate_key("author_name").alias("author_key")
    category_key = _surrogate_key("category").alias("category_key")
    authors = courses.groupBy("author_name").agg(
        F.max("total_courses").alias("total_courses"),
        F.max("total_students_author").alias("total_students_author"),
    )
    categories = (
        courses.select("category")
        .distinct()
        .join(_get_division_lookup(sources), "category", "left")
    )
    return {
        "fact_course": courses.select(*FACT_COLUMNS, author_key, category_key),
        "dim_author": authors.select(author_key, "*"),
        "dim_category": categories.select(category_key, "*"),
    }


def publish_star_schema(lake: Lake, star_schema: dict[str, DataFrame]) -> DataFrame:
    """Publish a star schema after checking dimension key uniqueness and referential integrity.

    Returns the stored fact table joined to its dimensions.
    """
    tables = {name: lake.gold.table(name) for name in star_schema}
    staged_files = run_concurrently(
        lake.spark,
        [partial(tables[name].stage, star_schema[name]) for name in star_schema],
    )
    staged_dfs = {
        name: files.read(lake.spark) for name, files in zip(star_schema, staged_files)
    }
    facts = staged_dfs["fact_course"]
    checks = []
    for name, key in _DIMENSION_KEYS.items():
        orphan_keys = lookup_join(
            facts.select(key), staged_dfs[name].select(key), [key], "anti"
        )
        checks.append(partial(require_unique, staged_dfs[name], [key], name))
        checks.append(
            partial(require_none, orphan_keys, f"{name} lacks a key of the facts")
        )
    run_concurrently(lake.spark, checks)
    for table, files in zip(tables.values(), staged_files):
        table.publish(files)
    dimensions = {key: staged_dfs[name] for name, key in _DIMENSION_KEYS.items()}
    dim_columns = [
        column for dimension in dimensions.values() for column in dimension.columns
    ]
    return denormalize(facts, dimensions).select(*FACT_COLUMNS, *dim_columns)


def build_wide_courses(
    courses: DataFrame, sources: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join each course to its category's division and its author's latest profile."""
    latest_profiles = latest_per_key(
        profiles.dropna(subset="author_name"), ["author_name"], PROFILE_ORDER
    )
    authors = latest_profiles.select(
        "author_name",
        "profile_id",
        F.col("instructor_tag").alias("profile_tag"),
        F.col("instructor_rating").alias("profile_rating"),
        F.col("total_students_author").alias("profile_students"),
        F.col("total_courses").alias("profile_courses"),
    )
    facts = courses.select(
        "course_index",
        "link",
        "title",
        "category",
        "enrollment",
        "latest_enroll",
        "author_name",
    )
    return denormalize(
        facts,
        {
            "category": _get_division_lookup(sources),
            "author_name": with_accurate_size_stats(authors),
        },
    )


def publish_wide_courses(
    lake: Lake, courses: DataFrame, sources: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Overwrite ``gold.courses_wide`` after checking that the joins preserved the row count."""
    table = lake.gold.table("courses_wide")
    files = table.stage(build_wide_courses(courses, sources, profiles))
    expected_count, written_count = run_concurrently(
        lake.spark, [courses.count, files.read(lake.spark).count]
    )
    if written_count != expected_count:
        raise ValidationError(
            f"the wide table has {written_count} rows for {expected_count} courses"
        )
    table.publish(files)
    return table.read()


def aggregate_author_metrics(courses: DataFrame) -> DataFrame:
    """Aggregate metrics per author, deduplicating each author's courses by link."""
    per_course = courses.groupBy("author_name", "link").agg(
        F.max("latest_enroll").alias("students"),
        F.max("course_rating").alias("score"),
        F.max("written_course_rating").alias("ratings"),
    )
    weight = F.when(F.isnotnull("score"), F.col("ratings"))
    computed_metrics = per_course.groupBy("author_name").agg(
        F.count("*").alias("course_count"),
        F.sum("students").alias("students"),
        F.try_divide(F.sum(F.col("score") * weight), F.sum(weight)).alias(
            "weighted_rating"
        ),
    )
    stated_metrics = courses.groupBy("author_name").agg(
        F.count_distinct("category").alias("category_count"),
        F.max("total_courses").alias("stated_courses"),
        (~F.min("total_courses").eqNullSafe(F.max("total_courses"))).alias(
            "stated_conflict"
        ),
    )
    return computed_metrics.join(stated_metrics, "author_name").select(
        "author_name",
        "course_count",
        "category_count",
        "students",
        "weighted_rating",
        "stated_courses",
        "stated_conflict",
    )


def build_monthly_author_snapshots(profiles: DataFrame) -> DataFrame:
    """Build month-end snapshots of author metrics, forward-filling months with no observations.

    Observations are first deduplicated per author and month to keep window partitions small.
    """
    with_month = profiles.withColumn(
        "seen_in", F.trunc(F.to_date("observed_at"), "month")
    )
    final_month = with_month.agg(F.max("seen_in")).scalar()
    keys = ["author_name", "seen_in"]
    valid_profiles = with_month.dropna(subset="author_name").select(
        *keys, *PROFILE_ORDER, *_AUTHOR_METRICS
    )
    author_window = Window.partitionBy("author_name").orderBy("seen_in")
    students = F.col("total_students_author").cast("long")
    fill_end_month = F.coalesce(F.add_months("next_seen_in", -1), final_month)
    is_forward_filled = F.col("months_on") > 0
    prev_month_students = F.when(is_forward_filled, students).otherwise(
        F.col("students_before")
    )
    return (
        latest_per_key(valid_profiles, keys, PROFILE_ORDER, observations=F.count("*"))
        .withColumn("next_seen_in", F.lead("seen_in").over(author_window))
        .withColumn("students_before", F.lag(students).over(author_window))
        .withColumn(
            "months_held", F.months_between(fill_end_month, "seen_in").cast("int")
        )
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), "months_held")))
        .select(
            "author_name",
            F.add_months("seen_in", "months_on").alias("month_start"),
            F.when(is_forward_filled, 0)
            .otherwise(F.col("observations"))
            .alias("observations"),
            *_AUTHOR_METRICS,
            (students - prev_month_students).alias("student_gain"),
        )
    )


def rollup_metrics(courses: DataFrame, sources: DataFrame) -> DataFrame:
    """Aggregate dashboard metrics by category, by division and for the whole catalogue.

    Distinct course and author counts are exact at each level and are not additive across levels.
    """
    enriched = lookup_join(courses, _get_division_lookup(sources), ["category"]).fillna(
        {"division": "unknown"}
    )
    metrics = [
        F.count("*").alias("row_count"),
        F.count_distinct("link").alias("course_count"),
        F.count_distinct("author_name").alias("author_count"),
        F.sum("enrollment").alias("total_enrollments"),
        F.sum(enrollment_growth()).alias("increase_in_enrollment"),
        F.avg("stars").alias("avg_stars"),
    ]
    measure_columns = ["link", "author_name", "enrollment", "latest_enroll", "stars"]
    by_level = enriched.unpivot(
        measure_columns, ["category", "division"], "level", "group_name"
    )
    total = courses.agg(
        F.lit("total").alias("level"), F.lit("all").alias("group_name"), *metrics
    )
    return by_level.groupBy("level", "group_name").agg(*metrics).unionByName(total)


def _get_division_lookup(sources: DataFrame) -> DataFrame:
    return with_accurate_size_stats(sources.select("category", "division"))
