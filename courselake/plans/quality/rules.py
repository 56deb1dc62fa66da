"""Schema and data quality rules for production course rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from courselake.operators.quality import Rules, quarantine
from courselake.schemas import EXPORT_TYPES
from courselake.session import run_concurrently
from courselake.sources.lake import Lake

PRODUCTION_SCHEMA = StructType(
    [StructField(name, dtype, nullable=False) for name, dtype in EXPORT_TYPES.items()]
)


def course_rules() -> Rules:
    """Return the default data quality rules for silver rows."""
    return {
        "enrollment_valid": F.col("enrollment") >= 0,
        "stars_valid": F.col("stars").between(0, 5),
        "rating_plausible": F.col("rating") <= F.col("enrollment"),
        "link_secure": F.col("link").startswith("https://"),
        "month_valid": F.col("last_modified").rlike(r"\A(?:0[1-9]|1[0-2])/[0-9]{4}\z"),
    }


def quarantine_courses(lake: Lake, courses: DataFrame, rules: Rules) -> DataFrame:
    """Split the rows into ``silver.courses_accepted`` and ``silver.courses_quarantine``.

    Returns the union of both tables, with an ``accepted`` flag and any rejection ``reasons``.
    """
    passed, failed = quarantine(courses, rules)
    accepted, rejected = run_concurrently(
        lake.spark,
        [
            lambda: lake.silver.table("courses_accepted").replace(passed),
            lambda: lake.silver.table("courses_quarantine").replace(failed),
        ],
    )
    return accepted.withColumns(
        {"accepted": F.lit(True), "reasons": F.lit("")}
    ).unionByName(rejected.withColumn("accepted", F.lit(False)))
