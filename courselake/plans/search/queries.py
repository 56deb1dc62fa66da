"""Search and recommendation queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from courselake.plans.search import interests, matching
from courselake.sources.catalogue import read_input


def search_courses_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five courses for each logged search term, retaining unmatched terms."""
    return matching.search_logged_terms(
        read_input(spark, data_dir, "course_searches"),
        read_input(spark, data_dir, "courses"),
    )


def related_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each course, return the top five other courses in its category by enrollment."""
    return matching.related_courses(read_input(spark, data_dir, "courses"))


def suggest_by_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five courses per logged term, even if it is misspelled or matches no title."""
    return interests.suggest(
        read_input(spark, data_dir, "course_searches"),
        read_input(spark, data_dir, "courses"),
    )
