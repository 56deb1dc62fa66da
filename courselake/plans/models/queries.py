"""Jobs that train, evaluate and apply the models on a directory of input tables.

Each job saves its model in the lake, its predictions as ``gold.NAME_predictions`` and its holdout
metrics as ``gold.NAME_evaluation``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.plans.models import category, enrollment
from courselake.plans.models.training import with_holdout_flag
from courselake.sources.catalogue import read_input
from courselake.sources.lake import Lake

logger = logging.getLogger(__name__)


def predict_category(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Train a classifier on title and summary, and predict every course's category."""
    lake = lake or Lake.temporary(spark)
    courses = with_holdout_flag(read_input(spark, data_dir, "courses"))
    store = lake.model("category")
    category.train(courses.filter(~F.col("held_out")), store)
    predictions = category.predict(courses, store).select(
        "course_index", "link", "category", "held_out", "predicted_category"
    )
    saved_predictions = lake.gold.table("category_predictions").replace(predictions)
    _log_evaluation(lake, "category", category.evaluate(saved_predictions))
    return saved_predictions


def predict_latest_enroll(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Train a regression on the exported metrics, and predict every course's current enrolment."""
    lake = lake or Lake.temporary(spark)
    courses = with_holdout_flag(read_input(spark, data_dir, "courses"))
    store = lake.model("enrollment")
    enrollment.train(courses.filter(~F.col("held_out")), store)
    predictions = enrollment.predict(courses, store).select(
        "course_index",
        "link",
        "enrollment",
        "latest_enroll",
        "held_out",
        "predicted_enroll",
    )
    saved_predictions = lake.gold.table("enrollment_predictions").replace(predictions)
    _log_evaluation(lake, "enrollment", enrollment.evaluate(saved_predictions))
    return saved_predictions


def _log_evaluation(lake: Lake, model_name: str, evaluation: DataFrame) -> None:
    metrics = lake.gold.table(f"{model_name}_evaluation").replace(evaluation).first()
    logger.info("the %s model scores %s", model_name, metrics.asDict())
