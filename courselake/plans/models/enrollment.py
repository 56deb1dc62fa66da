"""Estimate a course's current enrolment from its export when its page does not provide one.

Enrolments span many orders of magnitude, so a linear regression predicts growth on a log scale
from the category, star rating and course size. It is solved in a single pass over the data.
"""

import math

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.plans.models.training import fit_and_save, load_model
from courselake.sources.versions import VersionedFolder

_MAX_LOG_COUNT = math.log(2**31)


def train(courses: DataFrame, store: VersionedFolder) -> None:
    """Train on courses with a known current enrolment, if there are any, and save the model."""
    training_df = courses.filter(F.col("latest_enroll") >= 0)
    if training_df.isEmpty():
        return
    log_growth = _log_count("latest_enroll") - _log_count("enrollment")
    stages = [
        StringIndexer(
            inputCol="category_name", outputCol="category_no", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="category_no", outputCol="category_flags"),
        VectorAssembler(
            inputCols=["category_flags", *_numeric_features()], outputCol="features"
        ),
        LinearRegression(solver="normal", regParam=1e-4),
    ]
    fit_and_save(
        stages, _with_features(training_df).withColumn("label", log_growth), store
    )


def predict(courses: DataFrame, store: VersionedFolder) -> DataFrame:
    """Add ``predicted_enroll`` using the saved model, assuming zero growth if no model exists."""
    model = load_model(store)
    if model is None:
        predictions = courses.withColumn("prediction", F.lit(0.0))
    else:
        predictions = model.transform(_with_features(courses))
    log_estimate = F.least(
        _log_count("enrollment") + F.col("prediction"), F.lit(_MAX_LOG_COUNT)
    )
    estimate = F.greatest(F.expm1(log_estimate), F.lit(0.0))
    return predictions.select(*courses.columns, estimate.alias("predicted_enroll"))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return the holdout mean absolute log error of the model and of a zero-growth baseline."""

    def mean_abs_log_error(estimate_col: str) -> Column:
        return F.avg(F.abs(_log_count(estimate_col) - _log_count("latest_enroll")))

    return predictions.filter(F.col("held_out") & (F.col("latest_enroll") >= 0)).agg(
        F.count("*").alias("held_out_rows"),
        mean_abs_log_error("predicted_enroll").alias("log_error"),
        mean_abs_log_error("enrollment").alias("log_error_without_growth"),
    )


def _log_count(column: str) -> Column:
    """Return ``ln(1 + count)``, treating null and negative counts as 0."""
    return F.log1p(F.greatest(column, F.lit(0)))


def _with_features(courses: DataFrame) -> DataFrame:
    """Add the feature columns. Categories are prefixed as Spark ML rejects empty feature names."""
    return courses.withColumns(
        {"category_name": F.concat(F.lit("is "), "category"), **_numeric_features()}
    )


def _numeric_features() -> dict[str, Column]:
    """Return numeric features and missing-value indicators. Invalid values count as missing."""
    has_stars = F.col("stars").between(1, 5).eqNullSafe(True)
    has_enrollment = (F.col("enrollment") > 0).eqNullSafe(True)
    return {
        "log_enrollment": _log_count("enrollment"),
        "has_enrollment": has_enrollment.cast("int"),
        "log_rating": _log_count("rating"),
        "log_rating_instead": F.when(has_enrollment, 0.0).otherwise(
            _log_count("rating")
        ),
        "valid_stars": F.when(has_stars, F.col("stars")).otherwise(0.0),
        "has_stars": has_stars.cast("int"),
    }
