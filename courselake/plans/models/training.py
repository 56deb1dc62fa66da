"""Shared training helpers: the holdout split and model persistence."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.sources.versions import VersionedFolder

_HOLDOUT_MODULUS = 5


def with_holdout_flag(courses: DataFrame) -> DataFrame:
    """Flag every fifth course index as ``held_out``, so duplicate rows stay in the same split."""
    return courses.withColumn(
        "held_out", (F.col("course_index") % _HOLDOUT_MODULUS).eqNullSafe(0)
    )


def fit_and_save(stages: list, training_df: DataFrame, store: VersionedFolder) -> None:
    """Fit the pipeline stages and publish the model as the store's current version."""
    path = store.new_path()
    Pipeline(stages=stages).fit(training_df).save(path)
    store.publish(path)


def load_model(store: VersionedFolder) -> PipelineModel | None:
    """Load the store's current model, or return None if no model has been trained."""
    current_version = store.current()
    return PipelineModel.load(current_version["path"]) if current_version else None
