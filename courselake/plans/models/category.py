"""Predict a course's category from its title and summary, for unlabelled sources.

The model is multinomial naive Bayes over hashed tokens: it trains in one aggregation, and its size
depends on the number of categories but not on the number of courses or the vocabulary size.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.operators.sizing import repartition_small_input
from courselake.plans.models.training import fit_and_save, load_model
from courselake.sources.versions import VersionedFolder

_NUM_HASH_FEATURES = 2**14


def train(training_df: DataFrame, store: VersionedFolder) -> None:
    """Train on labelled courses and save the model. Does nothing if the input is empty."""
    if training_df.isEmpty():
        return
    stages = [
        StringIndexer(
            inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1, probabilityCol="", rawPredictionCol=""),
    ]
    fit_and_save(stages, _with_words(training_df), store)


def predict(courses: DataFrame, store: VersionedFolder) -> DataFrame:
    """Add ``predicted_category`` using the saved model, or null if no model exists."""
    model = load_model(store)
    if model is None:
        return courses.withColumn("predicted_category", F.lit(None).cast("string"))
    indexer, hashing_tf, classifier = model.stages
    predicted_label = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
    predictions = classifier.transform(hashing_tf.transform(_with_words(courses)))
    return predictions.select(
        *courses.columns, predicted_label.alias("predicted_category")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return the row count and accuracy for the holdout set."""
    is_correct = F.col("predicted_category").eqNullSafe(F.col("category"))
    return predictions.filter("held_out").agg(
        F.count("*").alias("held_out_rows"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def _with_words(courses: DataFrame) -> DataFrame:
    """Tokenize title and summary into ``words``, prefixing title tokens for separate weighting."""
    token_pattern = r"[\p{L}\p{N}_]+"
    text = F.lower(
        F.concat_ws(
            " ", F.regexp_replace("title", token_pattern, "title_$0"), "summary"
        )
    )
    return repartition_small_input(courses).withColumn(
        "words", F.regexp_extract_all(text, F.lit(token_pattern), 0)
    )
