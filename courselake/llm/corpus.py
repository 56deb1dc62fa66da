"""Corpus table access and document helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.session import changed_settings
from courselake.sources.catalogue import input_path
from courselake.sources.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from a data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and drop null ids, for operators that match documents by id."""
    return select_texts(docs).filter(F.isnotnull("doc_id"))


def row_key(docs: DataFrame) -> Column:
    """Hash id and text into a key for joining results back, even if ids are duplicated or null."""
    return F.xxhash64(docs["doc_id"].cast("long"), F.coalesce(docs["text"], F.lit("")))


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, including eight bytes of overhead per row."""
    return texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and eagerly free its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with changed_settings(df.sparkSession, cleanup_conf):
        return materialize(df)
