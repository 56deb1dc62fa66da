"""Turn raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage
consumes the full output of the previous one. Every stage except the last preserves its input
columns, regardless of their names, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courselake.llm.corpus import read_table
from courselake.llm.decontamination import drop_contaminated
from courselake.llm.packing import assemble_sequences, pack_pieces
from courselake.llm.queries import SEQUENCE_TOKENS, toxicity_model, training_pieces
from courselake.llm.secret_scan import redact_secrets
from courselake.llm.simhash import drop_near_duplicates
from courselake.session import build_session
from courselake.sources.scratch import materialize_result


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on ``labels``. Null text counts as empty."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Texts with no words form a single cluster. Rows with a null id are unclustered and always kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are kept, and null text stays null."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into pieces and assign each piece a sequence and offset.

    Null or empty text produces one piece containing only the end-of-text token id.
    """
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    load_docs = partial(read_table, spark, sf_dir, "documents")
    for _, stage in STAGES:
        load_docs = partial(_run_stage, spark, stage, load_docs, sf_dir)
    return load_docs()


def _run_stage(
    spark: SparkSession, stage: Callable, docs: Callable, sf_dir: str
) -> DataFrame:
    """Run a stage, building its input in the same scope so it is deleted right after the write."""
    return materialize_result(spark, lambda: stage(spark, docs(), sf_dir))


def main() -> None:
    """Write one Parquet row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
