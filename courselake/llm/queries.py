"""Queries that run each corpus operator on a full table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm import packing, quality, secret_scan, simhash
from courselake.llm.corpus import read_table
from courselake.llm.decontamination import find_contamination
from courselake.llm.multi_index import nearest_neighbours
from courselake.llm.paragraphs import deduplicate_paragraphs
from courselake.llm.repeats import deduplicate_substrings
from courselake.llm.token_store import write_token_store
from courselake.llm.tokenizing import tokenizer_file
from courselake.llm.toxicity import SeverityModel, train_severity_model
from courselake.sources.scratch import scratch_path

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
STORED_END_ID, PACKED_END_ID = 2, 0


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a digest of the rest."""
    return deduplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        *_removal_counts(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a benchmark item, with the item, edit distance and position."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark"))


def toxicity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model with grades 0 to 3 from binary toxicity labels."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_severity_model(documents, labels, grade="toxic", top_grade_levels=3)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity label and expected severity."""
    return toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near-duplicates of earlier paragraphs and passages removed."""
    documents = read_table(spark, data_dir, "documents")
    deduplicated = deduplicate_paragraphs(documents, margin_bytes=512, every_line=True)
    return deduplicated.select("doc_id", *_removal_counts(), "removed", "text")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, fetch them back by key and return their metadata."""
    documents = read_table(spark, data_dir, "documents")
    path = scratch_path(spark, "tokens")
    store = write_token_store(
        documents, path, tokenizer_file(VOCABULARY), STORED_END_ID
    )
    return store.fetch(documents).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group (Hamming distance at most 2)."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on positive labels with one third held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    trusted = read_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~held_out
    )
    features = quality.extract_features(read_table(spark, data_dir, "documents"))
    scores = quality.train_quality_model(features, trusted).score(features)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split their token ids into pieces that fit a training sequence."""
    return packing.tokenize_into_pieces(
        docs, tokenizer_file(VOCABULARY), PACKED_END_ID, SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's sequence and offset."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def _removal_counts() -> list[Column]:
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return [
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]
