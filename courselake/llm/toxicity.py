"""Toxicity grading with cumulative-link ordinal regression on sparse word features.

All grades share one weight vector: ``P(grade > k) = sigmoid(w . x - threshold[k])``, with
increasing thresholds (McCullagh, "Regression Models for Ordinal Data", 1980). Features are the
rates of words and word prefixes, which act as language-independent stems. There is no built-in
lexicon. Weights are non-negative, so benign words cannot offset toxic ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.llm import arrays
from courselake.llm.batches import chunk_batches, list_column, numbers, map_text_column
from courselake.llm.corpus import checkpoint, select_texts
from courselake.llm.fitting import bounded_sample, minimise_adam, sigmoid
from courselake.llm.words import Words, split_words
from courselake.operators.sizing import repartition_small_input

_STEM_BYTES = range(4, 9)
_FILTER_BITS = 18
_PRIOR_WORDS = 50
_RATE_WORDS = 100
_RATE_STEP = 2**-10
_CHI_SQUARE_CRITICAL_VALUE = 6.63
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal model: sorted feature hashes, weights, grades and grade thresholds."""

    features: np.ndarray
    weights: np.ndarray
    grades: list[int]
    thresholds: list[float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``toxic``, ``toxic_probability``, ``expected_severity`` and the
        median ``grade`` for each row. Any grade above 0 is toxic.

        Rows are scored independently, including those with a null or duplicate id. Null and empty
        texts get the lowest possible score.
        """
        exceedance_probs = [
            1 / (1 + F.exp(threshold - F.col("evidence")))
            for threshold in self.thresholds
        ]
        grade_steps = list(zip(np.diff(self.grades).tolist(), exceedance_probs))
        min_grade = F.lit(self.grades[0])
        probability = self._probability(F.col("evidence"))
        expected = sum(
            (step * prob for step, prob in grade_steps), min_grade.cast("double")
        )
        median = sum(
            (step * (prob >= 0.5).cast("int") for step, prob in grade_steps), min_grade
        )
        return (
            repartition_small_input(select_texts(docs))
            .withColumn("evidence", self._evidence())
            .select(
                "doc_id",
                (probability >= 0.5).alias("toxic"),
                probability.alias("toxic_probability"),
                expected.alias("expected_severity"),
                median.alias("grade"),
            )
        )

    def drop_toxic(self, docs: DataFrame, probability: float = 0.5) -> DataFrame:
        """Keep rows whose toxicity probability is below ``probability``, with all their columns."""
        return docs.filter(self._probability(self._evidence()) < probability)

    def _probability(self, linear_score: Column) -> Column:
        if self.grades[0] > 0 or not self.thresholds:
            return F.lit(float(self.grades[0] > 0))
        return 1 / (1 + F.exp(self.thresholds[0] - linear_score))

    def _evidence(self) -> Column:
        features, weights = self.features, self.weights

        def compute_linear_scores(texts: pa.Array) -> pa.Array:
            return pa.array(_build_rate_matrix(texts, features).dot(weights))

        return map_text_column(compute_linear_scores, "double", F.col("text"))


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    top_grade_levels: int = 1,
    max_rows: int = 20_000,
    max_features: int = 1024,
    penalty: float = 0.05,
) -> SeverityModel:
    """Fit a model to the ``grade`` column of ``labels``: 0 is non-toxic, higher is more severe.

    Training uses at most ``max_rows`` labelled documents and ``max_features`` features, which
    bounds the data collected to the driver. To refine binary labels, ``top_grade_levels`` splits
    the highest grade into that many quantile bins by weighted feature rate.

    Labels with a null id or grade, or no matching document, are ignored. Duplicate ids use the
    highest grade and the first text in sort order. With no labels, everything scores as non-toxic.
    """
    doc_grades = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col(grade).cast("int")).alias("grade"))
        .dropna()
    )
    sample = F.broadcast(bounded_sample(doc_grades, "doc_id", max_rows))
    examples = select_texts(docs).join(sample, "doc_id").groupBy("doc_id", "grade")
    examples = repartition_small_input(
        checkpoint(examples.agg(F.min("text").alias("text")))
    )
    features = _select_features(examples, max_features)
    rates, grades = _collect_rates(examples, features)
    if len(np.unique(grades)) < 2:
        return SeverityModel(
            features[:0], np.zeros(0), [int(grades.max(initial=0))], []
        )
    weights, thresholds = _fit(rates, grades, len(features), penalty)
    if top_grade_levels > 1:
        grades = _split_top_grade(grades, rates.dot(weights), top_grade_levels)
        weights, thresholds = _fit(rates, grades, len(features), penalty)
    is_active = weights > 0
    return SeverityModel(
        features[is_active], weights[is_active], np.unique(grades).tolist(), thresholds
    )


class _RateMatrix(NamedTuple):
    """A sparse matrix in COO format with one row per text and one column per feature."""

    row_count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        terms = self.values * weights[self.columns]
        return np.bincount(self.rows, terms, self.row_count).astype(float)


def _hash_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for whole words, then for each prefix length."""
    rows = arrays.parent_indices(words.offsets)
    lengths = words.lengths
    first_bytes = words.first_bytes
    yield rows, words.hashes
    for prefix_len in _STEM_BYTES:
        eligible = np.flatnonzero(lengths >= prefix_len)
        rows = rows[eligible]
        lengths = lengths[eligible]
        first_bytes = first_bytes[eligible]
        yield rows, (
            first_bytes & arrays.LOW_BYTE_MASKS[prefix_len]
        ) * arrays.HASH_MULTIPLIER


def _build_rate_matrix(texts: pa.Array, features: np.ndarray) -> _RateMatrix:
    """Compute the :func:`_log_scaled_rate` of each feature in each text."""
    words, cells = split_words(texts), []
    prefilter = np.zeros(2**_FILTER_BITS, bool)
    prefilter[features >> 64 - _FILTER_BITS] = True
    for rows, hashes in _hash_features(words):
        candidates = np.flatnonzero(
            prefilter[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        matched, columns = arrays.find_sorted(features, hashes[candidates])
        cells.append(rows[candidates[matched]] * len(features) + columns)
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    rows, columns = np.divmod(cells, max(len(features), 1))
    return _RateMatrix(len(texts), rows, columns, _log_scaled_rate(words, rows, counts))


def _log_scaled_rate(words: Words, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return log-scaled counts per 100 words, smoothed to limit the rates of very short texts."""
    return np.log1p(
        counts * _RATE_WORDS / (np.diff(words.offsets)[rows] + _PRIOR_WORDS)
    )


def _sum_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each feature's rate per chunk, over all texts and over toxic texts only.

    Rates are quantised to integer units of ``_RATE_STEP`` so sums do not depend on partitioning.
    """
    for chunk in chunk_batches(batches):
        words = split_words(chunk["text"])
        is_toxic = numbers(chunk["grade"]) > 0
        for rows, hashes in _hash_features(words):
            features, codes = np.unique(hashes, return_inverse=True)
            cells = np.sort(codes * len(chunk) + rows)
            starts, counts = arrays.runs(cells)
            codes, rows = np.divmod(cells[starts], len(chunk))
            rates = np.rint(_log_scaled_rate(words, rows, counts) / _RATE_STEP)
            yield pa.record_batch(
                {
                    "feature": features.view(np.int64),
                    "total": np.bincount(codes, rates).astype(np.int64),
                    "toxic": np.bincount(codes, rates * is_toxic[rows]).astype(
                        np.int64
                    ),
                }
            )


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most associated with toxic texts by a likelihood-ratio test (G-test).

    Each text is weighted by the feature's rate in it. Binary presence would mask a stem that
    occasionally appears in long non-toxic texts.
    """
    base_rate = examples.agg(F.avg((F.col("grade") > 0).cast("double"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.uint64)
    total = F.sum("total") * _RATE_STEP
    toxic = F.sum("toxic") * _RATE_STEP

    def g_test_term(observed: Column, proportion: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (total * proportion))
        ).otherwise(0)

    g_statistic = g_test_term(toxic, base_rate) + g_test_term(
        total - toxic, 1 - base_rate
    )
    top_features = (
        examples.mapInArrow(_sum_rates, "feature long, total long, toxic long")
        .groupBy("feature")
        .agg(F.when(toxic > total * base_rate, g_statistic).alias("evidence"))
        .filter(F.col("evidence") > _CHI_SQUARE_CRITICAL_VALUE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
    )
    return np.sort(numbers(top_features.toArrow()["feature"]).view(np.uint64))


def _collect_rates(
    examples: DataFrame, features: np.ndarray
) -> tuple[_RateMatrix, np.ndarray]:
    def to_sparse_rows(texts: pa.Array) -> pa.Array:
        rates = _build_rate_matrix(texts, features)
        cells = pa.StructArray.from_arrays(
            [rates.columns, rates.values], ["column", "value"]
        )
        return list_column(
            cells, np.searchsorted(rates.rows, np.arange(len(texts) + 1))
        )

    sparse_rows = map_text_column(
        to_sparse_rows, "array<struct<column: long, value: double>>", F.col("text")
    )
    table = (
        examples.select("doc_id", "grade", sparse_rows.alias("cells"))
        .toArrow()
        .sort_by("doc_id")
    )
    cells = table["cells"].combine_chunks()
    columns, values = (numbers(field) for field in cells.flatten().flatten())
    rates = _RateMatrix(
        len(table), numbers(cells.value_parent_indices()), columns, values
    )
    return rates, numbers(table["grade"])


def _fit(
    rates: _RateMatrix, grades: np.ndarray, num_features: int, penalty: float
) -> tuple[np.ndarray, list[float]]:
    """Fit weights and thresholds by maximum likelihood with an elastic-net penalty.

    The L2 term spreads weight across correlated features, so each still contributes when it
    appears alone.
    """
    levels, level_idx = np.unique(grades, return_inverse=True)
    gaps = _MIN_THRESHOLD_GAP * np.arange(len(levels) - 1)

    def gradient(params: np.ndarray) -> np.ndarray:
        thresholds = np.concatenate([[-np.inf], params[num_features:], [np.inf]])
        scores = rates.dot(params[:num_features])
        # P(grade) = sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper)).
        p_below = sigmoid(thresholds[level_idx] - scores)
        p_above = sigmoid(scores - thresholds[level_idx + 1])
        gap_term = (1 / np.expm1(np.diff(thresholds)))[level_idx]
        lower_grad = np.bincount(level_idx, p_below + gap_term)[1:]
        upper_grad = np.bincount(level_idx, p_above + gap_term)[:-1]
        errors = (p_above - p_below)[rates.rows] * rates.values
        shrinkage = penalty * (1 + params[:num_features])
        return np.append(
            np.bincount(rates.columns, errors, num_features) + shrinkage,
            lower_grad - upper_grad,
        )

    def project(params: np.ndarray) -> np.ndarray:
        monotonic_thresholds = (
            np.maximum.accumulate(params[num_features:] - gaps) + gaps
        )
        return np.append(np.maximum(params[:num_features], 0), monotonic_thresholds)

    solution = minimise_adam(
        gradient, np.append(np.zeros(num_features), np.arange(1, len(levels))), project
    )
    return solution[:num_features], solution[num_features:].tolist()


def _split_top_grade(
    grades: np.ndarray, scores: np.ndarray, num_levels: int
) -> np.ndarray:
    is_top = grades == grades.max()
    bin_edges = np.quantile(scores[is_top], np.arange(1, num_levels) / num_levels)
    return grades + is_top * np.searchsorted(bin_edges, scores)
