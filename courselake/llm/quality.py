"""A text quality classifier trained by positive-unlabelled (PU) learning on trusted documents.

The unlabelled corpus is a mixture of positives (high quality) and negatives (low quality). Given
the class prior, the negative risk is the corpus risk minus the prior times the risk on trusted
text. Training minimises this unbiased risk, with the non-negative correction of Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). The features are surface
statistics of the text rather than linguistic features.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.llm import arrays
from courselake.llm.batches import binary_to_numpy, numbers, map_text_column
from courselake.llm.corpus import checkpoint, select_texts
from courselake.llm.fitting import bounded_sample, minimise_adam, sigmoid
from courselake.llm.words import split_words
from courselake.operators.sizing import repartition_small_input

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "outside_words",
    "short_words",
    "echoed_words",
    "repeated_phrases",
)

_PRIOR_BYTES, _PRIOR_WORDS = 60, 10
_MIN_FEATURE_SCALE = 0.02
_WEIGHT_DECAY = 0.002
_PRIOR_QUANTILE = 0.1
_LEARNING_RATE = 0.05
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A logistic model with weights for ``FEATURES``, a bias and the estimated class prior."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, described: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] for each row of :func:`extract_features`."""
        margin = _margin([*self.weights, self.bias])
        return described.select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"))


def extract_features(docs: DataFrame) -> DataFrame:
    """Return checkpointed ``doc_id`` and ``FEATURES`` for every row, even with null or duplicate ids.

    All features are zero for null or empty text.
    """
    features = map_text_column(
        _compute_text_features,
        ", ".join(f"{name} double" for name in FEATURES),
        F.col("text"),
    )
    return checkpoint(
        repartition_small_input(select_texts(docs))
        .withColumn("shape", features)
        .select("doc_id", "shape.*")
    )


def train_quality_model(
    described: DataFrame, trusted: DataFrame, max_rows: int = 50_000
) -> QualityModel:
    """Train on the features in ``described``, using rows with a ``trusted`` id as positives.

    The corpus risk, feature scaling and class prior are computed from all rows; above
    ``max_rows``, a sample is used only to initialise the optimiser. The positive risk uses at
    most ``max_rows`` trusted rows. Null and duplicate ids in ``trusted`` have no effect. If there
    are no trusted documents, every score is 0.5.
    """
    positives = checkpoint(described.join(trusted.select("doc_id"), "doc_id", "semi"))
    if positives.isEmpty():
        return QualityModel((0.0,) * len(FEATURES), 0.0, 0.5)
    moments = described.agg(
        *(F.array(*map(moment, FEATURES)) for moment in (F.avg, F.stddev_pop))
    )
    mean, scale = np.array(moments.first()).round(9)
    scale = np.maximum(scale, _MIN_FEATURE_SCALE)

    def to_design_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
        values = np.column_stack([numbers(table[name]) for name in FEATURES])
        return np.column_stack([(values - mean) / scale, np.ones(len(values))])

    def sample_features(df: DataFrame) -> np.ndarray:
        return to_design_matrix(bounded_sample(df, "doc_id", max_rows).toArrow())

    def fit(prior: float) -> list[float]:
        params = minimise_risk(x_positive, x_unlabelled, prior)
        if is_sampled:
            params = _refine_on_corpus(
                x_positive,
                partial(_approximate_loss, described, to_design_matrix),
                prior,
                params,
            )
        weights = params[:-1] / scale
        return [*weights.tolist(), float(params[-1] - weights @ mean)]

    x_positive = sample_features(positives)
    x_unlabelled = sample_features(described)
    is_sampled = len(x_unlabelled) < described.count()
    # Document ranking is largely insensitive to the prior, so any initial value works to estimate it.
    prior = _estimate_prior(_margin(fit(0.5)), positives, described)
    *weights, bias = fit(prior)
    return QualityModel(tuple(weights), bias, prior)


def minimise_risk(
    x_positive: np.ndarray, x_unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit a linear model that minimises the non-negative PU risk under logistic loss.

    The last column of both matrices is the constant 1 for the bias. If the negative-class risk
    drops below zero, the model has overfitted and a gradient ascent step is taken instead.
    """

    def unlabelled_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = x_unlabelled @ params
        return np.logaddexp(0, margins).mean(), sigmoid(margins) @ x_unlabelled / len(
            x_unlabelled
        )

    return _run_risk_descent(
        x_positive,
        unlabelled_loss,
        prior,
        np.zeros(x_positive.shape[1]),
        _LEARNING_RATE,
    )


def _run_risk_descent(
    x_positive: np.ndarray,
    unlabelled_loss: Callable,
    prior: float,
    initial_params: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam.

    ``unlabelled_loss`` returns the mean loss and gradient with all unlabelled rows as negatives.
    """
    positive_mean = x_positive.mean(axis=0)

    def gradient(params: np.ndarray) -> np.ndarray:
        positive_margins, (loss, unlabelled_grad) = (
            x_positive @ params,
            unlabelled_loss(params),
        )
        correction_grad = (
            prior * sigmoid(positive_margins) @ x_positive / len(x_positive)
        )
        negative_risk_grad = unlabelled_grad - correction_grad
        if loss < prior * np.logaddexp(0, positive_margins).mean():
            return -negative_risk_grad
        decay = _WEIGHT_DECAY * np.append(params[:-1], 0)
        return correction_grad - prior * positive_mean + negative_risk_grad + decay

    return minimise_adam(gradient, initial_params, steps=250, rate=learning_rate)


def _refine_on_corpus(
    x_positive: np.ndarray,
    approximate_loss_at: Callable,
    prior: float,
    params: np.ndarray,
) -> np.ndarray:
    """Minimise successive local approximations of the corpus loss until ``params`` converges.

    As in Newton's method, this needs only a few passes over the corpus rather than one per step.
    """
    learning_rate = _LEARNING_RATE
    while True:
        learning_rate /= 2
        previous = params
        params = _run_risk_descent(
            x_positive, approximate_loss_at(params), prior, params, learning_rate
        )
        if np.abs(params - previous).max() < _CONVERGENCE_TOLERANCE:
            return params


def _approximate_loss(
    described: DataFrame, scaled: Callable, origin: np.ndarray
) -> Callable:
    """Return a function giving the mean corpus loss and gradient, to second order around ``origin``."""
    n_params = len(origin)
    n_stats = 2 + n_params + n_params**2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_stats)
        for x_batch in map(scaled, batches):
            margins = x_batch @ origin
            scores = sigmoid(margins)
            loss = np.logaddexp(0, margins).sum()
            hessian = x_batch.T * (scores * (1 - scores)) @ x_batch
            sums += np.concatenate(
                [[len(x_batch), loss], scores @ x_batch, hessian.ravel()]
            )
        yield pa.record_batch({"sums": [sums]})

    sum_exprs = ", ".join(f"sum(sums[{i}])" for i in range(n_stats))
    partition_sums = described.select(*FEATURES).mapInArrow(
        aggregate_partition, "sums array<double>"
    )
    count, *sums = partition_sums.selectExpr(f"array({sum_exprs})").first()[0]
    means = (np.array(sums) / count).round(9)
    loss = means[0]
    grad = means[1 : n_params + 1]
    hessian = means[n_params + 1 :].reshape(n_params, n_params)

    def quadratic_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        grad_delta = hessian @ (params - origin)
        return loss + (grad + grad_delta / 2) @ (params - origin), grad + grad_delta

    return quadratic_loss


def _estimate_prior(
    margin: Column, positives: DataFrame, described: DataFrame
) -> float:
    """Estimate the class prior from the score threshold that 90% of trusted documents pass.

    Nearly all documents above it are positive, so the prior is the ratio of the corpus pass rate
    to the trusted pass rate. The estimate is reduced by its standard error, because
    overestimating the prior would force the model to accept low-quality documents.
    """
    threshold = positives.agg(F.percentile_approx(margin, _PRIOR_QUANTILE)).first()[0]
    aggs = F.avg((margin >= threshold).cast("double")), F.count("*")
    (trusted_rate, count), (corpus_rate, _) = (
        positives.agg(*aggs).first(),
        described.agg(*aggs).first(),
    )
    return min(corpus_rate / trusted_rate, 1.0) * (1 - (_PRIOR_QUANTILE / count) ** 0.5)


def _margin(params: list[float]) -> Column:
    return sum(
        (F.col(name) * weight for name, weight in zip(FEATURES, params)),
        F.lit(params[-1]),
    )


def _compute_text_features(texts: pa.Array) -> pa.Array:
    """Compute ``FEATURES`` as fractions of each text's bytes or words, smoothed for short texts."""
    data, offsets = binary_to_numpy(texts)
    class_lookup = bytearray(256)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        for byte in class_bytes:
            class_lookup[byte] = class_id
    class_ids = np.frombuffer(data.tobytes().translate(class_lookup), np.uint8)
    words = split_words(texts)
    row_idx = arrays.parent_indices(words.offsets)

    def count_per_row(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))

    byte_counts = [
        count_per_row(class_ids == i + 1, offsets) for i in range(len(_BYTE_CLASSES))
    ]
    byte_counts.append(
        np.diff(offsets)
        - np.diff(arrays.lengths_to_offsets(words.lengths + 1)[words.offsets])
    )
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        row_idx[1:] == row_idx[:-1]
    )
    # Sort by row and then by hash so that duplicate trigrams within a text are adjacent.
    trigram_starts = np.flatnonzero(row_idx[2:] == row_idx[:-2])
    hashes = (arrays.hash_ngrams(words.hashes, 3)[trigram_starts] >> 24).view(np.int64)
    trigram_keys = np.sort(row_idx[trigram_starts] << 40 | hashes)
    repeats = np.bincount(
        trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 40,
        minlength=len(texts),
    )
    word_counts = [
        count_per_row(words.lengths <= 3, words.offsets),
        count_per_row(is_adjacent_repeat, words.offsets),
        repeats,
    ]
    ratios = [total / (np.diff(offsets) + _PRIOR_BYTES) for total in byte_counts]
    ratios += [total / (np.diff(words.offsets) + _PRIOR_WORDS) for total in word_counts]
    return pa.StructArray.from_arrays(ratios, FEATURES)
