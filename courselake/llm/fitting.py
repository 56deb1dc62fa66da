"""Utilities for fitting small models on bounded samples."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame, key_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows by hashing ``key_col``."""
    key_hash = F.pmod(F.xxhash64(key_col, F.lit(seed)), F.lit(2**53))
    # Pre-filter so that each task does not send up to max_rows rows to the final merge.
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash < min(fraction, 1.0) * 2**53)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    project_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
    steps: int = 400,
    rate: float = 0.2,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, constraining each update with ``project_fn``."""
    params = initial.astype(float)
    moment1 = np.zeros(len(initial))
    moment2 = np.zeros(len(initial))
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.95 * moment2 + 0.05 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-9)
        )
        params = project_fn(params - rate * (1 - step / steps) * direction)
    return params
