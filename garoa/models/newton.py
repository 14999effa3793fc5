"""Logistic regression for large tables using Newton's method, without caching.

MLlib caches every row as doubles for its dozens of passes, which exhausts executor memory,
especially with concurrent fits. With few features, a single scan can aggregate both the gradient
and the full Hessian, so a handful of scans of the stored table reach the same optimum.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_SCANS = 100
# Stop when the expected loss reduction per row falls below this. The final step is still applied,
# which squares the remaining error (quadratic convergence).
_CONVERGENCE_TOLERANCE = 1e-8
# Rows per matrix multiplication. Small enough to fit in the CPU cache and stay single-threaded.
_BATCH_ROWS = 400


def fit_logistic_weights(
    examples: DataFrame, row_count: int, rain_rows: int
) -> np.ndarray:
    """Return the intercept and weights that minimise total log loss plus half the squared L2 norm.

    ``examples`` has the label followed by the standardised features. The intercept is unpenalised.
    """
    penalty = np.append(0.0, np.ones(len(examples.columns) - 1))
    weights = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    best_loss = math.inf
    weights[0] = math.log(rain_rows / (row_count - rain_rows))
    for _ in range(_MAX_SCANS):
        candidate = weights - step
        loss, gradient, hessian = _compute_loss_and_derivatives(examples, candidate)
        loss = loss + penalty @ candidate**2 / 2
        gradient = gradient + penalty * candidate
        if loss > best_loss:
            step = step / 2
            continue
        weights = candidate
        best_loss = loss
        step = np.linalg.solve(hessian + np.diag(penalty), gradient)
        if gradient @ step / 2 <= _CONVERGENCE_TOLERANCE * row_count:
            return weights - step
    raise ArithmeticError(f"logistic regression did not converge in {_MAX_SCANS} scans")


def _compute_loss_and_derivatives(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log loss, gradient and Hessian at ``weights``, each summed over all rows."""
    num_weights = len(weights)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gradient = np.zeros(num_weights)
        hessian = np.zeros((num_weights, num_weights))
        for batch in batches:
            labels, *features = (column.to_numpy() for column in batch.columns)
            inputs = np.array([np.ones(len(labels)), *features])
            log_odds = np.einsum("f,fr->r", weights, inputs)
            probability = (1 + np.tanh(log_odds / 2)) / 2
            loss += (np.logaddexp(0, log_odds) - labels * log_odds).sum()
            gradient += np.einsum("fr,r->f", inputs, probability - labels)
            inputs *= np.sqrt(probability * (1 - probability))
            for start in range(0, len(labels), _BATCH_ROWS):
                chunk = inputs[:, start : start + _BATCH_ROWS]
                hessian += chunk @ chunk.T
        sums = np.concatenate([[loss], gradient, hessian.ravel()])
        yield pa.record_batch({"place": np.arange(len(sums)), "sum": sums})

    partial_sums_df = examples.mapInArrow(aggregate_partition, "place long, sum double")
    sums = np.array(
        sorted(partial_sums_df.groupBy("place").agg(F.sum("sum")).collect())
    )[:, 1]
    return (
        sums[0],
        sums[1 : num_weights + 1],
        sums[num_weights + 1 :].reshape(num_weights, num_weights),
    )
