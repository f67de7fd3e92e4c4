"""Shared training utilities for model-based filters: bounded sampling of labelled rows and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

# Default maximum number of labelled documents used to train a model.
MAX_TRAINING_ROWS = 20_000


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return a predicate that selects a deterministic 20% holdout set, whose labels are used only for evaluation."""
    return crc32(col(id_col).cast("string").cast("binary")) % 5 == 0


def sample_labelled_rows(
    df: DataFrame,
    labels: DataFrame,
    label_col: str,
    value_col: str,
    id_col: str,
    max_rows: int,
) -> DataFrame:
    """Sample at most `max_rows` labelled rows by id hash and return their `id`, `label` (0 or 1) and `value`.

    Rows with a null id or label are dropped. Rows are deduplicated by id, keeping the maximum label and value.
    """
    values = df.select(col(id_col).alias("id"), col(value_col).alias("value"))
    binarized = labels.select(
        col(id_col).alias("id"),
        (col(label_col).cast("int") != 0).cast("int").alias("label"),
    )
    matched_labels = (
        binarized.dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(values, "id", "left_semi")
    )
    sampled_labels = matched_labels.orderBy(xxhash64("id"), "id").limit(max_rows)
    return (
        values.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("value").alias("value"))
    )


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    signed_features: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression and return its weights and regularized loss.

    The fit favors a positive margin for every row of `signed_features`. For pairwise ranking, a row is the
    preferred item's features minus the other's. For classification, it is an example's features, negated if the
    label is 0. Uses Newton's method, halving any step that would increase the loss.
    """

    def compute_loss(weights: np.ndarray) -> float:
        return float(
            np.logaddexp(0, -signed_features @ weights).sum()
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(100):
        error_prob = logistic(-signed_features @ weights)
        hessian = (
            signed_features.T * (error_prob * (1 - error_prob))
        ) @ signed_features + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, signed_features.T @ error_prob - penalty * weights
        )
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights, compute_loss(weights)
