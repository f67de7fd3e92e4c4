"""Bradley-Terry quality classifier trained on pairwise preferences.

A document's strength is a linear function of its text features, and the log odds that one document is preferred
to another equal their difference in strength. Preferences determine only the ranking, so the classification
threshold is chosen separately, as a quantile of the strengths across the corpus.

    features_df = materialize(with_features(docs).drop("text"))
    ranked = with_strength(features_df, fit_ranker(features_df, preferences))
    scored = classify(ranked, strength_quantiles(ranked, [0.2])[0])
"""

import math
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    col,
    exp,
    explode,
    lit,
    when,
    xxhash64,
)

from ordermill.llm.model_files import read_model, write_model
from ordermill.llm.ragged import Ragged
from ordermill.llm.tasks import with_computed_column
from ordermill.llm.training import MAX_TRAINING_ROWS, fit_logistic, sample_labelled_rows
from ordermill.llm.words import hash_ngrams, hash_words, is_not_space, word_spans
from ordermill.sources.tables import literal_frame

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&@^~=+",
    "markup": "|<>{}[]\\",
    "line_breaks": "\n",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
    "log_word_length",
    "log_words",
)

# Smooths the denominator of each ratio so that very short texts do not get extreme feature values.
_SMOOTHING = 10
_QUANTILE_ERROR = 1e-4
_QUANTILE_STEPS = 1000


def _compute_block_features(texts: pa.Array) -> pa.Array:
    text_bytes = Ragged.of_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in text_bytes]
    ).reshape(-1, 256)
    starts, lengths = word_spans(text_bytes, is_not_space(text_bytes.values))
    words = hash_words(text_bytes, starts, lengths)
    trigrams = hash_ngrams(words, 3)
    n_bytes = text_bytes.lengths + 5 * _SMOOTHING
    n_words = words.lengths + _SMOOTHING
    features = {
        **{
            name: byte_counts[:, [*chars.encode()]].sum(axis=1) / n_bytes
            for name, chars in _CHARACTER_CLASSES.items()
        },
        "short_words": words.sums(lengths <= 3) / n_words,
        "long_words": words.sums(lengths >= 20) / n_words,
        "stuttered_words": words.sums(~words.run_starts()) / n_words,
        "repeated_words": (words.lengths - words.distinct().lengths) / n_words,
        "repeated_trigrams": (trigrams.lengths - trigrams.distinct().lengths) / n_words,
        "log_word_length": np.log((words.sums(lengths) + 5 * _SMOOTHING) / n_words),
        "log_words": np.log1p(words.lengths),
    }
    matrix = np.column_stack([features[name] for name in FEATURES]).astype(np.float32)
    return Ragged.of_lengths(
        matrix.ravel(), np.full(len(matrix), len(FEATURES))
    ).to_lists()


def with_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace `features`, the `FEATURES` vector of the untruncated text. Null text is treated as empty."""
    return with_computed_column(
        docs, "features", "array<float>", _compute_block_features, text_col
    )


def preferences_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    pairs_per_document: int = 2,
    id_col: str = "doc_id",
) -> DataFrame:
    """Build id pairs of a `winner` (label 1) and a `loser` (label 0) from at most `max_rows` labelled documents.

    Each majority-class document appears in `pairs_per_document` pairs, and minority-class documents are assigned
    round-robin. Returns no pairs if only one class is present.
    """
    sample = sorted(
        sample_labelled_rows(
            docs, labels, label_col, id_col, id_col, max_rows
        ).collect()
    )
    winners, losers = (
        [row.id for row in sample if row.label == label] for label in (1, 0)
    )
    indices = range(max(len(winners), len(losers)) if winners and losers else 0)
    pairs = [
        (winners[i % len(winners)], losers[(i + offset) % len(losers)])
        for i in indices
        for offset in range(pairs_per_document)
    ]
    id_type = docs.schema[id_col].dataType.simpleString()
    return literal_frame(docs.sparkSession, pairs, f"winner {id_type}, loser {id_type}")


def fit_ranker(
    features_df: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 2 * MAX_TRAINING_ROWS,
    penalty: float = 1.0,
    id_col: str = "doc_id",
) -> dict[str, float]:
    """Fit feature weights by logistic regression on the feature differences between each `winner` and `loser`.

    Uses at most `max_pairs` preferences, sampled by hash. Duplicate pairs count once per occurrence. Pairs with a
    null or unknown id are ignored, and all weights are 0 if no pairs remain.
    """
    pairs = preferences.select("winner", "loser").dropna()
    sample = pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser").limit(
        max_pairs
    )
    ids = sample.select(explode(array("winner", "loser")).alias("id"))
    matched_df = features_df.select(col(id_col).alias("id"), "features").join(
        broadcast(ids), "id", "left_semi"
    )
    features = dict(matched_df.groupBy("id").agg(F.max("features")).collect())
    examples = [
        (features[pos], features[neg])
        for pos, neg in sample.collect()
        if pos in features and neg in features
    ]
    if not examples:
        return dict.fromkeys(FEATURES, 0.0)
    feature_pairs = np.array(examples)
    differences = feature_pairs[:, 0] - feature_pairs[:, 1]
    # Clamp the scale so that a near-constant feature in the sample cannot get a weight that dominates the others.
    scale = np.maximum(np.sqrt((differences**2).mean(axis=0)), 0.02)
    weights, _ = fit_logistic(differences / scale, penalty)
    return dict(zip(FEATURES, (weights / scale).tolist(), strict=True))


def with_strength(features_df: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add or replace `strength`, the weighted sum of the features. Higher values indicate better quality."""
    terms = (
        weights[name] * col("features")[index].cast("double")
        for index, name in enumerate(FEATURES)
    )
    return features_df.withColumn("strength", sum(terms, lit(0.0)))


def strength_quantiles(
    ranked: DataFrame, probabilities: Sequence[float]
) -> list[float]:
    """Return approximate `strength` quantiles with a relative rank error of 1e-4, or zeros for empty input."""
    return ranked.approxQuantile("strength", list(probabilities), _QUANTILE_ERROR) or [
        0.0
    ] * len(probabilities)


def calibrated_threshold(
    ranked: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
) -> float:
    """Return the strength threshold that minimizes misclassifications on at most `max_rows` labelled documents.

    Candidates are the minimum strength and the midpoints between corpus quantiles at 0.1% steps, so the threshold
    can fall in a gap between the classes. Ties resolve to the median of the best candidates. If no document is
    labelled 0, the threshold lets all documents pass.
    """
    quantiles = np.array(
        strength_quantiles(ranked, np.linspace(0, 1, _QUANTILE_STEPS + 1).tolist())
    )
    thresholds = np.concatenate([quantiles[:1], (quantiles[:-1] + quantiles[1:]) / 2])
    sample = sample_labelled_rows(
        ranked, labels, label_col, "strength", id_col, max_rows
    ).collect()
    positives, negatives = (
        np.sort([row.value for row in sample if row.label == label]) for label in (1, 0)
    )
    errors = (
        np.searchsorted(positives, thresholds)
        + len(negatives)
        - np.searchsorted(negatives, thresholds)
    )
    best_indices = np.flatnonzero(errors == errors.min())
    return float(
        thresholds[best_indices[len(best_indices) // 2] if len(negatives) else 0]
    )


def classify(ranked: DataFrame, threshold: float, pass_score: float = 0.5) -> DataFrame:
    """Add a `score` in [0, 1] equal to `pass_score` at the threshold, and `predicted`, which is 1 at or above it.

    Near the threshold, the score's log odds track the strength. Further away they are damped, so scores preserve
    the ranking instead of saturating at 0 or 1. Every row is scored, including null and empty texts. Identical
    texts get the same score, and the threshold is inclusive. Existing columns with the output names are replaced,
    and all others pass through, including nulls. Empty input produces an empty result.
    """
    margin = asinh(col("strength") - threshold)
    score = when(margin == 0, pass_score).otherwise(
        1 / (1 + exp(math.log(1 / pass_score - 1) - margin))
    )
    return ranked.withColumn("score", score).withColumn(
        "predicted", (col("score") >= pass_score).cast("int")
    )


def save_ranker(
    spark: SparkSession, path: str, weights: dict[str, float], threshold: float
) -> None:
    """Write the weights and threshold to a new JSON file so that other corpora can be scored consistently."""
    write_model(
        spark, path, "quality ranker", {"weights": weights, "threshold": threshold}
    )


def load_ranker(spark: SparkSession, path: str) -> tuple[dict[str, float], float]:
    """Load the weights and threshold written by `save_ranker`."""
    model_data = read_model(spark, path, "quality ranker")
    return model_data["weights"], model_data["threshold"]
