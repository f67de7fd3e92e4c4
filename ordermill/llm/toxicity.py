"""Toxicity classification based on compression distance.

Texts are split into short word windows, and each window is compressed with two Zstandard dictionaries, one trained
on toxic text and one on ordinary (non-toxic) text. Better compression with the toxic dictionary indicates toxicity.
Toxic and ordinary documents differ in very few words, so two measures reduce noise in the size difference:

- Each word is encoded as an 8-byte hash. Matches therefore cover whole words or phrases, never a substring that
  a toxic word happens to share with a harmless one.
- Each dictionary contains its class's discriminative words, followed by the words common to both classes in the
  same order. A window with no discriminative words compresses equally well with both.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from ordermill.functions.names import unique_column_name
from ordermill.llm.model_files import read_model, write_model
from ordermill.llm.ragged import Ragged, ragged_arange
from ordermill.llm.tasks import with_computed_column
from ordermill.llm.training import (
    MAX_TRAINING_ROWS,
    fit_logistic,
    sample_labelled_rows,
    logistic,
)
from ordermill.llm.words import hash_words, word_spans
from ordermill.sources.scratch import materialize, scratch_scope

WINDOW_WORDS = 24

_COMMON_WORDS = 256
# Minimum document count, in-class document rate and lift over the other class for a word to be discriminative.
_MIN_DOCUMENTS = 3
_MIN_SHARE = 0.005
_MIN_LIFT = 20
# Log-likelihood ratio required for significance, set high because so many words are tested.
_MIN_SURPRISE = 12.0
# Candidate thresholds for calibration: the minimum bytes saved for a window to count.
_THRESHOLDS = tuple(range(1, 9))
# Words of zero padding around a window. Zstandard stores incompressible frames raw and skips matches in the last bytes.
_MARGIN_WORDS = 3


def _hash_lowercase_words(texts: pa.Array) -> Ragged:
    """Hash the lowercased words of each text, treating ASCII, Latin-1 and general punctuation as delimiters."""
    data = Ragged.of_bytes(pc.utf8_lower(texts))
    byte = data.values
    in_word = (
        (byte >= 0x80)
        | ((byte >= ord("a")) & (byte <= ord("z")))
        | ((byte >= ord("0")) & (byte <= ord("9")))
    )
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(byte == lead_byte)[:, None] + np.arange(width)] = False
    return hash_words(data, *word_spans(data, in_word))


def _compressed_lengths(frames: np.ndarray, dictionary: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=4,
        window_log=17,
        hash_log=17,
        chain_log=16,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, frames)), np.int64, len(frames))


@dataclass(frozen=True)
class Dictionaries:
    """The raw contents of the toxic and ordinary Zstandard dictionaries, and the window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int = WINDOW_WORDS

    def savings(self, texts: pa.Array) -> Ragged:
        """Return the bytes saved by the toxic dictionary relative to the ordinary one, per window of each text."""
        words = _hash_lowercase_words(texts)
        windows = ragged_arange(-(-words.lengths // self.window_words))
        window_index, word_index = np.divmod(
            ragged_arange(words.lengths).values, self.window_words
        )
        frames = np.zeros(
            (len(windows.values), self.window_words + 2 * _MARGIN_WORDS), "<u8"
        )
        frames[
            np.repeat(windows.offsets[:-1], words.lengths) + window_index,
            _MARGIN_WORDS + word_index,
        ] = words.values
        bytes_saved = _compressed_lengths(frames, self.ordinary) - _compressed_lengths(
            frames, self.toxic
        )
        return Ragged(bytes_saved, windows.offsets)


def _savings_features(savings: Ragged, threshold: int) -> np.ndarray:
    """Build per-text features: an intercept, and log1p of the total and per-window mean bytes saved.

    Savings below `threshold` count as zero.
    """
    total = savings.sums(np.where(savings.values >= threshold, savings.values, 0))
    return np.column_stack(
        [
            np.ones(len(total)),
            np.log1p(total),
            np.log1p(total / np.maximum(savings.lengths, 1)),
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, a per-window savings threshold and logistic regression weights."""

    dictionaries: Dictionaries
    window_threshold: int
    weights: tuple[float, ...]

    def probabilities(self, texts: pa.Array) -> pa.Array:
        features = _savings_features(
            self.dictionaries.savings(texts), self.window_threshold
        )
        return pa.array(logistic((features * self.weights).sum(axis=1)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        content = {
            "toxic": self.dictionaries.toxic.hex(),
            "ordinary": self.dictionaries.ordinary.hex(),
            "window_words": self.dictionaries.window_words,
            "window_threshold": self.window_threshold,
            "weights": self.weights,
        }
        write_model(spark, path, "toxicity model", content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        content = read_model(spark, path, "toxicity model")
        toxic = bytes.fromhex(content["toxic"])
        ordinary = bytes.fromhex(content["ordinary"])
        dictionaries = Dictionaries(toxic, ordinary, content["window_words"])
        return cls(dictionaries, content["window_threshold"], tuple(content["weights"]))


def _distinct_word_hashes(texts: pa.Array) -> pa.Array:
    words = _hash_lowercase_words(texts).distinct()
    return Ragged(words.values.view(np.int64), words.offsets).to_lists()


def _train_dictionaries(
    examples: DataFrame, dictionary_words: int, window_words: int
) -> Dictionaries:
    count_exprs = count_if(col("label") == 1).alias("toxic"), count_if(
        col("label") == 0
    ).alias("ordinary")
    class_sizes = examples.agg(*count_exprs).first()
    tokenized = with_computed_column(
        examples, "words", "array<long>", _distinct_word_hashes, "value"
    )
    doc_freqs = (
        tokenized.select("label", explode("words").alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
    )
    doc_freqs = materialize(
        doc_freqs.where(greatest("toxic", "ordinary") >= _MIN_DOCUMENTS)
    )

    def pack_top_words(doc_freq: Column, condition: Column, limit: int) -> bytes:
        top_rows = (
            doc_freqs.where(condition)
            .orderBy(doc_freq.desc(), "word")
            .limit(limit)
            .collect()
        )
        return np.array([row.word for row in reversed(top_rows)], "<i8").tobytes()

    def compute_llr_term(label: str) -> Column:
        expected = (
            (col("toxic") + col("ordinary"))
            * class_sizes[label]
            / max(sum(class_sizes), 1)
        )
        return when(col(label) > 0, col(label) * log(col(label) / expected)).otherwise(
            0.0
        )

    # No word is significant in a tiny training set, so relax the log-likelihood ratio (LLR) cutoff to keep the best.
    llr = compute_llr_term("toxic") + compute_llr_term("ordinary")
    min_llr = min(_MIN_SURPRISE, 0.7 * (doc_freqs.agg(F.max(llr)).first()[0] or 0.0))

    def is_discriminative(label: str, other: str) -> Column:
        rate = col(label) / max(class_sizes[label], 1)
        other_rate = (col(other) + 0.5) / (class_sizes[other] + 0.5)
        return (
            (llr >= min_llr) & (rate >= _MIN_SHARE) & (rate >= _MIN_LIFT * other_rate)
        )

    is_toxic = is_discriminative("toxic", "ordinary")
    is_ordinary = is_discriminative("ordinary", "toxic")
    common = pack_top_words(
        col("toxic") + col("ordinary"), ~is_toxic & ~is_ordinary, _COMMON_WORDS
    ) + bytes(16)
    toxic = pack_top_words(col("toxic"), is_toxic, dictionary_words)
    ordinary = pack_top_words(col("ordinary"), is_ordinary, dictionary_words)
    return Dictionaries(toxic + common, ordinary + common, window_words)


def _features_at_all_thresholds(
    dictionaries: Dictionaries, texts: pa.Array
) -> pa.Array:
    savings = dictionaries.savings(texts)
    matrix = np.hstack(
        [_savings_features(savings, threshold) for threshold in _THRESHOLDS]
    )
    return Ragged.of_lengths(
        matrix.ravel(), np.full(len(matrix), matrix.shape[1])
    ).to_lists()


def _calibrate(examples: DataFrame, dictionaries: Dictionaries) -> ToxicityModel:
    """Fit a logistic regression for each window threshold and return the model with the lowest loss."""
    kernel = partial(_features_at_all_thresholds, dictionaries)
    featurized = with_computed_column(
        examples, "evidence", "array<double>", kernel, "value"
    ).select("label", "evidence")
    # Add an empty text as a negative example so that a model trained without labels flags nothing.
    rows = [(0, kernel(pa.array([""]))[0].as_py()), *sorted(featurized.collect())]
    signed_features = np.array(
        [np.multiply(features, 2 * label - 1) for label, features in rows]
    )
    fits = [
        fit_logistic(matrix, penalty=0.1)
        for matrix in np.hsplit(signed_features, len(_THRESHOLDS))
    ]
    best_index = min(range(len(fits)), key=lambda i: fits[i][1])
    return ToxicityModel(
        dictionaries, _THRESHOLDS[best_index], tuple(fits[best_index][0].tolist())
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    dictionary_words: int = 4096,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a toxicity model on at most `max_rows` labelled documents.

    Thresholds are calibrated on a third of the examples, using dictionaries trained on the rest. The final
    dictionaries are trained on all examples. Examples are deduplicated by label and text, and rows with a null id
    or label are dropped. If there are no toxic examples, every text scores below 0.5.
    """
    with scratch_scope():
        sample = sample_labelled_rows(
            docs, labels, label_col, text_col, id_col, max_rows
        )
        examples = materialize(sample.select("label", "value").distinct())
        is_calibration = pmod(xxhash64("value"), lit(3)) == 0
        train = partial(
            _train_dictionaries,
            dictionary_words=dictionary_words,
            window_words=window_words,
        )
        calibrated_model = _calibrate(
            examples.where(is_calibration), train(examples.where(~is_calibration))
        )
        return replace(calibrated_model, dictionaries=train(examples))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, which is 1 if `score >= threshold`.

    Runs in a single scan with no shuffle. Long texts are never truncated, and null or empty texts get the same
    score as any text with no toxic windows. Duplicate rows get identical scores. Existing `score` and `predicted`
    columns are replaced; all others pass through unchanged, including nulls. Empty input produces an empty result.
    """
    scored = with_computed_column(
        docs, "score", "double", model.probabilities, text_col
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, leaving the columns unchanged."""
    score_col = unique_column_name(docs, "score")
    scored = with_computed_column(
        docs, score_col, "double", model.probabilities, text_col
    )
    return scored.where(col(score_col) < threshold).drop(score_col)
