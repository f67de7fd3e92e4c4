"""Candidate generation for an exact Jaccard join. There are no false negatives, and most sets need no comparison.

Two sets with Jaccard similarity `t` differ in at most `d = size * (1 - t) / t` shingles, where `size` is the size
of the smaller set. The hash range is split into more than `d` parts, and a set's shingles in each part form one key.
Similar sets then differ in at most `d` keys, so they share one of their `d + 1` rarest (prefix filtering). A key
spans several shingles, so it stays selective even when individual shingles are common. Passages shared by many
documents produce frequent keys, which fall outside the prefix.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
)

from ordermill.llm.ragged import Ragged
from ordermill.llm.tasks import with_computed_column
from ordermill.llm.words import hash_ngrams, hash_words, is_not_space, mix64, word_spans
from ordermill.operators.joins import hot_keys, key_hash

# These two columns form a 128-bit fingerprint of a shingle set.
SET_KEY = ("set_id", "set_check")

_SIGNATURE_SCHEMA = """struct<
    n_shingles: long, set_id: long, set_check: long,
    probes: array<struct<size_class: long, spare: long, keys: array<long>>>
>"""
_MIN_PARTS = 48
_MAX_FREQUENCY = 2**62


def build_shingle_sets(texts: pa.Array, n: int) -> Ragged:
    """Return the sorted hashes of each text's distinct `n`-word shingles, with A-Z lowercased."""
    data = Ragged.of_bytes(pc.ascii_lower(texts))
    return hash_ngrams(
        hash_words(data, *word_spans(data, is_not_space(data.values))), n
    ).distinct()


def _size_class(sizes: np.ndarray) -> np.ndarray:
    """Return `ceil(log2(size))` for each size, or 0 for a size of 0."""
    return np.frexp(np.maximum(sizes, 1) - 1)[1].astype(np.int64)


def _build_probe(
    sets: Ragged, size_class: np.ndarray, threshold: Fraction
) -> pa.StructArray:
    """Build each set's keys for pairs whose smaller set is in `size_class`. `spare` is how many can be skipped."""

    def max_differences(size: np.ndarray) -> np.ndarray:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    n_parts = np.maximum(
        5 * (max_differences(1 << size_class) + 1) // 4 + 1, _MIN_PARTS
    ).astype(np.uint64)
    part_ids = Ragged(
        (sets.values >> 32) * np.repeat(n_parts, sets.lengths) >> 32, sets.offsets
    )
    is_part_start = part_ids.run_starts()
    part_hashes = np.add.reduceat(mix64(sets.values), np.flatnonzero(is_part_start))
    n_keys = sets.sums(is_part_start)
    n_skippable = (
        n_keys - max_differences(np.minimum(sets.lengths, 1 << size_class)) - 1
    )
    # Sets with too few non-empty parts might match only on empty ones, so they all get a shared empty-part key.
    is_sparse = (n_skippable < 0) & (n_keys > 0)
    keys = Ragged.of_lengths(
        np.insert(part_hashes, np.cumsum(n_keys)[is_sparse], 0), n_keys + is_sparse
    )
    class_keys = Ragged(
        keys.values.view(np.int64) + np.repeat(size_class, keys.lengths), keys.offsets
    )
    fields = {
        "size_class": size_class,
        "spare": np.maximum(n_skippable, 0),
        "keys": class_keys.to_lists(),
    }
    return pa.record_batch(fields).to_struct_array()


def _compute_block_signatures(n: int, threshold: Fraction, texts: pa.Array) -> pa.Array:
    sets = build_shingle_sets(texts, n)
    size_class = _size_class(sets.lengths)
    n_classes = (
        size_class
        - _size_class(-(-sets.lengths * threshold.numerator // threshold.denominator))
        + 1
    )
    n_probes = int(n_classes.max(initial=1))
    probes_by_step = [
        _build_probe(
            sets.where(np.repeat(step < n_classes, sets.lengths)),
            np.maximum(size_class - step, 0),
            threshold,
        )
        for step in range(n_probes)
    ]
    probes_by_text = pa.concat_arrays(probes_by_step).take(
        np.arange(n_probes * len(sets)).reshape(n_probes, -1).T.ravel()
    )
    fields = {
        "n_shingles": sets.lengths,
        "set_id": sets.sums(sets.values).view(np.int64),
        "set_check": sets.sums(mix64(sets.values)).view(np.int64),
        "probes": pa.ListArray.from_arrays(
            n_probes * np.arange(len(sets) + 1, dtype=np.int32), probes_by_text
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def compute_signatures(texts: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Replace the `text` column with `n_shingles`, the `SET_KEY` columns and `probes` for each candidate size class."""
    signatures = with_computed_column(
        texts,
        "signature",
        _SIGNATURE_SCHEMA,
        partial(_compute_block_signatures, n, threshold),
        "text",
    )
    return signatures.select(*texts.drop("text").columns, "signature.*")


def _find_shared_keys(signatures: DataFrame) -> DataFrame:
    """Return a row for each occurrence of a key shared by different sets, with its `frequency` and `bucket`.

    A key's bucket is its lowest `set_id`, so the many keys shared by two near duplicates map to a single bucket.
    Hot keys that would overload a task are not counted: they rank last anyway, and go to one bucket per size class.
    """
    keys = (
        signatures.select("set_id", inline("probes"))
        .withColumn("key", explode("keys"))
        .drop("keys")
    )
    hot_key_hashes = list(hot_keys(keys, ["key"]))
    is_hot_key = (
        key_hash(["key"]).isin(hot_key_hashes) if hot_key_hashes else lit(False)
    )
    key_window = Window.partitionBy("key")
    agg_exprs = {
        "frequency": count("*"),
        "bucket": F.min("set_id"),
        "last": F.max("set_id"),
    }
    counted = keys.where(~is_hot_key).withColumns(
        {name: expr.over(key_window) for name, expr in agg_exprs.items()}
    )
    uncounted = keys.where(is_hot_key).withColumns(
        {"frequency": lit(_MAX_FREQUENCY), "bucket": col("size_class")}
    )
    return (
        counted.where(col("bucket") != col("last")).drop("last").unionByName(uncounted)
    )


def assign_buckets(signatures: DataFrame) -> DataFrame:
    """Return distinct (`set_id`, `bucket`) rows such that any two similar sets share at least one bucket."""
    ranked_keys = sort_array(collect_set(struct("frequency", "key", "bucket")))
    probes = (
        _find_shared_keys(signatures)
        .groupBy("set_id", "size_class", "spare")
        .agg(ranked_keys.alias("ranked"))
    )
    prefix_buckets = F.slice(
        "ranked.bucket",
        1,
        greatest(F.size("ranked") - col("spare"), lit(0)).cast("int"),
    )
    return probes.select(
        "set_id", explode(array_distinct(prefix_buckets)).alias("bucket")
    ).distinct()
