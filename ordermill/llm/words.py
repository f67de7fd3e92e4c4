"""Vectorized 64-bit hashing of words and word n-grams. Hashes are deterministic across machines."""

import numpy as np

from ordermill.llm.ragged import Ragged, ragged_arange, sliding_uint64

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + _STEP
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of all bytes except space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def word_spans(texts: Ragged, word_mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets of the runs in `word_mask`, grouped by text, and a flat array of their lengths."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), lengths


def hash_words(texts: Ragged, starts: Ragged, lengths: np.ndarray) -> Ragged:
    """Hash the full contents of each span returned by `word_spans`."""
    blocks = ragged_arange((lengths + 7) // 8)
    word_idx = blocks.owners()
    byte_offsets = 8 * blocks.values
    remaining = (lengths[word_idx] - byte_offsets).astype(np.uint64)
    data = sliding_uint64(texts.values)[starts.values[word_idx] + byte_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    return Ragged(blocks.sums(mix64(mix64(data) + remaining)), starts.offsets)


def hash_ngrams(words: Ragged, n: int) -> Ragged:
    """Hash every word n-gram. A text with at least one word but fewer than `n` yields a single n-gram."""
    padded = np.insert(words.values, np.repeat(words.offsets[1:], n - 1), 0)
    n_windows = max(len(padded) - n + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(n):
        hashes = mix64(hashes + padded[offset : offset + n_windows])
    ngrams = ragged_arange(np.maximum(words.lengths - n + 1, words.lengths > 0))
    text_starts = words.offsets[:-1] + (n - 1) * np.arange(len(words))
    return Ragged(
        hashes[np.repeat(text_starts, ngrams.lengths) + ngrams.values], ngrams.offsets
    )
