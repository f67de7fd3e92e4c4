"""Signature trees for similarity joins over a bounded number of sets, avoiding an all-pairs comparison.

A leaf stores one set's token bitmap and size. An internal node stores the OR of its children's bitmaps and the
range of their sizes. The intersection of two nodes' bitmaps is an upper bound on the overlap of any two sets below
them, so both trees are traversed together and a node pair is pruned as soon as that bound is too small.

Every token that occurs in at least two sets gets its own bit, so the bound is exact at the leaves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from ordermill.llm.ragged import Ragged

_FAN_OUT = 4
_WORDS_PER_STEP = 1 << 18


@dataclass(frozen=True)
class _Level:
    """The nodes of one tree level. The children of node `i` start at index `_FAN_OUT * i` in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self), _FAN_OUT)
        min_sizes = np.minimum.reduceat(self.smallest, starts)
        max_sizes = np.maximum.reduceat(self.largest, starts)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, starts), min_sizes, max_sizes
        )


def _build_bitmaps(sets: Ragged) -> np.ndarray:
    _, tokens, token_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    shared = Ragged(tokens, sets.offsets).where(is_shared[tokens])
    bits = (np.cumsum(is_shared) - 1)[shared.values]
    bitmaps = np.zeros((len(sets), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        shared.owners() * bitmaps.shape[1] + (bits >> 6),
        1 << (bits & 63).view(np.uint64),
    )
    return bitmaps


def _may_be_similar(
    one: _Level, a: np.ndarray, other: _Level, b: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the node pairs whose Jaccard upper bound (max overlap / min union) meets `threshold`."""
    n_shared_bits = np.bitwise_count(one.bitmaps[a] & other.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(n_shared_bits, np.minimum(one.largest[a], other.largest[b]))
    union = (
        np.maximum(one.smallest[a], overlap)
        + np.maximum(other.smallest[b], overlap)
        - overlap
    )
    return threshold.denominator * overlap >= threshold.numerator * union


def find_similar_pairs(
    sets: Ragged, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all (`left`, `right`) row index pairs with a Jaccard similarity of at least `threshold`.

    Each set must be sorted and non-empty. In a self-join, each pair of distinct rows is yielded once.
    """
    is_self_join = np.array_equal(left, right)
    bitmaps = _build_bitmaps(sets)
    sizes = sets.lengths
    min_tokens = sets.values[sets.offsets[:-1]]
    # Similar sets tend to share their minimum token, so sorting by it keeps node bitmaps sparse.
    left, right = (
        rows[np.lexsort((sizes[rows], min_tokens[rows]))] for rows in (left, right)
    )
    levels = [
        tuple(_Level(bitmaps[rows], sizes[rows], sizes[rows]) for rows in (left, right))
    ]
    while max(map(len, levels[-1])) > 1:
        levels.append(tuple(level.parents() for level in levels[-1]))

    batch_size = max(_WORDS_PER_STEP // bitmaps.shape[1], 1)
    child_a, child_b = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        left_level, right_level = levels[height]
        is_candidate = _may_be_similar(left_level, a, right_level, b, threshold)
        a, b = a[is_candidate], b[is_candidate]
        if height == 0:
            is_distinct = left[a] != right[b]
            yield left[a[is_distinct]], right[b[is_distinct]]
            continue
        left_level, right_level = levels[height - 1]
        a = (_FAN_OUT * a[:, None] + child_a).ravel()
        b = (_FAN_OUT * b[:, None] + child_b).ravel()
        is_valid = (
            (a < len(left_level))
            & (b < len(right_level))
            & ((a <= b) | (not is_self_join))
        )
        a, b = a[is_valid], b[is_valid]
        for start in range(0, len(a), batch_size):
            stack.append(
                (
                    height - 1,
                    a[start : start + batch_size],
                    b[start : start + batch_size],
                )
            )
