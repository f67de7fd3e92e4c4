"""Directly addressable codes (DACs), based on Brisaboa, Ladra and Navarro (2013).

Each value is split into bit chunks, least significant first. Level 0 stores the first chunk of every value, level 1
the second chunk of values that need one, and so on. Every level except the last has a continuation bitmap and a
rank directory with the number of set bits before each bitmap block. A value's index in the next level is one
directory entry plus a popcount within one block, which allows random access without decoding other values.

Layout (little-endian): the number of levels and each level's chunk width and count, as 64-bit integers, followed
by each level's packed chunks, bitmap and rank directory.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from ordermill.llm.ragged import sliding_uint64

_BLOCK_BITS = 512
_RANK = np.dtype("<u4")
_BITMAP_COST = 1 + 8 * _RANK.itemsize / _BLOCK_BITS
_SLICE_SIZE = 1 << 16


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the per-level chunk widths that minimize the encoded size of `values`."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]
    best_by_bit = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        best_by_bit[low] = min(
            (
                counts_by_bit[low] * (high - low + _BITMAP_COST * (high < n_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_by_bit.items()
        )
    return best_by_bit[0][1]


def _pack_bits(values: np.ndarray, width: int) -> Iterator[bytes]:
    """Pack the lowest `width` bits of each value into a contiguous bit stream."""
    for start in range(0, len(values), _SLICE_SIZE):
        bits = np.unpackbits(
            values[start : start + _SLICE_SIZE].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        yield np.packbits(bits[:, :width], bitorder="little").tobytes()


def encode(values: np.ndarray) -> Iterator[bytes]:
    """Encode unsigned 32-bit integers, yielding the bytes incrementally. Supports fewer than 2**32 values."""
    values = values.astype("<u4")
    widths = find_optimal_widths(values)
    counts = [
        len(values),
        *(
            np.count_nonzero(values >= 1 << int(bits))
            for bits in np.cumsum(widths[:-1])
        ),
    ]
    yield np.array(
        [len(widths), *np.column_stack([widths, counts]).ravel()], "<i8"
    ).tobytes()
    for width in widths[:-1]:
        yield from _pack_bits(values, width)
        has_next_chunk = values >= 1 << width
        bitmap = np.packbits(
            np.pad(has_next_chunk, (0, -len(has_next_chunk) % _BLOCK_BITS)),
            bitorder="little",
        )
        block_popcounts = (
            np.bitwise_count(bitmap).reshape(-1, _BLOCK_BITS // 8).sum(axis=1)
        )
        yield bitmap.tobytes()
        yield (np.cumsum(block_popcounts) - block_popcounts).astype(_RANK).tobytes()
        values = values.compress(has_next_chunk) >> width
    yield from _pack_bits(values, widths[-1])


@dataclass(frozen=True)
class _Level:
    width: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class CodeReader:
    """Random-access reader that fetches only the bytes a range needs, using `read_at(n_bytes, position)`."""

    def __init__(self, read_at: Callable[[int, int], bytes], position: int = 0) -> None:
        self._read_at = read_at
        n_levels = int.from_bytes(read_at(8, position), "little")
        level_headers = (
            np.frombuffer(read_at(16 * n_levels, position + 8), "<i8")
            .reshape(-1, 2)
            .tolist()
        )
        position += 8 + 16 * n_levels
        self._levels = []
        for width, count in level_headers:
            n_blocks = -(-count // _BLOCK_BITS)
            bitmap_offset = position + -(-count * width // 8)
            directory_offset = bitmap_offset + n_blocks * _BLOCK_BITS // 8
            self._levels.append(
                _Level(width, position, bitmap_offset, directory_offset)
            )
            position = directory_offset + n_blocks * _RANK.itemsize

    def read(self, start: int, count: int) -> np.ndarray:
        """Decode `count` values starting at index `start`."""
        return self._read_from(0, start, count)

    def _read_from(self, depth: int, start: int, count: int) -> np.ndarray:
        if not count:
            return np.zeros(0, "<u4")
        level = self._levels[depth]
        start_bit = start * level.width
        data = self._bytes(level.chunks_at, start_bit, start_bit + count * level.width)
        bit_offsets = np.arange(
            start_bit % 8, start_bit % 8 + count * level.width, level.width
        )
        values = (
            sliding_uint64(data)[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
        ).astype("<u4")
        values &= (1 << level.width) - 1
        if depth + 1 < len(self._levels):
            block, bit_index = divmod(start, _BLOCK_BITS)
            bitmap = np.unpackbits(
                self._bytes(level.bitmap_at, start - bit_index, start + count),
                bitorder="little",
            )
            entry = self._read_at(
                _RANK.itemsize, level.directory_at + block * _RANK.itemsize
            )
            rank = int.from_bytes(entry, "little") + int(
                np.count_nonzero(bitmap[:bit_index])
            )
            continued_indices = np.flatnonzero(
                bitmap[bit_index : bit_index + count].view(bool)
            )
            values[continued_indices] |= (
                self._read_from(depth + 1, rank, len(continued_indices)) << level.width
            )
        return values

    def _bytes(self, position: int, start_bit: int, end_bit: int) -> np.ndarray:
        start_byte = start_bit // 8
        end_byte = -(-end_bit // 8)
        return np.frombuffer(
            self._read_at(end_byte - start_byte, position + start_byte), np.uint8
        )
