"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

Each task packs its own partition in pools of a few thousand sequences. Pools of that size keep padding low
without a shuffle: documents are tokenized, packed and emitted in a single pass.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring

from ordermill.llm.tasks import BLOCK_SIZE, Batches, map_batches, release_memory
from ordermill.llm.tokenizing import (
    TokenPool,
    read_tokenizer_definition,
    iter_token_pools,
)

ID_BYTES = 4

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECE_SCHEMA = f"struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>"
_SEQUENCE_SCHEMA = (
    f"sequence_id long, n_tokens long, token_ids binary, pieces array<{_PIECE_SCHEMA}>"
)

# (document index in the pool, start offset in the document, length)
_Piece = tuple[int, int, int]


def balance_windows(
    sizes: Sequence[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most `n_windows` balanced windows and return (load, item indices) for each.

    Every item starts as its own partial partition. The two partitions with the largest spread between their
    heaviest and lightest window are merged, pairing heaviest with lightest, until one remains. A partition is a
    heap of only its non-empty windows, so a merge takes one step per window of the smaller partition.
    """
    queue = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, index, max_load, windows), (_, _, other_max_load, others) = heapq.heappop(
            queue
        ), heapq.heappop(queue)
        if len(windows) < len(others):
            windows, others = others, windows
        n_empty = min(n_windows - len(windows), len(others))
        lightest = [(0, [])] * n_empty + [
            heapq.heappop(windows) for _ in range(len(others) - n_empty)
        ]
        max_load = max(max_load, other_max_load)
        for (heavy, heavy_items), (light, light_items) in zip(
            sorted(others, reverse=True), lightest, strict=True
        ):
            heapq.heappush(windows, (heavy + light, light_items + heavy_items))
            max_load = max(max_load, heavy + light)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(queue, (min_load - max_load, index, max_load, windows))
    return queue[0][3] if queue else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into a small number of balanced windows within `capacity` and return each window's item indices.

    The window count starts at its lower bound and grows in doubling steps until no window overflows. A binary
    search then narrows it to a tolerance of about 0.1%.
    """

    def try_pack(n_windows: int) -> list[list[int]] | None:
        windows = balance_windows(sizes, n_windows)
        return (
            [items for _, items in windows]
            if all(load <= capacity for load, _ in windows)
            else None
        )

    if max(sizes, default=0) > capacity:
        raise ValueError(f"An item is larger than the capacity of {capacity}")
    high = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes), 1
    )
    low, step = high - 1, 1 + high // 128
    while (best_packing := try_pack(high)) is None:
        low, high, step = high, high + step, 2 * step
    while high - low > 1 + high // 1000:
        mid = (low + high) // 2
        if (candidate := try_pack(mid)) is None:
            low = mid
        else:
            high, best_packing = mid, candidate
    return best_packing


def _split_document(
    length: int, capacity: int, min_piece: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, length) for each piece. If the document exceeds `capacity`, its tail is repeatedly halved."""
    start = 0
    while start < length:
        remaining = length - start
        should_halve = length > capacity > remaining >= 2 * min_piece
        piece_length = remaining // 2 if should_halve else min(remaining, capacity)
        yield start, piece_length
        start += piece_length


def _plan_sequences(
    doc_lengths: list[int], capacity: int, min_piece: int
) -> list[list[_Piece]]:
    pieces = [
        (doc, *span)
        for doc, length in enumerate(doc_lengths)
        for span in _split_document(length, capacity, min_piece)
    ]
    partial = [piece for piece in pieces if piece[2] < capacity]
    packed = [
        sorted(partial[i] for i in indices)
        for indices in pack_windows([n for *_, n in partial], capacity)
    ]
    return [[piece] for piece in pieces if piece[2] == capacity] + packed


def _fill_sequences(
    pool: TokenPool,
    sequences: Sequence[list[_Piece]],
    first_id: int,
    capacity: int,
    pad_id: int,
) -> pa.RecordBatch:
    doc_lengths = pool.tokens.lengths
    doc_starts = pool.tokens.offsets
    token_ids = np.full((len(sequences), capacity), pad_id, "<u4")
    placements, n_tokens = [], []
    for row, sequence in zip(token_ids, sequences, strict=True):
        offset = 0
        for doc, start, length in sequence:
            row[offset : offset + length] = pool.tokens.values[
                doc_starts[doc] + start :
            ][:length]
            placements.append((doc, start, length, offset))
            offset += length
        n_tokens.append(offset)

    doc_indices, starts, lengths, offsets = np.array(placements, np.int64).T
    fields = [
        pool.doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_lengths[doc_indices],
        offsets,
    ]
    list_offsets = pa.array(accumulate(map(len, sequences), initial=0), pa.int32())
    rows = pa.Array.from_buffers(
        pa.binary(capacity * ID_BYTES), len(sequences), [None, pa.py_buffer(token_ids)]
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "n_tokens": pa.array(n_tokens, pa.int64()),
            "token_ids": rows.cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(
                list_offsets, pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
            ),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    min_piece: int = 16,
    pool_sequences: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences of `capacity` tokens.

    Returns one row per sequence: a unique `sequence_id`, `n_tokens` before padding, the padded `token_ids` as
    little-endian unsigned 32-bit integers, and its `pieces` in order. Each piece records its `doc_id`, its `start`
    in that document, its `length`, the document's token count (`doc_tokens`), and its `offset` in the sequence.

    Every token belongs to exactly one piece, and a document that fits in a sequence is never split. Null or empty
    text produces only `end_id`. Rows with null or duplicate ids are packed normally, with ties broken by id and
    text. Other columns are ignored, regardless of name. Empty input produces no sequences.

    Args:
        min_piece: Minimum piece length when halving the tail of an oversized document to fill the gaps left by
            unsplit documents. Set it to `capacity` to keep tails intact, at the cost of more padding.
        pool_sequences: Size of each token pool that is balanced together, measured in sequences.
    """
    if min(capacity, min_piece, pool_sequences) < 1:
        raise ValueError("capacity, min_piece and pool_sequences must be positive")
    tokenizer_definition = read_tokenizer_definition(tokenizer_file)
    batch_size = 1 + BLOCK_SIZE // (capacity * ID_BYTES)

    def pack_partition(batches: Batches) -> Batches:
        next_id = TaskContext.get().partitionId() << 32
        for pool in iter_token_pools(
            batches, tokenizer_definition, end_id, pool_sequences * capacity
        ):
            sequences = _plan_sequences(
                pool.tokens.lengths.tolist(), capacity, min_piece
            )
            for start in range(0, len(sequences), batch_size):
                yield _fill_sequences(
                    pool,
                    sequences[start : start + batch_size],
                    next_id + start,
                    capacity,
                    pad_id,
                )
            next_id += len(sequences)
            del pool
            release_memory()

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    # Sort for determinism, so a retried task produces the same sequences with the same ids.
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, _SEQUENCE_SCHEMA
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and its slice of `token_ids`."""
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    first_byte = col("offset") * ID_BYTES + 1
    n_bytes = col("length") * ID_BYTES
    tokens = substring("token_ids", first_byte.cast("int"), n_bytes.cast("int"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        tokens.alias("token_ids"),
    )
