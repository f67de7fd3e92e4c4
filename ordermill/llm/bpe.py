"""Byte-pair encoding (BPE) using a pair occurrence index, and the corresponding decoder.

Instead of merging one word at a time, a task concatenates the distinct new words in a block of its partition and
indexes the positions of every mergeable pair. Merges are applied in ascending rank order, each to all of its
positions at once, and the index is updated only for the pairs that a merge creates.

All words except plain ones go through the tokenizer file's own normalizer and pre-tokenizer, so character classes
follow the Unicode version that the vocabulary is used with elsewhere. Merging and decoding are implemented here.
"""

import heapq
import json
import re
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ordermill.llm.ragged import Ragged
from ordermill.llm.tasks import with_computed_column
from ordermill.llm.tokenizing import (
    WordEncoder,
    byte_alphabet,
    splits_on_word_boundaries,
    make_plain_word_pretokenizer,
    read_tokenizer_definition,
)

_NONE = -1
# Each active rank has a fixed cost per block, so use larger blocks than usual to amortize it.
_TEXT_BLOCK_SIZE = 4 << 20
# BPE model options that affect token ids and are not implemented here.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "byte_fallback",
    "ignore_merges",
)


class MergeTable:
    """BPE merge rules in rank order, each mapping a `left` and `right` token id to a `merged` id."""

    def __init__(self, merges: list[tuple[int, int, int]]) -> None:
        self.left, self.right, self.merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(self.left << 32 | self.right)
        last_rank_by_token = {
            merged: rank for rank, (_, _, merged) in enumerate(merges)
        }
        if any(
            last_rank_by_token.get(part, _NONE) > rank
            for rank, (*parts, _) in enumerate(merges)
            for part in parts
        ):
            raise ValueError(
                "A merge ranks before one that makes its parts, so ranks cannot be applied in order"
            )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if the pair has no merge rule."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)


class _PairIndex:
    """Candidate merge positions for each active rank. Entries invalidated by earlier merges are not removed."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks != _NONE)
        order = mergeable[np.argsort(ranks[mergeable])]
        ranks = ranks[order]
        bounds = np.flatnonzero(np.diff(ranks, prepend=_NONE, append=_NONE))
        for rank, rank_positions in zip(
            ranks[bounds[:-1]].tolist(), Ragged(positions[order], bounds), strict=True
        ):
            if rank not in self._positions:
                heapq.heappush(self._ranks, rank)
            self._positions.setdefault(rank, []).append(rank_positions)

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._ranks)
        return rank, np.concatenate(self._positions.pop(rank))


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Resolve overlaps in runs of a repeated symbol by selecting every other pair, starting from the left."""
    positions = np.sort(positions)
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def apply_merges(words: Ragged, merges: MergeTable) -> Ragged:
    """Apply merges to all words until no mergeable pair remains. Merges never cross word boundaries."""
    terminated = words.ending_with(_NONE)
    symbols = terminated.values
    all_positions = np.arange(len(symbols), dtype=np.int32)
    prev_pos = all_positions - 1
    next_pos = all_positions + 1
    index = _PairIndex()
    index.add(merges.ranks(symbols[:-1], symbols[1:]), all_positions[:-1])
    while index:
        rank, positions = index.pop_lowest()
        positions = positions[
            (symbols[positions] == merges.left[rank])
            & (symbols[next_pos[positions]] == merges.right[rank])
        ]
        if not len(positions):
            continue
        if merges.left[rank] == merges.right[rank]:
            positions = _select_non_overlapping_pairs(positions, next_pos)
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merges.merged[rank], _NONE
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        affected = pd.unique(np.concatenate([prev_pos[positions], positions]))
        affected = affected[symbols[affected] != _NONE]
        index.add(
            merges.ranks(symbols[affected], symbols[next_pos[affected]]), affected
        )
    return terminated.where(symbols != _NONE)


def _parse_definition(definition: str) -> dict:
    config = json.loads(definition)
    model = config["model"]
    is_byte_level = (config.get("decoder") or {}).get(
        "type"
    ) == "ByteLevel" and config.get("pre_tokenizer")
    flags = [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    ]
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
        or any(flags)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    return config


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordEncoder:
    config = _parse_definition(definition)
    vocabulary = config["model"]["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = MergeTable(
        [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
    )
    char_ids = np.array(
        [vocabulary.get(chr(code), _NONE) for code in range(0x200)], np.int32
    )
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    added_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
    )
    overrides = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
        "post_processor": None,
    }
    preprocessor = Tokenizer.from_str(json.dumps(config | overrides))
    normalize = (
        preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
    )
    pretokenize = preprocessor.pre_tokenizer.pre_tokenize_str
    pretokenize_plain = make_plain_word_pretokenizer(config)

    def encode_words(texts: list[str]) -> Ragged:
        words = []
        word_offsets = [0]
        added_ids_by_index = {}
        for text in texts:
            for part in added_pattern.split(text):
                if plain_word := pretokenize_plain(part):
                    words.append(plain_word)
                elif part in added_tokens:
                    added_ids_by_index[len(words)] = added_tokens[part]
                    words.append("\0")
                else:
                    words.extend(word for word, _ in pretokenize(normalize(part)))
            word_offsets.append(len(words))
        char_codes = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = Ragged.of_lengths(
            char_ids[char_codes], np.fromiter(map(len, words), np.int64)
        )
        symbols.values[symbols.offsets[list(added_ids_by_index)]] = list(
            added_ids_by_index.values()
        )
        merged = apply_merges(symbols, merges)
        return Ragged(merged.values, merged.offsets[word_offsets])

    return WordEncoder(encode_words, splits_on_word_boundaries(config))


@lru_cache(maxsize=1)
def _token_bytes(definition: str) -> pa.Array:
    """Build a lookup array from token id to bytes, with a trailing empty entry for unknown ids."""
    config = _parse_definition(definition)
    alphabet = byte_alphabet()
    vocabulary = config["model"]["vocab"] | {
        token["content"]: token["id"] for token in config["added_tokens"]
    }
    bytes_by_id = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        bytes_by_id[token_id] = (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )
    return pa.array(bytes_by_id, pa.large_binary())


def _encode_block(definition: str, texts: pa.Array) -> pa.Array:
    return _get_encoder(definition).encode(texts).to_lists()


def _decode_block(definition: str, id_lists: pa.Array) -> pa.Array:
    bytes_by_id = _token_bytes(definition)
    ids = id_lists.flatten().fill_null(_NONE).to_numpy()
    unknown_id = len(bytes_by_id) - 1
    tokens = Ragged.of_bytes(
        bytes_by_id.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    token_offsets = Ragged.of_lengths(
        ids, pc.list_value_length(id_lists).fill_null(0).to_numpy()
    ).offsets
    texts = Ragged(tokens.values, tokens.offsets[token_offsets])
    return pa.array(
        [text.tobytes().decode(errors="replace") for text in texts], pa.string()
    )


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Tokenize each text into `ids_col` without truncation, in a single scan with no shuffle.

    The ids match the tokenizers library with `add_special_tokens=False`. Special tokens that appear in the text
    are encoded as their ids. Null and empty texts produce no ids, and duplicate rows get identical ids. When pairs
    of equal rank overlap, the leftmost is merged. An existing `ids_col` is overwritten, and all other columns pass
    through, including nulls. Empty input produces an empty result.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    _parse_definition(definition)
    return with_computed_column(
        docs,
        ids_col,
        "array<int>",
        partial(_encode_block, definition),
        text_col,
        _TEXT_BLOCK_SIZE,
    )


def decode(
    df: DataFrame,
    tokenizer_file: str,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each array of token ids, including special tokens, and add or overwrite `text_col` with the result.

    Null and empty arrays decode to an empty string. Null and unknown ids are skipped, and invalid UTF-8 bytes
    become replacement characters.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    _parse_definition(definition)
    return with_computed_column(
        df, text_col, "string", partial(_decode_block, definition), ids_col, 1 << 19
    )
