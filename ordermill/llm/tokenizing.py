"""Corpus tokenization with a per-worker word cache that avoids re-encoding repeated words.

Texts are split only at the pre-tokenizer's own boundaries, so the token ids match those from encoding whole texts.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordermill.llm.ragged import Ragged
from ordermill.llm.tasks import block_slices, cached_between_partitions, release_memory

_MEMO_BYTES = 16 << 20
_WORDS_PER_CALL = 2000
# Pre-tokenizer regex of CLIP-style tokenizers. It drops whitespace and separates letters, digits and symbols.
_SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# Latin-1 letters, whose category, composition and lowercasing are stable across Unicode versions.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file. The content is serialized with the job, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable bytes keep their code point; others start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _get_stage_steps(definition: dict, stage: str, members: str) -> list[dict]:
    return (
        definition[stage].get(members, [definition[stage]])
        if definition.get(stage)
        else []
    )


def splits_on_word_boundaries(definition: dict) -> bool:
    """Return whether the tokenizer is known to split text at every boundary that `_word_starts` finds."""

    def is_byte_level(step: dict, use_regex: bool) -> bool:
        return (
            step["type"] == "ByteLevel"
            and not step["add_prefix_space"]
            and step.get("use_regex", True) == use_regex
        )

    normalizers = _get_stage_steps(definition, "normalizer", "normalizers")
    match _get_stage_steps(definition, "pre_tokenizer", "pretokenizers"):
        case [only_step]:
            is_compatible = is_byte_level(only_step, True) and not normalizers
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            last_step,
        ]:
            is_word_local = all(
                step in ({"type": "NFC"}, {"type": "Lowercase"}, _WHITESPACE_NORMALIZER)
                for step in normalizers
            )
            is_compatible = (
                pattern == _SPACELESS_PATTERN
                and is_byte_level(last_step, False)
                and is_word_local
            )
        case _:
            is_compatible = False
    added_tokens = definition.get("added_tokens", [])
    contents = Ragged.of_bytes(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    has_no_flags = not any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word", "normalized")
    )
    has_word_tokens = any(
        _PLAIN_WORD.fullmatch(token["content"]) or token["content"].isspace()
        for token in added_tokens
    )
    return (
        is_compatible
        and has_no_flags
        and not has_word_tokens
        and len(_word_starts(contents)) == len(added_tokens)
    )


def make_plain_word_pretokenizer(definition: dict) -> Callable[[str], str | None]:
    """Build a fast-path pre-tokenizer for words of Latin-1 letters, which returns None for any other word.

    Most uncached words qualify, and the tokenizer's normalizer and regex are more expensive than its model.
    """
    if not splits_on_word_boundaries(definition):
        return lambda word: None
    byte_to_char = {byte: char for char, byte in byte_alphabet().items()}
    if len(_get_stage_steps(definition, "pre_tokenizer", "pretokenizers")) > 1:
        byte_to_char[ord(" ")] = None
    normalize = (
        str.lower
        if {"type": "Lowercase"}
        in _get_stage_steps(definition, "normalizer", "normalizers")
        else str
    )
    return lambda word: _PLAIN_WORD.fullmatch(word) and normalize(word).encode().decode(
        "latin-1"
    ).translate(byte_to_char)


def _word_starts(texts: Ragged) -> np.ndarray:
    """Return the byte offsets where words start.

    A word starts at the beginning of a text, at a space or newline after non-whitespace, or at ".", "," or "!"
    after an ASCII letter.
    """
    padded = np.concatenate(
        [np.zeros(2, np.uint8), texts.values, np.zeros(1, np.uint8)]
    )
    prev2 = padded[:-2]
    prev = padded[1:-1]
    byte = padded[2:]
    # In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these four.
    may_be_space = (prev2 == 0xC2) | (prev2 == 0x80) | (prev2 == 0x81) | (prev2 == 0x9A)
    after_non_space = (prev > 0x20) & ~((prev >= 0x80) & may_be_space)
    after_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    is_start = ((byte == ord(" ")) | (byte == ord("\n"))) & after_non_space
    is_start |= (
        (byte == ord(".")) | (byte == ord(",")) | (byte == ord("!"))
    ) & after_letter
    is_start[texts.offsets] = True
    return np.flatnonzero(is_start[:-1])


class WordEncoder:
    """Encodes blocks of texts with `encode_words`, keeping the most frequently used words in a bounded cache."""

    def __init__(
        self, encode_words: Callable[[list[str]], Ragged], word_by_word: bool
    ) -> None:
        self._encode_words = encode_words
        self._word_by_word = word_by_word
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null texts produce no tokens."""
        if not self._word_by_word:
            return self._encode_words(texts.fill_null("").to_pylist())
        data = Ragged.of_bytes(texts)
        offsets = np.append(_word_starts(data), len(data.values))
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data.values)
        )
        dict_encoded = words.dictionary_encode()
        ids = Ragged.of_lists(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return Ragged(ids.values, ids.offsets[np.searchsorted(offsets, data.offsets)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        matches = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = self._encode_words(
            new_words.to_numpy(zero_copy_only=False).tolist()
        ).to_lists()
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        ids = self._known_ids.take(cache_indices)
        if self._known_words.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            most_used = np.argsort(self._uses, kind="stable")[
                len(self._uses) // 2 + 1 :
            ]
            self._known_words, self._known_ids = self._known_words.take(
                most_used
            ), self._known_ids.take(most_used)
            self._uses = self._uses[most_used] // 2
        return ids


@cached_between_partitions
def library_encoder(definition: str) -> WordEncoder:
    """Return the worker's cached `tokenizers`-backed encoder, which adds no special tokens and never truncates."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config = json.loads(definition)
    del config["model"]
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    release_memory()
    pretokenize = make_plain_word_pretokenizer(config)
    tokenize = tokenizer.model.tokenize

    def encode_batch(words: list[str]) -> Ragged:
        pretokens = list(map(pretokenize, words))
        fallback_words = [
            word
            for word, pretoken in zip(words, pretokens, strict=True)
            if not pretoken
        ]
        encoded = iter(
            tokenizer.encode_batch_fast(fallback_words, add_special_tokens=False)
        )
        return Ragged.of_ids(
            [
                [token.id for token in tokenize(word)] if word else next(encoded).ids
                for word in pretokens
            ]
        )

    def encode_words(words: list[str]) -> Ragged:
        batch_starts = range(0, len(words) + 1, _WORDS_PER_CALL)
        return Ragged.stack(
            [
                encode_batch(words[start : start + _WORDS_PER_CALL])
                for start in batch_starts
            ]
        )

    return WordEncoder(encode_words, splits_on_word_boundaries(config))


@dataclass(frozen=True)
class TokenPool:
    """A group of consecutive tokenized documents from one partition."""

    doc_ids: pa.Array
    tokens: Ragged


def iter_token_pools(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int, pool_tokens: int
) -> Iterator[TokenPool]:
    """Tokenize batches of (id, text), append `end_id` to each document, and yield the documents in pools.

    A pool ends at the first document boundary at or after `pool_tokens`, so pools depend only on row order.
    """
    doc_ids, tokens, remaining = [], [], pool_tokens
    for batch in batches:
        ids, texts = batch.columns
        for block in block_slices(texts):
            pending_ids = ids[block]
            pending = (
                library_encoder(definition).encode(texts[block]).ending_with(end_id)
            )
            while len(pending):
                n_docs = min(
                    int(np.searchsorted(pending.offsets, remaining)), len(pending)
                )
                head, pending = pending.split_at(n_docs)
                doc_ids.append(pending_ids[:n_docs])
                tokens.append(
                    Ragged(
                        head.values.astype(np.min_scalar_type(head.values.max())),
                        head.offsets,
                    )
                )
                pending_ids = pending_ids[n_docs:]
                remaining = remaining - len(head.values)
                if remaining <= 0:
                    pool = TokenPool(pa.concat_arrays(doc_ids), Ragged.stack(tokens))
                    doc_ids, tokens, remaining = [], [], pool_tokens
                    yield pool
    if tokens:
        yield TokenPool(pa.concat_arrays(doc_ids), Ragged.stack(tokens))
