"""Tests for tokenization, BPE, packing and the token store, compared with the tokenizers library on full texts."""

import hashlib
import json
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit
from tokenizers import Tokenizer

from ordermill.llm import addressable_codes, bpe, queries, tokenizing
from ordermill.llm.packing import (
    balance_windows,
    pack_windows,
    pack_documents,
    sequence_pieces,
)
from ordermill.llm.ragged import Ragged
from ordermill.llm.token_store import read_token_store, lookup_tokens, write_token_store
from ordermill.llm.tokenizing import (
    splits_on_word_boundaries,
    library_encoder,
    read_tokenizer_definition,
)
from ordermill.sources.tables import literal_frame
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, make_documents_df

FRAGMENTS = [
    *"aZé1.,!'s \n\t\r\x1c\x85\xa0\u1680\u2003\u205f\u3000\u0301Σ漢😀",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
tricky_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    max_size=20,
)


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=150)
@given(texts=tricky_texts)
@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(library_ids, name, texts):
    path = tokenizing.tokenizer_path(name)
    ids = library_encoder(read_tokenizer_definition(path)).encode(
        pa.array(texts, pa.string())
    )
    assert [row.tolist() for row in ids] == [library_ids(path, text) for text in texts]


def test_latin_character_encoding_matches_library(library_ids, byte_file, word_file):
    text = " ".join(
        f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x250)
    )
    for path in (byte_file, word_file):
        ids = library_encoder(read_tokenizer_definition(path)).encode(pa.array([text]))
        assert ids.values.tolist() == library_ids(path, text)


@settings(deadline=None)
@given(texts=tricky_texts)
def test_indexed_merges_match_library_ids(library_ids, byte_file, texts):
    ids = bpe._encode_block(
        read_tokenizer_definition(byte_file), pa.array(texts, pa.string())
    )
    assert ids.to_pylist() == [library_ids(byte_file, text) for text in texts]


def test_full_word_cache_does_not_change_ids(library_ids, byte_file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 3000)
    encoder = library_encoder(read_tokenizer_definition(byte_file))
    for text in map(prose, range(5)):
        assert encoder.encode(pa.array([text])).values.tolist() == library_ids(
            byte_file, text
        )


def test_other_tokenizers_fall_back_to_full_text_encoding(byte_file, word_file):
    assert all(
        splits_on_word_boundaries(json.loads(read_tokenizer_definition(path)))
        for path in (byte_file, word_file)
    )
    config = json.loads(read_tokenizer_definition(byte_file))
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two\nthree"
    definition = json.dumps(config)
    expected = Tokenizer.from_str(definition).encode(text).ids
    assert (
        library_encoder(definition).encode(pa.array([text])).values.tolist() == expected
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), max_size=12), max_size=6))
def test_batched_merges_match_sequential_merges(words):
    merges = [(0, 0, 2), (0, 1, 3), (3, 3, 4), (2, 2, 5), (1, 1, 6), (2, 3, 7)]

    def merge_sequentially(word):
        for left, right, merged_id in merges:
            for i in range(len(word)):
                if word[i : i + 2] == [left, right]:
                    return merge_sequentially([*word[:i], merged_id, *word[i + 2 :]])
        return word

    actual = bpe.apply_merges(Ragged.of_ids(words), bpe.MergeTable(merges))
    assert [word.tolist() for word in actual] == list(map(merge_sequentially, words))


def test_bpe_round_trip_matches_library_ids_and_preserves_text(
    spark, corpus_dir, corpus_texts, library_ids
):
    def digest(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    ids = [
        library_ids(tokenizing.tokenizer_path(queries.BYTE_TOKENIZER), text)
        for text in corpus_texts
    ]
    expected = [
        (i, len(tokens), digest(",".join(map(str, tokens))), digest(corpus_texts[i]))
        for i, tokens in enumerate(ids)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), expected)


def test_encode_overwrites_token_ids_and_preserves_other_columns(
    spark, byte_file, library_ids
):
    docs = make_documents_df(spark, [(None, "a b"), (1, None), (1, None)]).withColumn(
        "token_ids", lit("old")
    )
    expected = [
        (None, "a b", library_ids(byte_file, "a b")),
        (1, None, []),
        (1, None, []),
    ]
    assert_same_rows(bpe.encode(docs, byte_file), expected)
    assert bpe.decode(bpe.encode(docs.limit(0), byte_file), byte_file).isEmpty()


def test_decode_replaces_invalid_utf8_and_skips_unknown_ids(
    spark, byte_file, library_ids
):
    malformed_ids = [*library_ids(byte_file, "a😀")[:-1], 50256, 64]
    df = literal_frame(
        spark,
        [(malformed_ids,), ([64, None, -5, 999_999, 65],), ([],), (None,)],
        "token_ids array<int>",
    )
    expected_text = Tokenizer.from_file(byte_file).decode(
        malformed_ids, skip_special_tokens=False
    )
    assert_same_rows(
        bpe.decode(df, byte_file).select("text"),
        [(expected_text,), ("ab",), ("",), ("",)],
    )


def test_rejects_unsupported_tokenizers_and_unordered_merges(spark, word_file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), word_file)
    with pytest.raises(ValueError, match="order"):
        bpe.MergeTable([(2, 0, 3), (0, 1, 2)])


def test_differencing_produces_expected_partitions():
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_window_count_increases_when_differencing_exceeds_capacity():
    assert [len(pack_windows([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15)] == [
        2,
        3,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_packing_assigns_each_item_once_within_capacity(sizes):
    windows = pack_windows(sizes, 20)
    assert sorted(item for items in windows for item in items) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in items) <= 20 for items in windows)


def test_pieces_cover_documents_and_sequences_contiguously(
    spark, corpus_dir, corpus_texts, library_ids, byte_file
):
    ids = [[*library_ids(byte_file, text), 0] for text in corpus_texts]
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in queries.packed_sequences(spark, corpus_dir).collect():
        tokens = ids[piece.doc_id]
        assert piece.doc_tokens == len(tokens)
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(tokens[piece.start : piece.start + piece.length])
        )
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def sum_contiguous_spans(spans):
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == list(accumulate(lengths[:-1], initial=0))
        return sum(lengths)

    assert [
        sum_contiguous_spans(spans_by_doc[doc_id]) for doc_id in range(len(ids))
    ] == list(map(len, ids))
    assert max(map(sum_contiguous_spans, spans_by_sequence.values())) <= 1024
    assert all(
        len(spans_by_doc[doc_id]) == 1
        for doc_id, tokens in enumerate(ids)
        if len(tokens) <= 1024
    )


def test_padding_is_under_two_percent_for_typical_documents(spark, typical_dir):
    pieces = queries.packed_sequences(spark, typical_dir)
    n_tokens, n_sequences = pieces.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert n_tokens > 0.98 * 1024 * n_sequences


def test_sequences_are_padded_and_independent_of_row_order(
    spark, byte_file, library_ids
):
    rows = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (1, None),
        *((n, prose(n, n)) for n in range(2, 40)),
    ]

    def pack_rows(rows):
        docs = (
            make_documents_df(spark, rows)
            .coalesce(1)
            .withColumns({"pieces": lit(1), "sequence_id": lit(None)})
        )
        return pack_documents(
            docs,
            byte_file,
            capacity=32,
            end_id=7,
            pad_id=9,
            min_piece=4,
            pool_sequences=10,
        )

    sequences = pack_rows(rows).collect()
    assert sequences == pack_rows(rows[::-1]).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(row.n_tokens for row in sequences) == sum(
        len(library_ids(byte_file, text)) + 1 for _, text in rows
    )
    assert all(
        row.token_ids[4 * row.n_tokens :] == as_bytes([9] * (32 - row.n_tokens))
        for row in sequences
    )
    assert sequence_pieces(pack_rows([])).isEmpty()


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([0, 1, 511, 512, 513, 3000, 70_000]),
    st.integers(1, 32),
    st.data(),
)
def test_addressable_codes_round_trip_any_slice(seed, count, n_bits, data):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**n_bits, count) >> rng.integers(0, n_bits, count)
    encoded = b"".join(addressable_codes.encode(values))
    reader = addressable_codes.CodeReader(
        lambda n_bytes, offset: encoded[offset : offset + n_bytes]
    )
    start = data.draw(st.integers(0, count))
    length = data.draw(st.integers(0, count - start))
    assert np.array_equal(reader.read(0, count), values)
    assert np.array_equal(reader.read(start, length), values[start : start + length])


def test_token_lookup_reads_few_bytes_and_skewed_ids_average_under_two_bytes():
    ids = np.minimum(np.random.default_rng(0).zipf(1.2, 200_000), 49_000)
    encoded = b"".join(addressable_codes.encode(ids))
    read_sizes = []
    reader = addressable_codes.CodeReader(
        lambda n, offset: read_sizes.append(n) or encoded[offset : offset + n]
    )
    read_sizes.clear()
    position = int(np.flatnonzero(ids == 49_000)[-1])
    assert reader.read(position, 1).tolist() == [49_000]
    assert sum(read_sizes) < 400 and len(encoded) < 1.5 * len(ids)


def test_stored_tokens_read_back_in_doc_id_order(
    spark, as_if_large, corpus_dir, corpus_texts, library_ids, word_file
):
    ids = [[*library_ids(word_file, text), 1] for text in corpus_texts]
    starts = list(accumulate(map(len, ids), initial=0))
    expected = [
        (doc_id, starts[doc_id], len(tokens), zlib.crc32(as_bytes(tokens)))
        for doc_id, tokens in enumerate(ids)
    ]
    assert_same_rows(queries.stored_tokens(spark, corpus_dir), expected)


def test_sharded_store_supports_random_access(
    spark, as_if_large, tmp_path, library_ids, byte_file
):
    rows = [(3 * i - 20, text) for i, text in enumerate(EDGE_CASE_TEXTS[:-1])] + [
        (99, "twice"),
        (99, "twice"),
    ]
    docs = make_documents_df(spark, [(None, "left out"), *rows[::-1]]).withColumns(
        {"start": lit(5), "file": lit("x")}
    )
    store_dir = str(tmp_path / "token store")
    write_token_store(docs, store_dir, byte_file, end_id=1, shard_tokens=20)
    tokens = [token for _, text in rows for token in [*library_ids(byte_file, text), 1]]
    positions = [*range(len(tokens)), 7]
    lookup_df = literal_frame(
        spark,
        [(position,) for position in [*positions, -1, len(tokens), None]],
        "position long",
    )
    assert_same_rows(
        lookup_tokens(lookup_df, store_dir),
        [(position, tokens[position]) for position in positions],
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs, store_dir, byte_file, end_id=1)


def test_empty_store_is_readable_and_truncated_shard_raises(spark, tmp_path, byte_file):
    write_token_store(
        documents(spark, []), str(tmp_path / "empty"), byte_file, end_id=1
    )
    assert read_token_store(spark, str(tmp_path / "empty")).isEmpty()
    write_token_store(
        documents(spark, [prose(0)]), str(tmp_path / "cut"), byte_file, end_id=1
    )
    [shard] = (tmp_path / "cut").glob("*.dac")
    shard.write_bytes(shard.read_bytes()[:-3])
    with pytest.raises(PythonException, match="cut off"):
        read_token_store(spark, str(tmp_path / "cut")).collect()
