"""Shared tokenizer and sample corpus fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from ordermill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from ordermill.llm.tokenizing import tokenizer_path
from ordermill.sources.tables import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    insulting,
    junk,
    prose,
    write_corpus,
)


@pytest.fixture(scope="session")
def byte_file():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_file():
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(byte_file, word_file):
    """Return a function that computes reference token IDs by encoding a full text with the tokenizers library."""
    tokenizers = {path: Tokenizer.from_file(path) for path in (byte_file, word_file)}
    return (
        lambda path, text: tokenizers[path]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.fixture(scope="session")
def labelled_texts():
    """Return (text, quality, toxic) tuples: 400 labelled examples followed by the unlabelled edge cases."""
    categories = [(insulting, 1, 1), (junk, 0, 0), *[(prose, 1, 0)] * 5]
    examples = [
        (generate(seed), quality, toxic)
        for seed in range(400)
        for generate, quality, toxic in [categories[seed % 7]]
    ]
    return examples + [(text, None, None) for text in EDGE_CASE_TEXTS]


@pytest.fixture(scope="session")
def corpus_texts(labelled_texts):
    return [text for text, _, _ in labelled_texts]


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory, labelled_texts, corpus_texts):
    label_rows = [
        (doc_id, quality, toxic)
        for doc_id, (_, quality, toxic) in enumerate(labelled_texts)
    ]
    labels = literal_frame(
        spark,
        [*label_rows, *label_rows[:5], (None, 0, 1), (-1, 0, 1)],
        "doc_id long, quality int, toxic int",
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=documents(spark, corpus_texts),
        labels=labels,
    )
