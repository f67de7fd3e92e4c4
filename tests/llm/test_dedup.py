"""Tests for exact deduplication, boilerplate removal and near-duplicate detection against SQL and brute-force references."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from ordermill.llm import (
    jaccard_join,
    jaccard_routing,
    plain_sql,
    queries,
    signature_tree,
)
from ordermill.llm.boilerplate import drop_boilerplate, extract_host
from ordermill.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from ordermill.llm.groups import with_group_totals
from ordermill.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from ordermill.llm.ragged import Ragged
from ordermill.operators.joins import key_hash
from ordermill.sources.tables import literal_frame
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    prose,
    make_documents_df,
    split_words,
)


@pytest.mark.parametrize("inputs", ["typical_dir", "corpus_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.exact_copies, plain_sql.EXACT_DUPLICATES_SQL, id="copies"),
        pytest.param(
            queries.texts_without_boilerplate,
            plain_sql.TEXTS_WITHOUT_BOILERPLATE_SQL,
            id="lines",
        ),
        pytest.param(
            queries.near_duplicate_components,
            plain_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
            id="near",
        ),
    ],
)
def test_query_matches_reference_sql(spark, request, inputs, query, sql):
    data_dir = request.getfixturevalue(inputs)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_hash_collisions_do_not_merge_different_texts(spark, as_if_large):
    docs = documents(
        spark, ["ab", "cd", "ab", "cd", "ef", "xyz", "xyz", "alone", None, ""]
    )
    marked = (
        mark_exact_duplicates(docs, content_hash=F.length).orderBy("doc_id").collect()
    )
    assert [row.keep_id for row in marked] == [0, 1, 0, 1, 4, 5, 5, 7, 8, 8]
    assert [row.group_size for row in marked] == [2, 2, 2, 2, 1, 2, 2, 1, 2, 2]


def test_exact_dedup_handles_null_and_duplicate_ids_and_column_conflicts(spark):
    rows = [(None, "a"), (2, "a"), (2, "a"), (3, "a"), (None, "b")]
    docs = make_documents_df(spark, rows).withColumns(
        {"content_hash": lit("own"), "count": lit(0), "kept": lit("old")}
    )
    expected = [
        (None, 2, 4, False),
        (2, 2, 4, True),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (None, None, 1, True),
    ]
    assert_same_rows(
        mark_exact_duplicates(docs),
        [(doc_id, "own", 0, *rest) for doc_id, *rest in expected],
    )
    assert_same_rows(
        drop_exact_duplicates(docs),
        [(*row, "own", 0, "old") for row in rows if row[0] != 3],
    )
    assert mark_exact_duplicates(docs.limit(0)).isEmpty()


def test_boilerplate_threshold_applies_per_site(spark, as_if_large):
    long_menu = "\n".join(f"entry {i}" for i in range(3000))
    cases = [
        ("http://www.a.example/1", "menu\nnews one\n\nhalf", "news one\n\nhalf", 1),
        (
            "https://A.example/2",
            " menu\t\r\nhalf\n\nmenu\nrare\nrare\nrare",
            "half\n\nrare\nrare\nrare",
            2,
        ),
        ("http://a.example/3", "menu", "", 1),
        ("http://a.example/4", None, None, 0),
        ("http://b.example/1", "menu\nown", "menu\nown", 0),
        ("http://b.example/2", "", "", 0),
        (None, f"{long_menu}\nfirst", "first", 3000),
        ("not a url", long_menu, "", 3000),
        ("not a url", long_menu, "", 3000),
    ]
    pages = literal_frame(spark, [row[:2] for row in cases], "url string, text string")
    pages_with_conflicts = pages.withColumns(
        {"site": lit(1), "boilerplate": lit(2), "host": lit(3)}
    )
    cleaned = drop_boilerplate(
        pages_with_conflicts, extract_host("url"), max_share=0.5, min_pages=2
    )
    assert_same_rows(
        cleaned,
        [
            (url, expected_text, 1, 2, 3, n_dropped)
            for url, _, expected_text, n_dropped in cases
        ],
    )
    assert drop_boilerplate(pages.limit(0), extract_host("url")).isEmpty()


def test_group_totals_spread_skewed_key_across_partitions(spark, as_if_large):
    df = spark.range(1000).withColumn("key", lit(None).cast("int"))
    totals_df = with_group_totals(
        df, ["key"], "id", size=(F.sum, lit(1)), last=(F.max, col("id"))
    )
    partitions = (
        totals_df.groupBy("size", "last", spark_partition_id()).count().collect()
    )
    assert (
        {row[:2] for row in partitions} == {(1000, 999)}
        and sum(row[3] for row in partitions) == 1000
        and len(partitions) > 1
    )


def shingles(text, n):
    words = split_words(lowercase_ascii(text))
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def are_similar(left, right, threshold):
    return (
        bool(left and right)
        and Fraction(len(left & right), len(left | right)) >= threshold
    )


@pytest.mark.parametrize("n", [1, 3, 5])
def test_shingle_hashing_preserves_intersection_sizes(n):
    hashed = [
        set(row.tolist())
        for row in jaccard_routing.build_shingle_sets(pa.array(EDGE_CASE_TEXTS), n)
    ]
    unhashed = [shingles(text, n) for text in EDGE_CASE_TEXTS]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in unhashed] for b in unhashed
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.integers(1, 10),
    st.booleans(),
)
def test_signature_tree_matches_brute_force(sets, tenths, is_self_join):
    threshold = Fraction(tenths, 10)
    rows = np.arange(len(sets))
    left, right = (
        (rows, rows)
        if is_self_join
        else (rows[:1], rows[1:]) if tenths % 2 else (rows[::2], rows[1::2])
    )
    batches = signature_tree.find_similar_pairs(
        Ragged.of_ids(list(map(sorted, sets))), left, right, threshold
    )
    actual = sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
    expected = {
        tuple(sorted((a, b)))
        for a in left
        for b in right
        if are_similar(sets[a], sets[b], threshold)
    }
    assert actual == sorted((a, b) for a, b in expected if a != b)


def test_signature_tree_prunes_most_dissimilar_pairs(monkeypatch):
    comparison_counts = []
    original = signature_tree._may_be_similar
    monkeypatch.setattr(
        signature_tree,
        "_may_be_similar",
        lambda *args: comparison_counts.append(len(args[1])) or original(*args),
    )
    sets = Ragged.of_ids(
        [range(20 * (row % 500), 20 * (row % 500) + 20) for row in range(1000)]
    )
    rows = np.arange(1000)
    assert (
        sum(
            len(a)
            for a, _ in signature_tree.find_similar_pairs(
                sets, rows, rows, Fraction(4, 5)
            )
        )
        == 500
    )
    assert sum(comparison_counts) < 10_000


def generate_near_duplicates():
    """Generate successive edits around each size class, typo variants, texts sharing a long passage, and edge cases."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} and more"]
    for length in [3, 5, 8, 11, 12, 17, 19, 34, 36, 66, 70, 130, 140, 260, 520]:
        words = prose(length, length).split()
        for step in range(9):
            position = rng.choice([0, len(words), rng.randrange(len(words))])
            added = [f"new{step}"] * rng.randrange(2)
            words = [
                *words[:position],
                *added,
                *words[position + rng.randrange(2) :],
            ] or ["x"]
            texts.append(" ".join(words))
    base_words = prose("cloud", 90).split()
    texts += [
        " ".join(
            word if rng.random() > 0.012 else f"typo{variant}" for word in base_words
        )
        for variant in range(120)
    ]
    return texts + [
        f"{prose('passage', 80)} {prose(seed, seed % 14)}" for seed in range(1000, 1040)
    ]


def brute_force_links(texts, n, threshold):
    sets = [shingles(text, n) for text in texts]
    component, n_links = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        if min(len(sets[a]), len(sets[b])) >= threshold * max(
            len(sets[a]), len(sets[b])
        ):
            if are_similar(sets[a], sets[b], threshold):
                n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
                low, high = sorted((component[a], component[b]))
                component = [low if label == high else label for label in component]
    return [
        (doc_id, len(sets[doc_id]), component[doc_id], n_links[doc_id])
        for doc_id in range(len(sets))
    ]


@pytest.mark.parametrize(
    ("n", "threshold", "slab_sets"), [(3, "0.9", 16), (5, "0.8", 1024), (2, "0.4", 50)]
)
def test_jaccard_join_finds_each_link_once(spark, monkeypatch, n, threshold, slab_sets):
    def fake_hot_keys(keys, columns):
        frequent = (
            keys.groupBy(key_hash(columns).alias("hash"))
            .count()
            .where("count > 20 and hash % 2 = 0")
        )
        return [row.hash for row in frequent.collect()]

    monkeypatch.setattr(jaccard_routing, "hot_keys", fake_hot_keys)
    texts = generate_near_duplicates()
    linked = link_near_duplicates(
        documents(spark, texts), n, float(threshold), slab_sets
    )
    assert_same_rows(linked, brute_force_links(texts, n, Fraction(threshold)))


def test_components_stay_exact_when_large_buckets_skip_most_tiles(spark, monkeypatch):
    tile_row_counts = []
    join_tiles = jaccard_join._join_tiles

    def spy_join_tiles(tiles, *args):
        tile_row_counts.append(tiles.count())
        return join_tiles(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_join_tiles", spy_join_tiles)
    texts = generate_near_duplicates() + [
        f"{prose('crowd', 100)} ending{i}" for i in range(400)
    ]
    linked = link_near_duplicates(
        documents(spark, texts), 3, 0.9, count_links=False, slab_sets=4
    )
    assert_same_rows(
        linked, [row[:3] for row in brute_force_links(texts, 3, Fraction(9, 10))]
    )
    assert len(tile_row_counts) == 2 and sum(tile_row_counts) < 400 * 100 / 3


def test_near_dedup_handles_ties_null_and_duplicate_ids_and_column_conflicts(
    spark, as_if_large
):
    retained_rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (None, "a b c d"),
        (4, "a b c x y"),
        (5, None),
        (6, None),
        (8, "p"),
    ]
    dropped_rows = [(2, "A b c d e"), (9, "p"), (9, "q"), (10, "q")]
    conflicting_columns = {
        "component_id": lit(0),
        "sieve_bits": lit(1),
        "text_hash": lit(2),
    }
    docs = make_documents_df(spark, retained_rows + dropped_rows).withColumns(
        conflicting_columns
    )
    assert_same_rows(
        drop_near_duplicates(docs, n=1, threshold=0.8),
        [(*row, 0, 1, 2) for row in retained_rows],
    )
