"""Tests that skew-aware operators match simple single-machine reference implementations."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat, spark_partition_id

from ordermill.operators.components import connected_components
from ordermill.operators.cooccurrence import (
    find_frequent_items,
    find_frequent_itemsets,
    find_frequent_pairs,
)
from ordermill.operators.joins import (
    fits_broadcast,
    key_hash,
    lookup,
    null_safe_join,
    salted_join,
)
from ordermill.operators.sieves import apply_bloom_filter, bloom_anti_join
from ordermill.sources.tables import literal_frame
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (a third of the keys are 7, another third are null) and a lookup table."""
    key_expr = "case id % 3 when 0 then 7 when 1 then id % 100 end as key"
    lookup_df = literal_frame(
        spark,
        [(key, f"v{key}") for key in (None, *range(50))],
        "key bigint, value string",
    )
    return (
        spark.range(0, 24_000, numPartitions=24).selectExpr("id", key_expr),
        lookup_df,
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(skewed, as_if_large, how):
    skewed_df, lookup_df = skewed
    assert_same_rows(
        lookup(skewed_df, lookup_df, ["key"], how),
        null_safe_join(skewed_df, lookup_df, ["key"], how),
    )


def test_salted_lookup_spreads_hot_keys(skewed, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    skewed_df, lookup_df = skewed
    partition_sizes = (
        lookup(skewed_df, lookup_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 4000


def test_fits_broadcast_uses_measured_size(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100kb"})
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(100_000))
    assert not fits_broadcast(
        spark.range(100).withColumn("note", repeat(lit("x"), 2000))
    )


def reference_connected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return [(node, root) for node, root in roots.items() if node != root]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), max_size=30))
def test_connected_components_match_reference_on_small_graphs(spark, edges):
    assert_same_rows(
        connected_components(literal_frame(spark, edges, "a int, b int")),
        reference_connected_components(edges),
    )


def test_connected_components_handle_long_chains_and_high_degree_node(
    spark, as_if_large
):
    shuffled_nodes = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((999, node) for node in range(200, 400)),
    ]
    assert_same_rows(
        connected_components(literal_frame(spark, edges, "a int, b int")),
        reference_connected_components(edges),
    )


def random_baskets(sizes, products):
    rng = random.Random(0)
    return [
        sorted(rng.sample([f"é{number}" for number in range(products)], size))
        for size in sizes
    ]


def make_basket_items_df(spark, baskets):
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return literal_frame(spark, rows, "basket string, item string")


@pytest.mark.parametrize(("min_baskets", "stripe_length"), [(4, 2000), (4, 6), (1, 6)])
def test_pair_counts_are_exact_across_stripe_and_batch_boundaries(
    spark, configure, min_baskets, stripe_length
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    baskets = random_baskets(
        [40, 30, 20, 20, 12, 9, 7, *[1, 2, 3, 6] * 15], products=40
    )
    basket_items_df = make_basket_items_df(spark, baskets)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    assert_same_rows(
        find_frequent_pairs(
            basket_items_df,
            find_frequent_items(basket_items_df, min_baskets),
            min_baskets,
            stripe_length,
        ),
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_baskets],
    )


def test_full_catalog_basket_is_counted_without_enumerating_pairs(spark):
    products_df = spark.range(50_000).selectExpr(
        "id", "format_string('%05d', id) as item"
    )
    basket_items_df = products_df.selectExpr(
        "explode(array('everything', string(id div 2))) as basket", "item"
    )
    pairs_df = find_frequent_pairs(
        basket_items_df, find_frequent_items(basket_items_df, 2), 2
    )
    assert_same_rows(
        pairs_df,
        [(f"{number:05d}", f"{number + 1:05d}", 2) for number in range(0, 50_000, 2)],
    )


@pytest.mark.parametrize("stripe_length", [4, 2000])
def test_finds_frequent_itemsets_of_every_size(spark, as_if_large, stripe_length):
    baskets = random_baskets([8, 8, 1, *[3, 4, 6] * 8], products=8)
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 9)
        for itemset in combinations(basket, size)
    )
    assert_same_rows(
        find_frequent_itemsets(make_basket_items_df(spark, baskets), 5, stripe_length),
        [
            (list(itemset), count)
            for itemset, count in itemset_counts.items()
            if count >= 5
        ],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = {
        row.id
        for row in apply_bloom_filter(
            spark.range(20_000), spark.range(0, 20_000, 10), "id"
        ).collect()
    }
    assert matched_ids >= set(range(0, 20_000, 10)) and len(matched_ids) < 2100


def test_anti_join_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr("ordermill.operators.sieves.SIEVE_WORDS", 8)
    unmatched_df = bloom_anti_join(spark.range(1000), spark.range(0, 1000, 2), "id")
    assert sorted(row.id for row in unmatched_df.collect()) == list(range(1, 1000, 2))


def test_salted_join_preserves_columns_that_collide_with_internal_names(spark):
    colliding_columns = ["_salt", "_ways", "_hot_key", "_right_id"]
    df = spark.range(3).withColumns(dict.fromkeys(colliding_columns, lit("own")))
    hot_keys = {df.select(key_hash(["id"])).first()[0]: 0.5}
    assert_same_rows(
        salted_join(df, spark.range(2), ["id"], hot_keys),
        [(n, *["own"] * 4) for n in range(2)],
    )
