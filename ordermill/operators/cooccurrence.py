"""Exact item co-occurrence counts using the stripes pattern, which avoids shuffling a row per pair in a basket.

Each item emits one stripe per basket: the items that sort after it, as four-byte IDs. Stripes are partitioned by
item and counted within each task, which returns only the partners that can still reach the minimum support.

The total size of a basket's stripes is quadratic in its item count. But a frequent pair needs `min_support`
baskets, so each item can skip its `min_support - 1` largest and still find all its frequent partners in the rest.
The skipped baskets are then checked for the few remaining candidate pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from ordermill.functions.numbers import null_to_zero
from ordermill.operators.joins import lookup, prepare_lookup
from ordermill.operators.ranking import running_totals, top_k
from ordermill.sources.scratch import materialize

_PAIR_COLUMNS = ["item", "partner"]
# About one Arrow batch: co-locating more of an item's stripes would not improve pruning.
_STRIPES_PER_SALT = 10_000


def find_frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the items that occur in at least `min_support` baskets, with their support count as `item_baskets`."""
    counts = basket_items.groupBy("item").agg(count("*").alias("item_baskets"))
    return materialize(counts.where(col("item_baskets") >= min_support))


def _find_large_baskets(basket_items: DataFrame, stripe_length: int) -> DataFrame:
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    return materialize(sizes.where(col("size") > stripe_length))


def find_frequent_pairs(
    basket_items: DataFrame,
    items: DataFrame,
    min_support: int,
    stripe_length: int = 2000,
) -> DataFrame:
    """Return the frequent pairs, where `item` sorts before `partner`, with their support count as `baskets`.

    Args:
        basket_items: Materialized, distinct rows of `basket` and a string `item`.
        items: The output of `find_frequent_items` for those rows.
        min_support: The minimum number of baskets that must contain a pair.
        stripe_length: A basket with more items counts as large. It affects performance only, never the result.
    """
    large_baskets = _find_large_baskets(basket_items, stripe_length)
    ranked = running_totals(items, ["item"], {"number": lit(1)})
    item_index = materialize(ranked.withColumn("number", col("number").cast("int")))
    postings = lookup(basket_items, item_index, ["item"])

    def decode_pairs(counts: DataFrame) -> DataFrame:
        pairs = encoded = materialize(
            counts.withColumnsRenamed(
                {side: f"{side}_number" for side in _PAIR_COLUMNS}
            )
        )
        for side in _PAIR_COLUMNS:
            names = item_index.select("number", "item").toDF(f"{side}_number", side)
            pairs = pairs.transform(prepare_lookup(names, [f"{side}_number"], encoded))
        return pairs.select(*_PAIR_COLUMNS, "baskets")

    if large_baskets.isEmpty():
        counts = _count_stripes(_build_whole_stripes(postings), min_support)
        return decode_pairs(counts.where(col("baskets") >= min_support))

    large_postings = materialize(lookup(postings, large_baskets, ["basket"]))
    largest_first = [desc("size"), "basket"]
    skipped = materialize(
        top_k(large_postings, largest_first, min_support - 1, within=["item"]).select(
            "item", "basket"
        )
    )
    stripes = _build_whole_stripes(
        lookup(postings, large_baskets, ["basket"], "anti")
    ).unionByName(
        _build_split_stripes(
            large_postings,
            large_postings.join(skipped, ["item", "basket"], "anti"),
            stripe_length,
        )
    )
    candidates = materialize(decode_pairs(_count_stripes(stripes, min_support)))
    skipped_counts = (
        lookup(candidates.select(*_PAIR_COLUMNS), skipped, ["item"])
        .join(
            large_postings.select(col("item").alias("partner"), "basket"),
            ["partner", "basket"],
            "semi",
        )
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    return (
        candidates.join(skipped_counts, _PAIR_COLUMNS, "left")
        .select(
            *_PAIR_COLUMNS, (col("baskets") + null_to_zero("count")).alias("baskets")
        )
        .where(col("baskets") >= min_support)
    )


def _build_whole_stripes(postings: DataFrame) -> DataFrame:
    """Build one stripe per item and basket, for baskets that are not large."""
    sorted_items = sort_array(collect_list(struct("number", "item_baskets")))
    baskets = postings.groupBy("basket").agg(sorted_items.alias("all"))
    return baskets.select(
        col("all.number").alias("items"), posexplode("all").alias("position", "own")
    ).select(
        col("own.number").alias("item"),
        "own.item_baskets",
        lit(True).alias("is_whole"),
        F.slice("items", col("position") + 2, size("items")).alias("partners"),
    )


def _build_split_stripes(
    large_postings: DataFrame, selected_postings: DataFrame, stripe_length: int
) -> DataFrame:
    """Build stripes for the selected items of large baskets, in chunks of about `stripe_length`."""
    n_chunks = ceil(col("size") / stripe_length)
    chunk_items = materialize(
        large_postings.groupBy(
            "basket", pmod(xxhash64("item"), n_chunks).alias("piece")
        ).agg(collect_list("number").alias("items"))
    )
    exploded = materialize(
        selected_postings.withColumn(
            "piece", explode(sequence(lit(0).cast("bigint"), n_chunks - 1))
        )
    )
    return lookup(exploded, chunk_items, ["basket", "piece"]).select(
        col("number").alias("item"),
        "item_baskets",
        lit(False).alias("is_whole"),
        F.filter("items", lambda partner: partner > col("number")).alias("partners"),
    )


def _count_stripes(stripes: DataFrame, min_support: int) -> DataFrame:
    """Count the pairs in the stripes. Counts are exact for globally frequent pairs and a lower bound for the rest.

    Each Arrow batch is counted independently, and prunes a pair only if it could not reach `min_support` even with
    all the item's other baskets. That holds for any partitioning, so hot items are salted across many tasks.
    """

    # A nested function is serialized by value, so executors do not need this package installed.
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch["item"].dictionary_encode()
            partners = batch["partners"].flatten().dictionary_encode()
            item_ids = items.indices.to_numpy().astype(np.int64)
            width = max(len(partners.dictionary), 1)
            pair_item_ids = np.repeat(
                item_ids, batch["partners"].value_lengths().to_numpy()
            )
            pair_ids, counts = np.unique(
                pair_item_ids * width + partners.indices.to_numpy(), return_counts=True
            )

            remaining_baskets = np.zeros(len(items.dictionary), dtype=np.int64)
            remaining_baskets[item_ids] = batch["item_baskets"].to_numpy()
            np.subtract.at(
                remaining_baskets,
                item_ids,
                batch["is_whole"].to_numpy(zero_copy_only=False),
            )
            is_candidate = counts + remaining_baskets[pair_ids // width] >= min_support
            item, partner = np.divmod(pair_ids[is_candidate], width)
            columns = [
                items.dictionary.take(item),
                partners.dictionary.take(partner),
                pa.array(counts[is_candidate]),
            ]
            yield pa.record_batch(columns, names=["item", "partner", "baskets"])

    salt = spark_partition_id() % ceil(col("item_baskets") / _STRIPES_PER_SALT)
    partitioned = (
        stripes.withColumn("salt", salt)
        .repartition("item", "salt")
        .drop("salt")
        .sortWithinPartitions("item")
    )
    partial_counts = partitioned.mapInArrow(
        count_batches, "item int, partner int, baskets bigint"
    )
    return partial_counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, stripe_length: int = 2000
) -> DataFrame:
    """Return every sorted `itemset` of two or more items that reaches `min_support`, with its support as `baskets`.

    Itemsets grow by one item per iteration. Each occurrence carries the basket's later items that extend it to another
    frequent itemset, and identical occurrences merge into one weighted row, so no itemset is confined to one task.
    Baskets over `stripe_length` items are never collected into an array: their items are joined to the frequent pairs.
    """
    pairs = find_frequent_pairs(
        basket_items,
        find_frequent_items(basket_items, min_support),
        min_support,
        stripe_length,
    )
    frequent = materialize(
        pairs.select(
            array("item").alias("prefix"), col("partner").alias("last"), "baskets"
        )
    )
    paired_items = frequent.select(
        explode(array_append("prefix", col("last"))).alias("item")
    ).distinct()
    large_baskets = _find_large_baskets(basket_items, stripe_length).select("basket")
    small_baskets = (
        lookup(basket_items, paired_items, ["item"], "semi")
        .transform(prepare_lookup(large_baskets, ["basket"], basket_items, "anti"))
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("tail"))
        .select(
            array().cast("array<string>").alias("prefix"),
            "tail",
            lit(1).alias("baskets"),
        )
    )
    extended = _extend_prefixes(small_baskets)
    if not large_baskets.isEmpty():
        extended = extended.unionByName(
            _build_initial_occurrences(
                materialize(lookup(basket_items, large_baskets, ["basket"])), frequent
            )
        )
    all_frequent = frequent
    while not frequent.isEmpty():
        extensions = frequent.groupBy("prefix").agg(
            collect_list("last").alias("extensions")
        )
        occurrences = materialize(
            lookup(extended, extensions.where(size("extensions") > 1), ["prefix"])
            .select(
                "prefix", array_intersect("tail", "extensions").alias("tail"), "baskets"
            )
            .where(size("tail") > 1)
            .groupBy("prefix", "tail")
            .agg(F.sum("baskets").alias("baskets"))
        )
        extended = _extend_prefixes(occurrences)
        frequent = materialize(
            extended.select("prefix", explode("tail").alias("last"), "baskets")
            .groupBy("prefix", "last")
            .agg(F.sum("baskets").alias("baskets"))
            .where(col("baskets") >= min_support)
        )
        all_frequent = all_frequent.unionByName(frequent)
    return all_frequent.select(
        array_append("prefix", col("last")).alias("itemset"), "baskets"
    )


def _build_initial_occurrences(basket_items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build single-item occurrences, whose `tail` holds the item's later frequent partners in the same basket."""
    return (
        lookup(
            basket_items.select("basket", array("item").alias("prefix")),
            pairs.drop("baskets"),
            ["prefix"],
        )
        .join(
            basket_items.select("basket", col("item").alias("last")),
            ["basket", "last"],
            "semi",
        )
        .groupBy("basket", "prefix")
        .agg(sort_array(collect_list("last")).alias("tail"))
        .select("prefix", "tail", lit(1).alias("baskets"))
    )


def _extend_prefixes(occurrences: DataFrame) -> DataFrame:
    """Emit one row per tail item, appending it to the prefix and keeping the items after it as the new tail."""
    return occurrences.select("*", posexplode("tail").alias("position", "next")).select(
        array_append("prefix", col("next")).alias("prefix"),
        F.slice("tail", col("position") + 2, size("tail")).alias("tail"),
        "baskets",
    )
