"""Exact Jaccard similarity self-join on documents' word shingles, using signature trees.

1. Documents with identical shingle sets are deduplicated to one representative.
2. `jaccard_routing` assigns candidate sets to shared buckets. Only their texts are shuffled.
3. Each bucket is split into slabs of bounded size. Each pair of slabs forms a tile, which one task joins using
   `signature_tree`. A pair of sets is evaluated only in the largest bucket they share.
4. Instead of emitting pairs, a tile outputs each member's link count and lowest reachable id. These results are
   merged into connected components.

Counting every link is quadratic in the size of a cluster of distinct near duplicates. Tiles distribute that work
evenly, and exact duplicates add nothing to it. Computing only components is cheaper: all slabs of an oversized
bucket are first compared with a single slab, then only sets outside its largest component are compared with the rest.
"""

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ordermill.llm.groups import with_group_totals
from ordermill.llm.jaccard_routing import (
    SET_KEY,
    assign_buckets,
    build_shingle_sets,
    compute_signatures,
)
from ordermill.llm.signature_tree import find_similar_pairs
from ordermill.operators.components import connected_components
from ordermill.operators.joins import lookup
from ordermill.operators.sieves import apply_bloom_filter, bloom_anti_join
from ordermill.sources.scratch import materialize, materialize_with_cleanup

SETS_PER_SLAB = 1024

# Slabs hold fewer long documents: each document is weighted as one set per this many shingles.
_SHINGLES_PER_SET = 512
# A bucket with more slabs than this is considered oversized.
_MAX_SLABS = 6
_MEMBER_COLUMNS = (*SET_KEY, "n_shingles", "copies", "doc_id", "text_hash")
_TILE_KEY = ("bucket", "low_slab", "high_slab")
_LINK_COLUMNS = (*SET_KEY, "doc_id", "reaches", "n_links")


def _assign_slabs(
    members: DataFrame, slab_sets: int, spare_crowds: bool = False
) -> DataFrame:
    """Return each set's `buckets`, largest first, with its assigned `slab` and the bucket's `n_slabs`.

    The first `n_open` slabs hold members flagged `is_open` and are compared with all slabs. The remaining slabs are
    not compared with each other. If `spare_crowds` is set, oversized buckets have only one open slab.
    """
    weight = ceil(col("n_shingles") / _SHINGLES_PER_SET)
    is_open = col("is_open")
    loads = {
        "open_load": (F.sum, weight * is_open.cast("int")),
        "other_load": (F.sum, weight * (~is_open).cast("int")),
    }
    with_totals = with_group_totals(
        materialize(members), ["bucket"], "set_id", n_sets=(F.sum, lit(1)), **loads
    )
    n_open, n_other = (least(ceil(col(load) / slab_sets), "n_sets") for load in loads)
    assignment = struct(
        "n_sets",
        "bucket",
        when(is_open, pmod("set_id", n_open))
        .otherwise(n_open + pmod("set_id", n_other))
        .alias("slab"),
        when((n_open > _MAX_SLABS) & spare_crowds, 1).otherwise(n_open).alias("n_open"),
        (n_open + n_other).alias("n_slabs"),
    )
    grouped = with_totals.where("n_sets > 1 and open_load > 0").groupBy(
        *_MEMBER_COLUMNS
    )
    return materialize(
        grouped.agg(sort_array(collect_list(assignment), asc=False).alias("buckets"))
    )


def _build_tiles(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per set and tile, with the set's text, `slab` and `larger_buckets`."""
    join_keys = ["doc_id", "text_hash"]
    joined = (
        apply_bloom_filter(texts, assignments, "doc_id")
        .dropDuplicates(join_keys)
        .join(assignments, join_keys)
    )
    exploded = joined.select("*", posexplode("buckets").alias("place", "visit"))
    slab = col("visit.slab")
    other_slab = col("other_slab")
    n_tiles = when(slab < col("visit.n_open"), col("visit.n_slabs")).otherwise(
        col("visit.n_open")
    )
    return exploded.withColumn(
        "other_slab", explode(sequence(lit(0), n_tiles - 1))
    ).select(
        "visit.bucket",
        least(slab, other_slab).alias("low_slab"),
        greatest(slab, other_slab).alias("high_slab"),
        slab.alias("slab"),
        F.slice("buckets.bucket", 1, col("place")).alias("larger_buckets"),
        *SET_KEY,
        "doc_id",
        "copies",
        "text",
    )


def _candidate_pair_mask(
    tile: pa.Table, is_low: np.ndarray, is_high: np.ndarray
) -> np.ndarray:
    """Return a symmetric mask of the pairs to evaluate: those that span the tile's slabs and share no larger bucket."""
    is_candidate = np.outer(is_low, is_high) | np.outer(is_high, is_low)
    np.fill_diagonal(is_candidate, False)
    rows_by_bucket = defaultdict(list)
    for row, buckets in enumerate(tile["larger_buckets"].to_numpy()):
        for bucket in buckets.tolist():
            rows_by_bucket[bucket].append(row)
    for rows in rows_by_bucket.values():
        if len(rows) > 1:
            is_outside_bucket = np.ones(len(tile), bool)
            is_outside_bucket[rows] = False
            is_candidate[rows] &= is_outside_bucket
    return is_candidate


def _min_component_ids(adjacency: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the lowest id in each row's connected component, given a symmetric adjacency matrix."""
    min_ids = doc_ids.copy()
    visited = ~adjacency.any(axis=1)
    for root in np.argsort(doc_ids):
        frontier = [] if visited[root] else [root]
        while len(frontier):
            min_ids[frontier], visited[frontier] = doc_ids[root], True
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & ~visited)
    return min_ids


def _join_tile(tile: pa.Table, n: int, threshold: Fraction) -> pa.Table:
    is_low, is_high = (
        tile["slab"].to_numpy() == tile[side].to_numpy()
        for side in ("low_slab", "high_slab")
    )
    is_candidate = _candidate_pair_mask(tile, is_low, is_high)
    adjacency = np.zeros_like(is_candidate)
    if len(active := np.flatnonzero(is_candidate.any(axis=1))):
        sets = build_shingle_sets(tile["text"].take(active).combine_chunks(), n)
        for left, right in find_similar_pairs(
            sets,
            *(np.flatnonzero(side[active]) for side in (is_low, is_high)),
            threshold,
        ):
            adjacency[active[left], active[right]] = True
        adjacency = (adjacency | adjacency.T) & is_candidate
    component_ids = _min_component_ids(adjacency, tile["doc_id"].to_numpy())
    n_links = np.einsum("ij,j->i", adjacency, tile["copies"].to_numpy())
    return pa.table(
        [*tile.select([*SET_KEY, "doc_id"]).columns, component_ids, n_links],
        _LINK_COLUMNS,
    ).filter(n_links > 0)


def _join_tiles(tiles: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, n, threshold)

    schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
    return materialize(tiles.groupBy(*_TILE_KEY).applyInArrow(join_tile, schema))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _mark_outside_largest_component(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Set `is_open` for members outside the largest component of their bucket."""
    labeled = materialize(_with_component(members, components))
    sizes = labeled.groupBy("bucket", "component_id").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("main")
    )
    return lookup(labeled, largest, ["bucket"]).withColumn(
        "is_open", col("component_id") != col("main")
    )


def link_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    slab_sets: int = SETS_PER_SLAB,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (lowest id in its connected component) and `n_links`.

    Each document is represented by its distinct `n`-word shingles, split on ASCII whitespace, with A-Z lowercased
    and compared by 64-bit hash. A text with fewer than `n` words forms one shingle; long texts are not truncated.
    Two documents are linked if their Jaccard similarity is at least `threshold`, in exact arithmetic, so pairs at
    the threshold are included. Null, empty and blank texts have no shingles or links. Duplicate rows are preserved
    and linked to each other, and rows that share an id share a component. Rows with a null id are dropped. Other
    columns are ignored regardless of name. Empty input produces an empty result.

    Args:
        count_links: If False, omit `n_links`, which makes the cost roughly linear for huge near-duplicate clusters.
        slab_sets: Approximate number of sets on each side of a tile. Bounds task memory without affecting results.
    """
    if n < 1 or slab_sets < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n and slab_sets must be positive, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    projected = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    texts = projected.dropna(subset="doc_id").withColumn("text_hash", xxhash64("text"))
    signatures = materialize(compute_signatures(texts, n, exact_threshold))
    representative = F.min(struct("doc_id", "text_hash")).alias("first")
    n_copies = count("*").alias("copies")
    grouped = (
        signatures.where("n_shingles > 0")
        .groupBy(*SET_KEY, "n_shingles")
        .agg(representative, n_copies)
    )
    sets = materialize(grouped.select(*SET_KEY, "n_shingles", "copies", "first.*"))

    members = (
        assign_buckets(signatures).join(sets, "set_id").withColumn("is_open", lit(True))
    )
    assignments = _assign_slabs(members, slab_sets, spare_crowds=not count_links)
    links = _join_tiles(_build_tiles(texts, assignments), n, exact_threshold)
    duplicate_sets = sets.where("copies > 1").select(
        *SET_KEY, "doc_id", (col("copies") - 1).alias("n_links")
    )
    agg_exprs = F.min("doc_id").alias("first_id"), F.sum("n_links").alias("n_links")
    linked_sets = materialize(
        links.drop("reaches")
        .unionByName(duplicate_sets)
        .groupBy(*SET_KEY)
        .agg(*agg_exprs)
    )
    doc_stats = materialize(
        lookup(
            signatures.select("doc_id", "n_shingles", *SET_KEY),
            linked_sets,
            SET_KEY,
            "left",
        )
    )

    edges = links.select("doc_id", "reaches").union(
        doc_stats.select("doc_id", "first_id").dropna()
    )
    components = connected_components(edges)
    oversized_buckets = (
        assignments.select(*_MEMBER_COLUMNS, inline("buckets"))
        .where("n_open < n_slabs")
        .select(*_MEMBER_COLUMNS, "bucket")
    )
    if not count_links and not oversized_buckets.isEmpty():
        second_pass_assignments = _assign_slabs(
            _mark_outside_largest_component(oversized_buckets, components), slab_sets
        )
        second_pass_links = _join_tiles(
            _build_tiles(texts, second_pass_assignments), n, exact_threshold
        )
        components = connected_components(
            components.union(second_pass_links.select("doc_id", "reaches"))
        )
    n_links = [coalesce("n_links", lit(0)).alias("n_links")] if count_links else []
    return _with_component(doc_stats, components).select(
        "doc_id", "n_shingles", "component_id", *n_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows with the lowest id in each `link_near_duplicates` component, preserving all columns.

    Rows with a null id or no words are retained. Only the list of dropped ids remains in scratch space.
    """

    def find_ids_to_drop() -> DataFrame:
        linked = link_near_duplicates(
            docs, n, threshold, count_links=False, id_col=id_col, text_col=text_col
        )
        original_id = col("doc_id").cast(docs.schema[id_col].dataType).alias(id_col)
        return linked.where("component_id != doc_id").select(original_id)

    return bloom_anti_join(
        docs, materialize_with_cleanup(docs.sparkSession, find_ids_to_drop), id_col
    )
