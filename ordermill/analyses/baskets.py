"""Market basket analysis. A basket is the set of products sold on one invoice, with no size limit."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, isnotnull, lit, size

from ordermill.functions.numbers import ratio
from ordermill.operators.cooccurrence import (
    find_frequent_items,
    find_frequent_itemsets,
    find_frequent_pairs,
)
from ordermill.operators.joins import prepare_lookup
from ordermill.operators.staging import is_line_type
from ordermill.rules import SALE
from ordermill.sources.scratch import materialize


def get_basket_items(clean_lines: DataFrame) -> DataFrame:
    """Materialize the distinct (invoice, product) pairs from sale lines as `basket` and `item`."""
    sales = clean_lines.where(is_line_type(SALE) & isnotnull("invoice_no"))
    return materialize(
        sales.select("invoice_no", "stock_code").distinct().toDF("basket", "item")
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def product_pair_affinity(clean_lines: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Compute lift and confidence in both directions for product pairs found in at least `min_baskets` baskets."""
    basket_items = get_basket_items(clean_lines)
    items = find_frequent_items(basket_items, min_baskets)
    pairs = materialize(
        find_frequent_pairs(basket_items, items, min_baskets).toDF(
            "code_a", "code_b", "pair_baskets"
        )
    )
    join_counts_a, join_counts_b = (
        prepare_lookup(
            items.toDF(f"code_{side}", f"baskets_{side}"), [f"code_{side}"], pairs
        )
        for side in "ab"
    )
    observed = col("pair_baskets").cast("double") * _count_baskets(basket_items)
    expected = col("baskets_a").cast("double") * col("baskets_b")
    return join_counts_b(join_counts_a(pairs)).withColumns(
        {
            "confidence_a_to_b": ratio("pair_baskets", "baskets_a"),
            "confidence_b_to_a": ratio("pair_baskets", "baskets_b"),
            "lift": ratio(observed, expected),
        }
    )


def frequent_baskets(
    clean_lines: DataFrame,
    min_baskets: int = 20,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Find frequent itemsets of two or more products that meet both `min_baskets` and `min_support`."""
    basket_items = get_basket_items(clean_lines)
    total_baskets = _count_baskets(basket_items)
    return find_frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(min_support * total_baskets))
    ).select(
        array_join("itemset", "|").alias("stock_codes"),
        size("itemset").alias("set_size"),
        "baskets",
        ratio("baskets", lit(total_baskets)).alias("support"),
    )
