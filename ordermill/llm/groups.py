"""Salted aggregation for skewed groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ordermill.functions.names import unique_column_name
from ordermill.operators.joins import null_safe_join, shuffle_partitions


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **totals: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Add group aggregates to each row, like a window aggregation that scales to groups of any size.

    Each entry in `totals` pairs an aggregate function with its input column. The function must be able to merge
    its own partial results, like `sum` or `min`. Groups are salted by a hash of the `salt_by` column, so only their
    partial aggregates end up in a single task. `rows` is read twice.
    """
    salt_col = unique_column_name(rows, "salt")
    salted = rows.withColumn(
        salt_col, pmod(xxhash64(salt_by), lit(shuffle_partitions(rows.sparkSession)))
    )
    subtotals = salted.groupBy(*keys, salt_col).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items())
    )
    window = Window.partitionBy(*keys)
    group_totals = subtotals.withColumns(
        {name: agg_fn(col(name)).over(window) for name, (agg_fn, _) in totals.items()}
    )
    return null_safe_join(salted, group_totals, [*keys, salt_col]).drop(salt_col)
