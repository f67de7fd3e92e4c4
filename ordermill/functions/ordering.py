"""Sort keys for selecting the top row per group with `min(struct(...))`.

Unlike a ranking window, this allows partial aggregation before the shuffle, so a skewed group costs no more
than many small ones. Structs compare field by field, ascending and with nulls first; these helpers
build the fields for other sort orders.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from ordermill.functions.dates import ntz_to_epoch_micros


def asc_nulls_last_fields(column: str) -> list[Column]:
    """Return struct fields that sort the column ascending, nulls last. The value field keeps the column's name."""
    return [isnull(column).alias(f"{column}_is_null"), col(column)]


def desc_timestamp_fields(column: str) -> list[Column]:
    """Return struct fields that sort a `timestamp_ntz` column descending, nulls last."""
    return [
        isnull(column).alias(f"{column}_is_null"),
        (-ntz_to_epoch_micros(col(column))).alias(f"{column}_age"),
    ]


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks whether the column has more than one distinct value, including null."""
    is_partially_null = count(column).between(1, count("*") - 1)
    return is_partially_null | ~F.min(column).eqNullSafe(F.max(column))
