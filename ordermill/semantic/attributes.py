"""Attributes and filters. Attributes are qualified as `table.column` because `country` exists in multiple tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from ordermill.sources.schemas import DIM_COUNTRY, FACT, GOLD_TABLES, column_names

ORDER_COUNTRY = f"{DIM_COUNTRY}.country"

# Fact table attributes derived at query time rather than stored.
CALCULATED_ATTRIBUTES = {
    "hour_of_day": "hour(invoice_ts)",
    "week_start": "trunc(invoice_date, 'week')",
}


def split_attribute(attribute: str) -> tuple[str, str]:
    """Validate an attribute and return its table and column names."""
    table, _, column = attribute.partition(".")
    if table in GOLD_TABLES and (
        column in column_names(table)
        or (table == FACT and column in CALCULATED_ATTRIBUTES)
    ):
        return table, column
    raise ValueError(
        f"Unknown attribute {attribute!r}; write table.column with a table from {GOLD_TABLES}"
    )


def attribute_column(attribute: str) -> str:
    """Return the `table__column` alias used when an attribute is added to fact rows."""
    return "__".join(split_attribute(attribute))


def from_own_table(attribute: str) -> Column:
    """Return the attribute's column in its source table, aliased using `attribute_column`."""
    return col(split_attribute(attribute)[1]).alias(attribute_column(attribute))


def matches_filters(filters: Iterable[tuple[str, object]]) -> Column:
    """Combine attribute filters with AND. Each condition is a value, a collection of values or a predicate function."""

    def build_predicate(column: Column, condition: object) -> Column:
        if callable(condition):
            return condition(column)
        values = (
            list(condition)
            if isinstance(condition, (list, tuple, set, frozenset))
            else [condition]
        )
        in_values = column.isin(*(value for value in values if value is not None))
        return in_values | column.isNull() if None in values else in_values

    predicates = [
        build_predicate(col(attribute_column(attribute)), condition)
        for attribute, condition in filters
    ]
    return (
        reduce(lambda left, right: left & right, predicates)
        if predicates
        else lit(True)
    )
