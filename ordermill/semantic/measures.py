"""Business measure definitions.

A measure is a formula over base aggregates of fact rows. Separating the two keeps every measure, including
custom ones, correct in subtotals and period-to-date calculations: base aggregates are recomputed for each
group, and ratios are calculated last.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nullif

from ordermill.functions.display import (
    percentage,
    pounds_and_pence,
    two_decimals,
    whole_number,
    whole_pounds,
)
from ordermill.functions.numbers import ratio


@dataclass(frozen=True, eq=False)
class BaseAggregate:
    """A single aggregate over the fact rows in a group.

    Attributes:
        value: Column or SQL expression over the fact table's columns, `customer_member` and `product_member`.
        where: Attribute filters that rows must match. These override the query's grouping or filters on the same
            attribute. Row-level security and date shifts from time calculations still apply.
    """

    value: Column | str
    where: Mapping[str, object] = field(default_factory=dict, kw_only=True)

    def column(self) -> Column:
        """Return `value` as a Column."""
        return expr(self.value) if isinstance(self.value, str) else self.value


class Sum(BaseAggregate):
    """Sum of non-null values, or null if there are none."""


class DistinctCount(BaseAggregate):
    """Exact count of distinct non-null values of a primitive type, or null if there are none."""


@dataclass(frozen=True, eq=False)
class Aggregate(BaseAggregate):
    """A custom aggregate, such as `Aggregate("unit_price", F.max)`.

    It cannot be computed incrementally by day, so period-to-date queries replicate each row into every group it belongs to.
    """

    function: Callable[[Column], Column]


def _identity(value: Column) -> Column:
    return value


@dataclass(frozen=True, eq=False)
class Measure:
    """A named metric computed from base aggregates.

    Attributes:
        name: Output column name.
        parts: Base aggregates that the measure depends on.
        formula: Computes the measure from one column per base aggregate.
        display: Report formatter from `ordermill.functions.display`.
    """

    name: str
    parts: tuple[BaseAggregate, ...]
    formula: Callable[..., Column] = _identity
    display: Callable[..., Column] = two_decimals

    def value(self, aliases: Mapping[BaseAggregate, str]) -> Column:
        """Build the measure expression, given the column alias of each base aggregate."""
        return self.formula(*self._inputs(aliases))

    def text(self, aliases: Mapping[BaseAggregate, str]) -> Column:
        """Format the measure for reports. Ratios are rounded from their exact numerator and denominator."""
        return (
            self.display(*self._inputs(aliases))
            if self.formula is ratio
            else self.display(self.value(aliases))
        )

    def _inputs(self, aliases: Mapping[BaseAggregate, str]) -> list[Column]:
        return [
            (
                nullif(aliases[agg], lit(0))
                if isinstance(agg, DistinctCount)
                else col(aliases[agg])
            )
            for agg in self.parts
        ]


_GUEST_FILTER = {"fct_sales.is_guest": True}
_IDENTIFIED_FILTER = {"fct_sales.is_guest": False}

NET = Sum("line_amount")
GROSS = Sum("gross_sales_amount")
CANCELLED = Sum("-cancellation_amount")
UNITS = Sum("units_sold")
GUEST_NET = Sum("line_amount", where=_GUEST_FILTER)
IDENTIFIED_NET = Sum("line_amount", where=_IDENTIFIED_FILTER)
INVOICES = DistinctCount("invoice_no")
CUSTOMERS = DistinctCount("customer_member", where=_IDENTIFIED_FILTER)
PRODUCTS = DistinctCount("product_member")

# Net sales include stock adjustments. Order and product counts include all line types. Returns do not reduce
# units sold, and guests are excluded from customer counts.
MEASURES = {
    measure.name: measure
    for measure in (
        Measure("net_sales", (NET,), display=whole_pounds),
        Measure("gross_sales", (GROSS,), display=whole_pounds),
        Measure("cancellations", (CANCELLED,), display=whole_pounds),
        Measure("cancellation_rate", (CANCELLED, GROSS), ratio, percentage),
        Measure("units_sold", (UNITS,), display=whole_number),
        Measure("orders", (INVOICES,), display=whole_number),
        Measure("avg_order_value", (NET, INVOICES), ratio, pounds_and_pence),
        Measure("customers", (CUSTOMERS,), display=whole_number),
        Measure("guest_revenue_share", (GUEST_NET, NET), ratio, percentage),
        Measure(
            "sales_per_customer", (IDENTIFIED_NET, CUSTOMERS), ratio, pounds_and_pence
        ),
        Measure("products_sold", (PRODUCTS,), display=whole_number),
    )
}


def resolve_measures(measures: Iterable[Measure | str] | None) -> list[Measure]:
    """Resolve measure names to `Measure` objects. None selects all of `MEASURES`."""
    requested = list(MEASURES if measures is None else measures)
    unknown = [
        name for name in requested if isinstance(name, str) and name not in MEASURES
    ]
    if unknown or not requested:
        raise ValueError(f"Expected measures from {list(MEASURES)}, got {unknown}")
    return [
        MEASURES[measure] if isinstance(measure, str) else measure
        for measure in requested
    ]


def assign_aggregate_aliases(measures: Iterable[Measure]) -> dict[BaseAggregate, str]:
    """Assign an internal column alias to each base aggregate. Aggregates shared by measures are computed once."""
    aggregates = dict.fromkeys(agg for measure in measures for agg in measure.parts)
    return {agg: f"_part_{index}" for index, agg in enumerate(aggregates)}


def suffix_aliases(
    aliases: Mapping[BaseAggregate, str], suffix: object
) -> dict[BaseAggregate, str]:
    """Append `suffix` to each alias, giving the column names that `pivot_periods` produces for one period."""
    return {agg: f"{alias}_{suffix}" for agg, alias in aliases.items()}


def pivot_periods(
    aliases: Mapping[BaseAggregate, str], period_column: str, periods: Iterable[object]
) -> list[Column]:
    """Build aggregate expressions that pivot a group's per-period rows into columns of a single row."""
    return [
        expr(
            f"max({aliases[agg]}) filter (where {period_column} = {period!r}) as {period_alias}"
        )
        for period in periods
        for agg, period_alias in suffix_aliases(aliases, period).items()
    ]
