"""Exact money arithmetic and null-safe ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnan,
    lit,
    nullif,
    raise_error,
    try_divide,
    when,
)

PRICE = "decimal(18,4)"
AMOUNT = "decimal(29,4)"
MONEY = "decimal(38,4)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def strict_cast(value: Column, data_type: str, label: str) -> Column:
    """Cast a double to `data_type`. NaN becomes null; overflow raises an error regardless of ANSI mode."""
    overflow_error = raise_error(
        concat(lit(f"{label} does not fit {data_type}: "), value.cast("string"))
    )
    return when(
        value.isNotNull() & ~isnan(value),
        coalesce(value.try_cast(data_type), overflow_error),
    )


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_money(
    amount: Column | str = "line_amount", where: Column | None = None
) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 if there are none."""
    filtered_amount = (
        _to_column(amount) if where is None else when(where, _to_column(amount))
    )
    return null_to_zero(F.sum(filtered_amount)).cast(MONEY)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if either operand is null or the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_quotient(numerator: Column, denominator: Column, places: int) -> Column:
    """Round the exact quotient to `places` decimals (at most four), or return null for a zero denominator.

    Ties round away from zero. High-precision decimal division keeps only six places, so double rounding can
    round up a value just below a tie. Subtracting the remainder first makes the division exact.
    """
    divisor = nullif(F.abs(denominator).cast(MONEY), lit(0))
    dividend = F.abs(numerator).cast(MONEY) * (2 * 10**places) + divisor
    scaled_quotient = (dividend - dividend % (divisor * 2)) / (divisor * 2)
    sign = when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return (scaled_quotient * sign / 10**places).cast(f"decimal(38,{places})")
