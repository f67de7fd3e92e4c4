"""Number formatters for reports. Each takes a value, or a numerator and denominator for exact rounding of a ratio.

Ties round away from zero, values that round to zero have no sign, and nulls are preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit

from ordermill.functions.numbers import MONEY, rounded_quotient


def _format_quotient(
    value: Column, denominator: Column | None, places: int, pattern: str
) -> Column:
    rounded = (
        F.round(value, places)
        if denominator is None
        else rounded_quotient(value, denominator, places)
    )
    return call_function("format_number", rounded.cast(MONEY), lit(pattern))


def whole_pounds(value: Column, denominator: Column | None = None) -> Column:
    """Format as whole pounds, e.g. '£1,235', with negatives in parentheses: '(£40)'."""
    return _format_quotient(value, denominator, 0, "£#,##0;(£#,##0)")


def pounds_and_pence(value: Column, denominator: Column | None = None) -> Column:
    """Format as pounds and pence, e.g. '£1,002.50' or '-£3.10'."""
    return _format_quotient(value, denominator, 2, "£#,##0.00")


def whole_number(value: Column, denominator: Column | None = None) -> Column:
    """Format as an integer, e.g. '1,204'."""
    return _format_quotient(value, denominator, 0, "#,##0")


def two_decimals(value: Column, denominator: Column | None = None) -> Column:
    """Format with two decimal places, e.g. '1,204.50'."""
    return _format_quotient(value, denominator, 2, "#,##0.00")


def percentage(value: Column, denominator: Column | None = None) -> Column:
    """Format a fraction as a percentage, e.g. '3.4%' or '-0.2%'."""
    return _format_quotient(value * 100, denominator, 1, "0.0'%'")
