"""Staging: cast, trim and classify bronze lines and compute their amounts, without dropping rows or shuffling."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, rint, when

from ordermill.functions.dates import to_utc_ntz
from ordermill.functions.numbers import AMOUNT, PRICE, strict_cast
from ordermill.functions.text import empty_to_null, trim_spaces
from ordermill.rules import ADJUSTMENT, CANCELLATION, DEFAULT_RULES, SALE, Rules


def is_line_type(line_type: str) -> Column:
    """Return a predicate matching staged lines of the given type."""
    return col("line_type") == line_type


def is_non_product(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate matching null or non-product stock codes, such as fees, vouchers and invalid values."""
    return isnull("stock_code") | ~col("stock_code").rlike(rules.product_code_pattern)


def clean_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the columns and convert blank strings to null, preserving case and accents."""
    return df.withColumns(
        {name: empty_to_null(trim_spaces(col(name))) for name in columns}
    )


def classify_lines(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `is_cancellation` and `line_type`. A negative quantity outside a cancellation is a stock adjustment."""
    is_cancellation = col("invoice_no").startswith(rules.cancellation_prefix)
    line_type = (
        when(is_cancellation, CANCELLATION)
        .when(col("quantity") < 0, ADJUSTMENT)
        .otherwise(SALE)
    )
    return df.withColumns({"is_cancellation": is_cancellation, "line_type": line_type})


def flag_non_products(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `is_non_product`."""
    return df.withColumn("is_non_product", is_non_product(rules))


def add_line_amount(df: DataFrame) -> DataFrame:
    """Add `line_amount`, quantity times unit price, as an exact signed decimal."""
    return df.withColumn(
        "line_amount", (col("quantity") * col("unit_price")).cast(AMOUNT)
    )


def add_derived_columns(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add all staging columns derived from the invoice number, stock code, quantity and price.

    Downstream steps recompute these after a shuffle, which is cheaper than shuffling the extra columns.
    """
    return add_line_amount(flag_non_products(classify_lines(df, rules), rules))


def stage_lines(
    bronze_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    extra_cols: tuple[Column, ...] = (),
) -> DataFrame:
    """Return one staged line per bronze row (batch or streaming), including any `extra_cols` evaluated on bronze.

    Quantities are rounded to integers (half to even) and prices to four decimal places (half away from zero).
    Numeric overflow fails the job.
    """
    typed_df = bronze_df.select(
        col("invoice").alias("invoice_no"),
        "stock_code",
        "description",
        strict_cast(rint("quantity"), "int", "quantity").alias("quantity"),
        col("invoice_time").alias("invoice_ts"),
        strict_cast(col("price"), PRICE, "price").alias("unit_price"),
        "customer_id",
        "country",
        "source_sheet",
        to_utc_ntz(col("loaded_at")).alias("loaded_at"),
        "source_sha256",
        *extra_cols,
    )
    return add_derived_columns(clean_text(typed_df, ["description", "country"]), rules)
