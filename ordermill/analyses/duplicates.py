"""Deduplication audit reports: removed rows, their monetary value, and legitimate repeats that must be preserved."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from ordermill.functions.numbers import MONEY, sum_money, null_to_zero, ratio
from ordermill.functions.ordering import has_multiple_values
from ordermill.operators.cleaning import DUPLICATE_KEY
from ordermill.operators.joins import lookup
from ordermill.operators.profiling import rows_per_extract
from ordermill.operators.staging import is_line_type, add_line_amount
from ordermill.rules import SALE
from ordermill.sources.scratch import materialize


def _sheet_range_aggs() -> list[Column]:
    return [
        F.min("source_sheet").alias("first_sheet"),
        F.max("source_sheet").alias("last_sheet"),
    ]


def _spans_multiple_extracts() -> Column:
    return col("first_sheet") != col("last_sheet")


def duplicate_groups(staged_lines: DataFrame) -> DataFrame:
    """Summarize each duplicate group: source extracts, attribute conflicts and the value of the extra copies."""
    duplicate_keys = materialize(
        staged_lines.groupBy(*DUPLICATE_KEY)
        .count()
        .where(col("count") > 1)
        .drop("count")
    )
    groups = (
        lookup(staged_lines, duplicate_keys, DUPLICATE_KEY, "semi")
        .groupBy(*DUPLICATE_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("source_sheet").alias("extracts"),
            *_sheet_range_aggs(),
            has_multiple_values("description").alias("descriptions_differ"),
            has_multiple_values("country").alias("countries_differ"),
        )
    )
    surplus_amount = (col("line_amount") * (col("copies") - 1)).cast(MONEY)
    return (
        add_line_amount(groups)
        .withColumn("surplus_amount", surplus_amount)
        .drop("line_amount")
    )


def extract_overlap(staged_lines: DataFrame) -> DataFrame:
    """Report the row count, amount and time range of lines duplicated from an earlier extract, in sheet name order."""
    groups = staged_lines.groupBy(*DUPLICATE_KEY).agg(*_sheet_range_aggs())
    overlapping_keys = materialize(
        groups.where(_spans_multiple_extracts()).drop("last_sheet")
    )
    duplicates = (
        lookup(
            staged_lines.select(*DUPLICATE_KEY, "source_sheet"),
            overlapping_keys,
            DUPLICATE_KEY,
        )
        .where(col("source_sheet") != col("first_sheet"))
        .groupBy("first_sheet", "source_sheet", *DUPLICATE_KEY)
        .count()
    )
    return (
        add_line_amount(duplicates)
        .groupBy("first_sheet", "source_sheet")
        .agg(
            F.sum("count").alias("repeated_rows"),
            count("*").alias("shared_lines"),
            sum_money(col("line_amount") * col("count")).alias("repeated_amount"),
            F.min("invoice_ts").alias("first_time"),
            F.max("invoice_ts").alias("last_time"),
        )
        .join(rows_per_extract(staged_lines), "source_sheet")
        .select(
            "first_sheet",
            col("source_sheet").alias("repeating_sheet"),
            "repeated_rows",
            "shared_lines",
            "repeated_amount",
            "first_time",
            "last_time",
            ratio("repeated_rows", "landed_rows").alias("share_of_extract"),
        )
    )


def duplicate_impact(staged_lines: DataFrame) -> DataFrame:
    """Return a single-row summary of how deduplication affects the row count and gross sales."""
    groups = staged_lines.groupBy(
        *DUPLICATE_KEY, is_line_type(SALE).alias("is_sale")
    ).agg(count("*").alias("copies"), *_sheet_range_aggs())
    copies = col("copies")
    amount = col("line_amount")
    return (
        add_line_amount(groups)
        .agg(
            null_to_zero(F.sum(copies)).alias("staged_rows"),
            count_if(copies > 1).alias("duplicated_groups"),
            null_to_zero(F.sum(copies - 1)).alias("surplus_rows"),
            count_if(_spans_multiple_extracts()).alias("cross_extract_groups"),
            sum_money(amount * copies, where=col("is_sale")).alias(
                "gross_before_cleaning"
            ),
            sum_money(amount * (copies - 1), where=col("is_sale")).alias(
                "surplus_gross"
            ),
        )
        .withColumn("surplus_share", ratio("surplus_gross", "gross_before_cleaning"))
    )


def legitimate_repeats(staged_lines: DataFrame) -> DataFrame:
    """Find stock codes repeated on an invoice with a different quantity or price.

    A coarser deduplication key would incorrectly remove these lines.
    """
    keyed_lines = staged_lines.dropna(subset=["invoice_no", "stock_code"])
    return (
        add_line_amount(
            keyed_lines.groupBy(
                "invoice_no", "stock_code", "quantity", "unit_price"
            ).count()
        )
        .groupBy("invoice_no", "stock_code")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("variants"),
            has_multiple_values("quantity").alias("quantity_differs"),
            has_multiple_values("unit_price").alias("price_differs"),
            F.sum("line_amount").alias("variant_amount"),
        )
        .where(col("variants") > 1)
    )
