"""Reconciliation checks between consecutive layers. Each side is aggregated independently, then compared."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from ordermill.functions.keys import key_text
from ordermill.functions.numbers import null_to_zero
from ordermill.operators.joins import null_safe_join, stack
from ordermill.operators.profiling import rows_per_extract
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.sources.schemas import DIM_DATE, NATURAL_KEYS


class RowsUnaccountedError(RuntimeError):
    """Raised when a table's row count differs from the count expected from its source."""


def reconcile_extracts(
    bronze_df: DataFrame, control_totals: DataFrame, label: str = "source_sheet"
) -> DataFrame:
    """Compare the landed row count for each label with the sender's `expected_rows` control total.

    The status is 'ok', 'mismatch', 'not_listed' (no control total) or 'not_landed' (no rows, even if 0 were expected).
    """
    status = (
        when(isnull("landed_rows"), "not_landed")
        .when(isnull("expected_rows"), "not_listed")
        .when(col("landed_rows") == col("expected_rows"), "ok")
        .otherwise("mismatch")
    )
    difference = null_to_zero("landed_rows") - null_to_zero("expected_rows")
    landed_counts = rows_per_extract(bronze_df, label=label)
    joined_df = control_totals.select(label, "expected_rows").join(
        landed_counts, label, "full"
    )
    return joined_df.withColumns({"difference": difference, "status": status})


def reconcile_rows(
    staged: DataFrame, kept: DataFrame, rejected: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Check that kept and quarantined row counts sum to the staged count, overall or grouped by the `by` columns."""
    inputs = {"staging_rows": staged, "kept_rows": kept, "rejected_rows": rejected}
    counts = stack(
        df.groupBy(*by).agg(count("*").alias(name)) for name, df in inputs.items()
    )
    return (
        counts.groupBy(*by)
        .agg(*(null_to_zero(F.sum(name)).alias(name) for name in inputs))
        .withColumn("accounted_for", col("kept_rows") + col("rejected_rows"))
        .withColumn("unaccounted", col("staging_rows") - col("accounted_for"))
        .withColumn("passed", col("unaccounted") == 0)
    )


def _aggregate_layer_totals(
    silver_df: DataFrame, gold_df: DataFrame, by: Sequence[Column]
) -> DataFrame:
    return stack(
        df.groupBy(*by).agg(
            count("*").alias(f"{layer}_rows"),
            F.sum("line_amount").alias(f"{layer}_amount"),
        )
        for layer, df in (("silver", silver_df), ("gold", gold_df))
    )


def _compare_totals(totals_df: DataFrame, by: Sequence[str], rules: Rules) -> DataFrame:
    within_tolerance = null_to_zero("amount_delta") <= lit(rules.amount_tolerance)
    return (
        totals_df.groupBy(*by)
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("silver_rows", "gold_rows")
            ),
            *(F.sum(name).alias(name) for name in ("silver_amount", "gold_amount")),
        )
        .withColumn("amount_delta", F.abs(col("silver_amount") - col("gold_amount")))
        .withColumn(
            "passed", (col("silver_rows") == col("gold_rows")) & within_tolerance
        )
    )


def reconcile_amounts(
    silver_df: DataFrame, gold_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check that two tables have equal row counts and that their `line_amount` totals match within the tolerance."""
    return _compare_totals(_aggregate_layer_totals(silver_df, gold_df, []), [], rules)


def reconcile_amounts_by_month(
    silver_df: DataFrame, gold_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the `reconcile_amounts` check for each `period_label`: every month as yyyy-MM, 'undated' and 'total'."""
    monthly_df = _aggregate_layer_totals(
        silver_df, gold_df, [trunc("invoice_date", "month").alias("month")]
    )
    month_label = coalesce(date_format("month", "yyyy-MM"), lit("undated"))
    labelled_df = monthly_df.withColumn(
        "period_label", explode(array(month_label, lit("total")))
    )
    total_placeholder = silver_df.sparkSession.range(1, numPartitions=1).select(
        lit("total").alias("period_label")
    )
    return _compare_totals(
        stack([labelled_df, total_placeholder]), ["period_label"], rules
    )


def find_orphan_keys(
    new_lines: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return keys in new kept lines that are missing from the dimensions, with their line counts and net sales.

    Each dimension only needs its natural key column. Undated lines are not checked against the date dimension.
    """

    def build_key_columns(dimension: str, column: str) -> list[Column]:
        return [
            lit(dimension).alias("dimension_name"),
            key_text(column).alias("natural_key"),
        ]

    foreign_keys = [
        (
            when(
                isnotnull("invoice_date"),
                struct(*build_key_columns(name, "invoice_date")),
            )
            if name == DIM_DATE
            else struct(*build_key_columns(name, NATURAL_KEYS[name]))
        )
        for name in dimensions
    ]
    key_usage = (
        new_lines.select("line_amount", inline(array(*foreign_keys)))
        .where(isnotnull("dimension_name"))
        .groupBy("dimension_name", "natural_key")
        .agg(count("*").alias("line_count"), F.sum("line_amount").alias("net_sales"))
    )
    dimension_keys = stack(
        df.select(*build_key_columns(name, NATURAL_KEYS[name]))
        for name, df in dimensions.items()
    )
    return null_safe_join(
        key_usage, dimension_keys, ["dimension_name", "natural_key"], "anti"
    )
