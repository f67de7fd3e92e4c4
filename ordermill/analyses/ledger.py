"""Revenue reconciliation reports: amounts removed by cleaning and restatements of published figures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    isnotnull,
    lit,
    row_number,
)

from ordermill.functions.dates import month_start
from ordermill.functions.numbers import MONEY, sum_money, ratio
from ordermill.operators.cleaning import DUPLICATE_KEY, collapse_duplicates
from ordermill.operators.staging import (
    add_derived_columns,
    is_line_type,
    add_line_amount,
)
from ordermill.rules import (
    ADJUSTMENT,
    CANCELLATION,
    DEFAULT_RULES,
    EXACT_DUPLICATE,
    NON_PRODUCT,
    SALE,
    Rules,
)


def _deduplicate_lines(lines: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate staged lines and add the derived columns and `month_start`.

    Duplicates have the same amount and line type, so these reports need only their count, not the quarantined rows.
    """
    return add_derived_columns(collapse_duplicates(lines), rules).withColumn(
        "month_start", month_start("invoice_ts")
    )


def quarantine_summary(
    staged_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the rows, invoices, units and amount removed by cleaning, by reject reason and line type."""
    counts_by_reason = create_map(
        lit(EXACT_DUPLICATE),
        col("copies") - 1,
        lit(NON_PRODUCT),
        col("is_non_product").cast("bigint"),
    )
    return (
        _deduplicate_lines(staged_lines, rules)
        .where((col("copies") > 1) | col("is_non_product"))
        .select("*", explode(counts_by_reason).alias("reject_reason", "rows"))
        .where(col("rows") > 0)
        .groupBy("reject_reason", "line_type")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("invoice_no").alias("invoice_count"),
            F.sum(col("quantity") * col("rows")).alias("removed_units"),
            F.sum(col("line_amount") * col("rows")).cast(MONEY).alias("removed_amount"),
        )
        .withColumn(
            "share_of_staged", ratio("row_count", staged_lines.agg(count("*")).scalar())
        )
    )


def non_product_ledger(
    staged_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate non-product amounts, such as shipping, fees and vouchers, by stock code and month."""
    return (
        _deduplicate_lines(staged_lines.where("is_non_product"), rules)
        .groupBy("stock_code", "month_start")
        .agg(
            count("*").alias("line_count"),
            count_distinct("invoice_no").alias("invoice_count"),
            sum_money(where=is_line_type(SALE)).alias("charged_amount"),
            sum_money(where=is_line_type(CANCELLATION)).alias("cancelled_amount"),
            sum_money(where=is_line_type(ADJUSTMENT)).alias("adjusted_amount"),
            sum_money().alias("net_amount"),
        )
    )


def revenue_bridge(staged_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reconcile each month's staged amount, less duplicates and non-product lines, to net sales.

    Net sales are broken down into gross sales, cancellations and adjustments.
    """
    amount = col("line_amount")
    is_product = ~col("is_non_product")

    def sum_product_amount(line_type: str) -> Column:
        return sum_money(where=is_product & is_line_type(line_type))

    return (
        _deduplicate_lines(staged_lines, rules)
        .groupBy("month_start")
        .agg(
            sum_money(amount * col("copies")).alias("staged_amount"),
            sum_money(amount * (col("copies") - 1)).alias("duplicate_amount"),
            sum_money(where=~is_product).alias("non_product_amount"),
            sum_product_amount(SALE).alias("gross_sales"),
            sum_product_amount(CANCELLATION).alias("cancellation_amount"),
            sum_product_amount(ADJUSTMENT).alias("adjustment_amount"),
            sum_money(where=is_product).alias("net_sales"),
        )
    )


def revenue_restatements(staged_lines: DataFrame) -> DataFrame:
    """Compute each load's contribution to monthly net sales, attributing each line to its earliest load."""
    product_lines = staged_lines.where(~col("is_non_product") & isnotnull("invoice_ts"))
    first_seen = add_line_amount(
        product_lines.groupBy(*DUPLICATE_KEY).agg(F.min("loaded_at").alias("loaded_at"))
    )
    month_window = Window.partitionBy("month_start").orderBy("loaded_at")
    return (
        first_seen.groupBy(month_start("invoice_ts").alias("month_start"), "loaded_at")
        .agg(count("*").alias("lines_added"), sum_money().alias("amount_added"))
        .withColumn("net_sales_after", F.sum("amount_added").over(month_window))
        .withColumn("is_restatement", row_number().over(month_window) > 1)
    )
