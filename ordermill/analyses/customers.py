"""Customer retention and repeat purchase reports. Guests are excluded because they cannot be tracked across orders.

Lines are aggregated by day or month before applying window functions, so the date range bounds each customer's
window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    median,
    sequence,
    when,
)

from ordermill.functions.dates import month_start, calendar_months_between
from ordermill.functions.numbers import MONEY, sum_money, null_to_zero, ratio
from ordermill.operators.ranking import running_totals
from ordermill.operators.staging import is_line_type
from ordermill.rules import SALE
from ordermill.sources.scratch import materialize


def filter_dated_sales(clean_lines: DataFrame) -> DataFrame:
    """Return sale lines with a non-null invoice timestamp, including guest sales."""
    return clean_lines.where(is_line_type(SALE) & isnotnull("invoice_ts"))


def filter_customer_purchases(clean_lines: DataFrame) -> DataFrame:
    """Return sale lines with a non-null invoice timestamp and customer ID."""
    return filter_dated_sales(clean_lines).where(isnotnull("customer_id"))


def cohort_retention(clean_lines: DataFrame) -> DataFrame:
    """Compute retention, repeat buyers (two or more orders to date) and net sales by cohort and month offset."""
    invoice_months = (
        clean_lines.dropna(subset=["customer_id", "invoice_ts"])
        .groupBy(
            "customer_id",
            when(is_line_type(SALE), col("invoice_no")).alias("order"),
            month_start("invoice_ts").alias("month"),
        )
        .agg(F.sum("line_amount").alias("net_sales"))
        .withColumn(
            "order_month",
            F.min("month").over(Window.partitionBy("customer_id", "order")),
        )
    )
    is_new_order = isnotnull("order") & (col("month") == col("order_month"))
    window = Window.partitionBy("customer_id").orderBy("month")
    return (
        invoice_months.groupBy("customer_id", "month")
        .agg(
            F.sum("net_sales").alias("net_sales"),
            count_if(is_new_order).alias("new_orders"),
        )
        .withColumns(
            {
                "cohort_month": F.min("month").over(window),
                "orders": F.sum("new_orders").over(window),
            }
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("month", "cohort_month").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            count_if(col("orders") >= 2).alias("repeat_buyers"),
            F.sum("net_sales").alias("net_sales"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            ratio("active_customers", "cohort_size").alias("retention_rate"),
            "repeat_buyers",
            "net_sales",
        )
    )


def customer_lifecycle_monthly(clean_lines: DataFrame) -> DataFrame:
    """Count new, retained and returning buyers per month, plus buyers who lapsed since the previous month."""
    previous_month = lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    gap = col("gap")
    segments = {
        "new_buyers": gap.isNull(),
        "retained_buyers": gap == 1,
        "returning_buyers": gap > 1,
    }
    active_months = (
        filter_customer_purchases(clean_lines)
        .select("customer_id", month_start("invoice_ts").alias("month"))
        .distinct()
        .withColumn("gap", calendar_months_between("month", previous_month))
        .groupBy("month")
        .agg(
            count("*").alias("buyers"),
            *(count_if(condition).alias(name) for name, condition in segments.items())
        )
    )
    # The unpartitioned windows below process only one row per month.
    fill_until = coalesce(
        add_months(lead("month").over(Window.orderBy("month")), -1), "month"
    )
    is_active = col("month_start") == col("month")
    counts = (
        when(is_active, col(name)).otherwise(0).alias(name)
        for name in ("buyers", *segments)
    )
    previous_buyers = null_to_zero(lag("buyers").over(Window.orderBy("month_start")))
    return (
        active_months.withColumn("until", fill_until)
        .withColumn(
            "months_on",
            explode(sequence(lit(0), calendar_months_between("until", "month"))),
        )
        .withColumn("month_start", add_months("month", "months_on"))
        .select("month_start", *counts)
        .withColumn("lapsed_buyers", previous_buyers - col("retained_buyers"))
    )


def customer_reorder_gaps(clean_lines: DataFrame) -> DataFrame:
    """Summarize days between purchases per repeat customer, flagging those inactive beyond their longest gap."""
    previous_date = lag("invoice_date").over(
        Window.partitionBy("customer_id").orderBy("invoice_date")
    )
    latest_sale_date = (
        filter_dated_sales(clean_lines).agg(F.max("invoice_date")).scalar()
    )
    return (
        filter_customer_purchases(clean_lines)
        .select("customer_id", "invoice_date")
        .distinct()
        .withColumn("gap", datediff("invoice_date", previous_date))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("mean_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("invoice_date").alias("last_purchase"),
        )
        .where(col("purchase_days") >= 2)
        .withColumn("days_silent", datediff(latest_sale_date, "last_purchase"))
        .withColumn("is_overdue", col("days_silent") > col("max_gap_days"))
        .drop("last_purchase")
    )


def customer_value(clean_lines: DataFrame) -> DataFrame:
    """Compute `recency_days`, `order_count` and `gross_sales` per customer.

    Recency is relative to the latest sale in the dataset, including guest sales.
    """
    customers = materialize(
        filter_dated_sales(clean_lines)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            count_distinct("invoice_no").alias("order_count"),
            sum_money().alias("gross_sales"),
        )
    )
    latest_sale_date = customers.agg(F.max("last_purchase")).first()[0]
    recency = datediff(lit(latest_sale_date).cast("date"), "last_purchase")
    known_customers = customers.where(isnotnull("customer_id"))
    return known_customers.select(
        "customer_id", recency.alias("recency_days"), "order_count", "gross_sales"
    )


def customer_rfm_scores(clean_lines: DataFrame, bands: int = 5) -> DataFrame:
    """Assign recency, frequency and monetary (RFM) scores from 1 to `bands` to each customer.

    Scores are based on the exact fraction of customers who rank lower, so ties get the same score. Only each
    band's lower bound is collected to the driver, then applied as a literal.
    """
    customers = customer_value(clean_lines)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "value_score": col("gross_sales"),
    }
    value_counts = (
        customers.select(
            *(metric.cast(MONEY).alias(score) for score, metric in metrics.items())
        )
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    count_below = col("up_to_here") - col("count")
    bounds = (
        running_totals(
            value_counts, ["merit"], {"up_to_here": col("count")}, within=["score"]
        )
        .groupBy(
            "score",
            (
                call_function("div", count_below * bands, lit(customers.count())) + 1
            ).alias("band"),
        )
        .agg(F.min("merit").alias("floor"))
        .collect()
    )

    def assign_band(score: str) -> Column:
        cases = (
            when(metrics[score] >= lit(row["floor"]), row["band"])
            for row in bounds
            if row["score"] == score
        )
        return array_max(array(lit(1), *cases))

    return customers.withColumns({score: assign_band(score) for score in metrics})
