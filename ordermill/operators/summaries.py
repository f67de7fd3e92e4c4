"""Monthly summaries of the kept lines, used to rebuild dimension rows without rescanning line-level data.

Each month is aggregated independently, so a late-arriving row affects only its own month. Invoice numbers are stored
instead of counts, since an invoice can span several months and must be counted only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, to_date

from ordermill.functions.keys import surrogate_key
from ordermill.functions.numbers import rounded_quotient
from ordermill.operators.star import split_by_line_type, with_product_names
from ordermill.rules import Rules
from ordermill.sources.schemas import DIM_PRODUCT, column_names
from ordermill.sources.store import MONTH_COLUMN, month_partition

ORDERS_SCHEMA = """
    invoice_date date, invoice_no string, customer_key string, is_guest boolean, country string, line_type string,
    invoice_ts timestamp_ntz, line_amount decimal(38,4), quantity bigint
"""
PRODUCTS_SCHEMA = """
    stock_code string, description string, invoice_ts timestamp_ntz, first_used timestamp_ntz, line_count bigint,
    units_sold bigint, price_total decimal(28,4), priced_lines bigint
"""
PRODUCT_INVOICES_SCHEMA = (
    "stock_code string, invoice_no string, invoice_ts timestamp_ntz"
)


def _aggregate_by_month(
    df: DataFrame, keys: list[str], **agg_exprs: Column
) -> DataFrame:
    """Aggregate by month and keys, including the latest `invoice_ts`, and rebalance for a month-partitioned write."""
    aggregates = [
        expr.alias(name)
        for name, expr in {"invoice_ts": F.max("invoice_ts"), **agg_exprs}.items()
    ]
    summary_df = df.groupBy(
        month_partition("invoice_ts").alias(MONTH_COLUMN), *keys
    ).agg(*aggregates)
    return summary_df.hint("rebalance", MONTH_COLUMN).drop(MONTH_COLUMN)


def summarize_orders(kept_df: DataFrame) -> DataFrame:
    """Aggregate lines by order, date and line type. The result is valid input to the customer and country builders."""
    keys = [
        "invoice_date",
        "invoice_no",
        "customer_key",
        "is_guest",
        "country",
        "line_type",
    ]
    return _aggregate_by_month(
        kept_df, keys, line_amount=F.sum("line_amount"), quantity=F.sum("quantity")
    )


def summarize_products(kept_df: DataFrame) -> DataFrame:
    """Aggregate dates, line counts, units and prices by month, stock code and description."""
    return _aggregate_by_month(
        split_by_line_type(kept_df),
        ["stock_code", "description"],
        first_used=F.min("invoice_ts"),
        line_count=count("*"),
        units_sold=F.sum("units_sold"),
        price_total=F.sum("unit_price"),
        priced_lines=count("unit_price"),
    )


def list_product_invoices(kept_df: DataFrame) -> DataFrame:
    """Return each product's invoices, one row per line. Duplicates are too rare to justify a deduplication shuffle."""
    return kept_df.where(isnotnull("invoice_no")).select(
        "stock_code", "invoice_no", "invoice_ts"
    )


def build_product_dim_from_summary(
    summary_df: DataFrame, invoice_counts: DataFrame, rules: Rules
) -> DataFrame:
    """Build product dimension rows from the output of `summarize_products` and each product's `invoice_count`."""
    mean_price = rounded_quotient(
        F.sum("price_total").cast("decimal(28,4)"), F.sum("priced_lines"), places=4
    )
    activity_df = summary_df.groupBy("stock_code").agg(
        to_date(F.min("first_used")).alias("first_sold_date"),
        to_date(F.max("invoice_ts")).alias("last_sold_date"),
        F.sum("units_sold").alias("units_sold"),
        mean_price.cast("double").alias("avg_unit_price"),
    )
    usage_df = (
        summary_df.where(isnotnull("description"))
        .groupBy("stock_code", "description")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.max("invoice_ts").alias("last_used"),
        )
    )
    metrics_df = activity_df.join(invoice_counts, "stock_code", "left").fillna(
        {"invoice_count": 0}
    )
    products_df = with_product_names(metrics_df, usage_df, rules)
    return products_df.withColumn("product_key", surrogate_key("stock_code")).select(
        *column_names(DIM_PRODUCT)
    )
