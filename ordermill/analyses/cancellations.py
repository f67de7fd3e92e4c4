"""Match cancellation lines to their original sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    struct,
    to_date,
    when,
)

from ordermill.functions.dates import ntz_to_epoch_micros
from ordermill.functions.ordering import desc_timestamp_fields
from ordermill.operators.joins import lookup, stack
from ordermill.operators.ranking import running_minimums
from ordermill.operators.staging import is_line_type
from ordermill.rules import CANCELLATION, SALE

_MICROS_PER_HOUR = 3_600_000_000


def match_cancellations(clean_lines: DataFrame) -> DataFrame:
    """As-of join each cancellation to the customer's latest sale of the product at or before the cancellation.

    Sales and cancellations are unioned and sorted by time, and the latest sale is forward-filled, which avoids
    comparing each cancellation with every candidate sale. Ties are broken by the lowest line key.
    Scans `clean_lines` more than once.
    """
    join_keys = ["customer_id", "stock_code"]
    can_match = isnotnull("customer_id") & isnotnull("invoice_ts")
    cancellations = clean_lines.where(is_line_type(CANCELLATION)).select(
        *join_keys,
        "invoice_ts",
        "order_line_key",
        "customer_key",
        "line_amount",
        "quantity",
    )
    cancelled_keys = cancellations.where(can_match).select(*join_keys).distinct()
    sale = struct(
        *desc_timestamp_fields("invoice_ts"),
        "order_line_key",
        "invoice_no",
        "invoice_date",
        "quantity",
    )
    sales = lookup(
        clean_lines.where(is_line_type(SALE) & can_match),
        cancelled_keys,
        join_keys,
        "semi",
    ).select(*join_keys, "invoice_ts", "order_line_key", sale.alias("sale"))

    sales_first_order = ["invoice_ts", isnull("sale"), "order_line_key"]
    timeline = running_minimums(
        stack([cancellations.where(can_match), sales]),
        sales_first_order,
        {"match": col("sale")},
        join_keys,
    )
    status = (
        when(isnull("customer_id"), "guest")
        .when(isnull("match"), "unmatched")
        .otherwise("matched")
    )
    return stack(
        [timeline.where(isnull("sale")), cancellations.where(~can_match)]
    ).select(
        "order_line_key",
        "customer_key",
        "stock_code",
        "line_amount",
        status.alias("status"),
        col("match.order_line_key").alias("sale_line_key"),
        col("match.invoice_no").alias("sale_invoice_no"),
        datediff(to_date("invoice_ts"), "match.invoice_date").alias("days_after_sale"),
        (-col("quantity").cast("bigint") > col("match.quantity")).alias("exceeds_sale"),
    )


def find_full_reversals(
    sales_source: DataFrame, cancellations_source: DataFrame, within_hours: int = 168
) -> DataFrame:
    """Join each sale to every cancellation that fully reverses it at the same price within `within_hours`.

    Both inputs must contain deduplicated staged lines with no missing values. The range join uses time buckets
    of `within_hours`, so a cancellation is compared only with sales in the same or the previous bucket.
    """
    max_lag = within_hours * _MICROS_PER_HOUR
    time_bucket = floor(ntz_to_epoch_micros(col("invoice_ts")) / max_lag)
    join_keys = ["customer_id", "stock_code", "unit_price", "units"]
    sales = sales_source.where(is_line_type(SALE) & (col("quantity") > 0)).withColumns(
        {"units": col("quantity").cast("bigint"), "stretch": time_bucket}
    )
    cancellations = (
        cancellations_source.where(is_line_type(CANCELLATION))
        .withColumn("units", -col("quantity").cast("bigint"))
        .select(
            *join_keys,
            explode(array(time_bucket - 1, time_bucket)).alias("stretch"),
            col("invoice_no").alias("cancel_invoice_no"),
            col("invoice_ts").alias("cancel_ts"),
        )
    )
    return (
        lookup(sales, cancellations, [*join_keys, "stretch"])
        .where(
            (
                ntz_to_epoch_micros(col("cancel_ts"))
                - ntz_to_epoch_micros(col("invoice_ts"))
            ).between(0, max_lag)
        )
        .select(
            "customer_id",
            "stock_code",
            "unit_price",
            "quantity",
            col("invoice_no").alias("sale_invoice_no"),
            col("invoice_ts").alias("sale_ts"),
            "cancel_invoice_no",
            "cancel_ts",
            col("line_amount").alias("reversed_amount"),
        )
    )
