"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling lists of raw values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
    year,
)

from ordermill.functions.numbers import null_to_zero
from ordermill.operators.profiling import CARDINALITY_COLUMNS
from ordermill.operators.staging import is_line_type
from ordermill.rules import SALE

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# Bounds the count error to about 0.02% of the total row count.
_MAX_TRACKED_VALUES = 10_000
_NUM_SALT_BUCKETS = 256


def _distinct_sketch(column: str) -> Column:
    # Hash values first because the HLL sketch ignores empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_BITS)


def _with_salt(df: DataFrame) -> DataFrame:
    """Add the salt column `lane` for two-stage aggregation, so no task merges sketches from every input partition."""
    return df.withColumn("lane", spark_partition_id() % _NUM_SALT_BUCKETS)


def build_load_sketches(bronze: DataFrame) -> DataFrame:
    """Compute each load's row count and HLL sketches of its invoices, stock codes, customers and countries."""
    sketches = (
        _distinct_sketch(column).alias(name)
        for name, column in CARDINALITY_COLUMNS.items()
    )
    partial_sketches = (
        _with_salt(bronze)
        .groupBy("loaded_at", "lane")
        .agg(count("*").alias("row_count"), *sketches)
    )
    union_aggs = (hll_union_agg(name).alias(name) for name in CARDINALITY_COLUMNS)
    return partial_sketches.groupBy("loaded_at").agg(
        F.sum("row_count").alias("row_count"), *union_aggs
    )


def estimate_cardinalities(load_sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per load from `build_load_sketches`, plus a grand total row with a null `loaded_at`."""
    aggs = [
        null_to_zero(F.sum("row_count")).alias("row_count"),
        *(
            null_to_zero(hll_sketch_estimate(hll_union_agg(name))).alias(name)
            for name in CARDINALITY_COLUMNS
        ),
    ]
    grand_total = load_sketches.agg(*aggs)
    return (
        load_sketches.groupBy("loaded_at")
        .agg(*aggs)
        .unionByName(grand_total, allowMissingColumns=True)
    )


def estimate_rolling_cardinalities(
    clean_lines: DataFrame, calendar: DataFrame, days: int = 90
) -> DataFrame:
    """Compute rolling line counts and approximate distinct customers, orders and products per country and day.

    The trailing window is `days` long. Dates are split into blocks of the same length, so each window is a suffix
    of one block plus a prefix of the next. Cumulative unions compute both, merging each daily sketch twice
    instead of `days` times.
    """
    distinct_cols = {
        "customers": "customer_id",
        "orders": "invoice_no",
        "products_sold": "stock_code",
    }
    sketches = (
        _distinct_sketch(column).alias(name) for name, column in distinct_cols.items()
    )
    daily_sketches = (
        clean_lines.dropna(subset=["country", "invoice_ts"])
        .groupBy("country", unix_date("invoice_date").alias("day"))
        .agg(count("*").alias("line_count"), *sketches)
        .withColumn("block_end", col("day") - pmod("day", lit(days)) + (days - 1))
    )

    def build_partial_agg(
        order: Column, valid_from: Column, valid_to: Column
    ) -> Column:
        window = (
            Window.partitionBy("country", "block_end")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return struct(
            valid_from.alias("serves_from"),
            valid_to.alias("serves_to"),
            F.sum("line_count").over(window).alias("line_count"),
            *(hll_union_agg(name).over(window).alias(name) for name in distinct_cols),
        )

    day = col("day")
    block_window = Window.partitionBy("country", "block_end").orderBy("day")
    prefix_agg = build_partial_agg(
        day.asc(), day, coalesce(lead(day).over(block_window) - 1, "block_end")
    )
    suffix_valid_from = coalesce(
        lag(day).over(block_window) + days, col("block_end") + 1
    )
    suffix_agg = build_partial_agg(day.desc(), suffix_valid_from, day + (days - 1))
    return (
        daily_sketches.select("country", array(prefix_agg, suffix_agg).alias("pieces"))
        .select("country", inline("pieces"))
        .where(col("serves_from") <= col("serves_to"))
        .withColumn("day", explode(sequence("serves_from", "serves_to")))
        .groupBy("country", date_from_unix_date("day").alias("date_day"))
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        )
        .where(col("date_day") <= calendar.agg(F.max("date_day")).scalar())
    )


def order_value_quantiles(
    clean_lines: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute the count, min, max and approximate percentiles of order values per country and year."""
    market_keys = ["country", "calendar_year"]
    orders = (
        clean_lines.where(is_line_type(SALE))
        .dropna(subset=["invoice_no", "invoice_ts", "country", "line_amount"])
        .groupBy("country", year("invoice_date").alias("calendar_year"), "invoice_no")
        .agg(F.sum("line_amount").alias("value"))
    )
    estimates = percentile_approx(
        col("value").cast("double"), [percentile / 100 for percentile in percentiles]
    )
    return orders.groupBy(*market_keys).agg(
        count("*").alias("order_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def frequent_values(
    df: DataFrame, columns: tuple[str, ...], min_share: float = 0.005
) -> DataFrame:
    """Find each column's heavy hitters: values, including null, that occur in at least `min_share` of the rows.

    The result is approximate and may include values with a share as low as 90% of `min_share`.
    """
    threshold = 0.9 * min_share
    max_tracked = max(_MAX_TRACKED_VALUES, round(50 / min_share))
    sketches = (
        _with_salt(df)
        .select("lane", *(col(column).cast("string") for column in columns))
        .unpivot("lane", list(columns), "column_name", "value")
        .groupBy("column_name", "lane")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("value"), lit(max_tracked)
            ).alias("sketch"),
            count("*").alias("total_rows"),
        )
        .groupBy("column_name")
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), lit(max_tracked)
            ).alias("sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(round(2 / threshold))
    )
    estimates = sketches.select(
        "column_name",
        inline(top_k).alias("column_value", "estimated_rows"),
        "total_rows",
    )
    return estimates.where(col("estimated_rows") >= col("total_rows") * threshold)
