"""Gold: the sales fact and its customer, product and country dimensions, built from the kept lines.

Dimensions hold current values only (SCD Type 1). Each is pre-aggregated before any comparison or join
to avoid data skew on the guest customer key and the home market.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from ordermill.functions.keys import surrogate_key
from ordermill.functions.numbers import MONEY, null_to_zero, rounded_quotient
from ordermill.functions.ordering import desc_timestamp_fields, asc_nulls_last_fields
from ordermill.operators.calendar import (
    build_date_dim,
    calendar_attributes,
    build_date_spine,
)
from ordermill.operators.joins import (
    hot_keys,
    coalesce_to_core_count,
    key_hash,
    shuffle_partitions,
)
from ordermill.operators.staging import is_line_type
from ordermill.rules import CANCELLATION, DEFAULT_RULES, SALE, Rules
from ordermill.sources.schemas import (
    DIM_COUNTRY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT,
    column_names,
)

# Approximate number of (product, invoice) pairs that one task can deduplicate without spilling.
_PAIRS_PER_TASK = 1_000_000


def split_by_line_type(df: DataFrame) -> DataFrame:
    """Add gross amount and units for sales and the signed amount for cancellations; each is 0 on other line types."""

    def value_for_line_type(line_type: str, column: str) -> Column:
        return when(is_line_type(line_type), col(column)).otherwise(0)

    return df.withColumns(
        {
            "gross_sales_amount": value_for_line_type(SALE, "line_amount"),
            "cancellation_amount": value_for_line_type(CANCELLATION, "line_amount"),
            "units_sold": value_for_line_type(SALE, "quantity"),
        }
    )


def with_fact_columns(kept_df: DataFrame) -> DataFrame:
    """Add the fact's per-line-type measures and dimension keys. `country_key` uses the country on the order."""
    return split_by_line_type(kept_df).withColumns(
        {
            "date_key": expr(calendar_attributes("invoice_date")["date_key"]),
            "customer_key_sk": surrogate_key("customer_key"),
            "product_key": surrogate_key("stock_code"),
            "country_key": surrogate_key("country"),
        }
    )


def build_sales_fact(kept_df: DataFrame) -> DataFrame:
    """Build the sales fact table, one row per kept line, without a join or a shuffle."""
    return with_fact_columns(kept_df).select(*column_names(FACT))


def get_latest_attribute(
    df: DataFrame, key: str, attribute: str, timestamp_col: str
) -> DataFrame:
    """Return the latest value of the attribute and the `distinct_values` count for each key.

    Undated lines rank last. Ties are broken by the lowest value, nulls last.
    """
    usage_df = df.groupBy(key, attribute).agg(F.max(timestamp_col).alias("last_used"))
    latest = F.min(
        struct(*desc_timestamp_fields("last_used"), *asc_nulls_last_fields(attribute))
    )
    return usage_df.groupBy(key).agg(
        latest[attribute].alias(attribute), count(attribute).alias("distinct_values")
    )


def aggregate_label_usage(
    df: DataFrame, key: str, label: str, time_col: str
) -> DataFrame:
    """Return the line count and first and last usage times for each key and non-null label."""
    return (
        df.where(isnotnull(label))
        .groupBy(key, label)
        .agg(
            count("*").alias("line_count"),
            F.min(time_col).alias("first_used"),
            F.max(time_col).alias("last_used"),
        )
    )


def label_precedence(label: str) -> Column:
    """Return an ascending sort key for `aggregate_label_usage` rows: most frequent, then latest, then lexicographic."""
    return struct(
        (-col("line_count")).alias("rarity"), *desc_timestamp_fields("last_used"), label
    )


def _canonical_label_aggregates(label: str) -> list[Column]:
    top_ranked = F.min(when(isnotnull(label), label_precedence(label)))
    return [top_ranked[label].alias(label), count(label).alias("distinct_values")]


def resolve_canonical_label(usage_df: DataFrame, key: str, label: str) -> DataFrame:
    """Return each key's canonical label and `distinct_values` count from the output of `aggregate_label_usage`.

    Frequency takes precedence over recency, so that one recent typo does not rename a product.
    """
    return usage_df.groupBy(key).agg(*_canonical_label_aggregates(label))


def aggregate_customer_lifetime(kept_df: DataFrame) -> DataFrame:
    """Aggregate order dates, invoice count (all types), gross sales and signed cancellations per customer key."""
    return (
        split_by_line_type(kept_df)
        .groupBy("customer_key")
        .agg(
            bool_and("is_guest").alias("is_guest"),
            F.min("invoice_date").alias("first_order_date"),
            F.max("invoice_date").alias("last_order_date"),
            count_distinct("invoice_no").alias("order_count"),
            F.sum("gross_sales_amount").alias("gross_sales"),
            F.sum("cancellation_amount").alias("cancellations"),
        )
    )


def build_customer_dim(kept_df: DataFrame) -> DataFrame:
    """Build the customer dimension, with one shared row for all guests. `net_sales` excludes stock adjustments."""
    latest_countries = get_latest_attribute(
        kept_df, "customer_key", "country", "invoice_ts"
    )
    return (
        aggregate_customer_lifetime(kept_df)
        .join(latest_countries, "customer_key", "left")
        .withColumns(
            {
                "customer_key_sk": surrogate_key("customer_key"),
                "has_multiple_countries": col("distinct_values") > 1,
                "cohort_month": trunc("first_order_date", "month"),
                "net_sales": (col("gross_sales") + col("cancellations")).cast(MONEY),
            }
        )
        .select(*column_names(DIM_CUSTOMER))
    )


def _count_invoices_per_product(kept_df: DataFrame) -> DataFrame:
    """Count distinct invoices per product, repartitioning by product to avoid shuffling partial counts from every task.

    Only hot keys, which would overload a single task, are distributed by invoice.
    """
    pairs = kept_df.select("stock_code", "invoice_no")
    num_partitions = max(
        shuffle_partitions(kept_df.sparkSession), pairs.count() // _PAIRS_PER_TASK
    )
    is_hot_key = key_hash(["stock_code"]).isin(list(hot_keys(pairs, ["stock_code"])))
    regular_counts, hot_key_counts = (
        df.groupBy("stock_code").agg(
            count_distinct("invoice_no").alias("invoice_count")
        )
        for df in (
            pairs.where(~is_hot_key).repartition(num_partitions, "stock_code"),
            pairs.where(is_hot_key),
        )
    )
    return regular_counts.unionByName(hot_key_counts)


def aggregate_product_activity(kept_df: DataFrame) -> DataFrame:
    """Aggregate dates, invoice count, unweighted mean price, units sold and canonical description per stock code.

    Dates, invoice count and mean price cover all line types. Each task shuffles a row for every product it reads,
    so the input is coalesced and totals and descriptions share one aggregation. Invoices are counted separately,
    since the distinct count shuffles a row for nearly every line and the totals would widen those rows.
    """
    mean_price = rounded_quotient(
        F.sum("price_total").cast("decimal(28,4)"), F.sum("priced_lines"), places=4
    )
    usage_df = (
        split_by_line_type(coalesce_to_core_count(kept_df))
        .groupBy("stock_code", "description")
        .agg(
            count("*").alias("line_count"),
            count("unit_price").alias("priced_lines"),
            F.sum("units_sold").alias("units_sold"),
            F.min("invoice_date").alias("first_used"),
            F.max("invoice_ts").alias("last_used"),
            F.sum("unit_price").alias("price_total"),
        )
    )
    totals_df = usage_df.groupBy("stock_code").agg(
        F.min("first_used").alias("first_sold_date"),
        to_date(F.max("last_used")).alias("last_sold_date"),
        F.sum("units_sold").alias("units_sold"),
        mean_price.cast("double").alias("avg_unit_price"),
        *_canonical_label_aggregates("description"),
    )
    return totals_df.join(_count_invoices_per_product(kept_df), "stock_code", "left")


def _with_name_columns(products_df: DataFrame, rules: Rules) -> DataFrame:
    return products_df.withColumns(
        {
            "description": coalesce("description", lit(rules.missing_description)),
            "is_description_missing": isnull("description"),
            "description_variants": null_to_zero("distinct_values"),
        }
    ).drop("distinct_values")


def with_product_names(
    products_df: DataFrame, usage_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the canonical `description`, `is_description_missing` and `description_variants`.

    `usage_df` holds usage statistics per description, as returned by `aggregate_label_usage`.
    """
    canonical_names = resolve_canonical_label(usage_df, "stock_code", "description")
    return _with_name_columns(
        products_df.join(canonical_names, "stock_code", "left"), rules
    )


def build_product_dim(kept_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the product dimension, one row per stock code. With no product master, names come from the order lines."""
    products_df = _with_name_columns(aggregate_product_activity(kept_df), rules)
    return products_df.withColumn("product_key", surrogate_key("stock_code")).select(
        *column_names(DIM_PRODUCT)
    )


def market_flags(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the `is_domestic` and `is_unallocated` expressions over `country`; both are null for a null country."""
    return {
        "is_domestic": col("country") == rules.home_market,
        "is_unallocated": col("country").isin(*rules.unallocated_markets),
    }


def build_country_dim(kept_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the country dimension, one row per order country including null. All guests count as one customer."""
    return (
        split_by_line_type(kept_df)
        .groupBy("country")
        .agg(
            count_distinct("invoice_no").alias("invoice_count"),
            count_distinct("customer_key").alias("customer_count"),
            F.sum("gross_sales_amount").alias("gross_sales"),
            F.min("invoice_date").alias("first_order_date"),
            F.max("invoice_date").alias("last_order_date"),
        )
        .withColumns({"country_key": surrogate_key("country"), **market_flags(rules)})
        .select(*column_names(DIM_COUNTRY))
    )


def build_gold_table(
    name: str, kept_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one of the five gold tables by name. The tables are independent of each other."""
    builders: dict[str, Callable[[], DataFrame]] = {
        FACT: lambda: build_sales_fact(kept_df),
        DIM_CUSTOMER: lambda: build_customer_dim(kept_df),
        DIM_PRODUCT: lambda: build_product_dim(kept_df, rules),
        DIM_COUNTRY: lambda: build_country_dim(kept_df, rules),
        DIM_DATE: lambda: build_date_dim(
            build_date_spine(kept_df, "invoice_ts"), rules
        ),
    }
    return builders[name]()
