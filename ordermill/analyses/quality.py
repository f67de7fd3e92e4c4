"""Data quality reports: missing values, key collisions, countries without access grants and dimension conflicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ordermill.functions.numbers import MONEY, null_to_zero, ratio
from ordermill.operators.checks import REQUIRED_LINE_COLUMNS, rows_with_nulls
from ordermill.operators.cleaning import DUPLICATE_KEY, LINE_KEY
from ordermill.operators.sieves import apply_bloom_filter


def missing_value_violations(clean_lines: DataFrame) -> DataFrame:
    """Return one row per line and null required column, with the source extract that needs correcting."""
    return rows_with_nulls(clean_lines, REQUIRED_LINE_COLUMNS).select(
        "order_line_key",
        "customer_key",
        "column_name",
        "invoice_no",
        "stock_code",
        "line_amount",
        "source_sheet",
    )


def line_key_collisions(lines: DataFrame) -> DataFrame:
    """Find line keys recorded under multiple customers, with the amount that may be overcounted.

    The input may contain duplicates. A first pass over hashes alone identifies colliding keys, which are then
    used in a Bloom filter to prune lines before the full aggregation.
    """
    row_hash = xxhash64(*DUPLICATE_KEY, *map(isnull, DUPLICATE_KEY))
    hashed = lines.withColumn("key_hash", xxhash64("order_line_key"))
    colliding = (
        hashed.groupBy("key_hash")
        .agg((F.min(row_hash) != F.max(row_hash)).alias("collides"))
        .where("collides")
    )
    return (
        apply_bloom_filter(hashed, colliding, "key_hash")
        .select("order_line_key", *DUPLICATE_KEY, "line_amount", "customer_key")
        .distinct()
        .groupBy("order_line_key")
        .agg(
            F.min(struct(*LINE_KEY, "line_amount")).alias("line"),
            count("*").alias("line_count"),
            collect_list("customer_key").alias("customer_keys"),
        )
        .where(col("line_count") > 1)
        .select(
            "order_line_key",
            *(f"line.{name}" for name in LINE_KEY),
            "line_count",
            array_join(sort_array("customer_keys"), ",").alias("customer_keys"),
            (col("line.line_amount") * (col("line_count") - 1))
            .cast(MONEY)
            .alias("amount_at_risk"),
        )
    )


def unlisted_countries(clean_lines: DataFrame, grants: DataFrame) -> DataFrame:
    """Summarize sales in countries that have no access grant and are therefore hidden from all market managers."""
    return (
        clean_lines.where(isnotnull("country"))
        .groupBy("country")
        .agg(
            count("*").alias("line_count"),
            F.sum("line_amount").alias("net_sales"),
            F.max("invoice_date").alias("last_order_date"),
        )
        .join(grants, "country", "anti")
    )


def dimension_conflicts(clean_lines: DataFrame) -> DataFrame:
    """Count products with multiple or no descriptions, and identified customers with multiple countries."""

    def to_struct(is_product: bool, key_col: str, value_col: str) -> Column:
        fields = {
            "is_product": lit(is_product),
            "member": col(key_col).cast("string"),
            "value": col(value_col),
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    attributes = array(
        to_struct(True, "stock_code", "description"),
        to_struct(False, "customer_id", "country"),
    )
    members = (
        clean_lines.select(inline(attributes))
        .where(isnotnull("member"))
        .groupBy("is_product", "member")
        .agg(count_distinct("value").alias("values"), count("*").alias("lines"))
    )
    is_product = col("is_product")
    distinct_count = col("values")
    conflicts = {
        "several_descriptions": (is_product, distinct_count > 1),
        "no_description": (is_product, distinct_count == 0),
        "several_countries": (~is_product, distinct_count > 1),
    }
    metrics = (
        struct(
            lit(conflict).alias("conflict"),
            count_if(in_scope & is_affected).alias("affected"),
            count_if(in_scope).alias("members"),
            null_to_zero(F.sum(when(in_scope & is_affected, col("lines")))).alias(
                "affected_lines"
            ),
        )
        for conflict, (in_scope, is_affected) in conflicts.items()
    )
    report = members.agg(array(*metrics).alias("figures")).select(inline("figures"))
    return report.withColumn("affected_share", ratio("affected", "members"))
