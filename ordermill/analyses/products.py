"""Product catalog analysis without master data: description variants, recoded products and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    levenshtein,
    lit,
    when,
)

from ordermill.functions.numbers import MONEY, sum_money
from ordermill.functions.text import ascii_upper
from ordermill.operators.components import connected_components
from ordermill.operators.joins import lookup
from ordermill.operators.ranking import running_totals
from ordermill.operators.staging import is_line_type
from ordermill.operators.star import (
    resolve_canonical_label,
    label_precedence,
    aggregate_label_usage,
)
from ordermill.rules import SALE
from ordermill.sources.scratch import materialize


def description_variants(clean_lines: DataFrame) -> DataFrame:
    """Rank descriptions by precedence for products with several, including edit distance to the canonical one."""
    usage = materialize(
        aggregate_label_usage(clean_lines, "stock_code", "description", "invoice_ts")
    )
    canonical_names = (
        resolve_canonical_label(usage, "stock_code", "description")
        .where(col("distinct_values") > 1)
        .select("stock_code", col("description").alias("settled"))
    )
    variants = lookup(usage, canonical_names, ["stock_code"])
    return running_totals(
        variants, [label_precedence("description")], {"place": lit(1)}, ["stock_code"]
    ).select(
        "stock_code",
        col("place").cast("int"),
        "description",
        "line_count",
        "first_used",
        "last_used",
        levenshtein("description", "settled").alias("edit_distance"),
        (ascii_upper(col("description")) == ascii_upper(col("settled"))).alias(
            "same_but_for_case"
        ),
    )


def product_families(clean_lines: DataFrame) -> DataFrame:
    """Group stock codes into families using connected components over shared descriptions.

    Only sale lines with a positive price create edges, because write-off descriptions are notes like 'damaged'.
    """
    sale_name = when(
        is_line_type(SALE) & (col("unit_price") > 0), col("description")
    ).alias("name")
    totals = materialize(
        clean_lines.groupBy("stock_code", sale_name).agg(
            F.sum("line_amount").alias("line_amount")
        )
    )
    named_codes = totals.where(isnotnull("name"))
    name_groups = named_codes.groupBy("name").agg(
        F.min("stock_code").alias("first_code"), count("*").alias("codes")
    )
    edges = lookup(named_codes, name_groups.where(col("codes") > 1), ["name"]).select(
        "stock_code", "first_code"
    )
    members = materialize(
        totals.groupBy("stock_code")
        .agg(F.sum("line_amount").alias("line_amount"))
        .join(
            connected_components(edges).toDF("stock_code", "family_code"),
            "stock_code",
            "left",
        )
        .withColumn("family_code", coalesce("family_code", "stock_code"))
    )
    families = members.groupBy("family_code").agg(
        count("*").alias("family_size"), sum_money().alias("family_net_sales")
    )
    return lookup(
        members.select("stock_code", "family_code"), families, ["family_code"]
    )


def price_outliers(
    clean_lines: DataFrame, factor: int = 5, min_lines: int = 10
) -> DataFrame:
    """Find sale lines priced at least `factor` times, or at most 1/`factor` of, the product's median price.

    The median is exact and uses the lower middle value for even counts. Products with fewer than `min_lines`
    positive-price sale lines are skipped. Scans `clean_lines` twice.
    """
    priced_sales = clean_lines.where(is_line_type(SALE) & (col("unit_price") > 0))
    price_counts = materialize(priced_sales.groupBy("stock_code", "unit_price").count())
    eligible = (
        price_counts.groupBy("stock_code")
        .agg(F.sum("count").alias("lines"))
        .where(col("lines") >= min_lines)
    )
    cumulative_counts = running_totals(
        lookup(price_counts, eligible, ["stock_code"]),
        ["unit_price"],
        {"up_to_here": col("count")},
        ["stock_code"],
    )
    medians = materialize(
        cumulative_counts.where(col("up_to_here") * 2 >= col("lines"))
        .groupBy("stock_code")
        .agg(F.min("unit_price").alias("median_price"))
    )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        lookup(priced_sales, medians, ["stock_code"])
        .select(
            "order_line_key",
            "customer_key",
            "stock_code",
            "unit_price",
            "median_price",
            direction.alias("direction"),
            (col("quantity") * (price - median)).cast(MONEY).alias("amount_effect"),
        )
        .where(isnotnull("direction"))
    )
