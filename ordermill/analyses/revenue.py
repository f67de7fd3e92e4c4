"""Revenue breakdowns by product and market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    isnotnull,
    lit,
    when,
    year,
)

from ordermill.functions.numbers import sum_money, ratio
from ordermill.operators.ranking import running_totals, top_k
from ordermill.operators.star import with_product_names
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.sources.scratch import materialize


def _sales_by_description(clean_lines: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate sales by stock code, description and `group_cols`, so ranking and name lookup share a single scan."""
    return materialize(
        clean_lines.groupBy("stock_code", "description", *group_cols).agg(
            F.sum("line_amount").alias("line_amount"),
            count("*").alias("line_count"),
            F.max("invoice_ts").alias("last_used"),
        )
    )


def _attach_product_names(
    top_products: DataFrame, sales: DataFrame, rules: Rules
) -> DataFrame:
    usage = (
        sales.where(isnotnull("description"))
        .groupBy("stock_code", "description")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.max("last_used").alias("last_used"),
        )
    )
    return with_product_names(top_products, usage, rules)


def revenue_drivers(
    clean_lines: DataFrame, k: int = 20, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top `k` products and top `k` countries by net sales, with their share of total net sales."""
    sales = _sales_by_description(clean_lines, "country")

    def get_top_members(group_col: str) -> DataFrame:
        totals = sales.groupBy(group_col).agg(sum_money().alias("net_sales"))
        return top_k(totals, [desc("net_sales"), asc_nulls_last(group_col)], k)

    products = _attach_product_names(
        get_top_members("stock_code"), sales, rules
    ).select(lit("product"), "place", "stock_code", "description", "net_sales")
    countries = get_top_members("country").select(
        lit("country"), "place", "country", "country", "net_sales"
    )
    return (
        products.union(countries)
        .toDF("driver", "place", "member", "member_name", "net_sales")
        .withColumn(
            "share_of_total",
            ratio("net_sales", sales.agg(F.sum("line_amount")).scalar()),
        )
    )


def top_products_per_market(
    clean_lines: DataFrame, k: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top `k` products by net sales per country and year, with their share of that market."""
    market_keys = ["country", "calendar_year"]
    sales = _sales_by_description(
        clean_lines.withColumn("calendar_year", year("invoice_date")), *market_keys
    )
    sales_with_market = sales.dropna(subset=market_keys)
    product_sales = sales_with_market.groupBy(*market_keys, "stock_code").agg(
        sum_money().alias("net_sales")
    )
    top_products = top_k(
        product_sales, [desc("net_sales"), "stock_code"], k, within=market_keys
    )
    return (
        _attach_product_names(top_products, sales, rules)
        .join(
            sales_with_market.groupBy(*market_keys).agg(
                sum_money().alias("market_sales")
            ),
            market_keys,
        )
        .select(
            *market_keys,
            "place",
            "stock_code",
            "description",
            "net_sales",
            ratio("net_sales", "market_sales").alias("share_of_market"),
        )
    )


def product_abc_classes(
    clean_lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by net sales and assign ABC classes by the cumulative share of positive sales ranked above each."""
    products = materialize(
        clean_lines.groupBy("stock_code").agg(sum_money().alias("net_sales"))
    )
    has_revenue = col("net_sales") > 0
    revenue = when(has_revenue, col("net_sales")).otherwise(0)
    ranked = running_totals(
        products,
        [desc("net_sales"), "stock_code"],
        {"place": lit(1), "so_far": revenue},
    )
    preceding_revenue_x100 = (col("so_far") - col("net_sales")) * 100
    abc_class = (
        when(has_revenue & (preceding_revenue_x100 < col("base") * a_percent), "A")
        .when(has_revenue & (preceding_revenue_x100 < col("base") * b_percent), "B")
        .otherwise("C")
    )
    return ranked.withColumn("base", products.agg(F.sum(revenue)).scalar()).select(
        "stock_code",
        "net_sales",
        "place",
        when(has_revenue, ratio("so_far", "base")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
