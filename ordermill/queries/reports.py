"""Reports of measures by dimension, with row-level security and time calculations.

If `warehouse_dir` is set, reports read the star schema stored there. Otherwise they deduplicate bronze at query time.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    expr,
    inline,
    isnotnull,
    lit,
    make_date,
    row_number,
    struct,
    when,
)

from ordermill.functions.numbers import ratio
from ordermill.operators.calendar import calendar_sort_keys
from ordermill.operators.joins import stack
from ordermill.plans.export import export_star, load_star
from ordermill.queries import inputs
from ordermill.rules import DEFAULT_RULES
from ordermill.semantic import (
    MEASURES,
    TIME_CALCULATIONS,
    Measure,
    StoredSalesModel,
    query_star,
    rollup,
)
from ordermill.semantic.measures import GROSS, UNITS
from ordermill.semantic.query import resolve_output_names
from ordermill.semantic.requests import evaluate_requests
from ordermill.semantic.security import yearly_measures_per_user
from ordermill.sources.schemas import DIM_CUSTOMER, GOLD_TABLES
from ordermill.sources.tables import scan_table

_YEAR = "dim_date.calendar_year"
_MONTH = "dim_date.month_start"
_DAY = "dim_date.date_day"
_COUNTRY = "dim_country.country"
_PRODUCT = "dim_product.stock_code"
_DATED_FILTER = {_DAY: isnotnull}
_WEEKDAY_EXPORT_FILTER = {
    "dim_country.is_domestic": False,
    "dim_country.is_unallocated": False,
    "dim_date.is_weekend": False,
    "dim_product.is_description_missing": False,
    "dim_customer.is_guest": False,
}

# Custom measure that reuses the base aggregates of the standard measures.
REALISED_PRICE = Measure("realised_unit_price", (GROSS, UNITS), ratio)


def star_measures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export the star schema, read it back and compute all 11 measures per year and in total."""
    output_path = inputs.folder(spark, output_dir)
    source_model = inputs.model(spark, data_dir, warehouse_dir)
    export_star(
        spark, {name: source_model.table(name) for name in GOLD_TABLES}, output_path
    )
    yearly_df = query_star(
        StoredSalesModel(load_star(spark, output_path)),
        by=[_YEAR],
        levels=rollup("calendar_year"),
    )
    year_label = coalesce(col("calendar_year").cast("string"), lit("undated"))
    period_label = when(col("level_name") == "total", "total").otherwise(year_label)
    return yearly_df.select(period_label.alias("period_label"), *MEASURES)


def measures_by_country_and_year(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute measures by country and year, with subtotals and a grand total."""
    levels = {
        "country_year": ["country", "calendar_year"],
        "country": ["country"],
        "year": ["calendar_year"],
        "total": [],
    }
    return query_star(
        inputs.model(spark, data_dir, warehouse_dir),
        by=[_COUNTRY, _YEAR],
        levels=levels,
    )


def measures_by_product_name(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute measures by canonical product name and quarter."""
    by = {
        "product_name": "dim_product.description",
        "calendar_year": _YEAR,
        "calendar_quarter": "dim_date.calendar_quarter",
    }
    return query_star(inputs.model(spark, data_dir, warehouse_dir), by=by)


def measures_by_fiscal_period(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute domestic and export measures per fiscal month and fiscal year. Yearly rows have a null month."""
    by = [
        "dim_country.is_domestic",
        "dim_date.fiscal_year",
        "dim_date.fiscal_month_number",
    ]
    levels = {
        "month": ["is_domestic", "fiscal_year", "fiscal_month_number"],
        "year": ["is_domestic", "fiscal_year"],
    }
    model = inputs.model(spark, data_dir, warehouse_dir)
    return query_star(model, by=by, where=_DATED_FILTER, levels=levels).drop(
        "level_name"
    )


def measures_by_trading_hour(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute sales measures by month, weekday and hour across all years, numbering rows in calendar order."""
    hourly_df = query_star(
        inputs.model(spark, data_dir, warehouse_dir),
        ["net_sales", "units_sold", "orders", "avg_order_value", "customers"],
        by=["dim_date.month_name", "dim_date.day_name", "fct_sales.hour_of_day"],
        where=_DATED_FILTER,
    )
    # An unpartitioned window is safe here: there are at most 12 x 7 x 24 rows.
    sort_position = row_number().over(
        Window.orderBy(*calendar_sort_keys("month_name", "day_name", "hour_of_day"))
    )
    return hourly_df.select(sort_position.alias("sort_position"), "*")


def measures_by_guest_flag(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute yearly measures by the dimension's guest flag and by the fact table's, which measures can override."""
    model = inputs.model(spark, data_dir, warehouse_dir).for_several_queries()
    return stack(
        query_star(model, by=[_YEAR, f"{table}.is_guest"], where=_DATED_FILTER).select(
            lit(table).alias("flag_source"), "*"
        )
        for table in ("dim_customer", "fct_sales")
    )


def measures_by_customer_market(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute measures by the customer's latest country and the order's country."""
    by = {"customer_country": "dim_customer.country", "order_country": _COUNTRY}
    return query_star(inputs.model(spark, data_dir, warehouse_dir), by=by)


def measures_filtered_slice(
    spark: SparkSession,
    data_dir: str,
    measures: Iterable[Measure | str] | None = None,
    by: Sequence[str] = ("dim_customer.cohort_month", "dim_date.fiscal_year"),
    where: Mapping[str, object] = _WEEKDAY_EXPORT_FILTER,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute filtered measures. Defaults to weekday exports of named products to identified customers, by cohort."""
    return query_star(inputs.model(spark, data_dir, warehouse_dir), measures, by, where)


def market_role_measures(
    spark: SparkSession,
    data_dir: str,
    markets: Sequence[str] = (DEFAULT_RULES.home_market,),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return every customer with unfiltered lifetime totals and measures limited to `markets` by row-level security."""
    model = inputs.model(spark, data_dir, warehouse_dir).restrict_to_markets(markets)
    customers_df = model.table(DIM_CUSTOMER).select(
        "customer_key",
        col("country").alias("customer_country"),
        col("net_sales").alias("lifetime_net_sales"),
    )
    return customers_df.join(
        query_star(model, by=["dim_customer.customer_key"]), "customer_key", "left"
    )


def user_market_measures(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute yearly measures for each report user over the markets they can access."""
    grants_df = scan_table(spark, data_dir, "market_access")
    return yearly_measures_per_user(
        inputs.model(spark, data_dir, warehouse_dir), grants_df
    )


def adhoc_star_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[Measure | str] = (
        "net_sales",
        "orders",
        "customers",
        REALISED_PRICE,
    ),
    by: Sequence[str] = (_YEAR, "dim_date.calendar_quarter", "fct_sales.line_type"),
    where: Mapping[str, object] | None = None,
    totals: bool = True,
    time_calc: str | None = "ytd",
    markets: Sequence[str] | None = (DEFAULT_RULES.home_market,),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute any measures by any attributes. Defaults to domestic year-to-date values by quarter and line type."""
    model = inputs.model(spark, data_dir, warehouse_dir)
    scoped_model = model if markets is None else model.restrict_to_markets(markets)
    return query_star(
        scoped_model,
        measures,
        by,
        where,
        rollup(*resolve_output_names(by, measures)) if totals else None,
        time_calc,
    )


def time_calculation_matrix(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply all eight time calculations to all 11 measures for every calendar year, quarter and month."""
    wide_df = query_star(
        inputs.model(spark, data_dir, warehouse_dir),
        by={
            "year": _YEAR,
            "quarter": "dim_date.calendar_quarter",
            "month": "dim_date.month_number",
        },
        levels={
            "year": ["year"],
            "quarter": ["year", "quarter"],
            "month": ["year", "month"],
        },
        time_calc=list(TIME_CALCULATIONS),
    )
    stack_args = ", ".join(
        f"'{calculation}', '{measure}', double({measure}_{calculation})"
        for calculation in TIME_CALCULATIONS
        for measure in MEASURES
    )
    first_month = coalesce("month", col("quarter") * 3 - 2, lit(1))
    return wide_df.select(
        col("level_name").alias("grain"),
        make_date("year", first_month, lit(1)).alias("period_start"),
        expr(f"stack({len(TIME_CALCULATIONS) * len(MEASURES)}, {stack_args})").alias(
            "time_calc", "measure_name", "measure_value"
        ),
    )


def daily_year_to_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute year-to-date measures for each calendar day, with exact distinct counts."""
    return query_star(
        inputs.model(spark, data_dir, warehouse_dir), by=[_DAY], time_calc="ytd"
    )


def product_quarter_to_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute quarter-to-date measures for each product and month."""
    return query_star(
        inputs.model(spark, data_dir, warehouse_dir),
        by=[_PRODUCT, _MONTH],
        time_calc="qtd",
    )


def country_month_to_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute month-to-date measures for each country and day."""
    return query_star(
        inputs.model(spark, data_dir, warehouse_dir),
        by=[_COUNTRY, _DAY],
        time_calc="mtd",
    )


def daily_prior_year(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute prior-year and prior-year-to-date measures for each day, aligned across leap years."""
    calculations = ["prior_year", "prior_year_ytd"]
    daily_df = query_star(
        inputs.model(spark, data_dir, warehouse_dir), by=[_DAY], time_calc=calculations
    )
    calculation_structs = (
        struct(
            lit(name).alias("time_calc"),
            *(col(f"{measure}_{name}").alias(measure) for measure in MEASURES),
        )
        for name in calculations
    )
    return daily_df.select("date_day", inline(array(*calculation_structs)))


def customer_ytd_comparison(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare year-to-date measures with the prior year for each identified customer and month."""
    measures = ["net_sales", "orders", "products_sold"]
    prefixes = {"ytd": "ytd", "prior_year_ytd": "prior"}
    comparison_df = query_star(
        inputs.model(spark, data_dir, warehouse_dir),
        measures,
        by=["dim_customer.customer_key", _MONTH],
        where={"dim_customer.is_guest": False},
        time_calc=list(prefixes),
    )
    rename_map = {
        f"{name}_{suffix}": f"{prefix}_{name}"
        for suffix, prefix in prefixes.items()
        for name in measures
    }
    customer_id = col("customer_key").try_cast("bigint").alias("customer_id")
    return comparison_df.select(
        customer_id, "month_start", *rename_map
    ).withColumnsRenamed(rename_map)


def product_yoy_variance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute year-over-year net sales variance per product and month, including new and discontinued products."""
    calculations = ["current", "prior_year", "yoy_variance", "yoy_variance_pct"]
    model = inputs.model(spark, data_dir, warehouse_dir)
    variance_df = query_star(
        model, ["net_sales"], by=[_PRODUCT, _MONTH], time_calc=calculations
    )
    return variance_df.toDF(
        "stock_code",
        "month_start",
        "net_sales",
        "prior_net_sales",
        "yoy_variance",
        "yoy_variance_pct",
    )


def report_request_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate each report request using its own measure, time calculation, dates, filters and user."""
    requests_df = scan_table(spark, data_dir, "report_requests")
    grants_df = scan_table(spark, data_dir, "market_access")
    return evaluate_requests(
        inputs.model(spark, data_dir, warehouse_dir), requests_df, grants_df
    )


def weekly_scorecard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return formatted KPIs for each Monday-to-Sunday week, with year-to-date net sales as of its Sunday."""
    model = inputs.model(spark, data_dir, warehouse_dir).for_several_queries()
    kpis = [
        "net_sales",
        "orders",
        "avg_order_value",
        "cancellation_rate",
        "guest_revenue_share",
    ]
    weekly_df = query_star(
        model, kpis, by=["fct_sales.week_start"], where=_DATED_FILTER, as_text=True
    )
    sunday_filter = {"dim_date.day_name": "Sunday"}
    ytd_df = query_star(
        model, ["net_sales"], [_DAY], sunday_filter, time_calc="ytd", as_text=True
    ).toDF("sunday", "ytd")
    return weekly_df.join(
        ytd_df, date_add("week_start", 6) == col("sunday"), "left"
    ).selectExpr(
        "week_start",
        "weekofyear(week_start) as iso_week",
        "net_sales as net_sales_text",
        "ytd as ytd_net_sales_text",
        "orders as orders_text",
        "avg_order_value as avg_order_value_text",
        "cancellation_rate as cancellation_rate_text",
        "guest_revenue_share as guest_share_text",
    )
