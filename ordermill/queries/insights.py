"""Product, customer and basket queries: exact analyses, approximate aggregations and ML models."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analyses import (
    baskets,
    cancellations,
    customers,
    estimates,
    products,
    revenue,
)
from ordermill.learning import forecast, recommendations, repurchase
from ordermill.learning.segments import SegmentModel
from ordermill.operators.cleaning import materialize_clean_lines
from ordermill.queries import inputs
from ordermill.sources.schemas import DIM_DATE
from ordermill.sources.tables import overwrite_table


def revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products and countries by net sales, with their share of the total."""
    return revenue.revenue_drivers(inputs.kept(spark, data_dir))


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 best-selling products per country and year."""
    return revenue.top_products_per_market(inputs.kept(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by net sales and assign ABC classes by cumulative share."""
    return revenue.product_abc_classes(inputs.kept(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and repeat customers in each monthly cohort."""
    return customers.cohort_retention(inputs.kept(spark, data_dir))


def customer_lifecycle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month."""
    return customers.customer_lifecycle_monthly(inputs.kept(spark, data_dir))


def customer_reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repeat customer's typical reorder interval and flag overdue customers."""
    return customers.customer_reorder_gaps(inputs.kept(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to RFM quintiles by recency, order count and gross sales."""
    return customers.customer_rfm_scores(inputs.kept(spark, data_dir))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to the sale it most likely reverses."""
    return cancellations.match_cancellations(
        materialize_clean_lines(inputs.bronze(spark, data_dir), details=())
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale lines whose price is an outlier for the product."""
    return products.price_outliers(
        materialize_clean_lines(inputs.bronze(spark, data_dir), details=())
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes into product families by the descriptions they were sold under."""
    return products.product_families(inputs.kept(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products ordered together, with confidence and lift."""
    return baskets.product_pair_affinity(inputs.kept(spark, data_dir, by_invoice=True))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets, of any size, of products ordered together."""
    return baskets.frequent_baskets(inputs.kept(spark, data_dir, by_invoice=True))


def approx_profile_cardinality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct invoices, stock codes, customers and countries per load and overall from persisted sketches."""
    sketches_df = estimates.build_load_sketches(inputs.bronze(spark, data_dir))
    return estimates.estimate_cardinalities(
        overwrite_table(sketches_df, inputs.folder(spark, output_dir), "load_summaries")
    )


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, orders and products over a trailing 90-day window per country and day."""
    return estimates.estimate_rolling_cardinalities(
        inputs.kept(spark, data_dir), inputs.model(spark, data_dir).table(DIM_DATE)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per country and year."""
    return estimates.order_value_quantiles(inputs.kept(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent customers, stock codes and countries (heavy hitters) in bronze."""
    return estimates.frequent_values(
        inputs.bronze(spark, data_dir), ("customer_id", "stock_code", "country")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments and save the model for assigning future customers."""
    customer_value_df = customers.customer_value(inputs.kept(spark, data_dir))
    model = SegmentModel.fit(customer_value_df)
    model.save(spark, f"{inputs.folder(spark, output_dir)}/segment_model.json")
    return model.assign(customer_value_df)


def repurchase_propensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's predicted purchase probability and actual outcome for the last 90 days of data."""
    model_path = f"{inputs.folder(spark, output_dir)}/repurchase_model.json"
    return repurchase.repurchase_propensity(inputs.kept(spark, data_dir), model_path)


def market_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level_days: int = forecast.LEVEL_DAYS,
    weekday_days: int = forecast.WEEKDAY_DAYS,
) -> DataFrame:
    """Return forecast, naive baseline and actual daily gross sales per country for the last four weeks of data."""
    clean_df = inputs.kept(spark, data_dir)
    output_path = inputs.folder(spark, output_dir)
    return forecast.market_sales_forecast(
        clean_df, output_path, level_days=level_days, weekday_days=weekday_days
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend 10 new products per customer and flag those they bought in the last 90 days of data."""
    clean_df = inputs.kept(spark, data_dir, by_invoice=True)
    return recommendations.product_recommendations(
        clean_df, inputs.folder(spark, output_dir)
    )
