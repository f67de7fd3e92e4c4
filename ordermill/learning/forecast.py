"""Forecast daily gross sales per market as the product of its level, a weekday factor and a seasonal factor.

Daily sales have outliers, so all three use medians. The factors are pooled across markets, since most are too
sparse to estimate separately. `ahead` is the offset in days from the cutoff, so history has `ahead <= 0`.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    median,
    pmod,
    sequence,
    when,
)

from ordermill.analyses.customers import filter_dated_sales
from ordermill.functions.numbers import MONEY, sum_money, null_to_zero, ratio
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import read_stored_table, save_json, overwrite_table

LEVEL_DAYS = 4 * 7
WEEKDAY_DAYS = 26 * 7

# Use whole weeks so that a one-year lag falls on the same weekday.
_YEAR_DAYS = 52 * 7
_SEASON_RADIUS_DAYS = 7
_TABLES = ("market_levels", "day_factors")


def _explode_day_offsets(start: Column | int, end: Column | int) -> Column:
    return explode(sequence(lit(start), lit(end))).alias("ahead")


def _weekday() -> Column:
    return pmod("ahead", lit(7)).alias("weekday")


def _clip_at_zero(value: Column) -> Column:
    return greatest(value, lit(0.0))


def _season_factors(
    pooled_df: DataFrame, horizon_days: int, level_days: int
) -> DataFrame:
    """Estimate seasonal factors from each prior year's sales around a forecast day, relative to its level window.

    The average includes one extra year with a neutral factor of 1, which reduces noise when history is short.
    """
    ahead = col("ahead")
    start, end = (
        floor((day - ahead) / _YEAR_DAYS)
        for day in (-level_days, horizon_days + _SEASON_RADIUS_DAYS)
    )
    years_df = pooled_df.withColumn("year", explode(sequence(start, end))).where(
        col("year") > 0
    )
    aligned_df = years_df.withColumn("ahead", ahead + col("year") * _YEAR_DAYS)
    base_df = (
        aligned_df.where(ahead.between(1 - level_days, 0))
        .groupBy("year")
        .agg(median("adjusted").alias("base"))
    )
    return (
        aligned_df.select(
            "year",
            "adjusted",
            _explode_day_offsets(
                ahead - _SEASON_RADIUS_DAYS, ahead + _SEASON_RADIUS_DAYS
            ),
        )
        .groupBy("year", "ahead")
        .agg(median("adjusted").alias("around"))
        .join(base_df.where(col("base") > 0), "year")
        .groupBy("ahead")
        .agg(
            (
                (1 + F.sum(_clip_at_zero(ratio("around", "base")))) / (1 + count("*"))
            ).alias("season_factor")
        )
    )


class ForecastModel(NamedTuple):
    """A multiplicative model: a `level` per country, and a `weekday_factor` and `season_factor` per day offset."""

    levels: DataFrame
    factors: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        model_dir: str,
        horizon_days: int,
        level_days: int,
        weekday_days: int,
    ) -> Self:
        """Fit on daily `sales` per `country` (days without sales have no row) and write both tables to `model_dir`."""
        ahead = col("ahead")
        recent_median = median(when(ahead > -weekday_days, col("sales"))).over(
            Window.partitionBy("weekday")
        )
        pooled_df = materialize(
            train_df.agg(F.min(ahead).alias("first_day"))
            .select(_explode_day_offsets(col("first_day"), 0))
            .unionByName(train_df, allowMissingColumns=True)
            .groupBy("ahead", _weekday())
            .agg(sum_money("sales").alias("sales"))
            .withColumn("weekday_factor", _clip_at_zero(recent_median))
            .withColumn("adjusted", ratio("sales", "weekday_factor"))
        )
        levels_df = (
            train_df.select("country")
            .distinct()
            .select("country", _explode_day_offsets(1 - level_days, 0))
            .join(pooled_df.select("ahead", "weekday_factor"), "ahead")
            .join(train_df, ["country", "ahead"], "left")
            .groupBy("country")
            .agg(
                _clip_at_zero(
                    median(ratio(null_to_zero("sales"), "weekday_factor"))
                ).alias("level")
            )
        )
        factors_df = (
            train_df.sparkSession.range(1, numPartitions=1)
            .select(_explode_day_offsets(1, horizon_days))
            .select("ahead", _weekday())
            .join(
                pooled_df.select("weekday", "weekday_factor").distinct(),
                "weekday",
                "left",
            )
            .join(_season_factors(pooled_df, horizon_days, level_days), "ahead", "left")
            .fillna({"weekday_factor": 0.0, "season_factor": 1.0})
        )
        return cls(
            *(
                overwrite_table(df, model_dir, name)
                for df, name in zip((levels_df, factors_df), _TABLES)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model tables written by `fit`."""
        return cls(*(read_stored_table(spark, model_dir, name) for name in _TABLES))

    def forecast(self, horizon_days: int) -> DataFrame:
        """Return `forecast_sales` for each country and day offset in the horizon."""
        days_df = self.levels.select("*", _explode_day_offsets(1, horizon_days)).join(
            self.factors, "ahead"
        )
        return days_df.withColumn(
            "forecast_sales",
            col("level") * col("weekday_factor") * col("season_factor"),
        )


def market_sales_forecast(
    lines_df: DataFrame,
    model_dir: str,
    horizon_days: int = 28,
    level_days: int = LEVEL_DAYS,
    weekday_days: int = WEEKDAY_DAYS,
) -> DataFrame:
    """Backtest on the last `horizon_days` of sales, returning forecasts alongside actuals and a naive baseline.

    The baseline repeats the last training week. The model and both total absolute errors are saved to `model_dir`.
    Seasonality is estimated from every year of history.

    Args:
        level_days: Lookback window, in days, for estimating a market's current level.
        weekday_days: Lookback window, in days, for estimating the weekday factors.
    """
    sales_df = filter_dated_sales(lines_df).where(isnotnull("country"))
    totals_df = materialize(
        sales_df.groupBy("country", "invoice_date").agg(sum_money().alias("sales"))
    )
    cutoff = date_sub(
        lit(totals_df.agg(F.max("invoice_date")).first()[0]).cast("date"), horizon_days
    )
    daily_df = totals_df.select(
        "country", datediff("invoice_date", cutoff).alias("ahead"), "sales"
    )
    naive_df = daily_df.where(col("ahead").between(-6, 0)).select(
        "country", _weekday(), col("sales").alias("naive")
    )
    forecast_df = materialize(
        ForecastModel.fit(
            daily_df.where(col("ahead") <= 0),
            model_dir,
            horizon_days,
            level_days,
            weekday_days,
        )
        .forecast(horizon_days)
        .join(daily_df, ["country", "ahead"], "left")
        .join(naive_df, ["country", "weekday"], "left")
        .select(
            "country",
            date_add(cutoff, "ahead").alias("date_day"),
            null_to_zero("sales").cast(MONEY).alias("actual_sales"),
            null_to_zero("naive").cast(MONEY).alias("naive_sales"),
            "forecast_sales",
        )
    )
    error_aggs = (
        F.sum(F.abs(col(f"{name}_sales") - col("actual_sales")))
        .cast("double")
        .alias(f"{name}_absolute_error")
        for name in ("forecast", "naive")
    )
    save_json(forecast_df.agg(*error_aggs), f"{model_dir}/forecast_error.json")
    return forecast_df
