"""Row-level security based on a grants table with one row per `user_id` and `country`.

Country names must match exactly and a null grant matches nothing, so a mistyped grant never gives access to a market.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, sort_array, year

from ordermill.operators.joins import prepare_lookup
from ordermill.semantic.attributes import ORDER_COUNTRY, attribute_column
from ordermill.semantic.measures import (
    Measure,
    assign_aggregate_aliases,
    resolve_measures,
)
from ordermill.semantic.model import SalesModel
from ordermill.semantic.tally import PartialAggregates
from ordermill.sources.schemas import DIM_DATE


def markets_by_user(grants_df: DataFrame) -> DataFrame:
    """Return each user's `markets` as a sorted array, which may be empty."""
    return grants_df.groupBy("user_id").agg(
        sort_array(collect_set("country")).alias("markets")
    )


def as_user(model: SalesModel, grants_df: DataFrame, user_id: int) -> SalesModel:
    """Return the model restricted to the user's markets. A user without grants sees no lines."""
    user_grants = markets_by_user(grants_df.where(col("user_id") == user_id)).first()
    return model.restrict_to_markets(user_grants["markets"] if user_grants else [])


def yearly_measures_per_user(
    model: SalesModel,
    grants_df: DataFrame,
    measures: Iterable[Measure | str] | None = None,
) -> DataFrame:
    """Compute measures per user and calendar year across all of the user's markets; null if no lines match.

    Users with the same markets form one audience, which is evaluated once.
    """
    resolved_measures = resolve_measures(measures)
    agg_aliases = assign_aggregate_aliases(resolved_measures)
    country = attribute_column(ORDER_COUNTRY)
    users_df = markets_by_user(grants_df)
    audiences_df = users_df.groupBy("markets").agg(F.min("user_id").alias("audience"))

    partials = PartialAggregates.of(model, agg_aliases, [ORDER_COUNTRY])
    audience_markets_df = audiences_df.select(
        "audience", explode("markets").alias(country)
    )
    audience_totals_df = (
        partials.map(lambda df: df.withColumn("calendar_year", year("invoice_date")))
        .compact([country, "calendar_year"])
        .map(prepare_lookup(audience_markets_df, [country], like=partials.amounts))
        .total(["audience", "calendar_year"])
    )

    years = model.table(DIM_DATE).agg(collect_set("calendar_year")).scalar()
    return (
        users_df.join(audiences_df, "markets")
        .withColumn("years", years)
        .withColumn("calendar_year", explode("years"))
        .join(audience_totals_df, ["audience", "calendar_year"], "left")
        .select(
            "user_id",
            "calendar_year",
            *(
                measure.value(agg_aliases).alias(measure.name)
                for measure in resolved_measures
            )
        )
    )
