"""Evaluate a table of report requests in one batch, across any mix of measures and time calculations."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from ordermill.functions.dates import month_start, calendar_months_between
from ordermill.operators.joins import prepare_lookup
from ordermill.semantic.attributes import ORDER_COUNTRY, attribute_column
from ordermill.semantic.measures import (
    DistinctCount,
    Measure,
    BaseAggregate,
    assign_aggregate_aliases,
    resolve_measures,
    pivot_periods,
    suffix_aliases,
)
from ordermill.semantic.model import SalesModel
from ordermill.semantic.periods import TIME_CALCULATIONS
from ordermill.semantic.security import markets_by_user
from ordermill.semantic.tally import DISTINCT_COUNT_ID, PartialAggregates
from ordermill.sources.schemas import DIM_DATE
from ordermill.sources.scratch import materialize

_LINE_TYPE = "fct_sales.line_type"
_PERIOD_INDEXES = range(
    max(len(calculation.periods) for calculation in TIME_CALCULATIONS.values())
)


def _switch(column: str, cases: Mapping[str, Column]) -> Column:
    """Return the case whose key equals the column's value, or null if none matches."""
    return coalesce(
        *(when(col(column) == name, value) for name, value in cases.items())
    )


def _expand_requests(
    requests_df: DataFrame,
    grants_df: DataFrame,
    calendar_df: DataFrame,
    measures: Sequence[Measure],
    agg_aliases: Mapping[BaseAggregate, str],
) -> DataFrame:
    """Explode each request into one row per period, month and distinct count ID (null for all other aggregates)."""
    start = greatest("date_from", calendar_df.agg(F.min("date_day")).scalar())
    end = least("date_to", calendar_df.agg(F.max("date_day")).scalar())
    spans = {
        name: array(
            *(period.span(col("start"), col("end")) for period in calculation.periods)
        )
        for name, calculation in TIME_CALCULATIONS.items()
    }
    count_ids_by_measure = {
        measure.name: lit(
            list(
                dict.fromkeys(
                    agg_aliases[agg] if isinstance(agg, DistinctCount) else None
                    for agg in measure.parts
                )
            )
        ).cast("array<string>")
        for measure in measures
    }
    return (
        requests_df.withColumns({"start": start, "end": end})
        .where(col("start") <= col("end"))
        .join(markets_by_user(grants_df), "user_id", "left")
        .select("*", posexplode(_switch("time_calc", spans)).alias("position", "span"))
        .withColumn(
            "months_in",
            explode(
                sequence(
                    lit(0), calendar_months_between("span.last_day", "span.first_day")
                )
            ),
        )
        .select(
            add_months(month_start("span.first_day"), "months_in").alias("month"),
            explode(_switch("measure_name", count_ids_by_measure)).alias(
                DISTINCT_COUNT_ID
            ),
            "request_id",
            "position",
            "span.first_day",
            "span.last_day",
            col("country").alias("only_country"),
            col("line_type").alias("only_line_type"),
            isnull("user_id").alias("unrestricted"),
            "markets",
        )
    )


def _build_measure_column(
    measure: Measure, agg_aliases: Mapping[BaseAggregate, str]
) -> Column:
    """Apply the request's time calculation to the measure, using base aggregates pivoted by period."""
    period_values = [
        measure.value(suffix_aliases(agg_aliases, position))
        for position in _PERIOD_INDEXES
    ]
    names_by_formula: dict[tuple, list[str]] = {}
    for name, calculation in TIME_CALCULATIONS.items():
        names_by_formula.setdefault(
            (calculation.combine, len(calculation.periods)), []
        ).append(name)
    return coalesce(
        *(
            when(
                col("time_calc").isin(names),
                combine(*period_values[:num_periods]).cast("double"),
            )
            for (combine, num_periods), names in names_by_formula.items()
        )
    )


def evaluate_requests(
    model: SalesModel,
    requests_df: DataFrame,
    grants_df: DataFrame,
    measures: Iterable[Measure | str] | None = None,
) -> DataFrame:
    """Return the `measure_value` for each `request_id`.

    A request specifies a measure, a time calculation and a date range from `date_from` to `date_to`, and may
    filter on `country` and `line_type`. A `user_id` restricts it to that user's markets. A null date bound,
    filter or user applies no restriction. The value is null for an unknown name or an empty selection.
    """
    resolved_measures = resolve_measures(measures)
    agg_aliases = assign_aggregate_aliases(resolved_measures)
    expanded_requests_df = materialize(
        _expand_requests(
            requests_df,
            grants_df,
            model.table(DIM_DATE),
            resolved_measures,
            agg_aliases,
        )
    )

    def with_join_keys(df: DataFrame) -> DataFrame:
        count_id = (
            col(DISTINCT_COUNT_ID)
            if DISTINCT_COUNT_ID in df.columns
            else lit(None).cast("string")
        )
        return df.withColumns(
            {"month": month_start("invoice_date"), DISTINCT_COUNT_ID: count_id}
        )

    partials = PartialAggregates.of(
        model,
        agg_aliases,
        [ORDER_COUNTRY, _LINE_TYPE],
        where={"fct_sales.invoice_date": isnotnull},
    )
    largest_df = partials.amounts if partials.members is None else partials.members
    join_requests = prepare_lookup(
        expanded_requests_df,
        ["month", DISTINCT_COUNT_ID],
        like=with_join_keys(largest_df),
    )
    country = attribute_column(ORDER_COUNTRY)
    line_type = attribute_column(_LINE_TYPE)
    matches_request = (
        col("invoice_date").between(col("first_day"), col("last_day"))
        & (isnull("only_country") | (col("only_country") == col(country)))
        & (isnull("only_line_type") | (col("only_line_type") == col(line_type)))
        & (col("unrestricted") | array_contains("markets", col(country)))
    )
    totals_df = (
        partials.add_up_amounts(["invoice_date", country, line_type])
        .map(lambda df: join_requests(with_join_keys(df)).where(matches_request))
        .total(["request_id", "position"])
    )
    pivoted_df = totals_df.groupBy("request_id").agg(
        *pivot_periods(agg_aliases, "position", _PERIOD_INDEXES)
    )
    measure_value = _switch(
        "measure_name",
        {
            measure.name: _build_measure_column(measure, agg_aliases)
            for measure in resolved_measures
        },
    )
    return requests_df.join(pivoted_df, "request_id", "left").select(
        "request_id", measure_value.alias("measure_value")
    )
