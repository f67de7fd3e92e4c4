"""Evaluate measures grouped by star schema attributes, with filters, subtotals and time calculations."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from ordermill.operators.joins import null_safe_join, stack
from ordermill.semantic.attributes import (
    attribute_column,
    from_own_table,
    matches_filters,
    split_attribute,
)
from ordermill.semantic.levels import LEVEL, Levels
from ordermill.semantic.measures import (
    Measure,
    BaseAggregate,
    assign_aggregate_aliases,
    resolve_measures,
    pivot_periods,
    suffix_aliases,
)
from ordermill.semantic.model import Filters, SalesModel
from ordermill.semantic.periods import CURRENT, Period, resolve_calculations
from ordermill.semantic.tally import PartialAggregates, aggregate_by_keys
from ordermill.semantic.timeline import Timeline
from ordermill.sources.schemas import DIM_DATE

# Computes final values from partial aggregates, grouped by the given columns.
_TotalsFn = Callable[[PartialAggregates, Sequence[str]], DataFrame]


def _named_levels(levels: Iterable[Sequence[str]]) -> dict[str, Sequence[str]]:
    return {", ".join(level) or "total": level for level in levels}


def rollup(*columns: str) -> dict[str, Sequence[str]]:
    """Return ROLLUP levels for `query_star`: every prefix of the output columns, down to the grand total."""
    return _named_levels(columns[:size] for size in range(len(columns), -1, -1))


def cube(*columns: str) -> dict[str, Sequence[str]]:
    """Return CUBE levels for `query_star`: every combination of the output columns, down to the grand total."""
    return _named_levels(
        level
        for size in range(len(columns), -1, -1)
        for level in combinations(columns, size)
    )


def query_star(
    model: SalesModel,
    measures: Iterable[Measure | str] | None = None,
    by: Sequence[str] | Mapping[str, str] = (),
    where: Filters | None = None,
    levels: Mapping[str, Sequence[str]] | None = None,
    time_calc: str | Sequence[str] | None = None,
    as_text: bool = False,
) -> DataFrame:
    """Evaluate measures for each group of fact rows. Every result row is computed from its underlying lines.

    Args:
        model: The sales model, restricted to the allowed markets if row-level security applies.
        measures: `Measure` objects or names from `MEASURES`; all eleven if None.
        by: Attributes to group by, such as 'dim_date.calendar_year', or a mapping from output name to attribute.
        where: A mapping from attribute to a value, a collection of values, or a predicate function on its column.
        levels: Named grouping sets of output columns, for subtotals; see `rollup` and `cube`.
            The result then starts with `level_name`, which distinguishes subtotals from groups with a null key.
        time_calc: A name from `TIME_CALCULATIONS`. Date groupings and filters then define the calculation's
            base dates, and undated lines are excluded. With a list of names, the measure columns are named
            `<measure>_<calculation>`.
        as_text: Whether to format the values for display, like '£1,235' and '3.4%'.

    Returns:
        The grouping columns and one column per measure. Empty groups are omitted, except for the grand total
        and, under a time calculation, the cells of a report grouped only by date attributes.
    """
    resolved_measures = resolve_measures(measures)
    attributes = resolve_output_names(by, resolved_measures)
    keys = {name: attribute_column(attribute) for name, attribute in attributes.items()}
    unknown_columns = {
        name for level in (levels or {}).values() for name in level
    } - set(keys)
    if unknown_columns:
        raise ValueError(
            f"Levels can only group by the output columns {list(keys)}, not by {sorted(unknown_columns)}"
        )
    grouping_sets = Levels(
        [[keys[name] for name in level] for level in (levels or {"": keys}).values()]
    )

    agg_aliases = assign_aggregate_aliases(resolved_measures)
    query_args = (
        model,
        agg_aliases,
        list(dict.fromkeys(attributes.values())),
        dict(where or {}),
        grouping_sets,
    )
    if time_calc is None:
        cells_df = _aggregate_without_periods(*query_args)
        measure_columns = {
            measure.name: (
                measure.text(agg_aliases) if as_text else measure.value(agg_aliases)
            )
            for measure in resolved_measures
        }
    else:
        is_single = isinstance(time_calc, str)
        calculations = resolve_calculations([time_calc] if is_single else time_calc)
        periods = dict.fromkeys(
            period for calculation in calculations for period in calculation.periods
        )
        cells_df = _aggregate_and_pivot_periods(*query_args, list(periods))
        measure_columns = {}
        for calculation, measure in product(calculations, resolved_measures):
            build_column = calculation.text if as_text else calculation.value
            name = measure.name if is_single else f"{measure.name}_{calculation.name}"
            measure_columns[name] = build_column(
                measure,
                [
                    suffix_aliases(agg_aliases, period.name)
                    for period in calculation.periods
                ],
            )
    return cells_df.select(
        *([get(lit(list(levels)), LEVEL).alias("level_name")] if levels else []),
        *(col(column).alias(name) for name, column in keys.items()),
        *(expr.alias(name) for name, expr in measure_columns.items()),
    )


def resolve_output_names(
    by: Sequence[str] | Mapping[str, str],
    measures: Iterable[Measure | str] | None = None,
) -> dict[str, str]:
    """Map the output name of each grouping column to its attribute.

    The default is the column name, prefixed with the table if it collides with another attribute or a measure.
    """
    measure_names = [measure.name for measure in resolve_measures(measures)]
    if isinstance(by, Mapping):
        if collisions := sorted(by.keys() & measure_names):
            raise ValueError(
                f"Grouping columns cannot be named like the measures {collisions}"
            )
        return dict(by)
    columns = [split_attribute(attribute)[1] for attribute in by]
    return {
        (
            column
            if [*columns, *measure_names].count(column) == 1
            else attribute.replace(".", "_")
        ): attribute
        for column, attribute in zip(columns, by)
    }


def _is_date_attribute(attribute: str) -> bool:
    return split_attribute(attribute)[0] == DIM_DATE


def _filter_calendar(model: SalesModel, by: Sequence[str], where: Filters) -> DataFrame:
    """Return the dates that match the date filters, with the date attributes used by the query."""
    date_attributes = list(filter(_is_date_attribute, dict.fromkeys([*by, *where])))
    dates_df = model.table(DIM_DATE).select(
        "date_day", *map(from_own_table, date_attributes)
    )
    return dates_df.where(
        matches_filters(
            (attribute, condition)
            for attribute, condition in where.items()
            if attribute in date_attributes
        )
    )


def _evaluate_aggregates(
    model: SalesModel,
    agg_aliases: Mapping[BaseAggregate, str],
    by: Sequence[str],
    where: Filters,
    totals_fn: _TotalsFn,
    allow_regrouping: bool = True,
) -> DataFrame:
    """Compute all base aggregates.

    An aggregate's own filter on an attribute overrides the query's grouping and filter on that attribute.
    """
    query_attributes = {*by, *where}
    aliases_by_overrides: dict[frozenset[str], dict[BaseAggregate, str]] = {
        frozenset(): {}
    }
    for agg, name in agg_aliases.items():
        aliases_by_overrides.setdefault(
            frozenset(query_attributes.intersection(agg.where)), {}
        )[agg] = name

    cells_df = None
    for overridden, batch_aliases in aliases_by_overrides.items():
        group_by = [attribute for attribute in by if attribute not in overridden]
        filters = {
            attribute: condition
            for attribute, condition in where.items()
            if attribute not in overridden
        }
        partials = PartialAggregates.of(
            model, batch_aliases, group_by, filters, allow_regrouping
        )
        totals_df = totals_fn(partials, list(map(attribute_column, group_by)))
        if cells_df is None:
            cells_df = totals_df
        else:
            cells_df = null_safe_join(
                cells_df,
                totals_df,
                [key for key in totals_df.columns if key in cells_df.columns],
                "left",
            )
    return cells_df


def _aggregate_without_periods(
    model: SalesModel,
    agg_aliases: Mapping[BaseAggregate, str],
    by: Sequence[str],
    where: Filters,
    levels: Levels,
) -> DataFrame:
    """Return one row per cell, with a column for each base aggregate."""

    def compute_totals(partials: PartialAggregates, keys: Sequence[str]) -> DataFrame:
        if keys and len(levels) > 1:
            partials = partials.compact(keys)
        grand_totals = [
            partials.amounts.sparkSession.range(1, numPartitions=1).select(
                lit(level).alias(LEVEL)
            )
            for level, columns in enumerate(levels.columns)
            if not columns
        ]
        return partials.map(lambda df: levels.expand(df, keys)).total(
            [LEVEL, *keys], always=grand_totals
        )

    shared_filters = {
        name: condition
        for name, condition in where.items()
        if not any(name in agg.where for agg in agg_aliases)
    }
    if any(map(_is_date_attribute, shared_filters)):
        model = model.skipping_other_days(
            lambda: _filter_calendar(model, (), shared_filters)
        )
    allow_regrouping = len(levels) > 1 or set(levels.columns[0]) != set(
        map(attribute_column, by)
    )
    return _evaluate_aggregates(
        model, agg_aliases, by, where, compute_totals, allow_regrouping
    )


def _aggregate_and_pivot_periods(
    model: SalesModel,
    agg_aliases: Mapping[BaseAggregate, str],
    by: Sequence[str],
    where: Filters,
    levels: Levels,
    periods: Sequence[Period],
) -> DataFrame:
    """Return one row per cell, with a column for each base aggregate and period, named by `suffix_aliases`.

    The current period leaves the dates unchanged, so in that period an aggregate's own date filter overrides the
    query's, as it does without a time calculation.
    """
    cells_df = _aggregate_by_period(model, agg_aliases, by, where, levels, periods)
    for agg, name in agg_aliases.items():
        overridden = {
            attribute
            for attribute in (*by, *where)
            if attribute in agg.where and _is_date_attribute(attribute)
        }
        if overridden and CURRENT in periods:
            group_by = [attribute for attribute in by if attribute not in agg.where]
            filters = {
                attribute: condition
                for attribute, condition in where.items()
                if attribute not in agg.where
            }
            join_keys = [LEVEL, *map(attribute_column, group_by)]
            column = suffix_aliases(agg_aliases, CURRENT.name)[agg]
            current_df = _aggregate_by_period(
                model, {agg: name}, group_by, filters, levels, [CURRENT]
            ).select(*join_keys, column)
            cells_df = null_safe_join(
                cells_df.drop(column), current_df, join_keys, "left"
            )
    return cells_df


def _aggregate_by_period(
    model: SalesModel,
    agg_aliases: Mapping[BaseAggregate, str],
    by: Sequence[str],
    where: Filters,
    levels: Levels,
    periods: Sequence[Period],
) -> DataFrame:
    """Compute the base aggregates for each cell over each period's dates."""
    date_columns = [
        attribute_column(attribute) for attribute in by if _is_date_attribute(attribute)
    ]
    timeline = Timeline(
        _filter_calendar(model, by, where),
        model.calendar_days,
        date_columns,
        levels,
        periods,
    )
    if any(map(_is_date_attribute, where)):
        model = model.skipping_other_days(timeline.span_ends)

    def compute_totals(partials: PartialAggregates, keys: Sequence[str]) -> DataFrame:
        period_totals_df = timeline.totals(partials, keys)
        if keys and len(periods) == 1:
            renames = {
                agg_aliases[agg]: name
                for agg, name in suffix_aliases(partials.parts, periods[0].name).items()
            }
            return period_totals_df.withColumnsRenamed(renames)
        all_cells_df = (
            period_totals_df if keys else stack([period_totals_df, timeline.cells()])
        )
        pivot_columns = pivot_periods(
            partials.parts, "period", [period.name for period in periods]
        )
        return aggregate_by_keys(
            all_cells_df, [LEVEL, *date_columns, *keys], pivot_columns
        )

    group_by = [attribute for attribute in by if not _is_date_attribute(attribute)]
    filters = {
        attribute: condition
        for attribute, condition in where.items()
        if not _is_date_attribute(attribute)
    }
    return _evaluate_aggregates(model, agg_aliases, group_by, filters, compute_totals)
