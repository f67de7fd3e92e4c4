"""Evaluate partial aggregates over the date ranges that time calculations assign to report cells.

Date ranges come from the calendar rather than the fact table, so a month with no sales still has a year-to-date
value. Their boundaries split the calendar into time buckets (`slot`): months for a monthly report and days for a
daily one. Facts are pre-aggregated by bucket before any fan-out. Each bucket is keyed by its start date.

The date range tables have at most one row per calendar day, level and period, regardless of fact table size. They
are broadcast unless they exceed the row limit, e.g. when a mistyped year extends the calendar by centuries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    date_add,
    date_sub,
    dense_rank,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    row_number,
    sequence,
    sort_array,
    struct,
    trunc,
)

from ordermill.operators.joins import fits_broadcast, stack
from ordermill.semantic.levels import LEVEL, Levels
from ordermill.semantic.periods import Period
from ordermill.semantic.tally import (
    DISTINCT_COUNT_ID,
    DISTINCT_VALUE,
    PartialAggregates,
)

_GROUPING = "_grouping"
_MAX_BROADCAST_ROWS = 500_000


class Timeline:
    """A report's calendar cells and the date ranges that each cell covers in each period."""

    def __init__(
        self,
        days: DataFrame,
        num_calendar_days: int,
        cell_columns: Sequence[str],
        levels: Levels,
        periods: Sequence[Period],
    ) -> None:
        """Group the selected `date_day` rows into cells. A cell such as 'Sundays' covers several disjoint ranges."""
        self._cell = [LEVEL, *cell_columns]
        self._levels = levels
        self._periods = periods
        self._is_small = (
            num_calendar_days * len(levels) * len(periods) <= _MAX_BROADCAST_ROWS
        )

        cell_window = Window.partitionBy(*self._cell)
        contiguous_ranges = (
            levels.expand(days.coalesce(1), cell_columns)
            .withColumn(
                "run",
                date_sub(
                    "date_day", row_number().over(cell_window.orderBy("date_day"))
                ),
            )
            .groupBy(*self._cell, "run")
            .agg(
                F.min("date_day").alias("run_start"), F.max("date_day").alias("run_end")
            )
            .withColumn(
                "is_last_run", col("run_end") == F.max("run_end").over(cell_window)
            )
        )
        spans = array(
            *(period.span(col("run_start"), col("run_end")) for period in periods)
        )
        is_to_date = col("period").isin(
            [period.name for period in periods if period.since]
        )
        period_spans = contiguous_ranges.select(
            *self._cell, "is_last_run", inline(spans)
        )
        self._spans = period_spans.where(col("is_last_run") | ~is_to_date).drop(
            "is_last_run"
        )

        bounds = self._spans.select(
            explode(array("first_day", date_add("last_day", 1))).alias("slot")
        ).distinct()
        buckets = bounds.withColumn(
            "slot_end", date_sub(lead("slot").over(Window.orderBy("slot")), 1)
        )
        self._slots = buckets.where(isnotnull("slot") & isnotnull("slot_end"))

    def _hinted(self, table: DataFrame) -> DataFrame:
        return broadcast(table) if self._is_small else table

    def cells(self) -> DataFrame:
        """Return all calendar cells, including those with no transactions."""
        return self._spans.select(*self._cell).distinct()

    def span_ends(self) -> DataFrame:
        """Return the first and last `date_day` of each date range."""
        return self._spans.select(
            explode(array("first_day", "last_day")).alias("date_day")
        )

    def totals(
        self, partials: PartialAggregates, group_cols: Sequence[str]
    ) -> DataFrame:
        """Roll up partial aggregates keyed by `invoice_date` to totals per calendar cell, `period` and `group_cols`."""
        date_to_bucket = self._slots.select(
            "slot", explode(sequence("slot", "slot_end")).alias("invoice_date")
        )
        dated = partials.map(lambda df: df.where(isnotnull("invoice_date")))
        bucketed = dated.map(
            lambda df: df.join(self._hinted(date_to_bucket), "invoice_date")
        )
        groupings, grouping = self._levels.narrowed(group_cols, _GROUPING)
        spans = self._spans.withColumn(_GROUPING, grouping)

        cumulative_periods = [
            period
            for period in self._periods
            if period.since and partials.values is None
        ]
        bridged_periods = [
            period for period in self._periods if period not in cumulative_periods
        ]
        if len(self._levels) > 1 or (cumulative_periods and bridged_periods):
            bucketed = bucketed.compact([*group_cols, "slot"])
        return stack(
            aggregate(
                bucketed,
                spans.where(col("period").isin([p.name for p in periods])),
                periods,
                group_cols,
                groupings,
            )
            for aggregate, periods in (
                (self._carried_forward, cumulative_periods),
                (self._bridged, bridged_periods),
            )
            if periods
        ).select(*self._cell, "period", *group_cols, *partials.parts.values())

    def _bridged(
        self,
        partials: PartialAggregates,
        spans: DataFrame,
        periods: Sequence[Period],
        group_cols: Sequence[str],
        groupings: Levels,
    ) -> DataFrame:
        """Aggregate through a bridge table that maps each bucket to every set of date ranges (`extent`) covering it.

        Cells with the same dates, such as May 2023 and the prior-year period of May 2024, share one extent.
        """
        date_ranges = sort_array(collect_list(struct("first_day", "last_day")))
        cells = (
            spans.groupBy(*self._cell, "period", _GROUPING)
            .agg(date_ranges.alias("runs"))
            .withColumn("extent", dense_rank().over(Window.orderBy(_GROUPING, "runs")))
        )
        bridge = (
            cells.select("extent", _GROUPING, inline("runs"))
            .distinct()
            .select(
                "extent",
                _GROUPING,
                explode(sequence("first_day", "last_day")).alias("slot"),
            )
        )
        # To-date ranges overlap, so only their bridge table can grow larger than the calendar.
        if not any(period.since for period in periods) or fits_broadcast(bridge):
            bridge = self._hinted(bridge)
        expanded = partials.map(
            lambda df: groupings.blank_unused(df.join(bridge, "slot"), group_cols)
        )
        return expanded.total(["extent", *group_cols]).join(
            self._hinted(cells.drop("runs")), "extent"
        )

    def _carried_forward(
        self,
        partials: PartialAggregates,
        spans: DataFrame,
        periods: Sequence[Period],
        group_cols: Sequence[str],
        groupings: Levels,
    ) -> DataFrame:
        """Compute running totals within each year, quarter or month, and as-of join them to the cells.

        Each distinct value is counted only in the first bucket it appears in, which turns a distinct count into a sum.
        """
        period_starts = [
            trunc("slot", unit) for unit in sorted({period.since for period in periods})
        ]
        first_day = (
            explode(array_distinct(array(*period_starts)))
            if len(period_starts) > 1
            else period_starts[0]
        )
        partition_cols = [_GROUPING, *group_cols, "first_day"]
        increments = (
            partials.map(
                lambda df: groupings.expand(df, group_cols).withColumn(
                    "first_day", first_day
                )
            )
            .map_members(
                lambda df: df.groupBy(
                    *partition_cols, DISTINCT_COUNT_ID, DISTINCT_VALUE
                ).agg(F.min("slot").alias("slot"))
            )
            .total([*partition_cols, "slot"], members_repeat=False)
        )
        running_window = Window.partitionBy(*partition_cols).orderBy("slot")
        running_totals = increments.withColumns(
            {"next_slot": lead("slot").over(running_window)}
            | {
                name: F.sum(name).over(running_window)
                for name in partials.parts.values()
            }
        )
        last_day = col("last_day")
        as_of_condition = (last_day >= col("slot")) & (
            isnull("next_slot") | (last_day < col("next_slot"))
        )
        return running_totals.join(self._hinted(spans), [_GROUPING, "first_day"]).where(
            as_of_condition
        )
