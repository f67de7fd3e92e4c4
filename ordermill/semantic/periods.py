"""Time calculations that evaluate a measure over date ranges derived from a cell's selected dates."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, trunc

from ordermill.functions.dates import prior_year_range
from ordermill.functions.display import percentage
from ordermill.functions.numbers import null_to_zero, ratio
from ordermill.semantic.measures import Measure, BaseAggregate


@dataclass(frozen=True)
class Period:
    """A rule that maps the selected date range to the date range to evaluate.

    Attributes:
        name: The label that identifies this period's rows.
        since: 'year', 'quarter' or 'month' to run from the start of that calendar unit to the last selected day.
        year_earlier: Whether to shift the range back by one year.
    """

    name: str
    since: str | None = None
    year_earlier: bool = False

    def span(self, first_day: Column, last_day: Column) -> Column:
        """Return a struct of `period`, `first_day` and `last_day` for a contiguous range of selected dates."""
        if self.since:
            first_day = trunc(last_day, self.since)
        if self.year_earlier:
            first_day, last_day = prior_year_range(first_day, last_day)
        return struct(
            lit(self.name).alias("period"),
            first_day.alias("first_day"),
            last_day.alias("last_day"),
        )


CURRENT = Period("current")
YEAR_TO_DATE = Period("ytd", since="year")
QUARTER_TO_DATE = Period("qtd", since="quarter")
MONTH_TO_DATE = Period("mtd", since="month")
PRIOR_YEAR = Period("prior_year", year_earlier=True)
PRIOR_YEAR_TO_DATE = Period("prior_year_ytd", since="year", year_earlier=True)
PERIODS = (
    CURRENT,
    YEAR_TO_DATE,
    QUARTER_TO_DATE,
    MONTH_TO_DATE,
    PRIOR_YEAR,
    PRIOR_YEAR_TO_DATE,
)


def _identity(value: Column) -> Column:
    return value


def yoy_variance(current: Column, prior: Column) -> Column:
    """Return the year-over-year change, or null if either value is null."""
    return current - prior


def yoy_variance_pct(current: Column, prior: Column) -> Column:
    """Return the change as a fraction of the prior year. A null current value counts as 0, which gives -1."""
    return ratio(null_to_zero(current) - prior, prior)


@dataclass(frozen=True)
class TimeCalculation:
    """The periods to evaluate a measure over, a function to `combine` their values, and an optional format override."""

    name: str
    periods: tuple[Period, ...]
    combine: Callable[..., Column] = _identity
    display: Callable[[Column], Column] | None = None

    def value(
        self, measure: Measure, period_aliases: Sequence[Mapping[BaseAggregate, str]]
    ) -> Column:
        """Return the calculated value, given the aliases of the measure's base aggregates for each period."""
        return self.combine(*map(measure.value, period_aliases))

    def text(
        self, measure: Measure, period_aliases: Sequence[Mapping[BaseAggregate, str]]
    ) -> Column:
        """Return the calculated value formatted for display."""
        if self.combine is _identity:
            return measure.text(*period_aliases)
        return (self.display or measure.display)(self.value(measure, period_aliases))


TIME_CALCULATIONS = {
    calculation.name: calculation
    for calculation in (
        *(TimeCalculation(period.name, (period,)) for period in PERIODS),
        TimeCalculation("yoy_variance", (CURRENT, PRIOR_YEAR), yoy_variance),
        TimeCalculation(
            "yoy_variance_pct", (CURRENT, PRIOR_YEAR), yoy_variance_pct, percentage
        ),
    )
}


def resolve_calculations(names: Iterable[str]) -> list[TimeCalculation]:
    """Look up time calculations by name."""
    try:
        return [TIME_CALCULATIONS[name] for name in names]
    except KeyError as exc:
        raise ValueError(
            f"Expected a time calculation from {list(TIME_CALCULATIONS)}, got {exc}"
        ) from None
