"""Date arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    last_day,
    lit,
    month,
    timestamp_add,
    timestamp_diff,
    to_date,
    trunc,
    unix_micros,
    when,
    year,
)


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def ntz_to_epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch."""
    return timestamp_diff("MICROSECOND", _epoch(), timestamp_ntz)


def month_start(column: Column | str) -> Column:
    """Truncate a date or `timestamp_ntz` to the first day of its month."""
    return trunc(to_date(column), "month")


def calendar_months_between(end_date: Column | str, start_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def prior_year_range(start_date: Column, end_date: Column) -> tuple[Column, Column]:
    """Shift a date range back one year.

    29 February maps to the 28th. A multi-day range ending on the last day of February still ends at month end,
    so a full February is always compared with a full February.
    """
    prior_end = add_months(end_date, -12)
    ends_at_month_end = (start_date < end_date) & (end_date == last_day(end_date))
    return add_months(start_date, -12), when(
        ends_at_month_end, last_day(prior_end)
    ).otherwise(prior_end)
