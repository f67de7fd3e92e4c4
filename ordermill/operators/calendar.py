"""Date dimension covering full years without gaps, so that days with no activity have period-to-date values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    col,
    date_from_unix_date,
    lit,
    to_date,
    trunc,
    unix_date,
)

from ordermill.rules import DEFAULT_RULES, Rules

# English names in calendar order. Weeks start on Sunday, which is day 0.
MONTH_NAMES = tuple(
    "January February March April May June July August September October November December".split()
)
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

_NAMES_IN_ORDER = {
    "month_name": MONTH_NAMES,
    "month_short": [name[:3] for name in MONTH_NAMES],
    "day_name": DAY_NAMES,
}


def build_date_spine(df: DataFrame, column: str) -> DataFrame:
    """Return every `date_day` from 1 January of the column's first year to 31 December of its last."""
    first_day = trunc(to_date(F.min(column)), "year")
    end_exclusive = add_months(trunc(to_date(F.max(column)), "year"), 12)
    start, end = df.agg(unix_date(first_day), unix_date(end_exclusive)).first()
    days = df.sparkSession.range(start or 0, end or 0, numPartitions=1)
    return days.select(date_from_unix_date("id").alias("date_day"))


def fiscal_periods(date_col: str, start_month: int) -> dict[str, str]:
    """Return SQL expressions for the fiscal year, named for the year in which it starts, and the fiscal month."""
    shifted = f"add_months({date_col}, {1 - start_month})"
    return {
        "fiscal_year": f"year({shifted})",
        "fiscal_month_number": f"month({shifted})",
    }


def calendar_attributes(date_col: str, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Return a SQL expression over `date_col` for each column of the date dimension."""
    return {
        "date_key": f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})",
        "date_day": date_col,
        "calendar_year": f"year({date_col})",
        "calendar_quarter": f"quarter({date_col})",
        "month_number": f"month({date_col})",
        "month_name": f"element_at(array{MONTH_NAMES}, month({date_col}))",
        "month_short": f"monthname({date_col})",
        "month_start": f"trunc({date_col}, 'month')",
        "year_month_key": f"year({date_col}) * 100 + month({date_col})",
        "iso_week": f"weekofyear({date_col})",
        "day_of_week": f"dayofweek({date_col}) - 1",
        "day_name": f"element_at(array{DAY_NAMES}, dayofweek({date_col}))",
        "is_weekend": f"dayofweek({date_col}) in (1, 7)",
        **fiscal_periods(date_col, rules.fiscal_start_month),
    }


def build_date_dim(spine: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the date dimension from the output of `build_date_spine`."""
    return spine.selectExpr(
        *(
            f"{expr} as {name}"
            for name, expr in calendar_attributes("date_day", rules).items()
        )
    )


def calendar_sort_keys(*columns: str) -> list[Column]:
    """Return sort keys for the columns, with month and day names in calendar rather than alphabetical order."""
    return [
        (
            array_position(lit(list(_NAMES_IN_ORDER[name])), col(name))
            if name in _NAMES_IN_ORDER
            else col(name)
        )
        for name in columns
    ]
