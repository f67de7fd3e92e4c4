"""Test the query layer against hand-calculated values and a brute-force Python implementation."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import median

from ordermill.operators.cleaning import clean_lines
from ordermill.plans.warehouse import Warehouse, rebuild_gold_tables, store_silver
from ordermill.semantic import (
    TIME_CALCULATIONS,
    Aggregate,
    DistinctCount,
    LiveSalesModel,
    Measure,
    Sum,
    cube,
    query_star,
    rollup,
    timeline,
)
from ordermill.semantic.security import as_user
from ordermill.sources.schemas import (
    DIM_COUNTRY,
    DIM_CUSTOMER,
    FACT,
    GOLD_TABLES,
    SCHEMAS,
    column_names,
)
from ordermill.sources.tables import literal_frame, scan_table
from tests.comparison import assert_same_rows
from tests.samples import HOME_COUNTRY, bronze, make_line

ONE_DAY = timedelta(days=1)


def test_builtin_measures_match_expected_values(small_shop):
    expected = (68.5, 74, 2.5, 2.5 / 74, 25, 7, 68.5 / 7, 2, 12 / 68.5, 28.25, 4)
    assert list(map(float, query_star(small_shop.model()).first())) == pytest.approx(
        expected
    )


def test_time_calculations_match_expected_values(small_shop):
    result = query_star(
        small_shop.model(),
        ["net_sales"],
        by={"year": "dim_date.calendar_year", "month": "dim_date.month_number"},
        levels=rollup("year", "month"),
        time_calc=list(TIME_CALCULATIONS),
    )
    values_by_period = {(row.year, row.month): row[3:] for row in result.collect()}
    assert values_by_period[2019, None] == (
        24.5,
        24.5,
        None,
        None,
        None,
        None,
        None,
        None,
    )
    assert values_by_period[2020, None] == (
        44,
        44,
        None,
        None,
        24.5,
        24.5,
        19.5,
        19.5 / 24.5,
    )
    assert values_by_period[2020, 3] == (37, 44, 44, 37, 15, 15, 22, 22 / 15)
    assert values_by_period[2020, 4] == (None, 44, None, None, 9.5, 24.5, None, -1)


def test_formats_time_calculations_as_text(small_shop):
    result = query_star(
        small_shop.model(),
        ["net_sales", "avg_order_value"],
        where={"dim_date.calendar_year": 2020},
        time_calc=["prior_year", "yoy_variance", "yoy_variance_pct"],
        as_text=True,
    )
    assert tuple(result.first()) == ("£25", "£6.13", "£20", "£8.54", "79.6%", "139.5%")


def test_market_restriction_filters_fact_and_country_tables_only(small_shop):
    home_model = small_shop.model().restrict_to_markets([HOME_COUNTRY])
    assert query_star(home_model, ["net_sales"]).first().net_sales == Decimal("49.5")
    assert [
        home_model.table(name).count() for name in (FACT, DIM_COUNTRY, DIM_CUSTOMER)
    ] == [6, 1, 3]


def test_market_restriction_cannot_be_bypassed(small_shop):
    home_model = small_shop.model().restrict_to_markets([HOME_COUNTRY])
    assert (
        query_star(home_model, ["net_sales"], where={"dim_country.country": "France"})
        .first()
        .net_sales
        is None
    )
    assert (
        query_star(home_model.restrict_to_markets(["France"]), ["net_sales"])
        .first()
        .net_sales
        is None
    )
    assert (
        query_star(
            home_model, ["guest_revenue_share"], where={"fct_sales.is_guest": False}
        ).first()[0]
        is None
    )


@pytest.mark.parametrize(("user_id", "net_sales"), [(1, 19), (2, None), (3, None)])
def test_user_sees_only_granted_markets(spark, small_shop, user_id, net_sales):
    grants = literal_frame(
        spark,
        [(1, "France"), (1, "France"), (2, "france"), (2, None)],
        SCHEMAS["market_access"],
    )
    assert (
        query_star(as_user(small_shop.model(), grants, user_id), ["net_sales"])
        .first()
        .net_sales
        == net_sales
    )


@pytest.mark.parametrize(
    ("table", "customers"), [("fct_sales", 2), ("dim_customer", None)]
)
def test_measure_overrides_guest_filter_on_fact_table_only(
    small_shop, table, customers
):
    result = query_star(
        small_shop.model(),
        ["net_sales", "customers"],
        where={f"{table}.is_guest": True},
    )
    assert tuple(result.first()) == (12, customers)


def test_guest_filter_override_applies_to_period_without_guests(small_shop):
    guests_in_2020 = {"fct_sales.is_guest": True, "dim_date.calendar_year": 2020}
    result = query_star(
        small_shop.model(),
        ["customers"],
        where=guests_in_2020,
        time_calc="yoy_variance",
    )
    assert result.first().customers == 1


def test_measure_year_filter_overrides_query_filter(small_shop):
    base_year = Measure(
        "base_year", (Sum("line_amount", where={"dim_date.calendar_year": 2019}),)
    )
    result = query_star(
        small_shop.model(),
        ["net_sales", base_year],
        where={"dim_date.calendar_year": 2020},
    )
    assert tuple(result.first()) == (44, 24.5)


def test_current_period_matches_base_value_for_measure_with_year_filter(small_shop):
    year_col = "dim_date.calendar_year"
    measures = [
        "net_sales",
        Measure("base_year", (Sum("line_amount", where={year_col: 2019}),)),
    ]
    by_year = {
        "by": [year_col, "dim_country.country"],
        "levels": rollup("calendar_year", "country"),
    }
    for query_kwargs in ({"where": {year_col: 2020}}, by_year):
        expected = query_star(small_shop.model(), measures, **query_kwargs)
        assert_same_rows(
            query_star(
                small_shop.model(), measures, time_calc="current", **query_kwargs
            ),
            expected,
        )


def test_grouping_by_any_attribute_yields_unique_writable_columns(small_shop, tmp_path):
    for table in GOLD_TABLES:
        result = query_star(
            small_shop.model(),
            by=[f"{table}.{column}" for column in column_names(table)],
        )
        assert len(set(result.columns)) == len(result.columns)
    query_star(small_shop.model(), by=["dim_customer.net_sales"]).write.parquet(
        str(tmp_path / "saved")
    )


def test_results_unchanged_when_calendar_exceeds_broadcast_limit(
    small_shop, as_if_large, monkeypatch, capsys
):
    query_kwargs = {
        "measures": ["orders"],
        "by": ["dim_date.month_start"],
        "time_calc": ["ytd", "prior_year"],
    }
    expected = query_star(small_shop.model(), **query_kwargs)
    monkeypatch.setattr(timeline, "_MAX_BROADCAST_ROWS", 1000)
    result = query_star(small_shop.model(), **query_kwargs)
    result.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_same_rows(result, expected)


def test_duplicate_attribute_names_are_prefixed_with_table_name(small_shop):
    result = query_star(
        small_shop.model(),
        ["orders"],
        by=["dim_customer.country", "dim_country.country"],
    )
    assert result.columns == ["dim_customer_country", "dim_country_country", "orders"]


def test_grand_total_of_empty_input_is_single_null_row(spark):
    totals = query_star(
        LiveSalesModel(bronze(spark, [])),
        by=["dim_country.country"],
        levels=rollup("country"),
    )
    assert_same_rows(totals, [("total", *[None] * 12)])


def test_distinct_count_is_computed_after_deduplication(spark):
    duplicates_df = bronze(
        spark, [make_line(country="France"), make_line(country="Spain")]
    )
    markets = Measure("markets", (DistinctCount("country_key"),))
    assert query_star(LiveSalesModel(duplicates_df), [markets]).first().markets == 1


@pytest.mark.parametrize(
    "mistake",
    [
        {"measures": ["margin"]},
        {"by": ["country"]},
        {"where": {"dim_product.colour": "red"}},
        {"time_calc": "wtd"},
        {"levels": rollup("country")},
    ],
)
def test_rejects_unknown_names(small_shop, mistake):
    with pytest.raises(ValueError):
        query_star(small_shop.model(), **mistake)


@pytest.fixture(scope="module")
def landed(spark, awkward_dir):
    return scan_table(spark, awkward_dir, "bronze_lines")


@pytest.fixture(scope="module", params=["stored", "live"])
def model(request, spark, landed, tmp_path_factory):
    if request.param == "live":
        return LiveSalesModel(landed)
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("star"))
    store_silver(warehouse, landed)
    rebuild_gold_tables(warehouse)
    return warehouse.model()


@pytest.fixture(scope="module")
def lines(landed):
    return clean_lines(landed).collect()


def a_year_before(days):
    shifted = {
        date(day.year - 1, day.month, min(day.day, 28) if day.month == 2 else day.day)
        for day in days
    }
    leap_days = {
        day + ONE_DAY
        for day in shifted
        if ((day + ONE_DAY).month, (day + ONE_DAY).day) == (2, 29)
    }
    return shifted | {
        day
        for day in leap_days
        if day - 2 * ONE_DAY in shifted or day + ONE_DAY in shifted
    }


def period_to_date_days(days, months):
    end_date = max(days)
    start_date = date(end_date.year, end_date.month - (end_date.month - 1) % months, 1)
    return {
        start_date + ONE_DAY * offset
        for offset in range((end_date - start_date).days + 1)
    }


EVALUATED_DAYS = {
    "current": set,
    "qtd": lambda days: period_to_date_days(days, 3),
    "prior_year": a_year_before,
    "prior_year_ytd": lambda days: a_year_before(period_to_date_days(days, 12)),
}


def non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


# Maps each custom measure to its input column and Python reference implementation.
CUSTOM_MEASURES = {
    Measure("moved", (Sum("abs(quantity)"),)): (
        "quantity",
        lambda values: sum(map(abs, values)),
    ),
    Measure("prices", (DistinctCount("unit_price"),)): (
        "unit_price",
        lambda values: len(set(values)),
    ),
    Measure("typical", (Aggregate("quantity", median),)): ("quantity", np.median),
}


@pytest.mark.parametrize(
    "measure_count", [2, 3], ids=["carried_forward", "any_aggregate"]
)
def test_custom_measures_over_non_contiguous_dates_with_subtotals(
    model, lines, measure_count
):
    measures = list(CUSTOM_MEASURES)[:measure_count]
    levels = cube("month_number", "line_type")
    result = query_star(
        model,
        measures,
        by=["dim_date.month_number", "fct_sales.line_type"],
        where={
            "dim_date.calendar_year": lambda year: year >= 2020,
            "dim_date.day_name": lambda name: name != "Tuesday",
            "dim_country.country": [HOME_COUNTRY, "France", None],
        },
        levels=levels,
        time_calc=list(EVALUATED_DAYS),
    )

    selected_days = [
        day
        for offset in range(731)
        if (day := date(2020, 1, 1) + ONE_DAY * offset).weekday() != 1
    ]
    country_rows = [
        row for row in lines if row.country in (HOME_COUNTRY, "France", None)
    ]
    expected = []
    for level, columns in levels.items():
        for month in range(1, 13) if "month_number" in columns else [None]:
            days = [day for day in selected_days if month in (None, day.month)]
            periods = [
                get_period_days(days) for get_period_days in EVALUATED_DAYS.values()
            ]
            for line_type in (
                ("sale", "cancellation", "adjustment")
                if "line_type" in columns
                else [None]
            ):
                line_type_rows = [
                    row for row in country_rows if line_type in (None, row.line_type)
                ]
                rows_by_period = [
                    [row for row in line_type_rows if row.invoice_date in period]
                    for period in periods
                ]
                measure_values = [
                    (
                        agg_fn(non_null_values(period_rows, column))
                        if non_null_values(period_rows, column)
                        else None
                    )
                    for period_rows in rows_by_period
                    for column, agg_fn in map(CUSTOM_MEASURES.get, measures)
                ]
                expected += (
                    [(level, month, line_type, *measure_values)]
                    if any(rows_by_period)
                    else []
                )
    assert_same_rows(result, expected)


def test_calendar_filter_can_select_null_dates(model, lines):
    year_col = "dim_date.calendar_year"
    null_date_amounts = non_null_values(
        [row for row in lines if row.invoice_date is None], "line_amount"
    )
    amounts_2020 = non_null_values(
        [row for row in lines if row.invoice_date and row.invoice_date.year == 2020],
        "line_amount",
    )
    result = query_star(
        model, ["net_sales"], by=[year_col], where={year_col: [2020, None]}
    )
    assert_same_rows(
        result, [(2020, sum(amounts_2020)), (None, sum(null_date_amounts))]
    )
