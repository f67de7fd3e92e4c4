"""Test the gold tables on a dataset small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from ordermill import Rules
from ordermill.operators.calendar import build_date_dim, build_date_spine
from ordermill.sources.schemas import DIM_COUNTRY, DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT
from ordermill.sources.tables import literal_frame
from tests.comparison import assert_same_rows


def test_product_description_is_chosen_by_frequency_then_recency_then_text(small_shop):
    assert_same_rows(
        small_shop.read(DIM_PRODUCT).select(
            "stock_code", "description", "is_description_missing"
        ),
        [
            ("20001", "blue mug", False),
            ("20002B", "zinc box", False),
            ("200045", "elm tray", False),
            ("20003", "(no description)", True),
        ],
    )


def test_customer_dim_has_latest_country_and_net_sales_excluding_adjustments(
    small_shop,
):
    assert_same_rows(
        small_shop.read(DIM_CUSTOMER).select(
            "customer_key", "country", "order_count", "net_sales", "cohort_month"
        ),
        [
            ("101", "France", 3, Decimal("19.5"), date(2019, 3, 1)),
            ("102", "United Kingdom", 2, Decimal(40), date(2020, 3, 1)),
            ("UNKNOWN", "Unspecified", 2, Decimal(12), date(2019, 4, 1)),
        ],
    )


def test_guests_count_as_one_customer_per_country(small_shop):
    assert_same_rows(
        small_shop.read(DIM_COUNTRY).select(
            "country", "is_domestic", "is_unallocated", "customer_count"
        ),
        [
            ("France", False, False, 2),
            ("United Kingdom", True, False, 2),
            ("Unspecified", False, True, 1),
        ],
    )


def test_date_dim_covers_full_years(small_shop):
    days = sorted(row.date_day for row in small_shop.read(DIM_DATE).collect())
    assert (days[0], days[-1], len(days)) == (date(2019, 1, 1), date(2020, 12, 31), 731)


@pytest.mark.parametrize(
    ("start_month", "expected"),
    [(1, (2024, 3)), (3, (2024, 1)), (4, (2023, 12)), (12, (2023, 4))],
)
def test_fiscal_year_is_labeled_by_start_year(spark, start_month, expected):
    dates_df = literal_frame(spark, [(date(2024, 3, 31),)], "date_day date")
    row = build_date_dim(dates_df, Rules(fiscal_start_month=start_month)).first()
    assert (row.fiscal_year, row.fiscal_month_number) == expected


def test_date_spine_is_empty_when_all_dates_are_null(spark):
    assert build_date_spine(
        literal_frame(spark, [(None,)], "day date"), "day"
    ).isEmpty()
