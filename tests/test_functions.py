"""Tests that compare column expressions with exact results computed in Python."""

import hashlib
import math
import random
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from ordermill.functions import display
from ordermill.functions.dates import prior_year_range
from ordermill.functions.keys import surrogate_key
from ordermill.functions.numbers import rounded_quotient
from ordermill.functions.text import SPACE_SEPARATORS
from ordermill.sources.tables import literal_frame


def test_space_separators_match_unicode_zs_category():
    expected = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) == "Zs"
    }
    assert set(SPACE_SEPARATORS) == expected


def test_surrogate_key_serializes_nulls_decimals_and_fractional_seconds(spark):
    rows = [(None, datetime(2020, 1, 2, 3, 4, 5, 120000), Decimal("2.5"))]
    key_df = literal_frame(
        spark, rows, "a string, b timestamp_ntz, c decimal(18,4)"
    ).select(surrogate_key("a", "b", "c"))
    assert (
        key_df.first()[0]
        == hashlib.md5(b"_null_-2020-01-02 03:04:05.12-2.5000").hexdigest()
    )


def test_rounded_quotient_is_exact_at_and_near_rounding_ties(spark):
    rng = random.Random(0)
    pairs = [
        (Decimal(rng.randint(-(10**9), 10**9)) / 10**4, rng.choice([2, 3, -8, 10**7]))
        for _ in range(500)
    ]
    pairs += [
        (Decimal("499.9999"), 10**7),
        (Decimal(500), 10**7),
        (Decimal(-500), 10**7),
        (Decimal(10**22), 3),
    ]
    df = literal_frame(spark, pairs, "top decimal(38,4), bottom bigint")
    for numerator, denominator, quotient in df.select(
        "*", rounded_quotient(col("top"), col("bottom"), 4)
    ).collect():
        exact = Fraction(numerator) / denominator * 10**4
        assert quotient * 10**4 == math.floor(abs(exact) + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


@pytest.mark.parametrize(
    ("style", "texts"),
    [
        (
            display.whole_pounds,
            {
                "1234.5": "£1,235",
                "-39.5": "(£40)",
                "-0.4999": "£0",
                "2.5": "£3",
                None: None,
            },
        ),
        (
            display.pounds_and_pence,
            {"1002.495": "£1,002.50", "-3.1": "-£3.10", "-0.004": "£0.00"},
        ),
        (display.whole_number, {"1204": "1,204"}),
        (
            display.percentage,
            {"0.0345": "3.5%", "-0.002": "-0.2%", "-0.0004": "0.0%", "12.5": "1250.0%"},
        ),
    ],
)
def test_report_formats(spark, style, texts):
    df = literal_frame(spark, [(value,) for value in texts], "value string")
    assert (
        dict(df.select("value", style(col("value").cast("decimal(38,4)"))).collect())
        == texts
    )


def test_prior_year_range_handles_leap_years(spark):
    expected_ranges = {
        (date(2021, 2, 1), date(2021, 2, 28)): (date(2020, 2, 1), date(2020, 2, 29)),
        (date(2021, 2, 28), date(2021, 2, 28)): (date(2020, 2, 28), date(2020, 2, 28)),
        (date(2020, 2, 29), date(2020, 2, 29)): (date(2019, 2, 28), date(2019, 2, 28)),
        (date(2020, 2, 1), date(2020, 2, 28)): (date(2019, 2, 1), date(2019, 2, 28)),
    }
    prior_year_df = literal_frame(spark, expected_ranges, "a date, b date").select(
        "*", *prior_year_range(col("a"), col("b"))
    )
    assert {row[:2]: row[2:] for row in prior_year_df.collect()} == expected_ranges
