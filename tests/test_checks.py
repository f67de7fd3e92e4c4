"""Tests that data quality checks fail on deliberately corrupted tables."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when
from ordermill.operators.reconciliation import reconcile_amounts
from ordermill.operators.staging import stage_lines
from ordermill.sources.schemas import FACT, KEPT_LINES, SILVER_TABLES, STAGING
from tests.samples import SAMPLE_LINES, bronze


@pytest.fixture(scope="module")
def tables(spark, small_shop):
    silver = {name: small_shop.read(name) for name in SILVER_TABLES}
    return {
        STAGING: stage_lines(bronze(spark, SAMPLE_LINES)),
        **silver,
        **small_shop.star(),
    }


def override_invoice_value(df, column, value, invoice_no):
    return df.withColumn(
        column, when(col("invoice_no") == invoice_no, value).otherwise(col(column))
    )


@pytest.mark.parametrize(
    ("gap", "passed"), [("0.01", True), ("0.0101", False), ("-0.02", False)]
)
def test_revenue_reconciliation_tolerance_is_one_penny(tables, gap, passed):
    fact_df = override_invoice_value(
        tables[FACT], "line_amount", col("line_amount") + Decimal(gap), "700002"
    )
    assert reconcile_amounts(tables[KEPT_LINES], fact_df).first().passed is passed
