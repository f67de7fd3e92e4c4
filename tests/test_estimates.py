"""Tests that approximate aggregates stay within their documented error bounds."""

import math

import pytest

from ordermill.queries import insights
from tests.comparison import run_sql


@pytest.fixture(params=["typical_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(estimated, exact, key_length):
    """Assert that keys and row counts match exactly and distinct counts are within 5% or 2, whichever is larger."""
    estimated, exact = (
        {row[:key_length]: row[key_length:] for row in rows}
        for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == row_count
        for estimate, count in zip(estimated[key][1:], distinct_counts, strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_cardinalities_per_load_and_overall(spark, data_dir):
    estimated_df = insights.approx_profile_cardinality(spark, data_dir)
    exact_sql = """
        select epoch_us(loaded_at), count(*), count(distinct invoice), count(distinct stock_code),
            count(distinct customer_id), count(distinct country)
        from bronze_lines group by rollup (loaded_at)
    """
    by_epoch_df = estimated_df.selectExpr(
        "unix_micros(loaded_at)", *estimated_df.columns[1:]
    )
    assert_counts_close(
        by_epoch_df.collect(), run_sql(exact_sql, data_dir), key_length=1
    )


def test_frequent_values(spark, data_dir):
    exact_sql = """
        select name, value, count(*) from (
            select unnest(['customer_id', 'stock_code', 'country']) as name,
                unnest([customer_id::varchar, stock_code, country]) as value
            from bronze_lines
        ) group by all
    """
    exact = {
        (name, value): count for name, value, count in run_sql(exact_sql, data_dir)
    }
    total_rows = sum(exact.values()) // 3
    estimated = insights.approx_frequent_values(spark, data_dir).collect()
    assert {key for key, count in exact.items() if count >= 0.005 * total_rows} <= {
        row[:2] for row in estimated
    }
    for row in estimated:
        assert row.total_rows == total_rows and exact[row[:2]] >= 0.004 * total_rows
        assert abs(row.estimated_rows - exact[row[:2]]) <= math.ceil(0.001 * total_rows)
