"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from ordermill.operators.cleaning import clean_lines
from ordermill.operators.staging import stage_lines
from ordermill.operators.star import build_sales_fact
from ordermill.queries import audits, insights, reports
from ordermill.semantic import query_star
from ordermill.sources.schemas import KEPT_LINES
from ordermill.sources.tables import scan_table
from tests.metrics import scans_of
from tests.samples import SAMPLE_LINES, write_file


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def many_files_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many_files")
    for index, row in enumerate(SAMPLE_LINES):
        write_file(
            data_dir / "bronze_lines.parquet" / f"{index}.parquet",
            "bronze_lines",
            [row],
        )
    return str(data_dir)


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_staging_and_fact_build_do_not_shuffle(spark, many_files_dir, small_shop, plan):
    assert "Exchange" not in plan(
        stage_lines(scan_table(spark, many_files_dir, "bronze_lines"))
    )
    assert "Exchange" not in plan(build_sales_fact(small_shop.read(KEPT_LINES)))


@pytest.mark.parametrize("inputs", ["many_files_dir", "typical_dir"])
def test_dedup_partially_aggregates_before_single_shuffle_and_prunes_columns(
    spark, request, plan, inputs
):
    clean_df = clean_lines(
        scan_table(spark, request.getfixturevalue(inputs), "bronze_lines")
    )
    operators = [
        op
        for op in parse_plan_operators(plan(clean_df))
        if "Aggregate" in op or op in ("Exchange", "Window")
    ]
    assert operators == ["SortAggregate", "Exchange", "SortAggregate"]
    assert "description" not in plan(clean_df.select("invoice_date", "line_amount"))


def test_query_joins_only_referenced_dimensions(small_shop, plan):
    plan_text = plan(query_star(small_shop.model(), by=["dim_country.country"]))
    assert set(re.findall(r"gold/(\w+)", plan_text)) == {"fct_sales", "dim_country"}


def test_date_filter_prunes_fact_partitions(small_shop, plan):
    filters = {"dim_date.year_month_key": 202005}
    plan_text = plan(
        query_star(small_shop.model(), ["net_sales"], where=filters, time_calc="qtd")
    )
    assert re.search(r"PartitionFilters: .*>= 202004.*<= 202005", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        reports.measures_by_country_and_year,
        reports.time_calculation_matrix,
        reports.product_quarter_to_date,
        audits.quarantine_summary,
        insights.customer_reorder_gaps,
        insights.approx_rolling_reach,
    ],
)
def test_reports_avoid_python_udfs_and_nested_loop_joins(
    spark, many_files_dir, plan, query
):
    for op in parse_plan_operators(plan(query(spark, many_files_dir))):
        assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", op)


@pytest.mark.parametrize(
    ("query", "passes"),
    [(reports.measures_by_guest_flag, 1), (reports.weekly_scorecard, 1)],
)
def test_reports_avoid_redundant_bronze_scans(
    spark, configure, many_files_dir, query, passes
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    with scans_of(spark, "bronze_lines") as scan_row_counts:
        query(spark, many_files_dir).collect()
    assert 0 < sum(scan_row_counts) <= passes * len(SAMPLE_LINES)
