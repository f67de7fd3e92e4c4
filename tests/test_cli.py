"""Tests for the CLI commands and their exit codes."""

import json
from decimal import Decimal

import pytest

from ordermill.cli import BAD_INPUT, CHECK_FAILED, SUCCESS, main
from ordermill.plans.warehouse import Warehouse
from ordermill.sources.schemas import DIM_COUNTRY, FACT
from tests.comparison import assert_same_rows
from tests.interruptions import list_data_files
from tests.samples import (
    SAMPLE_LINES,
    make_delivery,
    to_csv_text,
    make_line,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main(list(map(str, args)))


def test_ingest_build_and_merge_with_custom_rules(spark, tmp_path):
    inbox, landing_dir, warehouse_dir, rules_path = (
        tmp_path / name for name in ("inbox", "landing", "warehouse", "rules.json")
    )
    inbox.mkdir()
    (inbox / "shop.csv").write_text(to_csv_text(SAMPLE_LINES))
    rules_path.write_text(json.dumps({"min_file_bytes": 1, "home_market": "France"}))
    write_tables(landing_dir, incoming_lines=[make_line("700009", load=1)])

    assert (
        run("ingest", inbox, landing_dir, "--format", "csv", "--rules", rules_path)
        == SUCCESS
    )
    assert run("build", landing_dir, warehouse_dir, "--rules", rules_path) == SUCCESS
    assert (
        run("merge", landing_dir, warehouse_dir, "--rules", rules_path, "--check")
        == SUCCESS
    )
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.read(FACT).count() == 10
    assert_same_rows(
        warehouse.read(DIM_COUNTRY).where("is_domestic").select("country"),
        [("France",)],
    )


@pytest.mark.parametrize(("retry", "code"), [("whole", SUCCESS), ("cut", CHECK_FAILED)])
def test_audit_fails_when_file_has_no_complete_delivery(tmp_path, retry, code):
    deliveries = [
        make_delivery(1, "a.csv", "", min_bytes=5),
        make_delivery(2, "a.csv", retry, min_bytes=5),
    ]
    write_tables(tmp_path, extract_files=deliveries)
    assert run("audit", tmp_path, tmp_path) == code


@pytest.mark.parametrize(("expected_rows", "code"), [(1, SUCCESS), (2, CHECK_FAILED)])
def test_profile_fails_on_control_total_mismatch(tmp_path, expected_rows, code):
    write_tables(
        tmp_path, bronze_lines=[make_line()], control_totals=[("p1", expected_rows)]
    )
    assert run("profile", tmp_path, tmp_path) == code


def test_failed_check_aborts_build_and_leaves_nothing_to_export(tmp_path, capsys):
    write_tables(tmp_path, bronze_lines=[make_line(country=None)])
    assert run("build", tmp_path, tmp_path / "warehouse") == CHECK_FAILED
    assert run("export", tmp_path / "warehouse", tmp_path / "export") == BAD_INPUT
    assert "fct_sales" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command", ["audit", "ingest", "profile", "build", "merge", "run"]
)
def test_missing_source_returns_bad_input(tmp_path, command):
    assert run(command, tmp_path / "nowhere", tmp_path / "out") == BAD_INPUT


def test_export_is_queryable_and_does_not_modify_warehouse(spark, small_shop, tmp_path):
    files_before = list_data_files(small_shop.root)
    assert run("export", small_shop.root, tmp_path / "star") == SUCCESS
    assert list_data_files(small_shop.root) == files_before

    query_args = "--measures net_sales --by dim_date.calendar_year --totals --where dim_customer.is_guest false".split()
    options = ["--exported", "--markets", "France", "--save", tmp_path / "answer"]
    assert run("query", tmp_path / "star", *query_args, *options) == SUCCESS
    result_df = spark.read.parquet(f"{tmp_path}/answer")
    assert_same_rows(
        result_df, [("calendar_year", 2020, Decimal(7)), ("total", None, Decimal(7))]
    )


def test_query_as_user_is_restricted_to_granted_markets(small_shop, tmp_path, capsys):
    write_tables(tmp_path, market_access=[(7, "France")])
    assert (
        run(
            "query",
            small_shop.root,
            "--measures",
            "net_sales",
            "--as-text",
            "--as-user",
            7,
            tmp_path,
        )
        == SUCCESS
    )
    assert "£19 " in capsys.readouterr().out


def test_months_are_printed_in_calendar_order(small_shop, capsys):
    assert (
        run(
            "query",
            small_shop.root,
            "--measures",
            "orders",
            "--by",
            "dim_date.month_name",
        )
        == SUCCESS
    )
    stdout = capsys.readouterr().out
    assert stdout.index("February") < stdout.index("March") < stdout.index("April")


def test_reports_and_streams_run_by_name(tmp_path, capsys):
    write_tables(tmp_path, bronze_lines=SAMPLE_LINES, control_totals=[("p1", 6)])
    assert run("report", tmp_path, "top_non_product_codes") == SUCCESS
    assert run("stream", tmp_path, tmp_path / "monitor", "extracts") == SUCCESS
    stdout = capsys.readouterr().out
    assert "SHIP" in stdout and "complete" in stdout


def test_report_reads_warehouse_and_persists_output(small_shop, tmp_path):
    assert (
        run(
            "report",
            tmp_path,
            "star_measures",
            "--warehouse",
            small_shop.root,
            "--output",
            tmp_path,
        )
        == SUCCESS
    )
    assert (tmp_path / "fct_sales.parquet").exists()
    assert (
        run("report", tmp_path, "duplicate_impact", "--output", tmp_path) == BAD_INPUT
    )


def test_rejects_multiple_filters_on_same_attribute(small_shop):
    filters = (
        "--where dim_country.country France --where dim_country.country Spain".split()
    )
    assert run("query", small_shop.root, *filters) == BAD_INPUT
