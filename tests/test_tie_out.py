"""Test reconciliation reports for the stored star schema."""

import pytest
from ordermill.queries import audits
from ordermill.sources.tables import MissingTableError
from tests.interruptions import list_data_files


def test_report_reconciles_valid_warehouse_without_modifying_it(
    spark, small_shop, tmp_path
):
    files_before = list_data_files(small_shop.root)
    report = audits.stored_star_report(
        spark, "no bronze here", str(tmp_path), small_shop.root
    ).collect()
    assert len(report) == 3 + 4 + 3 + 6 and all(row.agrees for row in report)
    assert list_data_files(small_shop.root) == files_before and list_data_files(
        tmp_path
    )


def test_report_raises_when_warehouse_tables_are_missing(spark, tmp_path):
    with pytest.raises(MissingTableError):
        audits.stored_star_report(spark, "no bronze here", warehouse_dir=str(tmp_path))
