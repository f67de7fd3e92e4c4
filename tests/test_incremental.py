"""Tests that incrementally adding and removing loads matches a full rebuild."""

import pytest
from ordermill.cli import main
from ordermill.plans.warehouse import Warehouse, rebuild_gold_tables, store_silver
from ordermill.sources.schemas import DIM_COUNTRY, GOLD_TABLES
from ordermill.sources.store import TableStore
from tests.comparison import assert_same_rows
from tests.interruptions import stopped_at
from tests.samples import SAMPLE_LINES, bronze, make_line, write_tables

RESENT_LINES = [
    make_line(
        "700001", "20001", "red mug", 4, "2019-03-31 10:00", 2.5, sheet="p0", load=1
    ),
    make_line(
        "700001", "SHIP", "carriage", 1, "2019-03-31 10:00", 6, sheet="p0", load=1
    ),
    make_line(
        "700004", "20003", None, -5, "2019-04-07 08:00", 0, None, "Spain", "p0", load=1
    ),
    make_line("700008", time=None, sheet="p3", load=1),
]
NEW_YEAR_LINES = [
    make_line(
        "700009",
        "20009",
        "new jug",
        2,
        "2021-01-04 09:00",
        3,
        103,
        "Spain",
        "p3",
        load=2,
    ),
    make_line("700008", time=None, country="France", sheet="p3", load=2),
    # A back order whose invoice and product already have lines in a month partition that no new load touches.
    make_line(
        "700006",
        "200045",
        "elm tray",
        2,
        "2021-01-05 11:00",
        10,
        102,
        sheet="p3",
        load=2,
    ),
]


def build_test_warehouse(spark, warehouse_dir, lines, gold_tables=GOLD_TABLES):
    warehouse = Warehouse(spark, warehouse_dir)
    store_silver(warehouse, bronze(spark, lines))
    rebuild_gold_tables(warehouse, gold_tables)
    return warehouse


@pytest.fixture(scope="module")
def assert_as_rebuilt(spark, tmp_path_factory):
    rebuilt_warehouse = build_test_warehouse(
        spark,
        tmp_path_factory.mktemp("rebuilt"),
        SAMPLE_LINES + RESENT_LINES + NEW_YEAR_LINES,
    )

    def assert_tables_match(warehouse, tables):
        for name in tables:
            assert_same_rows(warehouse.read(name), rebuilt_warehouse.read(name))

    return assert_tables_match


def test_failed_rebuild_leaves_all_gold_tables_unchanged(spark, tmp_path, small_shop):
    warehouse = build_test_warehouse(spark, tmp_path, SAMPLE_LINES)
    store_silver(warehouse, bronze(spark, NEW_YEAR_LINES))
    with stopped_at(TableStore, "_write", when=lambda _, name, df: name == DIM_COUNTRY):
        rebuild_gold_tables(warehouse)
    for name in GOLD_TABLES:
        assert_same_rows(warehouse.read(name), small_shop.read(name))
