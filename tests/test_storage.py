"""Test scratch directory cleanup and table storage."""

from datetime import datetime

import pytest

from ordermill.sources import files
from ordermill.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
)
from ordermill.sources.store import Table, TableStore
from ordermill.sources.tables import literal_frame
from tests.comparison import assert_same_rows
from tests.interruptions import list_data_files, stopped_at

JANUARY = datetime(2020, 1, 1)
FEBRUARY = datetime(2020, 2, 1)
TABLES = {
    "lines": Table("lines", "invoice_ts timestamp_ntz, n int", by_month=True),
    "total": Table("total", "n int"),
}


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_dirs(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    (tmp_path / "not ours").mkdir()
    with scratch_scope():
        assert all(
            str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
        )
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_materialize_with_cleanup_drops_intermediates_and_keeps_result_until_scope_exit(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    with scratch_scope():
        result = materialize_with_cleanup(
            spark, lambda: materialize(materialize(spark.range(3))).where("id > 0")
        )
        assert len(list(tmp_path.iterdir())) == 1
        assert_same_rows(result, [(1,), (2,)])
    assert not list(tmp_path.iterdir())


@pytest.fixture
def store(spark, tmp_path):
    table_store = TableStore(spark, tmp_path, TABLES)
    rows = {"lines": [(JANUARY, 1), (FEBRUARY, 2), (None, 3)], "total": [(6,)]}
    table_store.replace(
        {name: literal_frame(spark, rows[name], TABLES[name].schema) for name in TABLES}
    )
    return table_store


def add_ten_to_february(store):
    lines_df = store.read("lines", months=[202002])
    total_df = store.read("total")
    updates = {
        "lines": lines_df.withColumn("n", lines_df.n + 10),
        "total": total_df.withColumn("n", total_df.n + 10),
    }
    store.replace(updates, months=[202002])


def assert_february_value(store, expected):
    assert_same_rows(
        store.read("lines"), [(JANUARY, 1), (FEBRUARY, expected), (None, 3)]
    )
    assert_same_rows(store.read("total"), [(4 + expected,)])


def test_update_interrupted_before_catalog_write_leaves_tables_unchanged(store):
    with stopped_at(files, "write_note"):
        add_ten_to_february(store)
    assert_february_value(store, 2)


def test_partially_written_update_leaves_tables_unchanged_and_can_be_retried(store):
    with stopped_at(TableStore, "_write", when=lambda _, name, df: name == "total"):
        add_ten_to_february(store)
    assert_february_value(store, 2)
    add_ten_to_february(store)
    assert_february_value(store, 12)


def test_truncated_catalog_falls_back_to_previous_version(spark, store, tmp_path):
    add_ten_to_february(store)
    files.write_bytes(
        spark,
        f"{tmp_path}/catalog/0.json",
        (tmp_path / "catalog/0.json").read_bytes()[:40],
    )
    assert_february_value(store, 2)


def test_update_writes_rows_once_and_preserves_existing_snapshots(store, tmp_path):
    snapshot = store.snapshot()
    files_before = list_data_files(tmp_path)
    add_ten_to_february(store)
    assert len(list_data_files(tmp_path) - files_before) == 2
    assert_february_value(snapshot, 2)


def test_replace_drops_empty_partitions_and_rejects_rows_outside_target_months(store):
    with pytest.raises(ValueError, match="202001"):
        store.replace({"lines": store.read("lines")}, months=[0, 202002])
    store.replace({"lines": store.empty("lines")}, months=[0, 202002])
    assert_same_rows(store.read("lines"), [(JANUARY, 1)])


def test_commit_is_rejected_after_concurrent_modification(store):
    with pytest.raises(
        RuntimeError, match="Another job"
    ), store.change() as transaction:
        transaction.clear("total")
        store.remember("by", "someone else")
    assert_february_value(store, 2)


def test_store_removes_only_its_own_unused_folders(spark, store, tmp_path):
    [initial_total_folder] = store.folders("total")
    second_store = TableStore(spark, tmp_path, TABLES)
    for _ in range(3):
        add_ten_to_february(second_store)
    assert len(second_store.unused_folders()) == 3
    second_store.remove_own_unused_folders()
    assert second_store.unused_folders() == [f"{tmp_path}/total/{initial_total_folder}"]
    assert_february_value(second_store, 32)


def test_full_replace_drops_old_partitions_in_dynamic_overwrite_mode(
    spark, store, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    store.replace(
        {"lines": literal_frame(spark, [(JANUARY, 9)], TABLES["lines"].schema)}
    )
    assert_same_rows(store.read("lines"), [(JANUARY, 9)])
