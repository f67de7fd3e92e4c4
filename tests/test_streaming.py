"""Test that streaming results match batch results regardless of micro-batch boundaries or mid-batch failures."""

import os
import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.operators.cleaning import DUPLICATE_KEY
from ordermill.queries.catalog import load_reference_sql
from ordermill.sources.schemas import KEPT_LINES, partial_schema
from ordermill.sources.tables import literal_frame, scan_table, stream_table
from ordermill.streaming.extract_monitor import ExtractMonitor
from ordermill.streaming.file_ingest import FileIngest
from ordermill.streaming.line_router import LineRouter
from ordermill.streaming.log import BatchLog
from ordermill.streaming.market_sales import DailyMarketSales
from ordermill.streaming.reversals import ReversedSales
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.interruptions import stopped_at
from tests.metrics import scans_of
from tests.samples import generate_edge_case_tables, make_line, write_file

STREAMS = {
    "stream_file_ingest": (FileIngest, "extract_files"),
    "stream_line_dedupe": (LineRouter, "incoming_lines"),
    "stream_daily_market_sales": (DailyMarketSales, "bronze_lines"),
    "stream_extract_monitor": (ExtractMonitor, "bronze_lines"),
    "stream_reversed_sales": (ReversedSales, "incoming_lines"),
}


def as_stream(spark, source_dir, table, batches):
    for batch_id, rows in enumerate(batches):
        path = source_dir / f"{table}.parquet" / f"{batch_id}.parquet"
        write_file(path, table, rows)
        os.utime(path, (1e9 + batch_id, 1e9 + batch_id))
    return stream_table(spark, str(source_dir), table, files_per_batch=1)


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, name
):
    job_cls, table = STREAMS[name]
    rows = generate_edge_case_tables()[table]
    if job_cls is FileIngest:
        batches = [rows[2:4] + rows[5:6], rows[4:5] + rows[6:], rows[:2]]
    else:
        random.Random(0).shuffle(rows)
        batches = [rows[start::3] for start in range(3)]
    source = as_stream(spark, tmp_path / "in", table, batches)
    extra_args = (
        [scan_table(spark, awkward_dir, "control_totals")]
        if job_cls is ExtractMonitor
        else []
    )
    original_store_batch = job_cls.store_batch

    def interrupt_after_storing_second_batch(job, batch_df, batch_id):
        if batch_id == 1:
            original_store_batch(job, batch_df, batch_id)
        return batch_id == 1

    with stopped_at(
        job_cls,
        "store_batch",
        when=interrupt_after_storing_second_batch,
        expected=StreamingQueryException,
    ):
        job_cls(spark, tmp_path / "out", *extra_args).catch_up(source)
    resumed_job = job_cls(spark, tmp_path / "out", *extra_args)
    assert_matches_sql(
        resumed_job.catch_up(source), load_reference_sql(name), awkward_dir
    )
    if job_cls is FileIngest:
        bronze_df = scan_table(spark, str(tmp_path / "out"), "bronze_lines")
        assert_matches_sql(
            bronze_df.drop("loaded_at"),
            load_reference_sql("ingested_rows"),
            awkward_dir,
        )


def test_late_higher_priority_duplicate_updates_line_country(spark, tmp_path):
    fee_batch = [make_line(code="SHIP")]
    batches = [
        fee_batch,
        [make_line(country="France", sheet="b")],
        fee_batch,
        [make_line(country="Spain", sheet="a")],
    ]
    result = DailyMarketSales(spark, tmp_path / "out").catch_up(
        as_stream(spark, tmp_path, "bronze_lines", batches)
    )
    assert_same_rows(result.select("country", "line_count"), [("Spain", 1)])


def test_matches_reversal_across_months_when_cancellation_arrives_first(
    spark, tmp_path
):
    cancellations = [
        make_line("C1", quantity=-1, time="2020-03-06 10:00"),
        make_line("C2", quantity=-1, time="2020-03-06 10:01"),
    ]
    batches = [cancellations, [make_line("1", time="2020-02-28 10:00")]]
    result = ReversedSales(spark, tmp_path / "out").catch_up(
        as_stream(spark, tmp_path, "incoming_lines", batches)
    )
    assert_same_rows(
        result.select("sale_invoice_no", "cancel_invoice_no"), [("1", "C1")]
    )


def test_stream_uses_rocksdb_state_store(spark, tmp_path):
    LineRouter(spark, tmp_path / "out").catch_up(
        as_stream(spark, tmp_path, "incoming_lines", [[make_line()]])
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out/checkpoint/offsets/0").read_text()
    )


def test_batch_log_compacts_and_is_idempotent_across_restarts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchLog, "fan_in", 2)
    log = BatchLog(str(tmp_path), "id bigint")
    for batch_id in range(10):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert {path.name for path in tmp_path.iterdir()} == {
        "batches=0-to-7",
        "batches=8-to-8",
        "batches=9-to-9",
    }
    for batch_id in (9, 10, 10):
        BatchLog(str(tmp_path), "id bigint").append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert_same_rows(log.read(spark), spark.range(11))
    assert_same_rows(log.read(spark, before=10), spark.range(10))


def test_batch_log_by_day_scans_only_requested_days(spark, configure, tmp_path):
    configure({"parquet.page.row.count.limit": "100"})
    schema = partial_schema(KEPT_LINES, DUPLICATE_KEY)
    timestamps = [
        None,
        *(datetime(2020, month, day) for month in (1, 2) for day in range(1, 29)),
    ] * 100
    log = BatchLog(str(tmp_path), schema, by_day=True)
    log.append(
        literal_frame(spark, [("1", "1", ts, 1, None, 1) for ts in timestamps], schema),
        0,
    )
    with scans_of(spark, "invoice_day") as scans:
        assert (
            len(
                log.read(
                    spark,
                    days=[None, date(2020, 1, 3), date(2020, 1, 4), date(2020, 1, 20)],
                ).collect()
            )
            == 400
        )
    assert scans == [400]
