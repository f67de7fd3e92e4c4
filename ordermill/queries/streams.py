"""Streaming jobs that process all available input and stop. If `output_dir` is set, a rerun resumes where it left off.

Backlogs are processed in micro-batches of `bytes_per_batch`; see `stream_table` for the default.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.queries import inputs
from ordermill.sources.schemas import BRONZE_TABLE
from ordermill.sources.tables import scan_table, stream_table
from ordermill.streaming.extract_monitor import ExtractMonitor
from ordermill.streaming.file_ingest import FileIngest
from ordermill.streaming.line_router import LineRouter
from ordermill.streaming.market_sales import DailyMarketSales
from ordermill.streaming.reversals import ReversedSales


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream source files into bronze and return each ingested file's row count and time range."""
    job = FileIngest(spark, inputs.folder(spark, output_dir))
    return job.catch_up(
        stream_table(spark, data_dir, "extract_files", bytes_per_batch=bytes_per_batch)
    )


def stream_line_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate incoming lines and return each distinct line's destination and quarantined duplicate count."""
    job = LineRouter(spark, inputs.folder(spark, output_dir))
    return job.catch_up(
        stream_table(spark, data_dir, "incoming_lines", bytes_per_batch=bytes_per_batch)
    )


def stream_daily_market_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate daily sales per country from the bronze stream, handling duplicates and late-arriving rows."""
    job = DailyMarketSales(spark, inputs.folder(spark, output_dir))
    return job.catch_up(
        stream_table(spark, data_dir, BRONZE_TABLE, bytes_per_batch=bytes_per_batch)
    )


def stream_extract_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Count rows and data quality issues per extract in the bronze stream and reconcile against control totals."""
    job = ExtractMonitor(
        spark,
        inputs.folder(spark, output_dir),
        scan_table(spark, data_dir, "control_totals"),
    )
    return job.catch_up(
        stream_table(spark, data_dir, BRONZE_TABLE, bytes_per_batch=bytes_per_batch)
    )


def stream_reversed_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Return incoming sales that were fully cancelled within a week."""
    job = ReversedSales(spark, inputs.folder(spark, output_dir))
    return job.catch_up(
        stream_table(spark, data_dir, "incoming_lines", bytes_per_batch=bytes_per_batch)
    )
