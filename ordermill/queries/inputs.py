"""Shared input helpers for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.cleaning import clean_lines
from ordermill.operators.staging import stage_lines
from ordermill.plans.warehouse import Warehouse
from ordermill.semantic import LiveSalesModel, SalesModel
from ordermill.sources.schemas import BRONZE_TABLE
from ordermill.sources.scratch import create_scratch_folder
from ordermill.sources.tables import scan_table


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze order lines."""
    return scan_table(spark, data_dir, BRONZE_TABLE)


def read_incoming_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed lines of later loads that have not been merged into the warehouse yet."""
    return scan_table(spark, data_dir, "incoming_lines")


def read_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the bronze lines, including duplicates."""
    return stage_lines(bronze(spark, data_dir))


def kept(spark: SparkSession, data_dir: str, by_invoice: bool = False) -> DataFrame:
    """Return the kept lines for a single-pass query. `by_invoice` co-locates each invoice's lines."""
    return clean_lines(bronze(spark, data_dir), by_invoice=by_invoice)


def model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> SalesModel:
    """Return the sales model from `warehouse_dir` if given, otherwise one computed from bronze on demand."""
    return (
        Warehouse(spark, warehouse_dir).model()
        if warehouse_dir
        else LiveSalesModel(bronze(spark, data_dir))
    )


def folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch directory."""
    return output_dir or create_scratch_folder(spark)


def warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Return the warehouse at `output_dir` if given, otherwise an empty one in a scratch directory."""
    return Warehouse(spark, folder(spark, output_dir))
