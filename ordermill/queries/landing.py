"""Landing file audit, bronze ingestion and data profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import profiling
from ordermill.operators.reconciliation import reconcile_extracts
from ordermill.plans.bronze import ingest, store_audit, store_profile
from ordermill.plans.feeds import open_feed
from ordermill.queries import inputs
from ordermill.sources.tables import scan_table


def landing_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each source file's size, hash and status: accepted, truncated or already present."""
    return store_audit(
        open_feed(spark, data_dir), inputs.folder(spark, output_dir)
    ).drop("source_sheet")


def bronze_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest accepted files into one bronze table with permissive typing and lineage, then read it back."""
    return ingest(open_feed(spark, data_dir), inputs.folder(spark, output_dir)).bronze


def bronze_load_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the per-file manifest of a bronze load's inputs and outputs, for tracing row lineage."""
    return ingest(
        open_feed(spark, data_dir), inputs.folder(spark, output_dir)
    ).manifest.drop("output_name")


def bronze_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile bronze, reporting 10 metrics, the time range and reconciliation against source control totals."""
    control_totals_df = scan_table(spark, data_dir, "control_totals")
    return store_profile(
        inputs.bronze(spark, data_dir),
        control_totals_df,
        inputs.folder(spark, output_dir),
    )


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each extract's bronze rows against its source control total."""
    return reconcile_extracts(
        inputs.bronze(spark, data_dir), scan_table(spark, data_dir, "control_totals")
    )


def top_non_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most frequent non-product stock codes."""
    return profiling.top_non_product_codes(inputs.bronze(spark, data_dir))
