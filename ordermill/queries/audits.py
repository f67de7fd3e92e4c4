"""Audit queries that validate the cleaning rules and reconcile the layers."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analyses import duplicates, ledger, products, quality, tie_out
from ordermill.operators.cleaning import clean_lines, clean_lines_with_duplicates
from ordermill.operators.reconciliation import (
    find_orphan_keys,
    reconcile_amounts_by_month,
    reconcile_rows,
)
from ordermill.operators.staging import stage_lines
from ordermill.operators.star import build_sales_fact
from ordermill.plans.incremental import merge_into_silver
from ordermill.plans.warehouse import rebuild_gold_tables, store_silver
from ordermill.queries import inputs
from ordermill.sources.schemas import FACT, KEPT_LINES, NATURAL_KEYS, REJECTED_LINES
from ordermill.sources.tables import scan_table, overwrite_table


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group of duplicate lines, their sources and whether their values conflict."""
    return duplicates.duplicate_groups(inputs.read_staged_lines(spark, data_dir))


def extract_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extracts that duplicate lines from another extract, with the dates and amount of the overlap."""
    return duplicates.extract_overlap(inputs.read_staged_lines(spark, data_dir))


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of deduplication on row counts and gross sales."""
    return duplicates.duplicate_impact(inputs.read_staged_lines(spark, data_dir))


def legitimate_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that repeat on an invoice with a different quantity or price."""
    return duplicates.legitimate_repeats(inputs.read_staged_lines(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row counts and amounts removed by cleaning, by reject reason and line type."""
    return ledger.quarantine_summary(inputs.read_staged_lines(spark, data_dir))


def non_product_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipping charges, fees and vouchers by stock code and month."""
    return ledger.non_product_ledger(inputs.read_staged_lines(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly revenue bridge from the raw landed amount to published net sales."""
    return ledger.revenue_bridge(inputs.read_staged_lines(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows changed each month's published net sales, per load."""
    return ledger.revenue_restatements(inputs.read_staged_lines(spark, data_dir))


def missing_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kept lines that are missing a required value."""
    return quality.missing_value_violations(inputs.kept(spark, data_dir))


def line_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines recorded under more than one customer."""
    return quality.line_key_collisions(
        clean_lines_with_duplicates(inputs.bronze(spark, data_dir))
    )


def unlisted_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales activity in countries that no report user has access to."""
    return quality.unlisted_countries(
        inputs.kept(spark, data_dir), scan_table(spark, data_dir, "market_access")
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the name and country conflicts that must be resolved to build the dimensions."""
    return quality.dimension_conflicts(inputs.kept(spark, data_dir))


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's description variants, to distinguish casing differences and typos from renames."""
    return products.description_variants(inputs.kept(spark, data_dir))


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer, product, country and date keys in the incoming lines that are missing from the dimensions."""
    model = inputs.model(spark, data_dir)
    return find_orphan_keys(
        clean_lines(inputs.read_incoming_lines(spark, data_dir)),
        {name: model.table(name) for name in NATURAL_KEYS},
    )


def layer_row_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile staged against kept plus quarantined row counts per extract, before incoming loads reach silver."""
    warehouse = inputs.warehouse(spark, output_dir)
    bronze_df = inputs.bronze(spark, data_dir)
    store_silver(warehouse, bronze_df)
    staged_df = stage_lines(
        bronze_df.unionByName(inputs.read_incoming_lines(spark, data_dir))
    )
    return reconcile_rows(
        staged_df,
        warehouse.read(KEPT_LINES),
        warehouse.read(REJECTED_LINES),
        by=["source_sheet"],
    )


def stale_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and revenue between silver with the incoming loads and a fact table without them."""
    silver_df = clean_lines(
        inputs.bronze(spark, data_dir).unionByName(
            inputs.read_incoming_lines(spark, data_dir)
        )
    )
    return reconcile_amounts_by_month(
        silver_df, build_sales_fact(inputs.kept(spark, data_dir))
    )


def measure_tie_out(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reconcile a persisted star schema's measures with each other, its dimensions and the persisted silver layer."""
    warehouse = inputs.warehouse(spark, warehouse_dir or output_dir)
    if not warehouse_dir:
        store_silver(warehouse, inputs.bronze(spark, data_dir))
        rebuild_gold_tables(warehouse)
    snapshot = warehouse.snapshot()
    return tie_out.measure_tie_out(snapshot.model(), snapshot.read(KEPT_LINES))


def stored_star_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write and return the measures for every dimension member of a persisted star schema, reconciled to silver.

    Without `warehouse_dir`, builds a warehouse whose dimensions lag the fact table by one load.
    """
    output_path = inputs.folder(spark, output_dir)
    warehouse = inputs.warehouse(spark, warehouse_dir or f"{output_path}/warehouse")
    if not warehouse_dir:
        store_silver(warehouse, inputs.bronze(spark, data_dir))
        rebuild_gold_tables(warehouse, list(NATURAL_KEYS))
        merge_into_silver(warehouse, inputs.read_incoming_lines(spark, data_dir))
        rebuild_gold_tables(warehouse, [FACT])
    snapshot = warehouse.snapshot()
    return overwrite_table(
        tie_out.member_tie_out(snapshot.model(), snapshot.read(KEPT_LINES)),
        output_path,
        "star_report",
    )
