"""The warehouse and its full refresh: build silver from bronze and gold from persisted silver, and validate both."""

from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ordermill.functions.numbers import MONEY, null_to_zero
from ordermill.operators import summaries
from ordermill.operators.checks import (
    Check,
    Tables,
    gold_checks,
    list_violations,
    run_checks,
    silver_checks,
)
from ordermill.operators.cleaning import (
    plan_shuffle_layout,
    rank_duplicates,
    classify_lines,
    compute_line_stats,
)
from ordermill.operators.joins import stack
from ordermill.operators.staging import stage_lines
from ordermill.operators.star import build_gold_table
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.semantic import SalesModel, StoredSalesModel
from ordermill.sources.schemas import (
    BRONZE_TABLE,
    FACT,
    GOLD_TABLES,
    KEPT_LINES,
    REJECTED_LINES,
    SCHEMAS,
    SILVER_TABLES,
    STAGING,
    column_names,
)
from ordermill.sources.scratch import scratch_scope
from ordermill.sources.store import SECTION_COLUMN, Table, TableStore

SILVER = "silver"
GOLD = "gold"
LAYERS = {SILVER: SILVER_TABLES, GOLD: GOLD_TABLES}

# Tracks the source files of each load merged into silver, so that none is ingested twice.
MERGED_LOADS = "merged_loads"
LOAD_KEY = ("loaded_at", "source_file", "source_sha256")
# The bronze rows of loads that were rolled back.
WITHDRAWN_LINES = "withdrawn_lines"

# Monthly summaries of the kept lines, available after the first incremental merge.
CUSTOMER_ORDERS = "customer_orders"
COUNTRY_ORDERS = "country_orders"
PRODUCT_MONTHS = "product_months"
PRODUCT_INVOICES = "product_invoices"

_SUMMARY_SCHEMAS = {
    CUSTOMER_ORDERS: summaries.ORDERS_SCHEMA,
    COUNTRY_ORDERS: summaries.ORDERS_SCHEMA,
    PRODUCT_MONTHS: summaries.PRODUCTS_SCHEMA,
    PRODUCT_INVOICES: summaries.PRODUCT_INVOICES_SCHEMA,
}
_LOADS_SCHEMA = """
    loaded_at timestamp, source_file string, source_sha256 string, row_count bigint, line_amount decimal(38,4),
    content_digest decimal(38,0)
"""
_SILVER_LINES_SCHEMA = (
    f"{SCHEMAS[KEPT_LINES]}, reject_reason string, {SECTION_COLUMN} string"
)
_CHECK_LABELS_SCHEMA = "table_name string, check_name string, column_name string"
_TABLES = {
    SILVER: Table(
        f"{SILVER}/lines", _SILVER_LINES_SCHEMA, by_month=True, has_sections=True
    ),
    **{
        name: Table(f"{SILVER}/lines", SCHEMAS[name], by_month=True, section_of=SILVER)
        for name in SILVER_TABLES
    },
    **{
        name: Table(f"{GOLD}/{name}", SCHEMAS[name], by_month=name == FACT)
        for name in GOLD_TABLES
    },
    **{
        f"{layer}_{kind}": Table(
            f"audit/{layer}_{kind}", f"{_CHECK_LABELS_SCHEMA}, {columns}"
        )
        for layer in LAYERS
        for kind, columns in (
            ("checks", "failures bigint, passed boolean"),
            ("violations", "violation string"),
        )
    },
    MERGED_LOADS: Table(f"audit/{MERGED_LOADS}", _LOADS_SCHEMA),
    WITHDRAWN_LINES: Table(f"audit/{WITHDRAWN_LINES}", SCHEMAS[BRONZE_TABLE]),
    **{
        name: Table(f"summaries/{name}", schema, by_month=True)
        for name, schema in _SUMMARY_SCHEMAS.items()
    },
}


def lineage_metadata_key(dimension: str) -> str:
    """Return the catalog metadata key for the silver directories that a dimension and its summaries were built from."""
    return f"{dimension}_summarized_from"


class Warehouse(TableStore):
    """The silver, gold and audit tables under one root directory, and the rules used to build them."""

    def __init__(
        self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, root, _TABLES)
        self.rules = rules

    def record_rules(self) -> None:
        """Save the rules used to build silver in the catalog metadata."""
        self.remember("rules", self._rules_as_text())

    def require_recorded_rules(self) -> None:
        """Raise ValueError if the silver layer was built with different rules."""
        recorded_rules = self.recall("rules", default={})
        if mismatches := dict(recorded_rules.items() - self._rules_as_text().items()):
            raise ValueError(
                f"The warehouse at {self.root} was built with other rules: {mismatches}"
            )

    def _rules_as_text(self) -> dict[str, str]:
        return {name: str(value) for name, value in asdict(self.rules).items()}

    def star(self, keep_month: bool = False) -> dict[str, DataFrame]:
        """Read the five gold tables from a single consistent snapshot."""
        snapshot = self.snapshot()
        return {
            name: snapshot.read(name, keep_month=keep_month) for name in GOLD_TABLES
        }

    def model(self) -> SalesModel:
        """Return the star schema as a query model. Calendar filters prune the fact table's month partitions."""
        return StoredSalesModel(self.star(keep_month=True))


class LayerResult(NamedTuple):
    """The checks that ran on a layer and the subset that failed."""

    checks: Sequence[Check]
    failed: Sequence[Check]


def _profile_loads(bronze: DataFrame, rules: Rules) -> DataFrame:
    columns = column_names(BRONZE_TABLE)
    extra_cols = struct(*LOAD_KEY).alias("load"), xxhash64(
        *columns, *map(isnull, columns)
    ).alias("row_hash")
    digest = F.sum(shiftright("row_hash", 5).cast("decimal(18,0)"))
    staged_df = stage_lines(bronze, rules, extra_cols)
    return compute_line_stats(
        staged_df, "load", line_amount=F.sum("line_amount"), content_digest=digest
    )


def _extract_load_stats(stats_df: DataFrame) -> DataFrame:
    digest = col("content_digest").cast("decimal(38,0)")
    return stats_df.where(isnotnull("load")).select(
        "load.*", "row_count", "line_amount", digest
    )


def compute_load_stats(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the `MERGED_LOADS` records for the given bronze rows. A load's digest is independent of row order."""
    return _extract_load_stats(_profile_loads(bronze, rules))


def route_silver_rows(ranked_df: DataFrame, rules: Rules) -> DataFrame:
    """Classify the ranked rows and tag each with its target silver table, kept or rejected."""
    target_table = when(isnull("reject_reason"), KEPT_LINES).otherwise(REJECTED_LINES)
    return classify_lines(ranked_df, rules).withColumn(SECTION_COLUMN, target_table)


@scratch_scope()
def store_silver(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Overwrite the kept and quarantine tables in one shuffle and one write, so that they are always consistent."""
    stats_df = _profile_loads(bronze, warehouse.rules)
    ranked_df = rank_duplicates(
        stage_lines(bronze, warehouse.rules), layout=plan_shuffle_layout(stats_df)
    )
    with warehouse.change() as txn:
        txn.replace(
            {
                SILVER: route_silver_rows(ranked_df, txn.rules),
                MERGED_LOADS: _extract_load_stats(stats_df),
            }
        )
        txn.clear(WITHDRAWN_LINES)
        txn.record_rules()


def rebuild_gold_tables(
    warehouse: Warehouse, tables: Sequence[str] = GOLD_TABLES
) -> None:
    """Rebuild the given gold tables in one transaction, using only the persisted kept lines."""
    with warehouse.change() as txn:
        kept_df = txn.read(KEPT_LINES)
        txn.require_recorded_rules()
        sources = {
            name: txn.read_to_copy(KEPT_LINES) if name == FACT else kept_df
            for name in tables
        }
        txn.replace(
            {
                name: build_gold_table(name, df, txn.rules)
                for name, df in sources.items()
            }
        )
        for name in tables:
            txn.remember(lineage_metadata_key(name), None)


@scratch_scope()
def _check_layer(
    warehouse: Warehouse, layer: str, checks: Sequence[Check], tables: Tables
) -> LayerResult:
    results = f"{layer}_checks"
    violations = f"{layer}_violations"
    prepared = {check: check.prepared_for(tables) for check in checks}
    warehouse.replace({results: run_checks(list(prepared.values()), tables)})
    failed_keys = {
        tuple(row[:3])
        for row in warehouse.read(results).where(~col("passed")).collect()
    }
    failed = [
        check
        for check in checks
        if (check.table, check.name, check.column) in failed_keys
    ]
    details = (
        list_violations([prepared[check] for check in failed], tables)
        if failed
        else warehouse.empty(violations)
    )
    warehouse.replace({violations: details})
    return LayerResult(checks, failed)


def check_silver(warehouse: Warehouse, bronze: DataFrame) -> LayerResult:
    """Validate the persisted silver tables and write the results to `silver_checks` and `silver_violations`."""
    tables = {
        STAGING: stage_lines(bronze, warehouse.rules),
        **{name: warehouse.read(name) for name in SILVER_TABLES},
    }
    return _check_layer(warehouse, SILVER, silver_checks(), tables)


def check_gold(warehouse: Warehouse) -> LayerResult:
    """Validate the persisted gold tables and write the results to `gold_checks` and `gold_violations`."""
    tables = {KEPT_LINES: warehouse.read(KEPT_LINES), **warehouse.star()}
    return _check_layer(warehouse, GOLD, gold_checks(warehouse.rules), tables)


def refresh(
    warehouse: Warehouse, bronze: DataFrame, stop_on_failure: bool = True
) -> dict[str, LayerResult]:
    """Rebuild and validate the warehouse from bronze, and return the result of each layer that was rebuilt.

    Staging is not persisted; it is registered as the temporary view `staging`. With `stop_on_failure`, a failed
    silver check leaves the existing gold tables unchanged.
    """
    stage_lines(bronze, warehouse.rules).createOrReplaceTempView(STAGING)
    store_silver(warehouse, bronze)
    results = {SILVER: check_silver(warehouse, bronze)}
    if not (stop_on_failure and results[SILVER].failed):
        rebuild_gold_tables(warehouse)
        results[GOLD] = check_gold(warehouse)
    return results


def describe_refresh(
    warehouse: Warehouse, results: dict[str, LayerResult]
) -> DataFrame:
    """Return one row per table with its current metrics and refresh status: 'passed', 'failed' or 'skipped'.

    Metrics are null for tables that were never built, and check counts are null for skipped tables. Staging
    metrics come from the load statistics recorded at ingestion.
    """

    def describe(
        layer: str,
        name: str,
        df: DataFrame | None,
        count: Column,
        result: LayerResult | None,
    ) -> DataFrame:
        total, failed = (
            (sum(check.table == name for check in checks) for checks in result)
            if result
            else (None, None)
        )
        table_df = warehouse.empty(name) if df is None else df
        amount = (
            col("line_amount")
            if "line_amount" in table_df.columns
            else lit(None).cast(MONEY)
        )
        return table_df.agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            lit(
                "skipped" if result is None else "failed" if failed else "passed"
            ).alias("status"),
            when(lit(df is not None), count).alias("row_count"),
            F.sum(amount).alias("line_amount_total"),
            lit(total).cast("bigint").alias("checks"),
            lit(failed).cast("bigint").alias("failed_checks"),
        )

    staging_summary = describe(
        STAGING,
        STAGING,
        warehouse.read(MERGED_LOADS),
        null_to_zero(F.sum("row_count")),
        LayerResult([], []),
    )
    table_summaries = (
        describe(
            layer,
            name,
            warehouse.read(name) if warehouse.has(name) else None,
            F.count("*"),
            results.get(layer),
        )
        for layer, names in LAYERS.items()
        for name in names
    )
    return stack([staging_summary, *table_summaries])
