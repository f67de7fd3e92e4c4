"""Streaming job that incrementally aggregates daily sales by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when

from ordermill.functions.numbers import sum_money, null_to_zero
from ordermill.operators.cleaning import (
    DETAIL_COLUMNS,
    DUPLICATE_KEY,
    collapse_by_invoice,
    survivor_sort_key,
)
from ordermill.operators.joins import null_safe_join, stack
from ordermill.operators.sieves import apply_bloom_filter
from ordermill.operators.staging import add_derived_columns, stage_lines
from ordermill.operators.star import split_by_line_type
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.sources.schemas import KEPT_LINES, partial_schema
from ordermill.sources.scratch import materialize
from ordermill.sources.store import Table, TableStore
from ordermill.streaming.job import StreamJob
from ordermill.streaming.log import BatchLog, collect_distinct_days

_DAILY_SALES = "daily_market_sales"
_LAST_BATCH = "last_batch"
_TABLES = {
    _DAILY_SALES: Table(
        _DAILY_SALES,
        """
        invoice_date date, country string, line_count bigint, net_sales decimal(38,4), gross_sales decimal(38,4),
        cancellations decimal(38,4), units_sold bigint
        """,
    ),
}
_SEEN_LINES_SCHEMA = partial_schema(KEPT_LINES, (*DUPLICATE_KEY, *DETAIL_COLUMNS))


class DailyMarketSales(StreamJob):
    """Counts each distinct line once, under the surviving record's country, however late it or a duplicate arrives.

    Each batch applies deltas to the stored daily totals. New lines are added, and when a duplicate replaces the
    surviving record, the line moves from the old record's country to the new one's. A batch reads history only
    for the dates it contains.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self.store = TableStore(spark, folder, _TABLES)
        self._seen = BatchLog(f"{folder}/seen_lines", _SEEN_LINES_SCHEMA, by_day=True)

    def prepare(self, source: DataFrame) -> DataFrame:
        return stage_lines(source, self.rules).where(~col("is_non_product"))

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.recall(_LAST_BATCH, default=-1) >= batch_id:
            return
        incoming = self._seen.append(collapse_by_invoice(batch), batch_id)
        history = self._seen.read(
            batch.sparkSession, before=batch_id, days=collect_distinct_days(incoming)
        )
        daily_totals = (
            stack([self.result(), self._postings(incoming, history)])
            .groupBy("invoice_date", "country")
            .agg(
                F.sum("line_count").alias("line_count"),
                *(
                    sum_money(name).alias(name)
                    for name in ("net_sales", "gross_sales", "cancellations")
                ),
                null_to_zero(F.sum("units_sold")).alias("units_sold"),
            )
        )
        with self.store.change() as transaction:
            transaction.replace(
                {_DAILY_SALES: daily_totals.where(col("line_count") > 0)}
            )
            transaction.remember(_LAST_BATCH, batch_id)
        self.store.remove_own_unused_folders()

    def _postings(self, incoming: DataFrame, history: DataFrame) -> DataFrame:
        """Return signed deltas: add every incoming line and, if it is a duplicate, retract the lower-ranked record."""
        candidates = apply_bloom_filter(history, incoming, "invoice_no")
        survivors = materialize(
            candidates.groupBy(*DUPLICATE_KEY).agg(
                F.min(survivor_sort_key()).alias("holder")
            )
        )
        duplicates = null_safe_join(
            apply_bloom_filter(incoming, survivors, "invoice_no"),
            survivors,
            DUPLICATE_KEY,
        )
        retracted_country = when(
            survivor_sort_key() < col("holder"), col("holder.country")
        ).otherwise(col("country"))
        retractions = duplicates.select(
            *DUPLICATE_KEY, retracted_country.alias("country"), lit(-1).alias("sign")
        )
        deltas = incoming.select(
            *DUPLICATE_KEY, "country", lit(1).cast("bigint").alias("sign")
        ).union(retractions)
        sign = col("sign")
        return split_by_line_type(add_derived_columns(deltas, self.rules)).select(
            to_date("invoice_ts").alias("invoice_date"),
            "country",
            sign.alias("line_count"),
            (sign * col("line_amount")).alias("net_sales"),
            (sign * col("gross_sales_amount")).alias("gross_sales"),
            (-sign * col("cancellation_amount")).alias("cancellations"),
            (sign * col("units_sold")).alias("units_sold"),
        )

    def result(self) -> DataFrame:
        """Return sales totals for each date and country with at least one kept line."""
        return self.store.read_or_empty(_DAILY_SALES)
