"""Streaming job that detects sales cancelled in full within a time window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub, explode, sequence, to_date

from ordermill.analyses.cancellations import find_full_reversals
from ordermill.operators.cleaning import DUPLICATE_KEY
from ordermill.operators.staging import add_derived_columns, stage_lines
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.sources.schemas import KEPT_LINES, partial_schema
from ordermill.sources.scratch import materialize
from ordermill.streaming.job import StreamJob
from ordermill.streaming.log import BatchLog, collect_distinct_days

_SEEN_LINES_SCHEMA = partial_schema(KEPT_LINES, DUPLICATE_KEY)
_REVERSALS_SCHEMA = """
    customer_id bigint, stock_code string, unit_price decimal(18,4), quantity int, sale_invoice_no string,
    sale_ts timestamp_ntz, cancel_invoice_no string, cancel_ts timestamp_ntz, reversed_amount decimal(29,4)
"""


class ReversedSales(StreamJob):
    """Appends each sale and reversal pair once, in the batch where the second of the two lines arrives.

    Previous lines are stored in a history table. Each batch reads only the dates within the reversal window of its lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        within_hours: int = 168,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._within_hours = within_hours
        self._seen = BatchLog(f"{folder}/seen_lines", _SEEN_LINES_SCHEMA, by_day=True)
        self._reversals = BatchLog(f"{folder}/reversed_sales", _REVERSALS_SCHEMA)

    def prepare(self, source: DataFrame) -> DataFrame:
        return (
            stage_lines(source, self.rules)
            .where(~col("is_non_product"))
            .select(*DUPLICATE_KEY)
            .dropna()
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch.distinct())
        window_days = self._within_hours // 24 + 1
        batch_dates = incoming.select(to_date("invoice_ts").alias("day")).distinct()
        lookup_dates = batch_dates.select(
            explode(
                sequence(date_sub("day", window_days), date_add("day", window_days))
            ).alias("day")
        )
        history = self._seen.read(
            batch.sparkSession,
            before=batch_id,
            days=collect_distinct_days(lookup_dates, "day"),
        )
        first_seen = self._seen.append(
            incoming.join(history, list(DUPLICATE_KEY), "anti"), batch_id
        )

        old_lines = add_derived_columns(history, self.rules)
        new_lines = add_derived_columns(first_seen, self.rules)
        new_sale_reversals = find_full_reversals(
            new_lines, old_lines.unionByName(new_lines), self._within_hours
        )
        old_sale_reversals = find_full_reversals(
            old_lines, new_lines, self._within_hours
        )
        self._reversals.append(
            new_sale_reversals.unionByName(old_sale_reversals), batch_id
        )

    def result(self) -> DataFrame:
        """Return one row per matched sale and cancellation pair."""
        return self._reversals.read(self.spark)
