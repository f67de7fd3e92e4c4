"""Profile each extract as it is ingested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, when

from ordermill.operators.profiling import defect_counts, time_span
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.streaming.job import StreamJob
from ordermill.streaming.log import BatchLog

_STATUS_SCHEMA = """
    source_sheet string, row_count bigint, cancellations bigint, negative_quantity bigint, zero_or_neg_price bigint,
    missing_customer bigint, missing_description bigint, first_time timestamp_ntz, last_time timestamp_ntz,
    expected_rows bigint, status string
"""


def _get_latest_statuses(statuses: DataFrame) -> DataFrame:
    """Return the latest status per extract. Extracts are append-only, so the latest has the highest row count."""
    latest = max_by(struct(*statuses.columns), "row_count")
    return (
        statuses.groupBy("source_sheet").agg(latest.alias("latest")).select("latest.*")
    )


class ExtractMonitor(StreamJob):
    """Tracks row and defect counts per extract, and reconciles each row count against its control total.

    Each micro-batch writes only the extracts that changed.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        control_totals: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._statuses = BatchLog(
            f"{folder}/extract_status", _STATUS_SCHEMA, compact=_get_latest_statuses
        )
        self._control_totals = control_totals

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.groupBy("source_sheet").agg(
            count("*").alias("row_count"), *defect_counts(self.rules), *time_span()
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        actual = col("row_count")
        expected = col("expected_rows")
        status = (
            when(expected.isNull(), "not_listed")
            .when(actual < expected, "short")
            .when(actual == expected, "complete")
            .otherwise("over")
        )
        updates = batch.join(self._control_totals, "source_sheet", "left").withColumn(
            "status", status
        )
        self._statuses.append(updates, batch_id)

    def result(self) -> DataFrame:
        """Return the latest status of each extract that has ingested rows."""
        return _get_latest_statuses(self._statuses.read(self.spark))
