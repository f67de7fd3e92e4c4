"""Ingest extract files into the bronze layer as they are delivered."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.operators.joins import lookup
from ordermill.operators.landing import (
    accepted,
    audit_deliveries,
    describe_files,
    fingerprint_files,
    land_deliveries,
)
from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.sources import files
from ordermill.sources.schemas import AUDIT_TABLE, BRONZE_TABLE, SCHEMAS
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import (
    SUCCESS_MARKER_OPTIONS,
    literal_frame,
    scan_table,
    table_path,
)
from ordermill.streaming.job import StreamJob
from ordermill.streaming.log import BatchLog

_AUDIT_LOG_SCHEMA = f"{SCHEMAS[AUDIT_TABLE].strip()}, received_at timestamp, min_bytes bigint, batch_id bigint"


class FileIngest(StreamJob):
    """Loads a stream of deliveries, deduplicated by file name, into a `bronze_lines` table for downstream builds.

    Deliveries may arrive out of order. A late arrival that predates the loaded delivery with the same file name
    supersedes it. Every delivery is logged, including truncated and duplicate ones.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self._log = BatchLog(f"{folder}/{AUDIT_TABLE}", _AUDIT_LOG_SCHEMA)
        self._bronze = table_path(folder, BRONZE_TABLE)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            fingerprint_files(batch).withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            )
        )
        history = self._log.read(batch.sparkSession, before=batch_id).drop("status")
        matched_history = materialize(
            lookup(
                history, incoming.select("file_name").distinct(), ["file_name"], "semi"
            )
        )
        audit = materialize(
            audit_deliveries(matched_history.unionByName(incoming), self.rules)
        )
        batch_audit = self._log.append(
            audit.where(col("batch_id") == batch_id), batch_id
        )
        self._overwrite(
            land_deliveries(batch, batch_audit, datetime.now(UTC)),
            f"{self._bronze}/batch={batch_id}",
        )

        superseded = accepted(audit_deliveries(matched_history, self.rules)).join(
            accepted(audit), "delivery_id", "anti"
        )
        for (prior_batch_id,) in superseded.select("batch_id").distinct().collect():
            self._unload(superseded, prior_batch_id, batch_id)

    def _unload(
        self, superseded: DataFrame, prior_batch_id: int, batch_id: int
    ) -> None:
        """Delete superseded files' rows from a prior batch, staging the remaining rows first so a replay is safe."""
        reader = superseded.sparkSession.read.schema(SCHEMAS[BRONZE_TABLE])
        batch_path = f"{self._bronze}/batch={prior_batch_id}"
        staging_path = f"{self.folder}/corrections/{batch_id}-of-{prior_batch_id}"
        if not files.is_write_complete(self.spark, staging_path):
            file_names = superseded.select(col("file_name").alias("source_file"))
            self._overwrite(
                lookup(reader.parquet(batch_path), file_names, ["source_file"], "anti"),
                staging_path,
            )
        self._overwrite(reader.parquet(staging_path), batch_path)

    @staticmethod
    def _overwrite(df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(path)

    def audit(self) -> DataFrame:
        """Return every logged delivery with its current status."""
        return audit_deliveries(self._log.read(self.spark), self.rules)

    def bronze(self) -> DataFrame:
        """Return the bronze rows loaded from accepted deliveries."""
        if not files.exists(self.spark, self._bronze):
            return literal_frame(self.spark, [], SCHEMAS[BRONZE_TABLE])
        return scan_table(self.spark, self.folder, BRONZE_TABLE)

    def result(self) -> DataFrame:
        """Return each loaded file's row count, time range, and count of rows missing a quantity, price or time."""
        return describe_files(self.bronze(), self.audit(), self.rules).select(
            "source_file",
            "delivery_id",
            "source_sha256",
            "row_count",
            "incomplete_rows",
            "first_time",
            "last_time",
        )
