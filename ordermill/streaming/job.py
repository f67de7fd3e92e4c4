"""Base class for streaming jobs, providing an output folder, checkpointing and a disk-backed state store."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.rules import DEFAULT_RULES, Rules
from ordermill.sources.scratch import scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job with its tables and checkpoint under one folder. On restart, it resumes from the checkpoint."""

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.rules = rules

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""
        return source

    @abstractmethod
    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `prepare` output. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's output tables."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '5 minutes', or if omitted, process the backlog and stop.

        Uses RocksDB unless the session configures a state store provider, so that state can exceed available memory.
        """
        if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
            for key, value in _ROCKSDB_SETTINGS.items():
                self.spark.conf.set(key, value)
        writer = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(scratch_scope()(self.store_batch))
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available data and return the `result`."""
        self.start(source).awaitTermination()
        return self.result()
