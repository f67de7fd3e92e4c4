"""Streaming job that routes incoming order lines to the kept or quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from ordermill.operators.cleaning import (
    DUPLICATE_KEY,
    conform_lines,
    quarantine_lines,
    rank_duplicates,
)
from ordermill.operators.joins import stack
from ordermill.operators.staging import add_derived_columns, stage_lines
from ordermill.rules import DEFAULT_RULES, EXACT_DUPLICATE, Rules
from ordermill.sources.schemas import (
    KEPT_LINES,
    REJECTED_LINES,
    SCHEMAS,
    column_names,
    partial_schema,
)
from ordermill.sources.scratch import materialize
from ordermill.streaming.job import StreamJob
from ordermill.streaming.log import BatchLog

_DEDUPLICATED_LINES_SCHEMA = partial_schema(
    KEPT_LINES, (name for name in column_names(KEPT_LINES) if name != "was_duplicated")
)


class LineRouter(StreamJob):
    """Writes the first occurrence of each product line to `kept` and all other rows to `quarantine`.

    Spark's on-disk state store holds one count per distinct line, so a batch never rereads history.
    Kept rows are never updated, so they have no `was_duplicated` flag.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self.kept = BatchLog(f"{folder}/kept", _DEDUPLICATED_LINES_SCHEMA)
        self.quarantine = BatchLog(f"{folder}/quarantine", SCHEMAS[REJECTED_LINES])

    def prepare(self, source: DataFrame) -> DataFrame:
        """Union the staged rows with one running count row (`copies_so_far`) per distinct line."""
        staged = stage_lines(source, self.rules)
        return stack(
            [
                staged,
                staged.groupBy(*DUPLICATE_KEY).agg(count("*").alias("copies_so_far")),
            ]
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Incoming rows have weight -1 to offset the running count, so each group sums to its count in earlier batches.
        # The count row has a null `source_sheet` and therefore ranks last.
        ranked = rank_duplicates(
            materialize(batch), weight=coalesce("copies_so_far", lit(-1))
        )
        is_first_occurrence = col("is_survivor") & (col("copies") == 0)
        routed = materialize(
            ranked.where(isnotnull("source_sheet")).withColumn(
                "is_survivor", is_first_occurrence
            )
        )
        self.kept.append(
            conform_lines(routed.where("is_survivor"), self.rules), batch_id
        )
        self.quarantine.append(quarantine_lines(routed, self.rules), batch_id)

    def result(self) -> DataFrame:
        """Return one row per distinct line, with its `destination` and number of quarantined duplicates."""
        reason = col("reject_reason")
        lines = (
            stack([self.kept.read(self.spark), self.quarantine.read(self.spark)])
            .groupBy(*DUPLICATE_KEY)
            .agg(
                when(bool_or(reason.isNull()), "silver")
                .otherwise("quarantine")
                .alias("destination"),
                count_if(reason == EXACT_DUPLICATE).alias("duplicates_quarantined"),
            )
        )
        return add_derived_columns(lines, self.rules).select(
            *DUPLICATE_KEY,
            "line_type",
            "line_amount",
            "destination",
            "duplicates_quarantined",
        )
