"""Append-only tables with idempotent batch writes and compaction to keep reads fast as batches accumulate."""

from collections.abc import Callable, Collection
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date
from pyspark.sql.types import StructType

from ordermill.operators.cleaning import repartition_by_time_range
from ordermill.sources import files
from ordermill.sources.store import MONTH_COLUMN, UNDATED_PARTITION, month_partition
from ordermill.sources.tables import (
    COMPRESSION_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    literal_frame,
)

_DAY_COLUMN = "invoice_day"


def collect_distinct_days(
    df: DataFrame, timestamp_col: Column | str = "invoice_ts"
) -> list[date | None]:
    """Collect the distinct dates in `timestamp_col`, including None if any timestamp is null."""
    return [day for (day,) in df.select(to_date(timestamp_col)).distinct().collect()]


def _build_day_filter(days: Collection[date | None]) -> Column:
    """Build a predicate on months and contiguous date ranges that prunes partitions, row groups and pages."""
    sorted_days = sorted(day for day in days if day is not None)
    date_ranges = [
        [day for _, day in group]
        for _, group in groupby(
            enumerate(sorted_days), lambda item: item[1].toordinal() - item[0]
        )
    ]
    predicates = [
        f"{_DAY_COLUMN} >= date'{dates[0]}' and {_DAY_COLUMN} <= date'{dates[-1]}'"
        for dates in date_ranges
    ]
    months = {
        UNDATED_PARTITION if day is None else 100 * day.year + day.month for day in days
    }
    return col(MONTH_COLUMN).isin(*months) & expr(
        " or ".join(
            [*predicates, f"{_DAY_COLUMN} is null" if None in days else "false"]
        )
    )


class BatchLog:
    """A table stored as one folder per range of micro-batches. A replayed batch overwrites its own folder.

    Each batch starts in its own range, and every `fan_in` ranges of equal size are compacted into one. The folders
    holding the first n batches can therefore be derived from n alone, and there are O(log n) of them. After
    compaction, an instance deletes only the superseded folders it created; those from earlier processes are ignored.

    Args:
        by_day: Store distinct order lines partitioned by month and sorted by day, so reads can filter by date.
        compact: Function applied during compaction to drop rows superseded by later rows in the same batch range.
    """

    fan_in = 8

    def __init__(
        self,
        path: str,
        schema: str,
        by_day: bool = False,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._path = path
        self._schema = schema
        self._by_day = by_day
        self._compact = compact
        self._own_folders: dict[str, Callable[[], object]] = {}

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back. Earlier batches are already committed, so they are compacted as needed."""
        spark = df.sparkSession
        for folder in self._own_folders.keys() - self._folders_before(spark, batch_id):
            self._own_folders.pop(folder)()
        for batch_range in self._runs_before(batch_id)[:1]:
            if len(batch_range) > 1 and not files.is_write_complete(
                spark, self._folder(batch_range)
            ):
                previous_df = self._scan(spark, self._folders_of(spark, batch_range))
                self._write(
                    self._compact(previous_df) if self._compact else previous_df,
                    batch_range,
                )
        return self._scan(spark, [self._write(df, range(batch_id, batch_id + 1))])

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        days: Collection[date | None] | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered to batch IDs below `before` and to the given `days`."""
        if before is None:
            before = max(
                (
                    int(name.rpartition("-")[2]) + 1
                    for name in files.list_subfolders(spark, self._path)
                ),
                default=0,
            )
        return self._scan(spark, self._folders_before(spark, before), days)

    def _runs_before(self, batch_id: int) -> list[range]:
        """Return the largest compaction ranges covering all batches before `batch_id`, latest first."""
        batch_ranges, length = [], 1
        while batch_id:
            if batch_id % (length * self.fan_in):
                batch_ranges.append(range(batch_id - length, batch_id))
                batch_id -= length
            else:
                length *= self.fan_in
        return batch_ranges

    def _folder(self, batch_range: range) -> str:
        return f"{self._path}/batches={batch_range[0]}-to-{batch_range[-1]}"

    def _folders_of(self, spark: SparkSession, batch_range: range) -> list[str]:
        """Return the range's folder, or the folders of its subranges if it has not been compacted yet."""
        if files.is_write_complete(spark, self._folder(batch_range)):
            return [self._folder(batch_range)]
        length = len(batch_range) // self.fan_in
        subranges = (
            [range(start, start + length) for start in batch_range[::length]]
            if length
            else []
        )
        return [
            folder
            for subrange in subranges
            for folder in self._folders_of(spark, subrange)
        ]

    def _folders_before(self, spark: SparkSession, batch_id: int) -> list[str]:
        return [
            folder
            for batch_range in self._runs_before(batch_id)
            for folder in self._folders_of(spark, batch_range)
        ]

    def _scan(
        self,
        spark: SparkSession,
        folders: list[str],
        days: Collection[date | None] | None = None,
    ) -> DataFrame:
        if not folders:
            return literal_frame(spark, [], self._schema)
        schema = (
            f"{self._schema}, {_DAY_COLUMN} date, {MONTH_COLUMN} int"
            if self._by_day
            else self._schema
        )
        df = spark.read.schema(schema).option("basePath", self._path).parquet(*folders)
        return (df if days is None else df.where(_build_day_filter(days))).drop(
            "batches", _DAY_COLUMN, MONTH_COLUMN
        )

    def _write(self, df: DataFrame, batch_range: range) -> str:
        spark = df.sparkSession
        folder = self._folder(batch_range)
        output_df = df.to(StructType.fromDDL(self._schema))
        if self._by_day:
            date_columns = {
                _DAY_COLUMN: to_date("invoice_ts"),
                MONTH_COLUMN: month_partition("invoice_ts"),
            }
            output_df = (
                repartition_by_time_range(output_df)
                .withColumns(date_columns)
                .sortWithinPartitions(MONTH_COLUMN, _DAY_COLUMN)
            )
        if not files.exists(spark, folder):
            self._own_folders[folder] = files.make_new_folder(spark, folder)
        writer = output_df.write.mode("overwrite").options(
            partitionOverwriteMode="static",
            **COMPRESSION_OPTIONS,
            **SUCCESS_MARKER_OPTIONS,
        )
        writer.parquet(folder, partitionBy=[MONTH_COLUMN] if self._by_day else None)
        return folder
