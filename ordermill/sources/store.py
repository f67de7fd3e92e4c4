"""Versioned Parquet tables under one root folder, with atomic multi-table commits.

Data is only ever written to new version folders. A small catalog lists the folders that make up each table, and
writing it commits the change. As a result, a failed job leaves all tables unchanged, readers get snapshot
isolation, and an update writes only the affected month partitions, once. Concurrent writers are not supported.
"""

import copy
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, month, year
from pyspark.sql.types import StructType

from ordermill.session import with_settings
from ordermill.sources import files
from ordermill.sources.tables import (
    COMPRESSION_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    MissingTableError,
    literal_frame,
)

# Partition columns, and the month partition value for rows with no date.
MONTH_COLUMN = "invoice_month"
SECTION_COLUMN = "table"
UNDATED_PARTITION = 0

_VERSION = "version"
# A default-sized input split holds at most 32 files, each from one month. Above this limit, Spark falls back to sorting.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


def month_partition(timestamp_col: Column | str) -> Column:
    """Return the month partition value as yyyymm, or `UNDATED_PARTITION` for a null timestamp."""
    return coalesce(
        year(timestamp_col) * 100 + month(timestamp_col), lit(UNDATED_PARTITION)
    )


def collect_month_partitions(
    df: DataFrame, timestamp_col: Column | str = "invoice_ts"
) -> list[int]:
    """Return the DataFrame's distinct month partition values, sorted."""
    return sorted(
        row[0] for row in df.select(month_partition(timestamp_col)).distinct().collect()
    )


def month_of(folder: str) -> int:
    """Parse the month from a partition folder path."""
    return int(folder.rpartition(f"{MONTH_COLUMN}=")[2])


def run_concurrently(
    spark: SparkSession, action: Callable[[str], object], names: Iterable[str]
) -> None:
    """Run a Spark action for each name concurrently, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        ]
    for future in futures:
        future.result()


@dataclass(frozen=True)
class Table:
    """Storage layout of a table.

    Attributes:
        path: Folder containing the table's versions, relative to the store root.
        schema: DDL schema string.
        by_month: Whether the table is partitioned by the month of `invoice_ts`. Data is not repartitioned on
            write, so each task should hold few months.
        has_sections: Whether `SECTION_COLUMN` partitions the table into sub-tables that are always written together.
        section_of: Name of the parent table, if this table is a section. Sections are read-only.
    """

    path: str
    schema: str
    by_month: bool = False
    has_sections: bool = False
    section_of: str | None = None


class TableStore:
    """Reads and writes named, versioned tables under a root folder."""

    def __init__(
        self, spark: SparkSession, root: str, tables: Mapping[str, Table]
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables = tables
        self._pinned: dict | None = None
        self._is_draft = False
        self._own_folders: dict[str, Callable[[], object]] = {}

    def snapshot(self) -> Self:
        """Return a point-in-time view of the store that is unaffected by later commits."""
        pinned = copy.copy(self)
        pinned._pinned, pinned._is_draft = {
            key: copy.copy(value) for key, value in self._catalog().items()
        }, False
        return pinned

    @contextmanager
    def change(self) -> Iterator[Self]:
        """Open a transaction that reads its own writes and commits them atomically if the block succeeds."""
        if self._is_draft:
            yield self
            return
        txn = self.snapshot()
        txn._is_draft = True
        yield txn
        self._publish(txn._catalog())

    def has(self, name: str) -> bool:
        """Return whether the table is in the catalog and all its version folders have a `_SUCCESS` marker."""
        snapshot = self.snapshot()
        versions = snapshot._versions(name) if snapshot._is_listed(name) else None
        return versions is not None and all(
            files.is_write_complete(self.spark, version) for version in versions
        )

    def folders(self, name: str) -> list[str]:
        """Return the table's data folders, relative to its base path. Their contents are immutable."""
        if not self._is_listed(name):
            raise MissingTableError(f"Table {name} has not been built at {self.root}")
        if parent_table := self._tables[name].section_of:
            return [
                folder
                for folder in self.folders(parent_table)
                if f"/{SECTION_COLUMN}={name}/" in folder
            ]
        return self._catalog()["tables"][name]

    def read(
        self, name: str, months: Collection[int] | None = None, keep_month: bool = False
    ) -> DataFrame:
        """Read a table, optionally restricted to the given `month_partition` values."""
        table = self._tables[name]
        base_path = self._home(name)
        schema = (
            f"{table.schema}, {MONTH_COLUMN} int" if table.by_month else table.schema
        )
        paths = [
            f"{base_path}/{folder}"
            for folder in self.folders(name)
            if months is None or month_of(folder) in months
        ]
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*paths) if paths else literal_frame(self.spark, [], schema)
        return df.select(
            *(
                column
                for column in StructType.fromDDL(schema).names
                if keep_month or column != MONTH_COLUMN
            )
        )

    def read_to_copy(
        self, name: str, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read rows that will be written to another month-partitioned table without a shuffle.

        Enables concurrent output writers, so each task keeps one file open per month. Otherwise the task would first
        sort its whole split by month, which takes over ten times the split's size in memory and spills on large splits.
        """
        source = self.snapshot()
        source.spark = with_settings(self.spark, _CONCURRENT_WRITER_SETTINGS)
        return source.read(name, months)

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return literal_frame(self.spark, [], self._tables[name].schema)

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it has never been written."""
        return self.read(name) if self._is_listed(name) else self.empty(name)

    def replace(
        self,
        dfs_by_table: Mapping[str, DataFrame],
        months: Collection[int] | None = None,
    ) -> None:
        """Overwrite tables atomically. The new data may be derived from the tables being overwritten.

        If `months` is given, month-partitioned tables have only those partitions overwritten.
        """
        with self.change() as txn:

            def write_table(name: str) -> None:
                folders = txn._write(name, dfs_by_table[name])
                if months is not None and self._tables[name].by_month:
                    if unexpected_months := set(map(month_of, folders)).difference(
                        months
                    ):
                        raise ValueError(
                            f"Rows for {name} lie in months that are not being replaced: {sorted(unexpected_months)}"
                        )
                    folders += [
                        folder
                        for folder in txn.folders(name)
                        if month_of(folder) not in months
                    ]
                txn._catalog()["tables"][name] = folders

            run_concurrently(self.spark, write_table, dfs_by_table)

    def clear(self, name: str) -> None:
        """Truncate a table."""
        with self.change() as txn:
            txn._catalog()["tables"][name] = []

    def remember(self, key: str, value: Any) -> None:
        """Store a small JSON metadata value in the catalog, where it is committed atomically with the tables."""
        with self.change() as txn:
            txn._catalog()["notes"][key] = value

    def recall(self, key: str, default: Any = None) -> Any:
        """Return the metadata value stored by `remember`, or `default` if the key is not set."""
        return self._catalog()["notes"].get(key, default)

    def unused_folders(self) -> list[str]:
        """Return the version folders that are no longer referenced. They can be deleted once no job is using them."""
        base_paths = {self._home(name) for name in self._tables}
        all_versions = {
            f"{path}/{version}"
            for path in base_paths
            for version in files.list_subfolders(self.spark, path)
        }
        return sorted(all_versions - self._versions_in_use())

    def remove_own_unused_folders(self) -> None:
        """Delete the `unused_folders` written by this instance, so they do not accumulate in a long-running job."""
        for folder in self._own_folders.keys() - self._versions_in_use():
            self._own_folders.pop(folder)()

    def _home(self, name: str) -> str:
        return f"{self.root}/{self._tables[name].path}"

    def _is_listed(self, name: str) -> bool:
        return (self._tables[name].section_of or name) in self._catalog()["tables"]

    def _versions(self, name: str, folders: Iterable[str] | None = None) -> set[str]:
        data_folders = self.folders(name) if folders is None else folders
        return {
            f"{self._home(name)}/{folder.partition('/')[0]}" for folder in data_folders
        }

    def _versions_in_use(self) -> set[str]:
        entries = (
            entry
            for catalog in self._stored_catalogs()
            for entry in catalog["tables"].items()
        )
        return {
            version
            for name, folders in entries
            for version in self._versions(name, folders)
        }

    def _catalog_path(self, catalog_version: int) -> str:
        """Return the catalog path. Two files alternate, so an interrupted write leaves the previous catalog intact."""
        return f"{self.root}/catalog/{catalog_version % 2}.json"

    def _stored_catalogs(self) -> list[dict]:
        """Return the previous and current catalogs, in that order."""
        paths = map(self._catalog_path, (0, 1))
        catalogs = (
            files.read_json_metadata(
                self.spark, path, {"number": 0, "tables": {}, "notes": {}}
            )
            for path in paths
        )
        return sorted(catalogs, key=lambda catalog: catalog["number"])

    def _catalog(self) -> dict:
        return self._pinned or self._stored_catalogs()[-1]

    def _publish(self, catalog: dict) -> None:
        current = self._stored_catalogs()[-1]
        if current["number"] != catalog["number"]:
            raise RuntimeError(
                f"Another job changed the tables at {self.root} in the meantime"
            )
        if catalog != current:
            next_version = catalog["number"] + 1
            files.write_note(
                self.spark,
                self._catalog_path(next_version),
                catalog | {"number": next_version},
            )

    def _write(self, name: str, df: DataFrame) -> list[str]:
        table = self._tables[name]
        if table.section_of:
            raise ValueError(f"Table {name} is written as part of {table.section_of}")
        df = df.to(StructType.fromDDL(table.schema))
        partition_cols = [SECTION_COLUMN] if table.has_sections else []
        if table.by_month:
            df = df.withColumn(MONTH_COLUMN, month_partition("invoice_ts"))
            partition_cols.append(MONTH_COLUMN)
        base_path, folders = self._home(name), [f"{_VERSION}=v{uuid.uuid4().hex}"]
        path = f"{base_path}/{folders[0]}"
        self._own_folders[path] = files.make_new_folder(self.spark, path)
        df.write.mode("append").options(
            **COMPRESSION_OPTIONS, **SUCCESS_MARKER_OPTIONS
        ).parquet(path, partitionBy=partition_cols or None)
        for _ in partition_cols:
            folders = [
                f"{parent}/{child}"
                for parent in folders
                for child in files.list_subfolders(self.spark, f"{base_path}/{parent}")
            ]
        return folders
