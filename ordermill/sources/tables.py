"""Read and write Parquet tables by name. Each table is a file or folder at `<folder>/<name>.parquet`."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.sources import files
from ordermill.sources.schemas import SCHEMAS, column_names

# Always write the `_SUCCESS` marker that `files.is_write_complete` checks for, even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Hex keys make up most of a stored row. Zstandard halves their size, while Snappy does not compress them.
# The default 1 MB dictionary fills up at about 30,000 products, after which keys and names fall back to plain encoding.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(16 << 20),
}


class MissingTableError(FileNotFoundError):
    """Raised when a table does not exist or its write did not complete."""


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table under a folder."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def _existing_path(spark: SparkSession, folder: str, name: str) -> str:
    path = table_path(folder, name)
    if not files.exists(spark, path):
        raise MissingTableError(f"There is no table {name} at {path}")
    return path


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(_existing_path(spark, folder, name))
        .select(*column_names(name))
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, oldest file first, using its declared schema.

    Each micro-batch is limited to `files_per_batch` files if set, otherwise to `bytes_per_batch`, which defaults
    to 64 MB per cluster core. A micro-batch always includes at least one file.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            bytes_per_batch or spark.sparkContext.defaultParallelism << 26,
        )
    # The file source only accepts a single file as a glob pattern, so wrap the last character in brackets.
    return reader.parquet(
        re.sub(r"(.)\Z", r"[\1]", _existing_path(spark, folder, name))
    )


def overwrite_table(
    df: DataFrame, folder: str, name: str, compression: str = "snappy"
) -> DataFrame:
    """Overwrite the named table under a folder, and read it back."""
    path = table_path(folder, name)
    df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by `overwrite_table`, using the schema stored in its files."""
    return spark.read.parquet(_existing_path(spark, folder, name))


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def save_json(report: DataFrame, path: str) -> DataFrame:
    """Overwrite a report as JSON Lines, in as few files as its size allows, and read it back."""
    options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    report.hint("rebalance").write.mode("overwrite").options(
        **options, **SUCCESS_MARKER_OPTIONS
    ).json(path)
    return report.sparkSession.read.schema(report.schema).options(**options).json(path)
