"""Helpers for running NumPy code in Spark tasks, in small blocks that keep Python worker memory bounded."""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.shipping import ship_package

# Target block size in bytes or list elements. Values are never split, so an oversized value yields a larger block.
BLOCK_SIZE = 1 << 20
_ROW_OVERHEAD = 128
_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

_partition_caches = []


def cached_between_partitions(make: Callable) -> Callable:
    """Cache a `map_batches` resource across partitions, until the worker runs a `with_computed_column` UDF."""
    _partition_caches.append(cached := lru_cache(maxsize=1)(make))
    return cached


def _clear_partition_caches() -> None:
    for cached in _partition_caches:
        cached.cache_clear()


def _share_allocator() -> None:
    """Switch Arrow to the system allocator so that Arrow and NumPy can reuse each other's freed memory."""
    pa.set_memory_pool(pa.system_memory_pool())


def _prepare_workers(spark: SparkSession, block_size: int = BLOCK_SIZE) -> None:
    """Ship the package to executors and cap the Arrow batch size, unless the session already sets a limit."""
    ship_package(spark)
    if spark.conf.get(_BATCH_LIMIT_CONF, None) is None:
        spark.conf.set(_BATCH_LIMIT_CONF, block_size * 7 // 4)


def block_slices(values: pa.Array, block_size: int = BLOCK_SIZE) -> list[slice]:
    """Return one or more slices that split a string, binary or list array into blocks of about `block_size`."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // block_size)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(values)])
    ]


def release_memory() -> None:
    """Release unused memory to the operating system.

    Allocators retain freed memory, so a reused Spark worker would otherwise stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_computed_column(
    df: DataFrame,
    output_col: str,
    data_type: str,
    kernel: Callable[[pa.Array], pa.Array],
    input_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add or replace `output_col` by applying `kernel` to blocks of `input_col` in an Arrow UDF."""
    _prepare_workers(df.sparkSession, block_size)

    def compute(values: pa.Array) -> pa.Array:
        _share_allocator()
        _clear_partition_caches()
        result = pa.concat_arrays(
            [kernel(values[block]) for block in block_slices(values, block_size)]
        )
        release_memory()
        return result

    return df.withColumn(output_col, arrow_udf(compute, data_type)(input_col))


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `transform` to the Arrow batches of each partition."""
    _prepare_workers(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        _share_allocator()
        release_memory()
        yield from transform(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_records(
    df: DataFrame, transform: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `transform` to each partition and emit the records it yields in batches of about `BLOCK_SIZE` bytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def batch_records(batches: Batches) -> Batches:
        block, size = [], 0
        for record in transform(batches):
            block.append(record)
            size += _ROW_OVERHEAD + sum(
                len(value)
                for value in record.values()
                if isinstance(value, (bytes, str))
            )
            if size >= BLOCK_SIZE:
                yield pa.RecordBatch.from_pylist(block, arrow_schema)
                block, size = [], 0
        yield pa.RecordBatch.from_pylist(block, arrow_schema)

    return map_batches(df, batch_records, schema)
