"""Skew-tolerant joins for data dominated by a few hot keys, such as guest customers and the domestic market."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ordermill.functions.names import unique_column_name
from ordermill.sources.tables import literal_frame

SAMPLE_FRACTION = 0.01
# A key with fewer sampled rows than this is too small to count as hot, regardless of its share.
_MIN_SAMPLED_ROWS = 20


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: unique_column_name(left, f"_right_{key}") for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_to_core_count(df: DataFrame) -> DataFrame:
    """Coalesce materialized data to one partition per core, for keys too sparse to pre-aggregate in small partitions.

    A cluster may not have all its cores yet, so the target is at least a sixteenth of the shuffle partition count.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark) // 16)
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash that `hot_keys` uses to identify a key."""
    return xxhash64(*keys)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Estimate which keys would fill over half a shuffle partition, mapping each `key_hash` to its share of the rows.

    There are at most two per partition. The estimate only affects partitioning, never results.
    """
    return find_hot_keys_in_sample(
        rows.sample(SAMPLE_FRACTION, seed=0).select(key_hash(keys), lit(1))
    )


def find_hot_keys_in_sample(sample: DataFrame) -> dict[int, float]:
    """Find the `hot_keys` in a sample with two columns: a `key_hash` and its row count."""
    max_hot_keys = 2 * shuffle_partitions(sample.sparkSession)
    totals = (
        sample.toDF("key", "count").rollup("key").agg(F.sum("count").alias("count"))
    )
    counts = dict(
        totals.orderBy(desc("count"), "key").limit(max_hot_keys + 1).collect()
    )
    total = counts.pop(None, 0)
    return {
        key: count / total
        for key, count in counts.items()
        if count >= max(total / max_hot_keys, _MIN_SAMPLED_ROWS)
    }


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def fits_broadcast(table: DataFrame) -> bool:
    """Measure the uncompressed table against `spark.sql.autoBroadcastJoinThreshold`."""
    limit = _broadcast_limit(table.sparkSession)
    if limit <= 0:
        return False
    row_bytes = lit(8 * (len(table.columns) + 1))
    for field in table.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_key_shares: Mapping[int, float],
    how: str = "inner",
) -> DataFrame:
    """Run a null-safe shuffle join, salting each of the `hot_keys` in proportion to its share of the rows.

    Only the `table` rows that match hot keys are replicated. A row's salt comes from its input partition ID, which
    is stable across task retries and also spreads identical rows.
    """
    if not hot_key_shares:
        return null_safe_join(rows, table, keys, how)
    total_buckets = 4 * shuffle_partitions(rows.sparkSession)
    bucket_counts = [
        (key, round(share * total_buckets)) for key, share in hot_key_shares.items()
    ]
    hash_col, buckets_col, salt_col = (
        unique_column_name(rows, name) for name in ("_hot_key", "_ways", "_salt")
    )
    buckets_by_key = broadcast(
        literal_frame(
            rows.sparkSession, bucket_counts, f"{hash_col} bigint, {buckets_col} int"
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(buckets_by_key, key_hash(keys) == col(hash_col), "left")
        return joined.withColumn(salt_col, salt).drop(hash_col, buckets_col)

    n_buckets = coalesce(buckets_col, lit(1))
    salted_rows = add_salt(rows, spark_partition_id() % n_buckets)
    replicated_table = add_salt(table, explode(sequence(lit(0), n_buckets - 1)))
    return null_safe_join(salted_rows, replicated_table, [*keys, salt_col], how).drop(
        salt_col
    )


def prepare_lookup(
    table: DataFrame, keys: Sequence[str], like: DataFrame, how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that joins rows with a key distribution similar to `like` to a `table` with few rows per key.

    Uses a broadcast join if the table's measured size is small enough, and a salted join otherwise.
    Choosing the strategy scans `table` and `like` once more, so they should be materialized or cheap to compute.
    The join is null-safe, and the join keys must have the same types in all DataFrames.
    """
    if fits_broadcast(table):
        return lambda rows: null_safe_join(rows, broadcast(table), keys, how)
    hot_key_shares = hot_keys(like, keys)
    return lambda rows: salted_join(rows, table, keys, hot_key_shares, how)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `table` with few rows per key; see `prepare_lookup`."""
    return prepare_lookup(table, keys, rows, how)(rows)
