"""Bloom filter joins: filter wide rows against a key set of any size, shuffling only the candidate matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ordermill.functions.names import unique_column_name
from ordermill.operators.joins import null_safe_join

# Maximum rows (two longs each) in a broadcast Bloom filter. False positives stay rare up to about ten million keys.
SIEVE_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into candidate matches and definite non-matches using a blocked Bloom filter built from `keys_df`."""
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(SIEVE_WORDS))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    ]
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    index_col = unique_column_name(df, "sieve_word")
    bits_col = unique_column_name(df, "sieve_bits")
    bloom_df = keys_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    joined_df = df.join(broadcast(bloom_df), word_index == col(index_col), "left")
    may_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.where(may_match).drop(index_col, bits_col), joined_df.where(
        ~may_match
    ).drop(index_col, bits_col)


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose `key` is in `keys_df`, plus false positives, without shuffling `df`. Key types must match."""
    return split_by_bloom_filter(df, keys_df, key)[0]


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Anti join on `key`, shuffling only the rows that pass the Bloom filter. Both sides are read twice."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, key)
    return unmatched_df.unionByName(
        candidates_df.join(keys_df.select(key), key, "left_anti")
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Null-safe semi join that shuffles only rows passing a Bloom filter on the first key. Reads `keys_df` twice."""
    return null_safe_join(
        apply_bloom_filter(df, keys_df, keys[0]), keys_df.select(*keys), keys, "semi"
    )
