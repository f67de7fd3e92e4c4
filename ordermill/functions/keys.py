"""Hash keys derived from a row's own columns, so building a fact table requires no join."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    md5,
    octet_length,
    unhex,
    when,
)

# Used to serialise key fields before hashing.
KEY_SEPARATOR = "-"
NULL_MARKER = "_null_"

_DIGEST_BYTES = 16


def key_text(column: str) -> Column:
    """Cast the column to a string, replacing null with `NULL_MARKER`."""
    return coalesce(col(column).cast("string"), lit(NULL_MARKER))


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 digest of the concatenated columns, deterministic across runs and clusters."""
    return md5(concat_ws(KEY_SEPARATOR, *map(key_text, columns)))


def pack_key(key: Column) -> Column:
    """Encode a string key as binary without collisions. This halves the shuffle size of a `surrogate_key`."""
    num_bytes = octet_length(key)
    digest = unhex(key)
    is_hex_digest = (num_bytes == 2 * _DIGEST_BYTES) & (lower(F.hex(digest)) == key)
    padded_key = when(num_bytes < _DIGEST_BYTES, key).otherwise(concat(key, lit(" ")))
    return when(is_hex_digest, digest).otherwise(padded_key.cast("binary"))
