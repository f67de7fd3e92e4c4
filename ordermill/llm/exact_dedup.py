"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

Documents are first grouped by hash alone. Only texts that share a hash are reread and compared. Partial aggregation
combines identical texts, so even a text with millions of duplicates is shuffled once per input partition.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    md5,
    octet_length,
    translate,
    unhex,
    when,
)

from ordermill.functions.names import unique_column_name
from ordermill.operators.joins import lookup
from ordermill.operators.sieves import apply_bloom_filter, bloom_anti_join
from ordermill.sources.scratch import materialize, materialize_with_cleanup

_KEEP_STRATEGIES = {"smallest": F.min, "largest": F.max}


def md5_bytes(text: Column) -> Column:
    """Return the binary MD5 digest, the default content hash. The byte comparison makes forged collisions harmless."""
    return unhex(md5(text))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def mark_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Annotate each row with its duplicate group's `keep_id` and `group_size` and a `kept` flag, dropping the text.

    Null text is treated as empty, and texts are compared in full regardless of length. Duplicate rows each count
    toward `group_size` and get the same result. A null id is kept only if all ids in its group are null. The three
    output columns are overwritten if present, and other columns pass through. Empty input produces an empty result.

    Args:
        keep: Which id to keep in each group, "smallest" or "largest".
        content_hash: Hash function for the text. It does not affect the result; a weak one only adds comparisons.
    """
    if keep not in _KEEP_STRATEGIES:
        raise ValueError(f"keep must be one of {list(_KEEP_STRATEGIES)}, not {keep!r}")
    hash_col = unique_column_name(docs, "content_hash")
    filled = docs.drop("keep_id", "group_size", "kept").withColumn(
        text_col, coalesce(text_col, lit(""))
    )
    hashed = filled.withColumn(hash_col, content_hash(col(text_col)))

    def find_duplicate_hashes(df: DataFrame) -> DataFrame:
        return df.groupBy(hash_col).count().where("count > 1").select(hash_col)

    fingerprints = materialize(hashed.drop(text_col))
    candidates = apply_bloom_filter(
        hashed,
        apply_bloom_filter(fingerprints, find_duplicate_hashes(fingerprints), hash_col),
        id_col,
    )
    text_groups = candidates.groupBy(hash_col, text_col).agg(
        _KEEP_STRATEGIES[keep](id_col).alias("keep_id"), count("*").alias("group_size")
    )
    groups = materialize(text_groups.drop(text_col))
    collisions = find_duplicate_hashes(groups)
    if collisions.isEmpty():
        marked = lookup(fingerprints, groups, [hash_col], "left")
    else:
        joined_by_hash = lookup(
            lookup(fingerprints, collisions, [hash_col], "left_anti"),
            groups,
            [hash_col],
            "left",
        )
        colliding_docs, colliding_groups = (
            lookup(df, collisions, [hash_col], "left_semi")
            for df in (hashed, text_groups)
        )
        joined_by_text = lookup(
            materialize(colliding_docs),
            materialize(colliding_groups),
            [hash_col, text_col],
        )
        marked = joined_by_hash.unionByName(joined_by_text.drop(text_col))
    keep_id = coalesce("keep_id", id_col)
    group_size = coalesce("group_size", lit(1))
    output_columns = {
        "keep_id": keep_id,
        "group_size": group_size,
        "kept": keep_id.eqNullSafe(col(id_col)),
    }
    return marked.drop(hash_col).withColumns(output_columns)


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop documents whose id is never marked as kept by `mark_exact_duplicates`, preserving all columns.

    Rows are removed by id, so rows with a null id are retained, as are all rows that share a kept id.
    """

    def find_ids_to_drop() -> DataFrame:
        marked = mark_exact_duplicates(
            docs.select(id_col, text_col), keep, id_col, text_col
        )
        return (
            marked.groupBy(id_col).agg(bool_or("kept").alias("kept")).where("not kept")
        )

    return bloom_anti_join(
        docs, materialize_with_cleanup(docs.sparkSession, find_ids_to_drop), id_col
    )
