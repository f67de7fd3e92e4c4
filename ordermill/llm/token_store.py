"""Random-access storage for a tokenized corpus, as a single token stream ordered by document id.

A store is a folder of shard files plus a Parquet `manifest` that records each shard's offset in the stream.
Documents never span shards. A shard contains the magic bytes; the document count, document ids and token offsets
as little-endian int64; and the tokens encoded with `addressable_codes`. The manifest is written last, and readers
ignore any shard that it does not list.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, explode, floor, lit, sequence, xxhash64

from ordermill.llm import addressable_codes
from ordermill.llm.tasks import Batches, map_batches, map_records
from ordermill.llm.tokenizing import (
    TokenPool,
    read_tokenizer_definition,
    iter_token_pools,
)
from ordermill.operators.joins import lookup, shuffle_partitions
from ordermill.sources import files
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.task_files import create_file, open_file

_MAGIC_BYTES = b"DACTOKS1"
_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_docs long, first_doc_id long, last_doc_id long"
_TOKENS_PER_READ = 1 << 18
# Bin size, in tokens, that turns the range join between positions and shards into an equi-join.
_POSITION_RANGE_SIZE = 1 << 22


def _write_shard(path: str, pool: TokenPool) -> None:
    with create_file(path) as shard:
        shard.write(_MAGIC_BYTES)
        shard.write(
            np.concatenate([[len(pool.tokens)], pool.doc_ids, pool.tokens.offsets])
            .astype("<i8")
            .tobytes()
        )
        for part in addressable_codes.encode(pool.tokens.values):
            shard.write(part)


class _Shard:
    """Reader for an open shard file."""

    def __init__(self, file: pa.NativeFile) -> None:
        header = file.read_at(16, 0)
        if not header.startswith(_MAGIC_BYTES):
            raise ValueError("The file is not a token shard")
        self._file = file
        self._n_docs = int.from_bytes(header[8:], "little")
        self.tokens = addressable_codes.CodeReader(
            self._read_exactly, 24 + 16 * self._n_docs
        )

    def _read_exactly(self, n_bytes: int, offset: int) -> bytes:
        data = self._file.read_at(n_bytes, offset)
        if len(data) < n_bytes:
            raise ValueError("A token shard is cut off")
        return data

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's document ids and token offsets."""
        table = np.frombuffer(self._read_exactly(16 * self._n_docs + 8, 16), "<i8")
        return table[: self._n_docs], table[self._n_docs :]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize the documents, append `end_id` to each, and write them to a new folder in ascending id order.

    A null or empty text is stored as just `end_id`. A shard is closed at the first document boundary at or after
    `shard_tokens`, so long documents are never split. Rows with duplicate ids are all stored, ordered by text hash.
    Rows with a null id cannot be ordered and are dropped. Other columns are ignored regardless of name.
    Empty input produces an empty store.
    """
    spark = docs.sparkSession
    definition = read_tokenizer_definition(tokenizer_file)
    files.make_new_folder(spark, folder)
    folder_uri = files.qualify_path(spark, folder)

    def write_partition(batches: Batches) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_index, pool in enumerate(
            iter_token_pools(batches, definition, end_id, shard_tokens)
        ):
            name = f"shard-{partition_id:06d}-{shard_index:05d}.dac"
            n_tokens = len(pool.tokens.values)
            _write_shard(f"{folder_uri}/{name}", pool)
            ids = {
                "first_doc_id": pool.doc_ids[0].as_py(),
                "last_doc_id": pool.doc_ids[-1].as_py(),
            }
            yield {
                "task": partition_id,
                "file": name,
                "start": start,
                "n_tokens": n_tokens,
                "n_docs": len(pool.tokens),
                **ids,
            }
            start += n_tokens

    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    sort_keys = "doc_id", xxhash64("text")
    sorted_texts = (
        texts.dropna(subset="doc_id")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with scratch_scope():
        shards = materialize(
            map_records(sorted_texts, write_partition, f"task int, {_MANIFEST_SCHEMA}")
        )
        # The unpartitioned window processes only one row per task, regardless of the shard count.
        totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
        offsets = totals.select(
            "task",
            (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias(
                "earlier"
            ),
        )
        manifest = shards.join(offsets, "task").withColumn(
            "start", F.col("start") + F.col("earlier")
        )
        manifest.drop("task", "earlier").write.parquet(f"{folder}/manifest")


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return shards.withColumn(
        "file", concat(lit(f"{files.qualify_path(spark, folder)}/"), "file")
    )


def _read_documents(batches: Batches) -> Batches:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with open_file(entry["file"]) as file:
            shard = _Shard(file)
            doc_ids, doc_offsets = shard.documents()
            batch_starts = np.flatnonzero(
                np.diff(doc_offsets[:-1] // _TOKENS_PER_READ, prepend=-1)
            )
            for start, end in pairwise([*batch_starts.tolist(), len(doc_ids)]):
                batch_offsets = doc_offsets[start : end + 1]
                tokens = shard.tokens.read(
                    int(batch_offsets[0]), int(batch_offsets[-1] - batch_offsets[0])
                )
                byte_offsets = pa.py_buffer(
                    (tokens.itemsize * (batch_offsets - batch_offsets[0])).astype(
                        np.int32
                    )
                )
                token_ids = pa.Array.from_buffers(
                    pa.binary(), end - start, [None, byte_offsets, pa.py_buffer(tokens)]
                )
                columns = [
                    doc_ids[start:end],
                    entry["start"] + batch_offsets[:-1],
                    np.diff(batch_offsets),
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `token_ids` (little-endian 32-bit)."""
    shards = _read_manifest(spark, folder).repartitionByRange(
        shuffle_partitions(spark), "start"
    )
    return map_batches(
        shards,
        _read_documents,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _read_positions(batches: Batches) -> Iterator[dict]:
    requests = (row for batch in batches for row in batch.to_pylist())
    for path, shard_requests in groupby(requests, itemgetter("file")):
        with open_file(path) as file:
            tokens = _Shard(file).tokens
            for request in shard_requests:
                (token_id,) = tokens.read(
                    request["position"] - request["start"], 1
                ).tolist()
                yield {"position": request["position"], "token_id": token_id}


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the `token_id` at each `position` in the stream, using a few small reads per position.

    Duplicate positions are preserved. Null and out-of-range positions are dropped.
    """
    position = F.col("position")
    start = F.col("start")
    end = F.col("start") + F.col("n_tokens")
    first_bin, last_bin, position_bin = (
        floor(col / _POSITION_RANGE_SIZE) for col in (start, end - 1, position)
    )
    shards = _read_manifest(positions.sparkSession, folder).withColumn(
        "stretch", explode(sequence(first_bin, last_bin))
    )
    requests = positions.select(position.cast("long"), position_bin.alias("stretch"))
    matched_requests = lookup(requests, shards, ["stretch"]).where(
        (start <= position) & (position < end)
    )
    sorted_requests = matched_requests.select(
        "file", "start", "position"
    ).sortWithinPartitions("position")
    return map_records(sorted_requests, _read_positions, "position long, token_id long")
