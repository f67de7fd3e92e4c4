"""Read and write WARC files as a chunked record table, with one row per record id and chunk number.

A payload of any size is split across rows, each with a size-limited `chunk` and the cumulative `running_bytes` and
`running_digest` (base32 SHA-1). The `is_last` row therefore describes the whole payload, records can be
deduplicated without reassembly, and neither the writer nor the reader has to hold a full payload in memory.
"""

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    isnull,
    lit,
    md5,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from ordermill.llm.groups import with_group_totals
from ordermill.llm.tasks import Batches, block_slices, map_records
from ordermill.llm.warc_format import (
    CorruptArchiveError,
    iter_chunk_rows,
    read_records,
    write_record,
)
from ordermill.operators.joins import lookup
from ordermill.sources import files
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.task_files import create_file, open_file

CHUNK_BYTES = 64 << 10

_CHUNK_SCHEMA = """
    record_id string, page_id long, url string, chunk_no long, is_last boolean, chunk binary,
    running_bytes long, running_digest string, sha256 binary
"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(*cols: Column) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries."""
    digest = md5(to_json(array(*(col.cast("string") for col in cols))))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def chunk_pages(
    pages: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Convert pages to a chunked record table. Payloads may be binary or text, which is encoded as UTF-8.

    A null or empty payload produces one empty chunk, and a large payload spans multiple chunks. The id and URL
    are nullable. Rows with the same id, URL and payload share a record id and so become one record. Other columns
    are ignored regardless of name. Empty input produces an empty result.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")

    def split_payloads(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            page_payloads = zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"], strict=True
            )
            for page, content in {
                page["record_id"]: (page, cell.as_buffer())
                for page, cell in page_payloads
            }.values():
                yield from (
                    page | row
                    for row in iter_chunk_rows(
                        pa.BufferReader(content), content.size, chunk_bytes
                    )
                )

    page_id = F.col(id_col).cast("long")
    url = F.col(url_col)
    payload = coalesce(F.col(payload_col).cast("binary"), lit(b""))
    record_id = _record_id(page_id, url, xxhash64(payload))
    records = pages.select(record_id, page_id, url, payload).toDF(
        "record_id", "page_id", "url", "payload"
    )
    return map_records(records, split_payloads, _CHUNK_SCHEMA)


def _target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _iter_payload_chunks(header_row: dict, rows: Iterable[dict]) -> Iterator[bytes]:
    """Yield a record's deduplicated chunks, validating their cumulative length against `running_bytes`."""
    bytes_read = 0
    for _, (row, *_) in groupby(rows, itemgetter("chunk_no")):
        bytes_read += len(row["chunk"])
        if bytes_read != row["running_bytes"]:
            raise CorruptArchiveError(
                f"Record {header_row['record_id']} lacks a chunk before number {row['chunk_no']}"
            )
        yield row["chunk"]


def _write_page(
    archive: pa.NativeFile, rows: Iterator[dict], date: str, content_type: str
) -> None:
    """Write one WARC record from its header row and chunk rows."""
    header_row = next(rows)
    original = header_row["original"]
    length = header_row["running_bytes"]
    if original is None:
        raise CorruptArchiveError(
            f"Record {header_row['record_id']} lacks its last chunk"
        )
    is_original = original["record_id"] == header_row["record_id"]
    headers = {
        "WARC-Type": "response" if is_original else "revisit",
        "WARC-Record-ID": header_row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(header_row["url"]),
        "WARC-Page-ID": header_row["page_id"],
        "WARC-Payload-Digest": f"sha1:{header_row['running_digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {length}\r\n\r\n".encode()
    if is_original:
        chunks = _iter_payload_chunks(
            header_row, (row for row in rows if row["chunk_no"] is not None)
        )
        write_record(
            archive, headers, chain([http_headers], chunks), len(http_headers) + length
        )
    else:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        write_record(
            archive, headers | revisit_headers, [http_headers], len(http_headers)
        )


def _build_record_headers(chunks: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one header row per record, with `original` identifying the record that will store its payload."""
    header_cols = (
        "record_id",
        "page_id",
        "url",
        "running_bytes",
        "running_digest",
        "sha256",
    )
    records = materialize(chunks.where("is_last").select(*header_cols))
    record_ref = struct(
        isnull("page_id").alias("lacks_id"), "page_id", "record_id", "url"
    )
    headers = with_group_totals(
        records, ["sha256"], "record_id", original=(F.min, record_ref)
    )
    original = when(
        F.col("running_bytes") >= min_revisit_bytes, F.col("original")
    ).otherwise(record_ref)
    return headers.withColumn("original", original).drop("sha256")


def write_warc(
    chunks: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    content_type: str = "text/html; charset=utf-8",
) -> None:
    """Write a chunked record table to a new folder as gzipped WARC files, one per shuffle partition.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the record with the smallest page id
    (nulls last, ties broken by record id) is written as a response and the rest as revisits. Payloads are compared
    by SHA-256 because SHA-1 has known collisions. A null URL is written as "about:blank", and whitespace and
    non-ASCII characters in URLs are percent-encoded. A record with a missing chunk fails the job. A `_SUCCESS`
    marker is written on completion, and is the only file if the input is empty.
    """
    spark = chunks.sparkSession
    files.make_new_folder(spark, folder)
    folder_uri = files.qualify_path(spark, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Iterator[dict]:
        blocks = (
            batch[block] for batch in batches for block in block_slices(batch["chunk"])
        )
        rows = (row for block in blocks for row in block.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        info_id = f"<{uuid.uuid3(uuid.NAMESPACE_URL, f'{folder_uri}/{name}').urn}>"
        info_headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": info_id,
            "WARC-Date": date,
            "WARC-Filename": name,
        }
        info_body = b"software: ordermill\r\nformat: WARC File Format 1.1\r\n"
        with create_file(f"{folder_uri}/{name}") as archive:
            write_record(
                archive,
                info_headers | {"Content-Type": "application/warc-fields"},
                [info_body],
                len(info_body),
            )
            for _, record_rows in groupby(
                chain([first_row], rows), itemgetter("record_id")
            ):
                _write_page(archive, record_rows, date, content_type)
        yield {"archive": name}

    with scratch_scope():
        bodies = chunks.select("record_id", "chunk_no", "chunk", "running_bytes")
        parts = _build_record_headers(chunks, min_revisit_bytes).unionByName(
            bodies, allowMissingColumns=True
        )
        sorted_parts = parts.repartition("record_id").sortWithinPartitions(
            "record_id", asc_nulls_first("chunk_no")
        )
        map_records(sorted_parts, write_partition, "archive string").write.format(
            "noop"
        ).mode("append").save()
    files.write_bytes(spark, f"{folder}/_SUCCESS", b"")


def read_warc(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files, of any size, into a chunked record table.

    Each row also has a `record_type`. Revisit records have an empty payload, and `refers_to` holds the original
    record's id. A corrupt archive fails the job instead of silently dropping records.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")

    def read_partition(batches: Batches) -> Iterator[dict]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as file:
                archive = (
                    gzip.GzipFile(fileobj=file, mode="rb")
                    if path.endswith(".gz")
                    else io.BufferedReader(file)
                )
                for headers, row in read_records(archive, chunk_bytes):
                    yield row | {
                        "record_id": headers.get("warc-record-id"),
                        "page_id": (
                            int(headers["warc-page-id"])
                            if "warc-page-id" in headers
                            else None
                        ),
                        "url": headers.get("warc-target-uri"),
                        "record_type": headers.get("warc-type"),
                        "refers_to": headers.get("warc-refers-to"),
                    }

    # Use binaryFile only to list the paths, which Spark distributes across tasks by file size.
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    return map_records(
        archives,
        read_partition,
        f"{_CHUNK_SCHEMA}, record_type string, refers_to string",
    )


def describe_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record from `read_warc`, with the size and digest of its full payload.

    A revisit takes its size and digest from the original response, whose page id is returned in `refers_to`.
    All three are null if that response is missing.
    """
    is_page = F.col("is_last") & F.col("record_type").isin("response", "revisit")
    records = materialize(chunks.where(is_page).drop("chunk", "sha256"))
    is_revisit = F.col("record_type") == "revisit"
    payloads = records.where(~is_revisit).select(
        "record_id", "page_id", "running_bytes", "running_digest"
    )
    response_id = when(is_revisit, F.col("refers_to")).otherwise(F.col("record_id"))
    pages = records.select("page_id", "url", "record_type", response_id.alias("holder"))
    joined = lookup(
        pages,
        payloads.toDF("holder", "holder_page", "payload_bytes", "payload_digest"),
        ["holder"],
        "left",
    )
    refers_to = when(is_revisit, F.col("holder_page")).alias("refers_to")
    return joined.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to, "url"
    )
