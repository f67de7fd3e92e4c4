"""Tests for WARC files: lossless round trips, on-disk format and corrupt input. All test data is synthetic."""

import base64
import gzip
import hashlib
import io
import re
import tracemalloc
from itertools import repeat

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from ordermill.llm import queries
from ordermill.llm.warc import chunk_pages, describe_pages, read_warc, write_warc
from ordermill.llm.warc_format import CorruptArchiveError, read_records, write_record
from ordermill.sources.tables import literal_frame
from ordermill.sources.task_files import create_file
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus

PAGES_SCHEMA = "page_id long, url string, html string"
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_round_trip_as_response_or_revisit_of_lowest_id(
    spark, as_if_large, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, FAKE_RECORD_HEADER] * 2 + ["<p>popular</p>"] * 30
    rows = [
        (100 - i, f"http://example.com/{i} é\r\nInjected: 1", text)
        for i, text in enumerate(texts)
    ]
    payloads = {page_id: (text or "").encode() for page_id, _, text in rows}
    min_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            digest(payload),
            *(("response", None) if min_id == page_id else ("revisit", min_id)),
        )
        for page_id, payload in payloads.items()
        for min_id in [min_id_by_payload[payload]]
    ]
    data_dir = write_corpus(tmp_path, pages=literal_frame(spark, rows, PAGES_SCHEMA))
    assert_same_rows(
        queries.archived_pages(spark, data_dir, str(tmp_path / "my crawl")).drop("url"),
        expected,
    )

    archives = [
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("my crawl/archives/*.warc.gz")
    ]
    assert len(archives) > 1 and all(
        archive.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for archive in archives
    )
    contents = b"".join(archives)
    assert contents.count(b"<p>popular</p>") == 1 and b"\nInjected" not in contents
    assert len(
        set(re.findall(rb"WARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>", contents))
    ) == len(rows) + len(archives)


def test_chunks_have_bounded_size_and_running_digests_and_can_be_rewritten(
    spark, tmp_path
):
    payload = EDGE_CASE_TEXTS[-1].encode()
    pages = literal_frame(
        spark,
        [(1, "http://example.com/", payload)],
        "page_id long, url string, html binary",
    )
    write_warc(chunk_pages(pages, chunk_bytes=999), str(tmp_path / "first"))
    responses = read_warc(spark, str(tmp_path / "first"), chunk_bytes=7777).where(
        "record_type = 'response'"
    )
    write_warc(responses, str(tmp_path / "second"))
    chunks = read_warc(spark, str(tmp_path / "second"), chunk_bytes=5000).where(
        "page_id = 1"
    )
    expected = [
        (
            start // 5000,
            payload[start : start + 5000],
            digest(payload[: start + 5000]),
            start + 5000 >= len(payload),
        )
        for start in range(0, len(payload), 5000)
    ]
    assert_same_rows(
        chunks.select("chunk_no", "chunk", "running_digest", "is_last"), expected
    )


def test_handles_nulls_duplicates_small_payloads_and_column_name_collisions(
    spark, tmp_path
):
    rows = [
        (None, None, "large"),
        (7, "u", "large"),
        (7, "u", "large"),
        (7, "u", "other"),
        (8, "", "s"),
        (9, "u", "s"),
    ]
    pages = literal_frame(spark, rows, PAGES_SCHEMA).withColumns(
        {"record_id": lit(1), "payload": lit(2)}
    )
    write_warc(
        chunk_pages(pages, chunk_bytes=2), str(tmp_path / "out"), min_revisit_bytes=2
    )
    assert_same_rows(
        describe_pages(read_warc(spark, str(tmp_path / "out"))).drop("payload_digest"),
        [
            (None, 5, "revisit", 7, "about:blank"),
            (7, 5, "response", None, "u"),
            (7, 5, "response", None, "u"),
            (8, 1, "response", None, "about:blank"),
            (9, 1, "response", None, "u"),
        ],
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert queries.archived_pages(
        spark, write_corpus(tmp_path, pages=literal_frame(spark, [], PAGES_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize("lost", [1, 2])
def test_record_with_missing_chunk_is_not_written(spark, tmp_path, lost):
    chunks = chunk_pages(
        literal_frame(spark, [(1, "u", "abcdef")], PAGES_SCHEMA), chunk_bytes=2
    )
    with pytest.raises(PythonException, match="lacks"):
        write_warc(chunks.where(col("chunk_no") != lost), str(tmp_path / "out"))
    assert not list((tmp_path / "out").glob("[!.]*"))


def make_external_record(payload=b"hello", length=5):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n file:///a\r\nContent-Length: {length}\r\n"
    return (
        f"{header}WARC-Payload-Digest: sha1:{digest(b'hello')}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def test_reads_uncompressed_archive_from_external_writer(spark, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(make_external_record() * 2)
    chunks = read_warc(spark, str(tmp_path)).select("record_type", "url", "chunk")
    assert_same_rows(chunks, [("resource", "file:///a", b"hello")] * 2)


@pytest.mark.parametrize(
    "damaged",
    [
        make_external_record(b"jello"),
        make_external_record(length=50),
        make_external_record(length=""),
        make_external_record()[:30],
        b"x",
    ],
)
def test_detects_corrupt_archive(damaged):
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(damaged), 4))


def test_large_record_round_trips_with_bounded_memory():
    archive, chunk = io.BytesIO(), bytes(1 << 16)
    tracemalloc.start()
    write_record(
        archive, {"WARC-Type": "resource"}, repeat(chunk, 1000), 1000 * len(chunk)
    )
    archive.seek(0)
    n_bytes = sum(
        len(row["chunk"])
        for _, row in read_records(gzip.GzipFile(fileobj=archive), len(chunk))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 1000 * len(chunk) and peak_bytes < n_bytes / 20


def test_failed_task_leaves_no_visible_file_and_retry_succeeds(tmp_path):
    uri = f"file:{tmp_path}/part.warc"
    with pytest.raises(ConnectionError), create_file(uri) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not list(tmp_path.glob("[!.]*"))
    with create_file(uri) as stream:
        stream.write(b"whole")
    assert (tmp_path / "part.warc").read_bytes() == b"whole"
