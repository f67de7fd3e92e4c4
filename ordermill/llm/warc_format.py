"""Streaming reader and writer for WARC 1.1 records. At most one payload chunk is held in memory at a time."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, count
from typing import BinaryIO

_MAX_HEADER_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a record is malformed, is truncated, or does not match its digest."""


def iter_chunk_rows(payload: BinaryIO, length: int, chunk_bytes: int) -> Iterator[dict]:
    """Read `length` bytes as numbered chunks, each with the payload's running size and digests.

    An empty payload yields one empty chunk. Only the last chunk has the SHA-256.
    """
    sha1 = hashlib.sha1()
    sha256 = hashlib.sha256()
    bytes_read = 0
    for chunk_no in count():
        read_size = min(chunk_bytes, length - bytes_read)
        chunk = payload.read(read_size)
        if len(chunk) < read_size:
            raise CorruptArchiveError("A payload ends before its stated length")
        sha1.update(chunk)
        sha256.update(chunk)
        bytes_read += read_size
        yield {
            "chunk_no": chunk_no,
            "is_last": bytes_read == length,
            "chunk": chunk,
            "running_bytes": bytes_read,
            "running_digest": base64.b32encode(sha1.digest()).decode(),
            "sha256": sha256.digest() if bytes_read == length else None,
        }
        if bytes_read == length:
            return


def write_record(
    archive: BinaryIO,
    headers: Mapping[str, object],
    block: Iterable[bytes],
    length: int,
) -> None:
    """Append a record as a separate gzip member. Headers whose value is None are omitted."""
    fields = {**headers, "Content-Length": length}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(level=3, wbits=31)
    for part in chain(
        [f"WARC/1.1\r\n{header_text}\r\n".encode()], block, [b"\r\n\r\n"]
    ):
        archive.write(compressor.compress(part))
    archive.write(compressor.flush())


def _read_headers(archive: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Parse headers up to an empty line or `limit` bytes; return them by lowercase name, with the byte count."""
    fields, name, bytes_read = {}, "", 0
    while bytes_read < limit:
        line = archive.readline(min(limit, _MAX_HEADER_BYTES) - bytes_read)
        if not line:
            raise CorruptArchiveError("A header is cut off or too long")
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip("\r\n"):
            break
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            raw_name, _, value = text.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields, bytes_read


def read_records(
    archive: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], dict]]:
    """Yield `(headers, row)` for each payload chunk of every record; see `iter_chunk_rows`.

    The payload of an HTTP message is its body as stored, without decoding. A declared base32 SHA-1 digest is
    verified, unless the record is marked as not containing the full payload.
    """
    while first_line := archive.readline(_MAX_HEADER_BYTES):
        if not first_line.strip():
            continue
        if not first_line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record starts with {first_line[:20]!r}")
        headers, _ = _read_headers(archive, _MAX_HEADER_BYTES + 1)
        if not headers.get("content-length", "").isdigit():
            raise CorruptArchiveError("A record has no length")
        length = int(headers["content-length"])
        http_headers = {}
        if headers.get("content-type", "").startswith("application/http"):
            http_headers, http_header_bytes = _read_headers(archive, length)
            length -= http_header_bytes
        algorithm, _, expected = (
            headers.get("warc-payload-digest", "").upper().partition(":")
        )
        is_partial = headers.get("warc-type") == "revisit" or {
            "warc-truncated",
            "warc-segment-number",
        } & set(headers)
        should_verify = algorithm == "SHA1" and len(expected) == 32 and not is_partial
        for row in iter_chunk_rows(archive, length, chunk_bytes):
            mismatch = (
                row["is_last"]
                and row["running_digest"] != expected
                and "transfer-encoding" not in http_headers
            )
            if should_verify and mismatch:
                raise CorruptArchiveError(
                    f"The payload of {headers.get('warc-record-id')} does not match its digest"
                )
            yield headers, row
