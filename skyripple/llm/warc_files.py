"""Read and write WARC 1.1 files as DataFrames.

Each record is a row with the header columns in `HEADERS` and a `payload`, the HTTP response body.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from skyripple.llm.texts import SLICE_BYTES, SLICE_ROWS, slice_batches_by_bytes
from skyripple.session import checkpoint, repartition_for_compute
from skyripple.sources.files import (
    arrow_path,
    find_files,
    resolve_hadoop_path,
    whole_file,
)

# Maps each column name to its WARC header field.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(HEADERS, pa.string())
    | {
        "page_id": pa.int64(),
        "payload": pa.binary(),
        "intact": pa.bool_(),
        "file": pa.string(),
    }
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[ \t]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_HEX_SHA1 = re.compile("[0-9A-F]{40}")
_INTEGER = re.compile("-?[0-9]{1,19}")
_GZIP_WBITS = 31


def _sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _encode_record(record: dict) -> bytes:
    """Serialize a record, regenerating lengths and digests. Revisits have HTTP headers, no body."""
    block = _HTTP_HEADER_TEMPLATE % record["payload_bytes"] + (record["payload"] or b"")
    values = record | {
        "payload_digest": f"sha1:{base64.b32encode(record['sha1']).decode()}"
    }
    lines = ["WARC/1.1"]
    for column, name in HEADERS.items():
        if values.get(column) is not None:
            value = _UNSAFE_HEADER_CHARS.sub(
                lambda m: f"%{ord(m[0]):02X}", str(values[column])
            )
            lines.append(f"{name}: {value}")
    lines += [
        f"WARC-Block-Digest: sha1:{_sha1_base32(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return b"%b\r\n\r\n%b\r\n\r\n" % ("\r\n".join(lines).encode(), block)


def write_warc(
    records: DataFrame, output_dir: str, compression_level: int = 1
) -> DataFrame:
    """Write one `.warc.gz` per partition, and return each `file` with its number of `records`.

    `output_dir` must be new or empty. Besides the header columns, rows need `payload`,
    `payload_bytes` and the payload's binary `sha1`. Each record is a separate gzip member. Spaces
    and control characters in header values are percent-encoded. A file gets its final name only
    once fully written, so task retries are safe.
    """
    fs, path = resolve_hadoop_path(records.sparkSession, output_dir)
    if fs.exists(path) and len(fs.listStatus(path)):
        raise FileExistsError(f"{output_dir} is not empty")
    fs.mkdirs(path)
    uri = path.toString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches_by_bytes(batches, "payload")
            for row in batch.to_pylist()
        )
        first = next(rows, None)
        if first is None:
            return
        name = f"archive-{TaskContext.get().partitionId():06d}.warc.gz"
        with whole_file(f"{uri}/{name}") as file:
            for count, record in enumerate(chain([first], rows), start=1):
                file.write(
                    zlib.compress(
                        _encode_record(record), compression_level, _GZIP_WBITS
                    )
                )
        yield pa.record_batch({"file": [name], "records": [count]})

    return checkpoint(records.mapInArrow(write_partition, "file string, records long"))


def _read_header_fields(stream: io.BufferedReader) -> dict[str, str]:
    """Read header fields up to the next blank line. Indented lines continue the previous field."""
    fields, name = {}, None
    while line := stream.readline().rstrip().decode(errors="replace"):
        if name and line[0] in " \t":
            value = f"{fields[name]} {line.lstrip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
        fields[name] = value.strip(" \t")
    return fields


def _iter_records(
    stream: io.BufferedReader, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path} has no record where one should start")
        fields = _read_header_fields(stream)
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"{path} ends within a record")
        yield fields, block


def _parse_page_id(value: str | None) -> int | None:
    """Parse the id as a 64-bit integer, or return None; some crawlers put a UUID in this field."""
    is_int64 = value and _INTEGER.fullmatch(value) and -(2**63) <= int(value) < 2**63
    return int(value) if is_int64 else None


def _parse_sha1_digest(value: str | None) -> str | None:
    """Normalize a base32 or hex SHA-1 digest field to base32 without the algorithm prefix."""
    algorithm, _, digest = (value or "").upper().partition(":")
    if _HEX_SHA1.fullmatch(digest):
        digest = base64.b32encode(bytes.fromhex(digest)).decode()
    return digest if algorithm in ("SHA1", "SHA-1") else None


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into headers and body, accepting CRLF or bare LF line endings."""
    separator = _HTTP_HEADER_END.search(block)
    return (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding. A malformed or truncated body is returned unchanged."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(body[size_line.end() : size_line.end() + size])
        offset = size_line.end() + size + len(b"\r\n")
    return body


def _decode_record(fields: dict[str, str], block: bytes) -> dict:
    record = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
    record["page_id"] = _parse_page_id(record["page_id"])
    declared_digest = _parse_sha1_digest(record["payload_digest"])
    if record["record_type"] == "revisit":
        return record | {"payload_digest": declared_digest}
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_headers, body = _split_http(block) if is_http else (b"", block)
    payload = _decode_chunked_body(body) if _CHUNKED.search(http_headers) else body
    digest = _sha1_base32(payload)
    # Some crawlers hash the body while still chunked, and their revisit records use that digest.
    if payload is not body and declared_digest == _sha1_base32(body):
        digest = declared_digest
    is_intact = declared_digest in (None, digest)
    return record | {"payload": payload, "payload_digest": digest, "intact": is_intact}


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the records of all `.warc` and `.warc.gz` files under `input_dir`, streaming each file.

    `payload_digest` is an unprefixed base32 SHA-1 computed from the payload, and `intact` indicates
    whether it matches the header. Revisit records use the digest from their header, or null if it
    is not a SHA-1. Chunked transfer encoding is decoded, but content encodings such as gzip are
    not. Non-integer page ids become null. A malformed file raises an error.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            fs, path = arrow_path(file["uri"])
            with io.BufferedReader(fs.open_input_stream(path), SLICE_BYTES) as stream:
                for fields, block in _iter_records(stream, file["path"]):
                    yield _decode_record(fields, block) | {"file": file["path"]}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in parse_files(batches):
            buffer.append(record)
            buffer_bytes += len(record.get("payload", b""))
            if buffer_bytes >= SLICE_BYTES or len(buffer) >= SLICE_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    archives = find_files(spark, input_dir).where(
        r"path RLIKE '\\.warc(\\.gz)?$' AND size_bytes > 0"
    )
    return repartition_for_compute(archives).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
