"""Split raw recordings, zipped or uncompressed, into record-aligned chunks.

Uncompressed files are read in parallel, one byte range per task. ZIP archives are not splittable,
so a single task decompresses each one in one streaming pass. That pass verifies the checksums and
recompresses the chunks as independent frames in shared storage, so they can also be read by range.
"""

from __future__ import annotations

import lzma
import math
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, explode_outer, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyripple.functions.paths import RAW_SUFFIX_PATTERN
from skyripple.session import CHUNK_BYTES, repartition_for_compute, get_num_partitions
from skyripple.sources.files import iter_rows, open_file, whole_file
from skyripple.sources.layouts import BINARY_LAYOUTS, TEXT_VERSION

FILE_COLUMNS = ["file_id", "path", "uri", "size_bytes", "version"]

# Multiples of this size are record boundaries in every binary layout, and no header exceeds it.
_RECORD_ALIGNMENT = math.lcm(
    *(layout.record_bytes for layout in BINARY_LAYOUTS.values())
)
# Location of a repacked chunk and its uncompressed size (file header plus chunk data).
_FRAME_SCHEMA = "struct<offset: bigint, uri: string, start: bigint, length: bigint, n_bytes: bigint>"
# Cap the row count too: for small files, buffered Python objects are far larger than their data.
_ROWS_PER_BATCH = 256
# Exceptions the standard library raises for corrupt or encrypted archives.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnusableFileError(Exception):
    """A file cannot be chunked. The message is the code: unreadable, bad_archive or no_member."""


def piece_bytes(spark: SparkSession) -> int:
    """Return the session's chunk size, aligned to the record size of every binary format."""
    return max(1, CHUNK_BYTES.get(spark) // _RECORD_ALIGNMENT) * _RECORD_ALIGNMENT


def _read_to_boundary(stream: BinaryIO, n_bytes: int, is_text: bool) -> bytes:
    data = stream.read(max(0, n_bytes))
    return (
        data + stream.readline()
        if is_text and data and not data.endswith(b"\n")
        else data
    )


def _read_plain_chunk(file: BinaryIO, offset: int, size: int, is_text: bool) -> dict:
    header = file.read(_RECORD_ALIGNMENT)
    file.seek(offset)
    if is_text and offset:
        # Skip any partial first line; it belongs to the chunk in which it starts.
        file.seek(offset - 1)
        file.readline()
    data = _read_to_boundary(file, offset + size - file.tell(), is_text)
    return {"offset": offset, "header": header, "data": data}


def _read_archive_chunks(
    file: BinaryIO, member_name: str, size: int, is_text: bool
) -> Iterator[dict]:
    with zipfile.ZipFile(file) as archive:
        # Read the other members only to verify their checksums.
        for other_entry in (
            entry for entry in archive.infolist() if entry.filename != member_name
        ):
            with archive.open(other_entry) as member:
                while member.read(size):
                    pass
        if member_name not in archive.namelist():
            raise UnusableFileError("no_member")
        with archive.open(member_name) as member:
            header, offset = None, 0
            while data := _read_to_boundary(member, size, is_text):
                header = header or data[:_RECORD_ALIGNMENT]
                yield {"offset": offset, "header": header, "data": data}
                offset += len(data)


def split_into_chunks(task: dict, size: int) -> Iterator[dict]:
    """Yield the chunk at the task's offset for an uncompressed file, or all chunks for a ZIP."""
    filename = task["path"].rpartition("/")[2]
    is_text = task["version"] == TEXT_VERSION
    try:
        with open_file(task["uri"]) as file:
            if filename.endswith(".zip"):
                yield from _read_archive_chunks(
                    file, filename.removesuffix(".zip"), size, is_text
                )
            else:
                yield _read_plain_chunk(file, task["offset"], size, is_text)
    except (FileNotFoundError, PermissionError) as error:
        raise UnusableFileError("unreadable") from error
    except (*_ARCHIVE_ERRORS, OSError) as error:
        if not filename.endswith(".zip"):
            raise
        raise UnusableFileError("bad_archive") from error


def _repack_chunks(chunks: Iterator[dict], folder: str) -> Iterator[dict]:
    """Write each chunk as a zstd frame and yield it with its `frame` metadata.

    Each task attempt writes to its own file.
    """
    with ExitStack() as stack:
        uri, file = f"{folder}/{uuid.uuid4().hex}", None
        for chunk in chunks:
            file = file or stack.enter_context(whole_file(uri))
            payload = chunk["header"].ljust(_RECORD_ALIGNMENT) + chunk["data"]
            location = {"offset": chunk["offset"], "uri": uri, "start": file.tell()}
            sizes = {
                "length": file.write(pa.compress(payload, "zstd")),
                "n_bytes": len(payload),
            }
            yield chunk | {"frame": location | sizes}


def _fetch_chunk(task: dict, size: int) -> Iterator[dict]:
    """Yield the task's chunk from a repacked frame or a byte range of an uncompressed file."""
    if (frame := task["frame"]) is None:
        yield from split_into_chunks(task, size)
        return
    with open_file(frame["uri"]) as file:
        file.seek(frame["start"])
        payload = pa.decompress(
            file.read(frame["length"]), frame["n_bytes"], "zstd", asbytes=True
        )
    yield {"header": payload[:_RECORD_ALIGNMENT], "data": payload[_RECORD_ALIGNMENT:]}


def _measure_file(folder: str | None, task: dict, size: int) -> Iterator[dict]:
    """Yield a file's chunk sizes, the chunk data for text recordings, and any fault code."""
    is_zip = task["path"].endswith(".zip")
    is_text = task["version"] == TEXT_VERSION
    if not (task["is_recording"] and (is_zip or is_text)):
        try:
            open_file(task["uri"]).close()
            yield {"n_bytes": task["size_bytes"]}
        except (FileNotFoundError, PermissionError):
            yield {"fault": "unreadable"}
        return
    try:
        for chunk in (
            _repack_chunks(split_into_chunks(task, size), folder)
            if is_zip and folder
            else split_into_chunks(task, size)
        ):
            data = chunk["data"]
            yield chunk | {"n_bytes": len(data), "data": data if is_text else None}
        # An empty archive member yields no chunks, but the file still needs an output row.
        yield {"n_bytes": 0}
    except UnusableFileError as error:
        yield {"fault": str(error)}


def with_offsets(files: DataFrame, split_condition: str) -> DataFrame:
    """Add `offset`: one row per byte range if `split_condition` holds, otherwise one per file."""
    last_byte = f"IF({split_condition}, greatest(size_bytes - 1, 0), 0)"
    chunk_bytes = piece_bytes(files.sparkSession)
    return files.withColumn(
        "offset", expr(f"explode(sequence(0L, {last_byte}, {chunk_bytes}L))")
    )


def _run_tasks(
    tasks: DataFrame, read_fn: Callable[[dict, int], Iterator[dict]], extra_schema: str
) -> DataFrame:
    chunk_bytes = piece_bytes(tasks.sparkSession)
    schema = StructType([*tasks.schema.toNullable(), *StructType.fromDDL(extra_schema)])
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for task in iter_rows(batches):
            for chunk in read_fn(task, chunk_bytes):
                rows.append(task | chunk)
                buffered_bytes += len(chunk.get("data") or task["uri"])
                if buffered_bytes >= chunk_bytes or len(rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return tasks.mapInArrow(read_partition, schema)


def measure_chunks(files: DataFrame, folder: str | None) -> DataFrame:
    """Return at least one row per file, with `n_bytes`, `data` for text chunks, or a `fault`.

    Archives are read in full because checksums are only verified at the end. If `folder` is set,
    their chunks are repacked there and each chunk's row includes its `frame` metadata.
    """
    is_recording = (
        f"version IS NOT NULL AND path RLIKE r'{RAW_SUFFIX_PATTERN}' AS is_recording"
    )
    is_plain_text = f"endswith(path, '.bin') AND version = '{TEXT_VERSION}'"
    tasks = with_offsets(files.selectExpr(*FILE_COLUMNS, is_recording), is_plain_text)
    extra_schema = f"n_bytes bigint, data binary, frame {_FRAME_SCHEMA}, fault string"
    return _run_tasks(
        repartition_for_compute(tasks, "path", "offset"),
        partial(_measure_file, folder),
        extra_schema,
    )


def _distribute_chunk_locations(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per chunk location, range-partitioned across the reader tasks.

    Archives must have `frames` populated. Only chunk metadata is shuffled. Files with the same date
    in their name are co-located, so records can be written by day without another shuffle.
    """
    day = expr(r"coalesce(regexp_substr(path, r'_\d{8}_'), path)")
    frames = files.select(
        *FILE_COLUMNS, *extra_cols, explode_outer("frames").alias("frame")
    )
    return (
        with_offsets(frames, "frame IS NULL")
        .withColumn("offset", coalesce("frame.offset", "offset"))
        .repartitionByRange(
            get_num_partitions(files.sparkSession), day, "path", "offset"
        )
    )


def read_chunks(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per chunk: `file_id`, `offset`, the file `header`, `data` and `extra_cols`."""
    chunks = _run_tasks(
        _distribute_chunk_locations(files, *extra_cols),
        _fetch_chunk,
        "header binary, data binary",
    )
    return chunks.select("file_id", "offset", "header", "data", *extra_cols)


def decode_chunks(
    files: DataFrame, decode_fn: Callable[[dict], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `decode_fn` to each chunk, passed as a dict with the fields from `read_chunks`.

    Reading and decoding share one Python worker per task, which holds one chunk at a time.
    """
    chunk_bytes = piece_bytes(files.sparkSession)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in iter_rows(batches):
            yield from (
                decode_fn(task | chunk) for chunk in _fetch_chunk(task, chunk_bytes)
            )

    return _distribute_chunk_locations(files).mapInArrow(decode_partition, schema)


def read_text_chunks(files: DataFrame) -> DataFrame:
    """Return one row per line-aligned chunk, with the file's columns plus `offset` and `data`."""

    def read_chunk(task: dict, size: int) -> Iterator[dict]:
        with open_file(task["uri"]) as file:
            yield _read_plain_chunk(file, task["offset"], size, is_text=True)

    tasks = repartition_for_compute(with_offsets(files, "true"), "path", "offset")
    return _run_tasks(tasks, read_chunk, "data binary").where("length(data) > 0")
