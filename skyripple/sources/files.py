"""Distributed file listing and file access from within tasks.

Spark's built-in file sources list on one machine, skip empty files and load a binary file whole.
This module lists folders in tasks, includes empty uploads and supports byte-range reads.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache, reduce
from itertools import islice, takewhile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, concat, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyripple.functions.paths import matches_glob
from skyripple.session import LISTING_ENTRIES, checkpoint, repartition_for_compute

Paths = str | os.PathLike | Iterable[str | os.PathLike]

_URI_PATTERN = re.compile(r"(?:([a-z][a-z0-9]*):(?://([^/]*))?)?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3"}
_ENTRY_FIELDS = "is_folder boolean, size_bytes bigint, modified_at timestamp"
_ENTRIES_PER_BATCH = 1_000


def resolve_hadoop_path(spark: SparkSession, path: str | os.PathLike):
    """Return the Hadoop file system and absolute path that Spark resolves `path` to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return the fully qualified URI of `path`, which resolves identically on every node."""
    return resolve_hadoop_path(spark, path)[1].toString()


def arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, base = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, base.rstrip("/") + path


def open_file(uri: str) -> io.BufferedReader:
    """Open a file for random-access reading."""
    filesystem, path = arrow_path(uri)
    return io.BufferedReader(filesystem.open_input_file(path))


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by writing a hidden temporary file and renaming it on success.

    Readers never see a partial file, and a task that fails midway can safely be retried.
    """
    filesystem, path = arrow_path(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of a task's file list as dicts, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ENTRIES_PER_BATCH):
            yield from batch.slice(start, _ENTRIES_PER_BATCH).to_pylist()


def file_exists(root: str, path_col: str) -> Column:
    """Return whether `path_col` names a file under the full URI `root`; false for null paths."""
    filesystem, base = arrow_path(root)

    def is_file(paths: pa.Array) -> pa.Array:
        infos = filesystem.get_file_info(
            [f"{base}/{name or ''}" for name in paths.to_pylist()]
        )
        return pa.array((info.is_file for info in infos), pa.bool_())

    return arrow_udf(is_file, "boolean")(path_col)


def _walk(
    filesystem: fs.FileSystem, start: str, entry_budget: int
) -> Iterator[fs.FileInfo]:
    """Yield files breadth-first until `entry_budget` entries are seen, then unvisited folders."""
    infos, folders = [filesystem.get_file_info(start)], deque()
    while True:
        folders.extend(info for info in infos if info.type == fs.FileType.Directory)
        yield from (info for info in infos if info.type != fs.FileType.Directory)
        if not folders or entry_budget <= 0:
            yield from folders
            return
        infos = filesystem.get_file_info(
            fs.FileSelector(folders.popleft().path, allow_not_found=True)
        )
        entry_budget -= len(infos)


def list_folders(paths_df: DataFrame) -> DataFrame:
    """Recursively list each `path` under its `root`, preserving the input row's other columns.

    A folder is never partially listed. Folders still unvisited once `LISTING_ENTRIES` is reached
    are returned with `is_folder` set, for other tasks to list. `paths_df` may be a stream.
    """
    entry_budget = max(LISTING_ENTRIES.get(paths_df.sparkSession), 1)
    schema = StructType(
        [*paths_df.schema.toNullable(), *StructType.fromDDL(_ENTRY_FIELDS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        cached_arrow_path = cache(arrow_path)
        for input_row in (row for batch in batches for row in batch.to_pylist()):
            filesystem, base = cached_arrow_path(input_row["root"])
            for info in _walk(
                filesystem, f"{base}/{input_row['path']}".rstrip("/"), entry_budget
            ):
                yield input_row | {
                    "path": info.path[len(base) + 1 :],
                    "is_folder": info.type == fs.FileType.Directory,
                    "size_bytes": info.size,
                    "modified_at": info.mtime,
                }

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = iter_entries(batches)
        while batch_rows := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return paths_df.mapInArrow(list_partition, schema)


def _list_entries(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Recursively list the files at and under `paths`, in rounds until no folders remain."""
    schema = pa.schema({"root": pa.string(), "path": pa.string()})
    paths_df = spark.createDataFrame(pa.table([[root] * len(paths), paths], schema))
    listings = []
    while True:
        listings.append(checkpoint(list_folders(paths_df)))
        pending_df = listings[-1].where("is_folder").select("root", "path")
        if not pending_df.count():
            files_df = reduce(DataFrame.union, listings).where("NOT is_folder")
            return files_df.select("path", "size_bytes")
        paths_df = repartition_for_compute(pending_df, "path")


def _is_literal_path(text: str) -> bool:
    return not any(wildcard in text for wildcard in "*?[")


def _list_pattern(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    folder = "/".join(takewhile(_is_literal_path, pattern.split("/")))
    return _list_entries(spark, root, [folder]).where(matches_glob("path", pattern))


def _relative_to_root(root: str, path: str) -> str:
    """Make an absolute `path` relative to `root`. Relative paths are returned unchanged."""
    root_path, input_path = (
        _URI_PATTERN.fullmatch(uri).group(3) for uri in (root, path)
    )
    if not input_path.startswith("/"):
        return path
    if not f"{input_path}/".startswith(f"{root_path}/"):
        raise ValueError(f"{path} is not under the input root {root}")
    return input_path[len(root_path) + 1 :]


def find_files(
    spark: SparkSession, root: str | os.PathLike, inputs: Paths = ""
) -> DataFrame:
    """Return `path` (relative to `root`), `size_bytes` and `uri` for the files matching `inputs`.

    Each input is a file, a folder or a glob pattern. An explicitly named file that does not exist
    is listed with a null size, so that jobs can report it.
    """
    root = qualify_path(spark, root)
    input_paths = [inputs] if isinstance(inputs, str | os.PathLike) else list(inputs)
    entries = [_relative_to_root(root, os.fspath(entry)) for entry in input_paths]
    literal_paths = [entry for entry in entries if _is_literal_path(entry)]
    listings = [
        _list_pattern(spark, root, entry)
        for entry in entries
        if not _is_literal_path(entry)
    ]
    if literal_paths or not listings:
        listings.append(_list_entries(spark, root, literal_paths))
    files_df = reduce(DataFrame.union, listings)
    files_df = files_df.distinct() if len(entries) > 1 else files_df
    return files_df.withColumn("uri", concat(lit(f"{root}/"), "path"))


def with_file_ids(files_df: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Add `file_id` by looking up `path` in `catalog`, falling back to a hash of the path."""
    if catalog is None:
        return files_df.withColumn("file_id", xxhash64("path"))
    joined_df = files_df.join(catalog.select("path", "file_id"), "path", "left")
    return joined_df.withColumn("file_id", coalesce("file_id", xxhash64("path")))
