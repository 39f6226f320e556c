"""The `raw_archive` data source, which queries the raw archive in place as a single table.

`index_archive` lists a folder and records the metadata in each path without opening any file. The
source reads that index. File-level filters prune the index before any task starts, record-level
filters run in the tasks, and only the columns of the requested schema are decoded.

Uncompressed binary files are split by byte range. A zipped or text file can only be validated once
fully read, so a single task reads it in one pass and buffers the matching records until the end.
"""

from __future__ import annotations

import math
import operator
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyripple.functions.paths import (
    RAW_SUFFIX_PATTERN,
    format_version,
    path_latitude,
    path_longitude,
)
from skyripple.session import new_work_folder
from skyripple.sources.decoding import BadContentError, to_level0, decode_raw_fields
from skyripple.sources.files import (
    Paths,
    arrow_path,
    find_files,
    qualify_path,
    with_file_ids,
)
from skyripple.sources.layouts import TEXT_VERSION, VERSIONS
from skyripple.sources.pieces import (
    UnusableFileError,
    split_into_chunks,
    piece_bytes,
    with_offsets,
)
from skyripple.sources.recordings import by_layout
from skyripple.sources.tables import RECORD_FIELDS

_FILE_FIELDS = "file_id bigint, path string, version string, lat0 double, lon0 double"
ARCHIVE_SCHEMA = f"{_FILE_FIELDS}, rec_no bigint, prn string, {RECORD_FIELDS}"

Condition = Column | str

_FILE_LEVEL_COLUMNS = [field.split()[0] for field in _FILE_FIELDS.split(", ")]
_BAD_FILE_ERRORS = (UnusableFileError, BadContentError)
# Estimated cost of opening a file (in bytes read) and approximate zip compression ratio.
_OPENING_BYTES, _INFLATION = 2**16, 3
# Keep index files small, because every task reads one of them.
_INDEX_FILE_ROWS = 50_000
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.StringStartsWith: pc.starts_with,
    datasource.StringEndsWith: pc.ends_with,
    datasource.StringContains: pc.match_substring,
}


def _to_arrow_filter(condition: datasource.Filter) -> pc.Expression | None:
    """Translate a Spark filter to an Arrow filter that keeps at least the same rows.

    Return None if the filter is unsupported. Spark and Arrow differ on NaN and -0.
    """
    if isinstance(condition, datasource.Not):
        child_filter = _to_arrow_filter(condition.child)
        return None if child_filter is None else ~child_filter
    field = pc.field(*condition.attribute)
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (
            field.is_null()
            if isinstance(condition, datasource.IsNull)
            else field.is_valid()
        )
    if isinstance(condition, datasource.In):
        is_supported = all(isinstance(value, int | str) for value in condition.value)
        return field.isin(condition.value) if is_supported else None
    compare = _COMPARISONS.get(type(condition))
    is_nan = isinstance(condition.value, float) and math.isnan(condition.value)
    return compare(field, condition.value) if compare and not is_nan else None


class _ArchiveReader(datasource.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._system, self._index = arrow_path(options["path"])
        self._min_tasks = int(options.get("minTasks", 1))
        self._task_bytes = int(options.get("taskBytes", 128 * 2**20))
        self._takes_filters = options.get("pushFilters", "").lower() == "true"
        self._schema = to_arrow_schema(schema)
        self._of_files = self._of_records = pc.scalar(True)

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        for condition in filters if self._takes_filters else ():
            if (arrow_filter := _to_arrow_filter(condition)) is None:
                continue
            if (
                getattr(condition, "child", condition).attribute[0]
                in _FILE_LEVEL_COLUMNS
            ):
                self._of_files &= arrow_filter
            else:
                self._of_records &= arrow_filter
        # Return every filter so that Spark re-evaluates it after the scan with its own semantics.
        return filters

    def _ranges(self, index_file: str, columns: list[str] | None = None) -> pa.Table:
        return ds.dataset(index_file, filesystem=self._system).to_table(
            columns, self._of_files
        )

    def partitions(self) -> Sequence[datasource.InputPartition]:
        """Partition the filtered index into row ranges, keeping recording paths off the driver."""
        index_files = ds.dataset(self._index, filesystem=self._system).files
        tasks = []
        total_cost = sum(
            self._ranges(file, ["cost"])["cost"].to_numpy().sum()
            for file in index_files
        )
        task_cost = min(self._task_bytes, total_cost // self._min_tasks + 1)
        for file in index_files:
            costs = self._ranges(file, ["cost"])["cost"].to_numpy()
            starts = np.flatnonzero(
                np.diff((np.cumsum(costs) - costs) // task_cost, prepend=-1)
            )
            tasks += [
                (file, slice(*bounds))
                for bounds in pairwise([*starts.tolist(), len(costs)])
            ]
        return list(map(datasource.InputPartition, tasks))

    def read(
        self, partition: datasource.InputPartition | None
    ) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        index_file, row_slice = partition.value
        for split in self._ranges(index_file)[row_slice].to_pylist():
            with suppress(*_BAD_FILE_ERRORS):
                if split["by_range"]:
                    yield from self._selected(split)
                elif not (split["has_text_twin"] and self._twin_is_sound(split)):
                    yield from self._all_or_nothing(self._selected(split))

    def _fields(self, split: dict) -> Iterator[pa.Table]:
        chunk_bytes, offsets = split["piece_bytes"], [split["offset"]]
        if split["path"].endswith(".bin") and not split["by_range"]:
            offsets = range(0, split["size_bytes"], chunk_bytes)
        chunks = (
            chunk
            for offset in offsets
            for chunk in split_into_chunks(split | {"offset": offset}, chunk_bytes)
        )
        return decode_raw_fields(chunks, split["version"], self._schema.names)

    def _selected(self, split: dict) -> Iterator[pa.RecordBatch]:
        for fields in self._fields(split):
            records = to_level0(
                fields,
                {name: split[name] for name in _FILE_LEVEL_COLUMNS},
                self._schema,
            )
            yield from records.filter(self._of_records).to_batches()

    def _twin_is_sound(self, split: dict) -> bool:
        unzipped = split | {
            name: split[name].removesuffix(".zip") for name in ("path", "uri")
        }
        try:
            return sum(map(len, self._fields(unzipped))) > 0
        except _BAD_FILE_ERRORS:
            return False

    def _all_or_nothing(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Buffer all batches before yielding any, spilling to the index folder if too large."""
        buffered, remaining_bytes = [], self._task_bytes
        while remaining_bytes >= 0:
            if (batch := next(batches, None)) is None:
                yield from buffered
                return
            buffered.append(batch)
            remaining_bytes -= batch.nbytes
        spill_path = f"{self._index}/.{uuid.uuid4().hex}"
        sink = self._system.open_output_stream(spill_path, compression="zstd")
        try:
            with sink, pa.ipc.new_stream(sink, self._schema) as writer:
                for batch in chain(buffered, batches):
                    writer.write_batch(batch)
            with self._system.open_input_stream(
                spill_path, compression="zstd"
            ) as source:
                yield from pa.ipc.open_stream(source)
        finally:
            self._system.delete_file(spill_path)


class RawArchiveDataSource(datasource.DataSource):
    """Read an index built by `index_archive` with `spark.read.format("raw_archive").load(index)`.

    The `minTasks` and `taskBytes` options control partitioning. `pushFilters` enables filter
    pushdown to skip files and records. Enable it only if the loaded DataFrame is queried with a
    single set of filters: Spark 4.1 reuses the last filters it pushed to a Python source for all
    later scans of that `load`.
    """

    @classmethod
    def name(cls) -> str:
        return "raw_archive"

    def schema(self) -> str:
        return ARCHIVE_SCHEMA

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        return _ArchiveReader(self.options, schema)


def register(spark: SparkSession) -> None:
    """Register the `raw_archive` format with a session and enable Python filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(RawArchiveDataSource)


def _apply_filters(df: DataFrame, conditions: Sequence[Condition]) -> DataFrame:
    for condition in conditions:
        df = df.where(condition)
    return df


def index_archive(
    spark: SparkSession,
    input_root: str,
    index_path: str,
    inputs: Paths = "",
    catalog: DataFrame | None = None,
    file_filters: Sequence[Condition] = (),
) -> str:
    """Index the recordings in `inputs` into the new folder `index_path` and return its full URI.

    Only files that match all `file_filters`, conditions on the path-derived columns, are indexed.
    """
    path_parsers = {
        "version": format_version,
        "lat0": path_latitude,
        "lon0": path_longitude,
    }
    files_df = (
        with_file_ids(find_files(spark, input_root, inputs), catalog)
        .withColumns({name: parse("path") for name, parse in path_parsers.items()})
        .where(
            f"version IN {VERSIONS} AND path RLIKE r'{RAW_SUFFIX_PATTERN}' AND size_bytes IS NOT NULL"
        )
    )
    # Prefer a valid unzipped file over its zipped duplicate. Size alone validates a binary file.
    candidates_df = files_df.where(f"size_bytes >= {by_layout('{0.min_bytes}', '0')}")
    zip_paths_df = candidates_df.selectExpr(
        "path || '.zip' AS path", "true AS has_text_twin"
    )
    recordings_df = (
        _apply_filters(files_df, file_filters)
        .join(zip_paths_df, "path", "left")
        .where(f"has_text_twin IS NULL OR version = '{TEXT_VERSION}'")
        .withColumn(
            "by_range", expr(f"endswith(path, '.bin') AND version != '{TEXT_VERSION}'")
        )
        .withColumn("piece_bytes", lit(piece_bytes(spark)))
    )
    n_bytes = f"IF(by_range, least(piece_bytes, size_bytes - offset), {_INFLATION} * size_bytes)"
    cost = expr(n_bytes) + _OPENING_BYTES
    splits_df = with_offsets(recordings_df, "by_range").withColumn("cost", cost)
    splits_df.write.option("maxRecordsPerFile", _INDEX_FILE_ROWS).parquet(index_path)
    return qualify_path(spark, index_path)


def select_records(
    spark: SparkSession,
    input_root: str,
    filters: Condition | Sequence[Condition] = (),
    columns: Sequence[str] | None = None,
    inputs: Paths = "",
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Read the given `ARCHIVE_SCHEMA` columns for the records in a raw folder that match `filters`.

    The result is the same as converting every file and filtering afterwards. `filters` is one
    condition or a list of them. Any condition that references only `path`, `version`, `lat0`,
    `lon0` and `file_id` prunes files. In other conditions, only AND-ed comparisons of those columns
    with literals prune files, because Spark pushes nothing else down to a source.
    """
    full_schema = StructType.fromDDL(ARCHIVE_SCHEMA)
    columns = list(columns or full_schema.names)
    if unknown := set(columns) - set(full_schema.names):
        raise ValueError(f"the archive has no column {', '.join(sorted(unknown))}")
    conditions = [filters] if isinstance(filters, Condition) else list(filters)
    filter_cols = [
        {*re.findall(r"\w+", str(cond).lower())} & {*full_schema.names}
        for cond in conditions
    ]
    file_filters = [
        cond
        for cond, names in zip(conditions, filter_cols)
        if names and names <= {*_FILE_LEVEL_COLUMNS}
    ]
    folder = new_work_folder(spark, "index")
    required_cols = set(columns).union(*filter_cols)
    index_uri = index_archive(spark, input_root, folder, inputs, catalog, file_filters)
    register(spark)
    records_df = (
        spark.read.format(RawArchiveDataSource.name())
        .schema(
            StructType([field for field in full_schema if field.name in required_cols])
        )
        .options(pushFilters=True, minTasks=spark.sparkContext.defaultParallelism)
        .load(index_uri)
    )
    # The non-deterministic filter is a pushdown barrier, so later filters never reach the source.
    return (
        _apply_filters(records_df, conditions)
        .where(spark_partition_id() >= 0)
        .select(*columns)
    )
