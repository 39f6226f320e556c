"""Parquet tables with atomic commits that need no transactional table format.

Files are immutable and never deleted by a job. Each write creates new `<part>/run=<n>` directories,
then a `commits/<version>` marker listing the active runs. Runs are merged on read, with later runs
taking precedence. An interrupted write is therefore invisible to readers and safe to retry, and
write cost scales with the new data rather than the table size. Concurrent writers are unsupported.
"""

from __future__ import annotations

import json
import time
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    desc_nulls_last,
    explode_outer,
    expr,
    lit,
    row_number,
)
from pyspark.sql.types import LongType, StructField, StructType

from skyripple.functions.times import utc_date
from skyripple.operators.skew import prepare_lookup
from skyripple.sources.files import resolve_hadoop_path
from skyripple.sources.tables import empty_dataframe

PARQUET_OPTIONS = {"compression": "zstd"}
# Tables with this column are partitioned by it, which enables partition pruning.
DAY = "day"
# Day partition names from `collect_days`, or None for all partitions.
Days = Sequence[str] | None


class _Commit(NamedTuple):
    version: int
    # Label of the last run that wrote new data; compaction preserves it.
    label: str
    # Active run IDs, oldest first, mapped to their compaction tier (number of merges).
    tiers: dict[int, int]


def _with_rank(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, order_by))
    return df.withColumn("_rank", row_number().over(window))


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by` descending with nulls last.

    Spark also applies this limit map-side, before the shuffle.
    """
    return _with_rank(df, key, order_by).where("_rank = 1").drop("_rank")


def partition_by_day(df: DataFrame, timestamp_col: str, *sort_cols: str) -> DataFrame:
    """Derive `day` from a timestamp, then rebalance and sort to write few, sorted files per day."""
    rebalanced = df.withColumn(DAY, utc_date(timestamp_col)).hint("rebalance", DAY)
    return rebalanced.sortWithinPartitions(DAY, *sort_cols)


def _day_partition_name() -> Column:
    return expr(f"'{DAY}=' || coalesce(string({DAY}), '__HIVE_DEFAULT_PARTITION__')")


def collect_days(df: DataFrame) -> Days:
    """Collect the distinct day partition names in `df`, for partition pruning."""
    return [
        partition
        for (partition,) in df.select(_day_partition_name()).distinct().collect()
    ]


class RunTable(ABC):
    """Base class for tables stored as committed runs; subclasses define how runs are merged."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        part_schemas: Mapping[str, str],
        options: Mapping[str, str] = PARQUET_OPTIONS,
    ):
        self.spark = spark
        self.root = str(root)
        self._schemas = {
            part: StructType.fromDDL(ddl) for part, ddl in part_schemas.items()
        }
        self._options = options
        self.columns = self._schemas["rows"].names

    def rows(self, days: Days = None) -> DataFrame:
        """Return the current rows. If `days` is set, only those partitions are listed and read."""
        return self._view("rows", days)

    def last_label(self) -> str:
        """Return the label of the last commit that wrote new data."""
        return self._last_commit().label

    def compact(self) -> None:
        """Compact the table into a single run. Older run directories can then be deleted."""
        tiers = self._last_commit().tiers
        if len(tiers) > 1:
            self._merge(list(tiers), max(tiers.values()) + 1)

    def merge_recent(self, fan_in: int) -> None:
        """Run tiered compaction: merge the latest `fan_in` runs while they share a tier.

        This keeps the run count low under frequent small writes and rewrites a row once per tier.
        """
        while True:
            recent_tiers = dict(list(self._last_commit().tiers.items())[-fan_in:])
            if len(recent_tiers) < fan_in or len(set(recent_tiers.values())) > 1:
                return
            self._merge(list(recent_tiers), max(recent_tiers.values()) + 1)

    @abstractmethod
    def _current(
        self, part: str, run_ids: Sequence[int], days: Days = None
    ) -> DataFrame:
        """Read a part from `run_ids`, excluding rows superseded by a later run among them."""

    def _merge(self, run_ids: Sequence[int], tier: int) -> None:
        with self._new_run(self.last_label(), run_ids, tier) as run_id:
            for part, schema in self._schemas.items():
                partition_cols = [DAY] if DAY in schema.names else []
                self._write(
                    part,
                    run_id,
                    self._current(part, run_ids).hint("rebalance", *partition_cols),
                )

    def _last_commit(self) -> _Commit:
        """Find the latest commit by binary search, as streams create too many markers to list."""
        fs, commits_dir = resolve_hadoop_path(self.spark, f"{self.root}/commits")

        def is_missing(version: int) -> bool:
            return not fs.exists(commits_dir.suffix(f"/{version}"))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if not version:
            return _Commit(0, "", {})
        with closing(fs.open(commits_dir.suffix(f"/{version}"))) as marker:
            label, tiers = json.loads(marker.readAllBytes())
        return _Commit(version, label, dict(tiers))

    def _view(self, part: str, days: Days = None) -> DataFrame:
        current = self._current(part, list(self._last_commit().tiers), days)
        return current.select(*self._schemas[part].names)

    @contextmanager
    def _new_run(
        self, label: str, merged_run_ids: Sequence[int] = (), tier: int = 0
    ) -> Iterator[int]:
        version, _, tiers = self._last_commit()
        run_id = max(time.time_ns() // 1000, max(tiers, default=0) + 1)
        yield run_id
        active_runs = [
            *(item for item in tiers.items() if item[0] not in merged_run_ids),
            (run_id, tier),
        ]
        fs, commits_dir = resolve_hadoop_path(self.spark, f"{self.root}/commits")
        temp_path = commits_dir.suffix(f"/.{run_id}")
        marker_path = commits_dir.suffix(f"/{version + 1}")
        with closing(fs.create(temp_path, False)) as file:
            file.write(json.dumps([label, active_runs]).encode())
        if fs.exists(marker_path) or not fs.rename(temp_path, marker_path):
            raise RuntimeError(f"another job has written to {self.root} meanwhile")

    def _write(self, part: str, run_id: int, df: DataFrame) -> None:
        schema = self._schemas[part]
        writer = df.to(schema).write.options(**self._options)
        if DAY in schema.names:
            writer = writer.partitionBy(DAY)
        writer.parquet(f"{self.root}/{part}/run={run_id}")

    def _read_folders(self, part: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self._schemas[part], StructField("run", LongType())])
        fs, base_path = resolve_hadoop_path(self.spark, f"{self.root}/{part}")
        existing = [
            folder for folder in folders if fs.exists(base_path.suffix(f"/{folder}"))
        ]
        if not existing:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{part}"
        )
        return reader.parquet(*(f"{self.root}/{part}/{folder}" for folder in existing))

    def _read(self, part: str, run_ids: Sequence[int], days: Days = None) -> DataFrame:
        if days is None or DAY not in self._schemas[part].names:
            days = [""]
        return self._read_folders(
            part, [f"run={run_id}/{day}" for run_id in run_ids for day in days]
        )

    def _latest(
        self, part: str, run_ids: Sequence[int], key: Sequence[str], days: Days = None
    ) -> DataFrame:
        df = self._read(part, run_ids, days)
        return deduplicate_by_key(df, key, ["run"]) if len(run_ids) > 1 else df


class AppendOnlyTable(RunTable):
    """An append-only table whose parts are committed together atomically."""

    def append(self, **part_dfs: DataFrame) -> None:
        """Append rows to the named parts in a single commit."""
        with self._new_run("append") as run_id:
            for part, df in part_dfs.items():
                self._write(part, run_id, df)

    def part(self, name: str, days: Days = None) -> DataFrame:
        """Return the rows of the named part."""
        return self._view(name, days)

    def _current(
        self, part: str, run_ids: Sequence[int], days: Days = None
    ) -> DataFrame:
        return self._read(part, run_ids, days)


class KeyedTable(RunTable):
    """A table with one row per key, updated by upserts. A key must stay in one day partition."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str]):
        super().__init__(spark, root, {"rows": schema})
        self.key = list(key)

    def upsert(self, df: DataFrame, label: str = "upsert") -> None:
        """Insert new rows and fully replace existing ones by key. Keys in `df` must be unique."""
        with self._new_run(label) as run_id:
            self._write("rows", run_id, df)

    def _current(
        self, part: str, run_ids: Sequence[int], days: Days = None
    ) -> DataFrame:
        return self._latest(part, run_ids, self.key, days)


class UnitTable(RunTable):
    """A table overwritten one unit at a time, where a unit is a recording, a log or a series.

    A manifest lists the units, so an empty unit still counts as processed and supersedes earlier
    rows. It records each unit's `n_rows`, partition `folders` and original run ID (`stored_in`).
    `unit_id` is the join key between rows and units. A new unit replaces any with the same `key`,
    which defaults to `unit_id`. Rejected inputs are quarantined if `quarantine_schema` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        unit_schema: str,
        unit_id: Sequence[str],
        key: Sequence[str] | None = None,
        quarantine_schema: str | None = None,
        options: Mapping[str, str] = PARQUET_OPTIONS,
    ):
        manifest_schema = (
            f"{unit_schema}, n_rows bigint, folders array<string>, stored_in bigint"
        )
        part_schemas = {"rows": schema, "units": manifest_schema}
        if quarantine_schema:
            part_schemas["quarantine"] = quarantine_schema
        super().__init__(spark, root, part_schemas, options)
        self.unit_id = list(unit_id)
        self.key = list(key or unit_id)

    def replace(
        self,
        units: DataFrame,
        rows: DataFrame,
        rejected: DataFrame | None = None,
        label: str = "replace",
    ) -> DataFrame:
        """Overwrite the contents of `units` with `rows` and return the units with `n_rows`."""
        with self._new_run(label) as run_id:
            self._write("rows", run_id, rows)
            partition = _day_partition_name() if DAY in self.columns else lit("")
            unit_stats = (
                self._read("rows", [run_id])
                .groupBy(*self.unit_id)
                .agg(
                    count("*").alias("n_rows"), collect_set(partition).alias("folders")
                )
            )
            manifest = units.join(unit_stats, self.unit_id, "left").fillna(
                0, ["n_rows"]
            )
            self._write("units", run_id, manifest.withColumn("stored_in", lit(run_id)))
            if rejected is not None:
                self._write("quarantine", run_id, rejected)
        return self._read("units", [run_id]).drop("run")

    def units(self) -> DataFrame:
        """Return the current units with their `n_rows`."""
        return self._view("units")

    def rows_of(self, filter_df: DataFrame) -> DataFrame:
        """Return the rows of current units matching `filter_df`, reading only their partitions."""
        units = self._latest("units", list(self._last_commit().tiers), self.key)
        matched_units = units.join(filter_df, filter_df.columns, "left_semi").where(
            "n_rows > 0"
        )
        matched_units = prepare_lookup(
            matched_units.select(*self.unit_id, "run", "folders")
        )
        partitions = (
            matched_units.select("run", explode_outer("folders")).distinct().collect()
        )
        df = self._read_folders(
            "rows", [f"run={run_id}/{folder or ''}" for run_id, folder in partitions]
        )
        return df.join(matched_units, [*self.unit_id, "run"], "left_semi").select(
            *self.columns
        )

    def quarantine(self) -> DataFrame:
        """Return the inputs rejected in each unit's latest write attempt."""
        return self._view("quarantine")

    def _current(
        self, part: str, run_ids: Sequence[int], days: Days = None
    ) -> DataFrame:
        if part == "units" or len(run_ids) <= 1:
            return self._latest(part, run_ids, self.key, days)
        df = self._read(part, run_ids, days)
        manifest = self._read("units", run_ids, days)
        attempt_key = [*self.unit_id, "run"]
        if part == "rows":
            superseded = _with_rank(manifest, self.key, ["run"]).where("_rank > 1")
            return df.join(superseded, attempt_key, "left_anti")
        attempts = df.select(*attempt_key).union(manifest.select(*attempt_key))
        latest_attempts = attempts.groupBy(*self.unit_id).agg(F.max("run").alias("run"))
        return df.join(latest_attempts, attempt_key, "left_semi")
