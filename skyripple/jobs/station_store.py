"""Level-3 products partitioned by station and day, so each station can be read independently.

Both tables are append-only Parquet. A load writes `rows/station=<s>/day=<d>/load=<id>` first, then
commits by recording what it stored in `deliveries`. A row is visible only while its delivery is the
latest for its path in that table, so a partial load is never visible and can safely be retried.
Superseded rows stay on disk; `copy_to` creates a compacted store without them.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructType

from skyripple.functions.times import floor_time, utc_date
from skyripple.jobs.deliveries import (
    DELIVERY_ORDER,
    Level0Source,
    get_newer_deliveries,
    read_records_for_files,
)
from skyripple.jobs.levels import LEVELS, PRODUCT_ORDER
from skyripple.operators.compare import TRUSTED_PHASE_CONDITION
from skyripple.operators.phase import DEFAULT_PHASE_SETTINGS, PhaseSettings
from skyripple.operators.skew import prepare_lookup
from skyripple.operators.stations import match_files_to_stations
from skyripple.session import checkpoint
from skyripple.sources.files import resolve_hadoop_path
from skyripple.sources.store import DAY, PARQUET_OPTIONS, deduplicate_by_key
from skyripple.sources.tables import SCHEMAS, empty_dataframe

# Partition value for recordings that match no station.
UNMATCHED = "unmatched"

_LEVEL = LEVELS["lvl3"]
_PARTITION_COLUMNS = ["station", DAY, "load"]
_ROW_SCHEMA = (
    f"station string, path string, arrived_at timestamp, {_LEVEL.schema}, load string"
)
_DELIVERY_SCHEMA = (
    f"{SCHEMAS['recordings']}, station string, days array<date>, load string, moves int"
)


def _assign_stations(deliveries: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the `station` matched from each delivery's path, and a new `load` id."""
    return deliveries.join(
        match_files_to_stations(deliveries, stations), "file_id", "left"
    ).selectExpr(
        *deliveries.columns,
        f"nvl(string(station_id), '{UNMATCHED}') AS station",
        f"'{uuid.uuid4()}' AS load",
    )


class StationStore:
    """Station-partitioned store under `root`. A `station` is an id string or `UNMATCHED`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, str(root)

    def _append(
        self, table_name: str, rows: DataFrame, schema: str, *partition_columns: str
    ) -> None:
        writer = rows.to(StructType.fromDDL(schema)).write.options(**PARQUET_OPTIONS)
        writer.partitionBy(*partition_columns).mode("append").parquet(
            f"{self.root}/{table_name}"
        )

    def _load(self, rows: DataFrame, deliveries: DataFrame) -> None:
        rebalanced = rows.hint("rebalance", *_PARTITION_COLUMNS).sortWithinPartitions(
            *_PARTITION_COLUMNS, *PRODUCT_ORDER
        )
        self._append("rows", rebalanced, _ROW_SCHEMA, *_PARTITION_COLUMNS)
        self._append("deliveries", deliveries, _DELIVERY_SCHEMA)

    def deliveries(self) -> DataFrame:
        """Return the current delivery for each path, with its `station` and covered `days`."""
        fs, deliveries_path = resolve_hadoop_path(self.spark, f"{self.root}/deliveries")
        if not fs.exists(deliveries_path):
            return empty_dataframe(self.spark, StructType.fromDDL(_DELIVERY_SCHEMA))
        stored = self.spark.read.schema(_DELIVERY_SCHEMA).parquet(
            f"{self.root}/deliveries"
        )
        return deduplicate_by_key(stored, ["path"], [*DELIVERY_ORDER, "moves", "load"])

    def merge(
        self,
        deliveries: DataFrame,
        level0: Level0Source,
        stations: DataFrame,
        settings: PhaseSettings = DEFAULT_PHASE_SETTINGS,
    ) -> int:
        """Upsert the products of deliveries that are newer than the stored version of their path.

        Each delivery replaces its entire recording. Merging the same or an older one is a no-op.
        Returns the number of deliveries stored.
        """
        updates = get_newer_deliveries(deliveries, self.deliveries())
        if not (n_updates := updates.count()):
            return 0
        assignments = prepare_lookup(
            _assign_stations(updates.withColumn("moves", lit(0)), stations)
        )
        products = _LEVEL.derive(read_records_for_files(level0, updates), settings).rows
        rows = checkpoint(
            products.join(assignments, "file_id").withColumn(DAY, utc_date("minbin"))
        )
        days = rows.groupBy("file_id").agg(collect_set(DAY).alias("days"))
        self._load(rows, days.join(assignments, "file_id", "right"))
        return n_updates

    def relocate(self, stations: DataFrame) -> int:
        """Move recordings whose station assignment has changed; return the number moved.

        A site often uploads before it is registered, or its position is corrected later. Products
        do not depend on the station, so nothing is recomputed, and only the partitions of the
        source stations are read.
        """
        stored = self.deliveries().selectExpr(
            "file_id",
            "path",
            "arrived_at",
            "days",
            "station AS was",
            "nvl(moves, 0) + 1 AS moves",
        )
        moved = prepare_lookup(
            _assign_stations(checkpoint(stored), stations).where("station != was")
        )
        if n_moved := moved.count():
            source_stations = [
                name for (name,) in moved.select("was").distinct().collect()
            ]
            targets = moved.select("file_id", "station", "load")
            self._load(
                self.read(source_stations).drop("station").join(targets, "file_id"),
                moved,
            )
        return n_moved

    def copy_to(self, root: str) -> StationStore:
        """Copy the current rows to a new store, compacting the files of each station and day.

        If `root` was empty, any Parquet reader sees exactly the current rows in the copy's `rows`
        directory until the next merge into it. This store must not be modified during the copy.
        """
        target = StationStore(self.spark, root)
        load_id = lit(str(uuid.uuid4()))
        if not target.deliveries().isEmpty():
            raise ValueError(f"{root} already holds a store")
        target._load(
            self.read().withColumn("load", load_id),
            self.deliveries().withColumn("load", load_id),
        )
        return target

    def read(
        self,
        stations: Collection[int | str] | None = None,
        days: Collection[date | str] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally by station and day. Other partitions are not listed."""
        selected = (
            self.deliveries()
            .withColumn(DAY, explode("days"))
            .select("file_id", *_PARTITION_COLUMNS)
        )
        for name, values in (("station", stations), (DAY, days)):
            if values is not None:
                selected = selected.where(
                    col(name).cast("string").isin([*map(str, values)])
                )
        selected, partition_dirs = prepare_lookup(selected), [""]
        if stations is not None or days is not None:
            dir_sql = "'station=' || station" + (
                "" if days is None else f" || '/{DAY}=' || {DAY}"
            )
            partition_dirs = [
                name for (name,) in selected.selectExpr(dir_sql).distinct().collect()
            ]
        if selected.isEmpty():
            return empty_dataframe(self.spark, StructType.fromDDL(_ROW_SCHEMA)).drop(
                "load"
            )
        reader = self.spark.read.schema(_ROW_SCHEMA).option(
            "basePath", f"{self.root}/rows"
        )
        rows = reader.parquet(
            *(f"{self.root}/rows/{subdir}" for subdir in partition_dirs)
        )
        return rows.join(selected, ["file_id", *_PARTITION_COLUMNS], "left_semi").drop(
            "load"
        )


def summarize_station_days(rows: DataFrame) -> DataFrame:
    """Aggregate a store's rows into coverage and scintillation statistics per station and day."""
    is_good = expr(f"{TRUSTED_PHASE_CONDITION} AND elev <= 90")
    return rows.groupBy("station", floor_time("minbin", 86_400).alias("day_start")).agg(
        count("*").alias("n_rows"),
        count_distinct("file_id").alias("n_files"),
        count_distinct("prn").alias("n_satellites"),
        count_distinct("minbin").alias("n_minutes"),
        F.max("s4_1").alias("max_s4_1"),
        count_if(is_good).alias("n_good"),
        avg(when(is_good, col("sigma_phi_1"))).alias("mean_sigma_phi_1"),
    )
