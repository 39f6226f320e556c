"""Ingest commercial receiver logs and merge their per-minute records into one table."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    regexp_extract,
    xxhash64,
)

from skyripple.functions.times import floor_time
from skyripple.operators.compare import LINK_MINUTE_KEY, clean_exports
from skyripple.operators.skew import broadcast_if_small
from skyripple.session import checkpoint
from skyripple.sources.files import Paths, find_files
from skyripple.sources.logs import (
    LOG_FORMATS,
    MINUTE_LOG,
    SIGNAL_LOG,
    LogFormat,
    read_logs,
)
from skyripple.sources.store import KeyedTable, UnitTable, deduplicate_by_key

log = logging.getLogger(__name__)

MERGED_MINUTES_SCHEMA = """
    station_id bigint, minbin timestamp, prn string, elevation double, azimuth double,
    phi60_1 double, phi60_2 double, s4l1 double, total_s4_1 double, source string"""
# Exports have no write timestamp, so the value columns break ties between duplicate keys.
_EXPORT_PRECEDENCE = [
    "phi60_1",
    "phi60_2",
    "s4l1",
    "total_s4_1",
    "elevation",
    "azimuth",
]


def log_table(
    spark: SparkSession, output_root: str, log_format: LogFormat
) -> UnitTable:
    """Return the typed table for a log format. Headers and rejected lines are quarantined."""
    return UnitTable(
        spark,
        f"{output_root}/{log_format.kind}",
        log_format.schema,
        unit_schema="log_id bigint, path string",
        unit_id=["log_id"],
        quarantine_schema="log_id bigint, path string, line_no bigint, reason string",
    )


def _id_conflicts_table(spark: SparkSession, output_root: str) -> KeyedTable:
    schema = "path string, kind string, log_id bigint"
    return KeyedTable(spark, f"{output_root}/clashes", schema, ["path"])


def read_conflicting_logs(spark: SparkSession, output_root: str) -> DataFrame:
    """Return the logs that were rejected because the log at `loaded_path` has the same id."""
    loaded = (
        log_table(spark, output_root, log_format)
        .units()
        .selectExpr(f"'{log_format.kind}' AS kind", "log_id", "path AS loaded_path")
        for log_format in LOG_FORMATS
    )
    conflicts = _id_conflicts_table(spark, output_root).rows()
    joined = conflicts.join(reduce(DataFrame.union, loaded), ["kind", "log_id"])
    return joined.where("path != loaded_path").withColumn(
        "reason", lit("duplicate_log_id")
    )


def _parse_partition_value(name: str) -> Column:
    return regexp_extract("path", rf"(?:^|/){name}=(-?\d+)", 1).try_cast("bigint")


def load_logs(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    inputs: Paths = "",
    redo: bool = False,
) -> int:
    """Load minute logs (`.ismr`) and 20 Hz logs (`.csv`) as typed rows; return the log count.

    `inputs` are files, directories or glob patterns under `input_root`. Ids come only from the
    path, as in `station_id=101/log_id=7.ismr`; a missing `log_id` defaults to a hash of the path.
    Previously loaded logs are skipped without being opened, unless `redo` is set. If several logs
    share an id, only one is loaded, and `read_conflicting_logs` lists the others.
    """
    id_columns = {
        "log_id": coalesce(_parse_partition_value("log_id"), xxhash64("path")),
        "station_id": _parse_partition_value("station_id"),
    }
    files = checkpoint(find_files(spark, input_root, inputs).withColumns(id_columns))
    n_loaded = 0
    for log_format in LOG_FORMATS:
        table = log_table(spark, output_root, log_format)
        incoming = files.where(lower("path").endswith(log_format.ending))
        logs = incoming if redo else incoming.join(table.units(), "log_id", "left_anti")
        logs = checkpoint(deduplicate_by_key(logs, ["log_id"], ["path"]))
        if n_logs := logs.count():
            lines = read_logs(logs, log_format)
            paths = broadcast_if_small(logs.select("log_id", "path"), n_logs)
            rejected = lines.where("reason IS NOT NULL").join(paths, "log_id")
            table.replace(logs, lines.where("reason IS NULL"), rejected)
            n_loaded += n_logs
        conflicts = incoming.join(table.units(), "path", "left_anti")
        if n_conflicts := conflicts.count():
            log.warning(
                "%d %s logs refused for repeating an id", n_conflicts, log_format.kind
            )
            _id_conflicts_table(spark, output_root).upsert(
                conflicts.withColumn("kind", lit(log_format.kind))
            )
    return n_loaded


def _summarize_log_table(
    table: UnitTable, kind: str, value_col: str, satellite_col: str
) -> DataFrame:
    row_stats = (
        table.rows()
        .groupBy("log_id")
        .agg(
            count(value_col).alias("n_values"),
            count_distinct(satellite_col).alias("n_satellites"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )
    )
    quarantine_stats = (
        table.quarantine()
        .groupBy("log_id")
        .agg(
            count("*").alias("n_others"),
            expr("count_if(reason != 'header') AS n_rejected"),
        )
    )
    return (
        table.units()
        .join(row_stats, "log_id", "left")
        .join(quarantine_stats, "log_id", "left")
        .fillna(0)
        .selectExpr(
            f"'{kind}' AS kind",
            "log_id",
            "n_rows + n_others AS n_lines",
            "n_rows",
            "n_rejected",
            "n_values",
            "n_satellites",
            "first_time",
            "last_time",
        )
    )


def build_log_report(spark: SparkSession, output_root: str) -> DataFrame:
    """Return one row per loaded log with its line counts, time range and satellite count.

    `n_values` counts rows with a band-1 phase index (minute logs) or a carrier phase (20 Hz logs).
    """
    columns_by_format = {MINUTE_LOG: ("phi60_1", "prn"), SIGNAL_LOG: ("phase", "svid")}
    reports = (
        _summarize_log_table(
            log_table(spark, output_root, log_format), log_format.kind, *columns
        )
        for log_format, columns in columns_by_format.items()
    )
    return reduce(DataFrame.unionByName, reports)


def merged_minutes_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of commercial receiver data, keyed by station, minute and satellite."""
    return KeyedTable(spark, root, MERGED_MINUTES_SCHEMA, LINK_MINUTE_KEY)


def merge_exports(table: KeyedTable, exports: DataFrame) -> None:
    """Upsert minute exports with source `export`."""
    rows = (
        clean_exports(exports)
        .where("prn IS NOT NULL")
        .selectExpr("*", "'export' AS source")
    )
    table.upsert(deduplicate_by_key(rows, LINK_MINUTE_KEY, _EXPORT_PRECEDENCE))


def merge_logged_minutes(table: KeyedTable, minute_logs: DataFrame) -> None:
    """Upsert minute logs with source `log`, keeping the highest (`log_id`, `line_no`) per key."""
    rows = (
        minute_logs.where("prn IS NOT NULL AND datetime IS NOT NULL")
        .withColumn("minbin", floor_time("datetime", 60))
        .selectExpr("*", "'log' AS source")
    )
    table.upsert(deduplicate_by_key(rows, LINK_MINUTE_KEY, ["log_id", "line_no"]))
