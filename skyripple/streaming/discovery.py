"""Incrementally discover files in nested directories without opening them.

Spark's file source lists on the driver and skips empty and hidden files, so this module streams
directories instead. A scan enqueues the roots, tasks list their assigned directories, and any
subdirectories beyond a task's limit are re-enqueued for the next micro-batch. This distributes a
breadth-first listing across the cluster, and an interrupted scan resumes from the stream's offsets.

Directories with a known fingerprint (the sum of their file path hashes) are skipped. Files in the
rest are anti-joined against the catalog, reading only the day partitions in which those directories
gained files.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    xxhash64,
)

from skyripple.functions.paths import ACCEPTED_KINDS, file_kind, format_version
from skyripple.operators.skew import skew_aware_left_join
from skyripple.session import checkpoint, repartition_for_compute
from skyripple.sources.files import list_folders, qualify_path
from skyripple.sources.store import DAY, AppendOnlyTable, collect_days
from skyripple.streaming.feeds import RUNS_PER_MERGE

OnNewFiles = Callable[[DataFrame], object]

_CATALOG_PARTS = {
    "rows": f"""source string, file_id bigint, path string, size_bytes bigint, kind string,
        accepted boolean, version string, modified_at timestamp, location string, uri string,
        {DAY} date""",
    "folders": "folder string, fingerprint decimal(38), changed_on date",
}
_QUEUE_SCHEMA = "source string, root string, path string"
_ID_FOLDER_PATTERN = r"(?<![^/])file_id=(-?\d+)/"


def catalog_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    """Return the file catalog, with one row per file, partitioned by discovery `day`.

    `location` is relative to the root of the file's `source`. A `file_id=<n>` directory in it
    supplies the ID and is stripped from `path`; otherwise the ID is a hash of the path.
    """
    return AppendOnlyTable(spark, root, _CATALOG_PARTS)


def _with_file_metadata(files: DataFrame) -> DataFrame:
    explicit_id = regexp_extract("location", _ID_FOLDER_PATTERN, 1).try_cast("bigint")
    return (
        files.withColumn("path", regexp_replace("location", _ID_FOLDER_PATTERN, ""))
        .withColumn("kind", file_kind("path"))
        .withColumns(
            {
                "file_id": coalesce(explicit_id, xxhash64("location")),
                "accepted": expr(f"(kind IN {ACCEPTED_KINDS}) IS TRUE"),
                "version": format_version("path"),
                "uri": concat_ws("/", "root", "location"),
            }
        )
    )


def _add_new_files(
    table: AppendOnlyTable, entries: DataFrame, on_new_files: OnNewFiles | None
) -> None:
    """Append listed files that are not yet in the catalog. Replaying a batch is a no-op."""
    files = entries.where("NOT is_folder AND size_bytes IS NOT NULL").selectExpr(
        "source",
        "root",
        "path AS location",
        "size_bytes",
        "modified_at",
        r"source || '/' || regexp_replace(path, r'[^/]*+\z', '') AS folder",
    )
    known_folders = table.part("folders")
    changed_folders = checkpoint(
        files.groupBy("folder")
        .agg(
            count("*").alias("n_files"),
            F.sum(xxhash64("location").cast("decimal(38)")).alias("fingerprint"),
        )
        .join(known_folders, ["folder", "fingerprint"], "left_anti")
    )
    if changed_folders.isEmpty():
        return
    days = collect_days(
        known_folders.join(changed_folders, "folder", "left_semi").withColumnRenamed(
            "changed_on", DAY
        )
    )
    today = lit(datetime.now(timezone.utc).date())
    file_key = ["source", "location"]
    candidates = skew_aware_left_join(
        files, changed_folders, "folder", col("n_files")
    ).where("n_files IS NOT NULL")
    new_files = checkpoint(
        _with_file_metadata(
            candidates.dropDuplicates(file_key).join(table.rows(days), file_key, "anti")
        )
    )
    if on_new_files:
        on_new_files(new_files)
    table.append(
        rows=new_files.withColumn(DAY, today),
        folders=changed_folders.withColumn("changed_on", today),
    )
    table.merge_recent(RUNS_PER_MERGE)


def _scan_roots(
    table: AppendOnlyTable, roots: Mapping[str, str], on_new_files: OnNewFiles | None
) -> None:
    # Use a separate queue per day to prevent unbounded growth.
    spark = table.spark
    scan_dir = f"{table.root}/sweeps/{datetime.now(timezone.utc):%Y-%m-%d}"

    def enqueue(folders: DataFrame) -> None:
        folders.select("source", "root", "path").write.mode("append").parquet(
            f"{scan_dir}/queue"
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        entries = checkpoint(batch_df)
        _add_new_files(table, entries, on_new_files)
        if (pending_folders := entries.where("is_folder")).count():
            enqueue(pending_folders)

    root_entries = [
        {"source": source, "root": qualify_path(spark, root), "path": ""}
        for source, root in roots.items()
    ]
    enqueue(spark.createDataFrame(pa.Table.from_pylist(root_entries)))
    queue_stream = spark.readStream.schema(_QUEUE_SCHEMA).parquet(f"{scan_dir}/queue")
    writer = list_folders(
        repartition_for_compute(queue_stream, "source", "path")
    ).writeStream.foreachBatch(process_batch)
    query = writer.option("checkpointLocation", f"{scan_dir}/progress").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def discover_files(
    table: AppendOnlyTable,
    roots: Mapping[str, str],
    on_new_files: OnNewFiles | None = None,
    pause_seconds: float | None = None,
) -> None:
    """Add each file under `roots` (keyed by source name) to a `catalog_table` exactly once.

    Files must be moved into place atomically; their age is ignored. `on_new_files` receives new
    rows just before the commit, so delivery is at-least-once if the job stops in between. Scans
    once and returns, unless `pause_seconds` sets a polling interval.
    """
    _scan_roots(table, roots, on_new_files)
    while pause_seconds is not None:
        time.sleep(pause_seconds)
        _scan_roots(table, roots, on_new_files)
