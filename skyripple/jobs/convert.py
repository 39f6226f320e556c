"""Convert raw recordings to level 0, tolerating corrupt files and interrupted runs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, nullif

from skyripple.functions.paths import format_version, level0_path
from skyripple.functions.times import utc_date
from skyripple.session import checkpoint, scratch_folder
from skyripple.sources.files import Paths, find_files, with_file_ids
from skyripple.sources.recordings import LEVEL0_SCHEMA, inspect_recordings, read_level0
from skyripple.sources.store import DAY, KeyedTable, UnitTable

QUARANTINE_SCHEMA = "file_id bigint, path string, reason string"


def level0_table(
    spark: SparkSession,
    output_root: str,
    key: str = "output_path",
    compression: str = "zstd",
    compression_level: int = 3,
) -> UnitTable:
    """Return the level-0 table under `output_root`.

    The default `key` deduplicates recordings that were uploaded both zipped and uncompressed;
    with `path`, every upload is stored. `compression_level` applies to zstd.
    """
    return UnitTable(
        spark,
        f"{output_root}/lvl0",
        f"{LEVEL0_SCHEMA}, {DAY} date",
        unit_schema="file_id bigint, path string, output_path string",
        unit_id=["file_id"],
        key=[key],
        quarantine_schema=QUARANTINE_SCHEMA,
        options={
            "compression": compression,
            "parquet.compression.codec.zstd.level": str(compression_level),
        },
    )


def read_level0_records(table: UnitTable, files_df: DataFrame) -> DataFrame:
    """Read the given files' timestamped records from a level-0 table, as observations."""
    return table.rows_of(files_df).where("datetime IS NOT NULL").drop("version", DAY)


def get_rejected_files(inspected_df: DataFrame) -> DataFrame:
    """Return quarantine rows for the inspected files that failed validation."""
    return inspected_df.where("status != 'ok'").selectExpr(
        "file_id", "path", "status AS reason"
    )


def get_newly_rejected_files(table: UnitTable, rejected_df: DataFrame) -> DataFrame:
    """Return rejected files that are already in the table and must be overwritten with no rows."""
    return rejected_df.join(table.units(), "path", "left_semi").select(
        "file_id", "path"
    )


def _quarantine_table(spark: SparkSession, quarantine_root: str) -> KeyedTable:
    return KeyedTable(spark, quarantine_root, QUARANTINE_SCHEMA, ["path"])


def update_quarantine(inspected_df: DataFrame, quarantine_root: str) -> None:
    """Upsert validation results into the quarantine table, clearing `reason` for valid files."""
    results_df = inspected_df.withColumn("reason", nullif("status", lit("ok")))
    _quarantine_table(inspected_df.sparkSession, quarantine_root).upsert(results_df)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """Return the uploads that failed their most recent validation, with the `reason`."""
    return _quarantine_table(spark, quarantine_root).rows().where("reason IS NOT NULL")


def validate_uploads(
    spark: SparkSession,
    input_root: str,
    quarantine_root: str,
    inputs: Paths = "",
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Validate uploads without converting them, and store the results for `read_quarantine`."""
    files_df = with_file_ids(find_files(spark, input_root, inputs), catalog)
    inspected_df = checkpoint(inspect_recordings(files_df, for_reading=False))
    update_quarantine(inspected_df, quarantine_root)
    return inspected_df.select(
        "file_id", "path", "version", "status", "n_records", "tail_bytes"
    )


def convert_files(
    files_df: DataFrame, table: UnitTable, overwrite: bool = False
) -> DataFrame:
    """Convert the files that have no output yet, and return a report row for every input file.

    Results match processing the files in path order: `status` is skipped if the output already
    exists, failed (with a `reason`) if the file is invalid, and otherwise converted. `n_rows` is
    the number of rows stored for the file's output after the run.
    """
    files_df = checkpoint(files_df.withColumn("output_path", level0_path("path")))
    pending_df = (
        files_df if overwrite else files_df.join(table.units(), table.key, "left_anti")
    )
    # When several files map to the same output, use the first valid one by path as the source.
    source_expr = f"min(IF(status = 'ok', path, NULL)) OVER (PARTITION BY nvl({table.key[0]}, path))"
    with scratch_folder(table.spark, "pieces") as scratch_dir:
        inspected_df = checkpoint(
            inspect_recordings(pending_df, scratch_dir)
            .withColumn("output_path", level0_path("path"))
            .withColumn("source", expr(source_expr))
        )
        if not inspected_df.isEmpty():
            sources_df = inspected_df.where("path = source")
            records_df = read_level0(sources_df).withColumn(DAY, utc_date("datetime"))
            table.replace(sources_df, records_df, get_rejected_files(inspected_df))

    attempts_df = inspected_df.where("source IS NULL OR path <= source").selectExpr(
        "path",
        "IF(status = 'ok', 'converted', 'failed') AS status",
        "nullif(status, 'ok') AS reason",
    )
    return (
        files_df.join(attempts_df, "path", "left")
        .join(table.units().select(*table.key, "n_rows"), table.key, "left")
        .fillna({"status": "skipped"})
        .select("file_id", "path", "output_path", "status", "reason", "n_rows")
    )


def convert(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    inputs: Paths | None = None,
    *,
    missing_only: bool = False,
    versions: Collection[str] | None = None,
    overwrite: bool = False,
    catalog: DataFrame | None = None,
    compression: str = "zstd",
    compression_level: int = 3,
) -> DataFrame:
    """Convert recordings under `input_root` into the level-0 table under `output_root`.

    `inputs` are files, directories or glob patterns. With `missing_only`, only recordings with no
    output are processed and reported, scanning the whole root unless `inputs` is given. `versions`
    filters by format version, and `catalog` assigns file ids. Returns the `convert_files` report.
    """
    if inputs is None and not missing_only:
        raise ValueError(
            "name the inputs to convert (files or a pattern), or set missing_only"
        )
    table = level0_table(
        spark, output_root, compression=compression, compression_level=compression_level
    )
    files_df = with_file_ids(
        find_files(spark, input_root, "" if inputs is None else inputs), catalog
    )
    files_df = files_df.withColumn("output_path", level0_path("path"))
    if versions is not None:
        files_df = files_df.where("output_path IS NOT NULL").where(
            format_version("path").isin(*versions)
        )
    if missing_only:
        files_df = files_df.where("output_path IS NOT NULL").join(
            table.units(), table.key, "left_anti"
        )
    return convert_files(files_df, table, overwrite)


def build_upload_report(table: UnitTable) -> DataFrame:
    """Return one row per converted or quarantined file, with statistics on its stored records."""
    converted_df = table.units().selectExpr("file_id", "path", "'ok' AS status")
    status_df = converted_df.unionByName(
        table.quarantine().withColumnRenamed("reason", "status")
    )
    stats_df = (
        table.rows()
        .groupBy("file_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("cons", "svid").alias("n_satellites"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )
    )
    return status_df.join(stats_df, "file_id", "left").fillna(
        0, ["n_rows", "n_satellites"]
    )
