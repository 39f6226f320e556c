"""Legacy batch job: zipped binary recordings to full-rate detrended band-1 phase (level 1)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    concat,
    count,
    expr,
    lit,
    max_by,
    min_by,
    size,
)

from skyripple.functions.indices import linear_power
from skyripple.functions.paths import format_version
from skyripple.jobs.convert import QUARANTINE_SCHEMA, get_rejected_files
from skyripple.operators.older import compute_detrended_phase
from skyripple.operators.skew import prepare_medians
from skyripple.session import checkpoint, scratch_folder
from skyripple.sources.files import Paths, find_files, qualify_path, with_file_ids
from skyripple.sources.layouts import BINARY_LAYOUTS
from skyripple.sources.recordings import inspect_recordings, read_level0
from skyripple.sources.single_files import read_single_files, write_single_files
from skyripple.sources.store import UnitTable

LEVEL1_SCHEMA = """
    file_id bigint, prn string, datetime timestamp, sig_phi_l1 double, cycleslips int, snr double,
    elev int, azim int"""
# Maps level-1 column names to the names used by the legacy scripts.
LEGACY_COLUMN_NAMES = {
    "datetime": "Datetime",
    "prn": "PRN",
    "sig_phi_l1": "Sig_Phi_L1",
    "cycleslips": "cycleslips",
    "snr": "SNR",
    "azim": "az",
    "elev": "el",
}


def level1_table(spark: SparkSession, output_root: str) -> UnitTable:
    """Return the level-1 table under `output_root`. Skipped and corrupt files are quarantined."""
    return UnitTable(
        spark,
        f"{output_root}/lvl1",
        LEVEL1_SCHEMA,
        unit_schema="file_id bigint, path string",
        unit_id=["file_id"],
        quarantine_schema=QUARANTINE_SCHEMA,
    )


@contextmanager
def _inspect_level1_files(files: DataFrame) -> Iterator[DataFrame]:
    """Yield all files with a `status`, which is `skipped` for all but zipped binary recordings."""
    is_binary = format_version("path").isin(*BINARY_LAYOUTS)
    is_input = (col("path").endswith(".bin.zip") & is_binary).eqNullSafe(True)
    skipped = files.where(~is_input).selectExpr(
        "file_id", "path", "'skipped' AS status"
    )
    with scratch_folder(files.sparkSession, "pieces") as scratch_dir:
        archives = inspect_recordings(files.where(is_input), scratch_dir)
        yield checkpoint(archives.unionByName(skipped, allowMissingColumns=True))


def _build_level1_rows(inspected: DataFrame) -> DataFrame:
    # Checkpoint to avoid decoding twice: records are counted per series and then processed.
    records = checkpoint(
        read_level0(inspected, wrap_angles=False)
        .where("datetime IS NOT NULL")
        .select(
            "file_id",
            "rec_no",
            "datetime",
            "cons",
            "svid",
            "elev",
            "azim",
            "snr1",
            "cph1",
        )
    )
    return compute_detrended_phase(records, keep=["snr1", "elev", "azim"]).withColumns(
        {
            "sig_phi_l1": col("dphi"),
            "cycleslips": expr("int(slip)"),
            "snr": linear_power("snr1"),
        }
    )


def write_level1(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    inputs: Paths = "",
    catalog: DataFrame | None = None,
) -> UnitTable:
    """Process the zipped binary recordings in `inputs`, overwriting their existing rows.

    Angles keep their sign, `snr` is linear, and no clock correction is applied.
    """
    table = level1_table(spark, output_root)
    with _inspect_level1_files(
        with_file_ids(find_files(spark, input_root, inputs), catalog)
    ) as inspected:
        table.replace(
            inspected.where("status = 'ok'"),
            _build_level1_rows(inspected),
            get_rejected_files(inspected),
        )
    return table


def export_level1(
    spark: SparkSession,
    input_root: str,
    output_folder: str,
    inputs: Paths = "",
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Export the rows of `write_level1` in the legacy format, with one file per archive.

    `X.bin.zip` produces `Xlvl1_alt.pq`, sorted by satellite and time, overwriting any existing
    file. All outputs share one directory, so if archive names collide, only the path that sorts
    last is exported. Returns every input with its `output_name`, or the `reason` it has none.
    """
    name_sql = "replace(substring_index(path, '/', -1), '.bin.zip', 'lvl1_alt.pq')"
    rank_sql = f"row_number() OVER (PARTITION BY status, {name_sql} ORDER BY path DESC, file_id)"
    reason_sql = f"CASE WHEN status != 'ok' THEN status WHEN {rank_sql} > 1 THEN 'name_clash' END"
    with _inspect_level1_files(
        with_file_ids(find_files(spark, input_root, inputs), catalog)
    ) as inspected:
        validated = inspected.withColumn("reason", expr(reason_sql))
        manifest = checkpoint(
            validated.selectExpr("*", f"nvl2(reason, NULL, {name_sql}) AS output_path")
        )
        sources = manifest.where("reason IS NULL")
        root = qualify_path(spark, output_folder)
        rows = _build_level1_rows(sources).withColumnsRenamed(LEGACY_COLUMN_NAMES)
        write_single_files(
            sources, rows, list(LEGACY_COLUMN_NAMES.values()), ["PRN", "Datetime"], root
        )
    return manifest.selectExpr(
        "file_id", "path", "output_path AS output_name", "reason"
    )


def describe_level1_files(report: DataFrame, output_folder: str) -> DataFrame:
    """Read back the files written by `export_level1` and return one summary row per file."""
    exported = report.where("reason IS NULL").select("file_id", "output_name")
    uri = concat(
        lit(f"{qualify_path(report.sparkSession, output_folder)}/"), "output_name"
    )
    files = exported.select(
        "file_id", col("output_name").alias("path"), uri.alias("uri")
    )
    data_schema = LEVEL1_SCHEMA.replace("file_id bigint,", "")
    rows = read_single_files(
        files, data_schema, LEGACY_COLUMN_NAMES, lambda *_: LEGACY_COLUMN_NAMES
    ).rows
    with_abs_phase = rows.withColumn("size", F.abs("sig_phi_l1"))
    with_abs_phase, median_sql = prepare_medians(with_abs_phase, ["file_id"], ["size"])
    summaries = with_abs_phase.groupBy("file_id").agg(
        count("*").alias("n_rows"),
        size(collect_set("prn")).cast("long").alias("n_satellites"),
        F.sum("cycleslips").alias("n_slips"),
        min_by("datetime", "row_no").alias("first_time"),
        max_by("datetime", "row_no").alias("last_time"),
        avg("snr").alias("mean_snr"),
        F.min("elev").alias("min_el"),
        expr(median_sql["size"]).alias("median_abs_phase"),
    )
    count_columns = ["n_rows", "n_satellites", "n_slips"]
    return exported.join(summaries, "file_id", "left").fillna(0, count_columns)
