"""Schemas and readers for the receiver network's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RECORD_FIELDS = """
    datetime timestamp, cons int, svid int, elev int, azim int,
    snr1 int, snr2 int, snr3 int, cph1 double, cph2 double, cph3 double,
    rng1 double, rng2 double, rng3 double, leap smallint, pst3 smallint, rst3 smallint,
    lon float, lat float, hei float"""

SCHEMAS = {
    # Full-rate level-0 records from the low-cost receivers.
    "observations": f"file_id bigint, rec_no bigint, {RECORD_FIELDS}",
    # One row per delivered level-0 or minute file.
    "recordings": "file_id bigint, path string, arrived_at timestamp",
    # Raw recordings, as uploaded.
    "raw_files": "file_id bigint, path string, modified_at timestamp, content binary",
    # Working directory of individual level-0 and product files written by external software.
    "stored_files": "file_id bigint, path string, modified_at timestamp, content binary",
    # Low-rate calibration recordings of full satellite passes, and their records.
    "pass_files": "file_id bigint, path string, arrived_at timestamp",
    "pass_obs": """
        file_id bigint, rec_no bigint, datetime timestamp, cons int, svid int, elev int, azim int,
        cph1 double, cph2 double, rng1 double, rng2 double""",
    "archive_listing": "path string, size_bytes bigint, modified_at timestamp",
    "stations": """
        station_id bigint, region string, code string, lat0 double, lon0 double,
        inclination double""",
    # Minute products from receivers running legacy software.
    "legacy_minutes": """
        file_id bigint, minbin timestamp, prn string, sig_phi_l1 double, n_samples int,
        cycleslips int, s4 double, tau double, elev double, azim double""",
    # Minute exports, minute logs and 20 Hz logs from the commercial reference receivers.
    "ref_minutes": """
        station_id bigint, minbin timestamp, prn string, elevation double, azimuth double,
        phi60_1 string, phi60_2 string, s4l1 double, total_s4_1 double""",
    "ismr_lines": "log_id bigint, line_no bigint, station_id bigint, line string",
    "signal_obs": """
        log_id bigint, line_no bigint, datetime timestamp, svid string, sig string,
        pr double, phase double, snr double""",
    "signal_lines": "log_id bigint, line_no bigint, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`. Missing columns, such as band 3, are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).limit(0).select().to(schema)
