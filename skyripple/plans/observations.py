"""Queries that normalize, reshape and validate level-0 records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyripple.functions.gnss import band_column_names
from skyripple.operators import (
    amplitude,
    audit,
    observations,
    rates,
    resample,
    stations,
)
from skyripple.operators.aggregates import (
    MEAN_DIRECTION,
    MEAN_POWER,
    MEDIAN_STEP,
    resample_columns,
)
from skyripple.sources.tables import read_table, read_tables


def normalize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add satellite and signal names, frequencies and minute bins; set missing values to null."""
    return observations.normalize(read_table(spark, data_dir, "observations")).select(
        "file_id",
        "rec_no",
        "datetime",
        "minbin",
        "cons",
        "svid",
        "prn",
        "elev",
        "azim",
        *band_column_names("sig_", "freq_", "snr", "cph", "rng"),
    )


def sampling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's sampling rate and per-band cycle-slip thresholds."""
    file_profiles = rates.profile_files(read_table(spark, data_dir, "observations"))
    return file_profiles.select(
        "file_id", "max_per_minute", "fs", *band_column_names("threshold_")
    )


def dedupe_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per satellite and epoch, flagging conflicting duplicates."""
    return observations.deduplicate_epochs(read_table(spark, data_dir, "observations"))


def observations_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per sample and signal, the layout of the commercial receivers' logs."""
    return observations.to_long(read_table(spark, data_dir, "observations"))


def resample_minute_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample measurements per satellite and minute with each of six aggregation methods."""
    samples = observations.select_named_samples(
        read_table(spark, data_dir, "observations")
    )
    return resample.resample(samples, ["first", "last", "mean", "median", "min", "max"])


def resample_minute_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each measurement per satellite and minute with an aggregation suited to its unit."""
    samples = observations.select_named_samples(
        read_table(spark, data_dir, "observations")
    )
    methods_by_prefix = {"snr": MEAN_POWER, "cph": MEDIAN_STEP, "rng": "std"}
    methods = {
        name: method
        for prefix, method in methods_by_prefix.items()
        for name in band_column_names(prefix)
    }
    return resample_columns(samples, methods | {"elev": "max", "azim": MEAN_DIRECTION})


def recording_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for data quality issues.

    Reports dropped rows, wrapped elevations, missing values, duplicates, out-of-order rows and gaps.
    """
    return audit.audit_recordings(read_table(spark, data_dir, "observations"))


def sample_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the intervals between consecutive samples per satellite and file."""
    return audit.sample_intervals(read_table(spark, data_dir, "observations"))


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct satellite-seconds per constellation, by month and overall."""
    return audit.monthly_coverage(read_table(spark, data_dir, "observations"))


def satellite_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a reproducible random sample of up to three satellites per recording and minute."""
    return amplitude.sample_satellites(read_table(spark, data_dir, "observations"))


def receiver_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the coordinates in each file name against the receiver's position fixes."""
    return stations.check_positions(
        *read_tables(spark, data_dir, "observations", "recordings")
    )
