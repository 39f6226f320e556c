"""Queries that use the legacy processing algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyripple.operators import older
from skyripple.sources.tables import read_table


def bin_median_slip_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair band-1 cycle slips using the median phase step of each ten-second bin."""
    return older.compute_repaired_phase(read_table(spark, data_dir, "observations"))


def slip_repair_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair band-1 cycle slips by backfilling the next valid step, with no limit on slip count."""
    return older.compute_backfilled_phase(read_table(spark, data_dir, "observations"))


def detrend_map_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the legacy detrended phases of two bands to every original record."""
    return older.with_detrended_phases(read_table(spark, data_dir, "observations"))


def median_reference_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's legacy clock term: the median detrended band-1 phase per epoch."""
    return older.compute_median_phase(
        older.compute_detrended_phase(read_table(spark, data_dir, "observations"))
    )


def sigma_phi_about_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute legacy per-minute sigma-phi of satellites above 30 degrees, about their median."""
    observations = read_table(spark, data_dir, "observations")
    return older.sigma_phi_about_median(observations.where("elev > 30"))


def older_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy minute product: sigma-phi, S4, decorrelation time, slips and direction."""
    return older.summarize_minutes(read_table(spark, data_dir, "observations"))
