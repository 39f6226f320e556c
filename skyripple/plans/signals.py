"""Queries on the commercial receivers' 20 Hz logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyripple.operators import signal_pairs, tracks
from skyripple.sources.tables import read_table


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal's frequency, slot and tracking coverage."""
    return tracks.signal_coverage(read_table(spark, data_dir, "signal_obs"))


def signal_phase_detrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slip-repaired, high-pass filtered carrier phase of every signal."""
    return tracks.detrend_tracks(read_table(spark, data_dir, "signal_obs"))


def regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample phase and SNR to a regular 50 ms grid, interpolating missing epochs."""
    return tracks.regular_grid(read_table(spark, data_dir, "signal_obs"))


def jump_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct pseudoranges by subtracting each clock step from all subsequent values."""
    return tracks.remove_clock_steps(read_table(spark, data_dir, "signal_obs"))


def slope_jump_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct pseudoranges by extrapolating the preceding slope across each jump."""
    return tracks.remove_clock_steps(
        read_table(spark, data_dir, "signal_obs"), keep_slope=True
    )


def signal_equalizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amplify high-frequency SNR fluctuations with a zero-phase equalizer."""
    return tracks.equalize_snr(read_table(spark, data_dir, "signal_obs"))


def signal_pair_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-priority signal pair that has both phases, per satellite and epoch."""
    return signal_pairs.select_phase_pairs(read_table(spark, data_dir, "signal_obs"))


def pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the detrended phases of a satellite's two signals, per minute."""
    return signal_pairs.pair_agreement(read_table(spark, data_dir, "signal_obs"))


def best_pair_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the satellite whose two signals agree best, per log and minute."""
    return signal_pairs.best_agreeing_satellite(pair_agreement(spark, data_dir))


def signal_log_minute_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-phi and S4 per signal and minute.

    The satellite whose two signals agree best is used as the clock reference.
    """
    return signal_pairs.minute_indices(read_table(spark, data_dir, "signal_obs"))
