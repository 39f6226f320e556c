"""Queries that expose each stage of the phase processing chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyripple.functions.gnss import band_column_names
from skyripple.operators import audit, spectrum
from skyripple.operators.phase import SAMPLE_KEY, PhaseChain
from skyripple.sources.tables import read_table


def read_chain(spark: SparkSession, data_dir: str) -> PhaseChain:
    """Build the default `PhaseChain` over all observations."""
    return PhaseChain(read_table(spark, data_dir, "observations"))


def cycle_slip_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled phase and a cycle-slip flag per sample and band."""
    return read_chain(spark, data_dir).repair_steps("filled", "phase", "slip")


def cycle_slip_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove cycle slips from the phase per sample and band, unless the series is unrepairable."""
    return read_chain(spark, data_dir).repair_steps("repaired", "n_slips", "given_up")


def edge_gap_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag samples within three minutes of a series' start, its end or a tracking gap."""
    chain = read_chain(spark, data_dir)
    return chain.with_unrated(
        chain.select(*SAMPLE_KEY, *band_column_names("edgegap_mask_cph"))
    )


def phase_detrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's repaired, high-pass filtered phases and cycle-slip flags."""
    chain = read_chain(spark, data_dir)
    columns = [*SAMPLE_KEY, *band_column_names("detrended_cph", "cycleslips_cph")]
    return chain.with_unrated(chain.select(*columns))


def receiver_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate receiver clock noise per epoch as the median over satellites and two bands."""
    return read_chain(spark, data_dir).clock()


def clock_free_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's ionospheric phase fluctuation: detrended phase minus clock noise."""
    chain = read_chain(spark, data_dir)
    columns = [*SAMPLE_KEY, "datetime", *band_column_names("detrended_noclk_cph")]
    return chain.with_unrated(chain.select(*columns))


def glonass_clock_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the dispersion of each GLONASS satellite's clock-free phase in ten-second windows."""
    return audit.glonass_clock_slices(read_chain(spark, data_dir))


def phase_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the spectral strength and slope of clock-free phase per satellite, minute and band."""
    return spectrum.fit_phase_spectra(read_chain(spark, data_dir))
