"""Queries for total electron content (TEC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyripple.operators import channels, signal_pairs, tec
from skyripple.plans.phase import read_chain
from skyripple.sources.tables import read_table, read_tables


def tec_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slant TEC from carrier phase and from pseudorange for band pairs 1-2 and 1-3."""
    return tec.slant_tec(read_chain(spark, data_dir))


def tec_slip_repair_tecu(
    spark: SparkSession, data_dir: str, threshold_tecu: float = 1
) -> DataFrame:
    """Compute carrier TEC and repair its cycle slips using a threshold in TEC units."""
    return tec.repair_tec(read_chain(spark, data_dir), threshold_tecu)


def glonass_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each GLONASS satellite's frequency channel per period from its wavelength."""
    return channels.build_channel_periods(read_table(spark, data_dir, "observations"))


def tec_detrended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute high-frequency TEC fluctuations from detrended phases."""
    return tec.tec_fluctuation(read_chain(spark, data_dir))


def tec_leveled_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level carrier TEC to pseudorange TEC over each continuous arc."""
    return tec.level_tec_arcs(read_table(spark, data_dir, "observations"))


def tec_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of TEC index (ROTI) per satellite and five-minute window."""
    return tec.rate_of_tec_index(read_table(spark, data_dir, "observations"))


def vertical_tec_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly vertical TEC on a one-degree grid of ionospheric pierce points."""
    return tec.vertical_tec_map(
        *read_tables(spark, data_dir, "observations", "recordings")
    )


def tec_all_satellites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute jump-corrected phase TEC and code TEC from the commercial receivers' logs."""
    return signal_pairs.satellite_tec(read_table(spark, data_dir, "signal_obs"))


def tec_l1_l5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative TEC from the L1 and L5 phases in the commercial receivers' logs."""
    return signal_pairs.l1_l5_tec(read_table(spark, data_dir, "signal_obs"))
