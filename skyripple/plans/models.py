"""Queries that fit models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skyripple.models import calibration, conditions, doppler, nowcast, tec_bias
from skyripple.session import checkpoint, new_work_folder
from skyripple.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def sigma_phi_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a per-station linear calibration from low-cost to commercial sigma-phi."""
    tables = read_tables(
        spark, data_dir, "legacy_minutes", "ref_minutes", "recordings", "stations"
    )
    calibration_table = calibration.calibration_table(
        spark, new_work_folder(spark, "calibration")
    )
    return calibration.calibrate(
        calibration.build_calibration_pairs(*tables), calibration_table
    )


def snr_elevation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's expected SNR by elevation, as a baseline for antenna health."""
    tables = read_tables(spark, data_dir, "observations", "recordings", "stations")
    return calibration.fit_snr_by_elevation(*tables)


def robust_doppler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cubic trend, robust to cycle slips, to each satellite's phase steps."""
    return doppler.fit_doppler(read_table(spark, data_dir, "observations"))


def tec_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate receiver and satellite hardware biases from passes and short recordings."""
    pass_means, recording_means = (
        tec_bias.compute_minute_means(
            *read_tables(spark, data_dir, obs_table, files_table, "stations")
        )
        for obs_table, files_table in (
            ("pass_obs", "pass_files"),
            ("observations", "recordings"),
        )
    )
    return tec_bias.fit_anchored_biases(pass_means, recording_means)


def pass_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hardware biases and their standard errors from full satellite passes only."""
    tables = read_tables(spark, data_dir, "pass_obs", "pass_files", "stations")
    return tec_bias.fit_biases(tec_bias.compute_link_means(*tables))


def station_vertical_tec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute vertical TEC per station and 15-minute window, without hardware biases."""
    tables = read_tables(spark, data_dir, "observations", "recordings", "stations")
    link_means = checkpoint(tec_bias.compute_link_means(*tables))
    return tec_bias.station_vertical_tec(
        link_means, checkpoint(tec_bias.fit_biases(link_means))
    )


def scintillation_nowcast(
    spark: SparkSession, data_dir: str, split_date: str = "2025-09-01"
) -> DataFrame:
    """Forecast scintillation five minutes ahead from `split_date` on, training on earlier data."""
    features = nowcast.build_link_features(
        read_table(spark, data_dir, "legacy_minutes")
    )
    examples = checkpoint(features.where("label IS NOT NULL"))
    forecast, metrics = nowcast.backtest(
        examples, split_date, new_work_folder(spark, "nowcast")
    )
    log.info(
        "%d held-out minutes: error %s, against %s for a constant forecast", *metrics
    )
    return forecast


def link_condition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each minute to one of four link-condition clusters."""
    minutes = read_table(spark, data_dir, "legacy_minutes")
    return conditions.cluster_conditions(
        minutes, new_work_folder(spark, "link-conditions")
    )
