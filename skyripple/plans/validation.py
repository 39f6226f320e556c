"""Queries that validate the low-cost receivers' products against independent reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyripple.jobs import logs
from skyripple.operators import amplitude, compare, products
from skyripple.operators.minutes import enrich_minutes
from skyripple.operators.stations import with_stations
from skyripple.plans.older import sigma_phi_about_median
from skyripple.plans.phase import read_chain
from skyripple.plans.products import store_products
from skyripple.session import new_work_folder
from skyripple.sources.logs import MINUTE_LOG, split_lines
from skyripple.sources.tables import read_table, read_tables


def _join_stations(rows: DataFrame, data_dir: str) -> DataFrame:
    return with_stations(
        rows, *read_tables(rows.sparkSession, data_dir, "recordings", "stations")
    )


def compare_with_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stored level-3 sigma-phi against the commercial receiver, per station."""
    level3_df = _join_stations(store_products(spark, data_dir, "lvl3").rows(), data_dir)
    return compare.score_sigma_phi(
        level3_df, read_table(spark, data_dir, "ref_minutes")
    )


def sigma_phi_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each reliable minute's sigma-phi with the commercial receiver's, for a scatter plot."""
    minutes_df = products.sigma_phi_for_known_rates(
        read_chain(spark, data_dir), "elev", bands=(1,)
    )
    reference_df = read_table(spark, data_dir, "ref_minutes")
    return compare.sigma_phi_pairs(_join_stations(minutes_df, data_dir), reference_df)


def compare_s4_with_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score corrected S4 against the commercial receiver, per station and constellation."""
    obs_df, reference_df = read_tables(spark, data_dir, "observations", "ref_minutes")
    return compare.score_s4(
        _join_stations(amplitude.s4_by_minute(obs_df), data_dir), reference_df
    )


def compare_by_satellite_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join high-elevation legacy sigma-phi to the commercial receiver's per-satellite mean."""
    minutes_df = _join_stations(sigma_phi_about_median(spark, data_dir), data_dir)
    return compare.join_satellite_means(
        minutes_df, read_table(spark, data_dir, "ref_minutes")
    )


def compare_old_new_sigma_phi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current sigma-phi with the legacy software's minute files from the same station."""
    new = products.sigma_phi_for_known_rates(
        read_chain(spark, data_dir), "elev", "fs", bands=(1,)
    )
    old = enrich_minutes(
        *read_tables(spark, data_dir, "legacy_minutes", "recordings", "stations")
    )
    return compare.compare_legacy_sigma_phi(_join_stations(new, data_dir), old)


def quiet_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each recording's quietest satellite tracked throughout by the commercial receiver."""
    obs_df, reference_df = read_tables(spark, data_dir, "observations", "ref_minutes")
    spans_df = _join_stations(compare.recording_spans(obs_df), data_dir)
    return compare.select_quiet_satellites(spans_df, reference_df)


def ismr_merge_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the commercial receivers' exports, then their minute logs, into a single table."""
    exports_df, lines_df = read_tables(spark, data_dir, "ref_minutes", "ismr_lines")
    table = logs.merged_minutes_table(spark, new_work_folder(spark, "merged-minutes"))
    logs.merge_exports(table, exports_df)
    logs.merge_logged_minutes(
        table, MINUTE_LOG.convert(split_lines(lines_df, MINUTE_LOG))
    )
    return table.rows()
