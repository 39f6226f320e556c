"""Queries for the scintillation indices and the product levels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyripple.functions.gnss import band_column_names
from skyripple.jobs import deliveries
from skyripple.jobs.levels import LEVELS
from skyripple.jobs.process import write_products
from skyripple.jobs.product_files import describe_exports, export_products
from skyripple.jobs.station_store import StationStore, summarize_station_days
from skyripple.operators import amplitude, decorrelation, products
from skyripple.operators.products import MINUTE_INDICES
from skyripple.plans.phase import read_chain
from skyripple.session import checkpoint, new_work_folder
from skyripple.sources.store import UnitTable
from skyripple.sources.tables import read_table, read_tables

_FIRST_VALUE_COLUMNS = [
    "datetime",
    "elev",
    "azim",
    *band_column_names("snr"),
    "tec_cph12",
    "tec_cph13",
    "tec_rng12",
    "tec_rng13",
    "tec12",
    "tec13",
    "clock_term",
]
# The subset of stored product columns that most studies use.
LEVEL3_COLUMNS = ["file_id", "prn", "minbin", *_FIRST_VALUE_COLUMNS, *MINUTE_INDICES]
LEVEL2_COLUMNS = [
    "file_id",
    "prn",
    "secbin",
    "minbin",
    *_FIRST_VALUE_COLUMNS,
    *band_column_names("cph", "rng", "detrended_noclk_cph"),
    *MINUTE_INDICES,
]


def store_products(spark: SparkSession, data_dir: str, level: str) -> UnitTable:
    """Compute one product level from all observations and write it to a new table."""
    observations = read_table(spark, data_dir, "observations")
    return write_products(observations, new_work_folder(spark, "products"), level).table


def s4_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw and noise-corrected amplitude index S4 per satellite, minute and band."""
    return amplitude.s4_by_minute(read_table(spark, data_dir, "observations"))


def sigma_phi_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute sigma-phi with its sample count, slip count and quality flag."""
    return products.sigma_phi_by_minute(read_chain(spark, data_dir))


def snr_decorrelation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decorrelation time of signal power per satellite and minute."""
    return decorrelation.snr_decorrelation(read_table(spark, data_dir, "observations"))


def lvl3_minute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the level-3 product: sigma-phi, S4, TEC, slips and quality per satellite and minute."""
    return store_products(spark, data_dir, "lvl3").rows().select(*LEVEL3_COLUMNS)


def lvl2_second_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the level-2 product: one row per satellite and second, with its minute's indices."""
    return store_products(spark, data_dir, "lvl2").rows().select(*LEVEL2_COLUMNS)


def full_rate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its clock-free phases and its minute's indices."""
    return products.full_rate_products(read_chain(spark, data_dir))


def _split_deliveries(
    observations: DataFrame, recordings: DataFrame
) -> list[DataFrame]:
    all_deliveries = checkpoint(deliveries.get_deliveries(observations, recordings))
    earliest = deliveries.get_earliest_deliveries(all_deliveries)
    return [earliest, all_deliveries.join(earliest, "file_id", "left_anti")]


def lvl3_replace_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a level-3 table from the earliest deliveries, then upsert the later ones."""
    observations, recordings = read_tables(
        spark, data_dir, "observations", "recordings"
    )
    table = deliveries.delivery_table(spark, new_work_folder(spark, "delivered"))
    for batch in _split_deliveries(observations, recordings):
        deliveries.merge_deliveries(table, batch, observations)
    return table.rows().select(
        "path", "prn", "minbin", "file_id", "arrived_at", *MINUTE_INDICES
    )


def lvl3_station_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a level-3 store partitioned by station and day, and summarize each station-day."""
    observations, recordings = read_tables(
        spark, data_dir, "observations", "recordings"
    )
    store = StationStore(spark, new_work_folder(spark, "stations"))
    for batch in _split_deliveries(observations, recordings):
        store.merge(batch, observations, read_table(spark, data_dir, "stations"))
    return summarize_station_days(store.read())


def export_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each recording's level-2 and level-3 files, republishing them on redelivery."""
    observations, recordings = read_tables(
        spark, data_dir, "observations", "recordings"
    )
    store_dir, export_dir = (
        new_work_folder(spark, name) for name in ("delivered", "published")
    )
    tables = [
        deliveries.delivery_table(spark, f"{store_dir}/{level}", level)
        for level in LEVELS
    ]
    for batch in _split_deliveries(observations, recordings):
        deliveries.merge_deliveries(tables, batch, observations)
        for level, table in zip(LEVELS, tables):
            export_products(table, level, export_dir)
    return reduce(
        DataFrame.union,
        (describe_exports(spark, level, export_dir) for level in LEVELS),
    )


def peak_window_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full-rate samples in each recording's peak scintillation window."""
    return amplitude.select_peak_windows(read_table(spark, data_dir, "observations"))


def tracking_loss_by_s4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cycle slips and missing phase as a function of S4, per constellation and band."""
    return products.tracking_loss_by_s4(read_chain(spark, data_dir))
