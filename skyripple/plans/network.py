"""Network-wide queries: stations, maps, events and climatology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyripple.operators import climatology, minutes, regions, sky, stations
from skyripple.sources.tables import read_table, read_tables


def _read_minutes_and_recordings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "legacy_minutes", "recordings")


def _read_station_minute_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "legacy_minutes", "recordings", "stations")


def recording_station_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's position and the station within 1 km, or the reason it is unmatched."""
    return stations.build_match_report(
        *read_tables(spark, data_dir, "recordings", "stations")
    )


def station_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outline of each station's ionospheric footprint above 30 degrees elevation."""
    return stations.footprints(read_table(spark, data_dir, "stations"))


def station_enriched_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the rows of all minute files with station code, position and dip latitude."""
    return minutes.enrich_minutes(*_read_station_minute_tables(spark, data_dir))


def pierce_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ionospheric pierce point at 350 km for each minute's line of sight."""
    return sky.pierce_points(*_read_minutes_and_recordings(spark, data_dir))


def scintillation_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate S4 and sigma-phi by one-degree pierce-point grid cell and 15-minute window."""
    return sky.scintillation_map(*_read_minutes_and_recordings(spark, data_dir))


def disturbance_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group disturbed pierce points into regions that are connected in space and time."""
    return regions.find_disturbance_regions(
        *_read_minutes_and_recordings(spark, data_dir)
    )


def pierce_point_conjunctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station pairs with nearby pierce points and summarize their S4 agreement."""
    return sky.summarize_conjunctions(*_read_station_minute_tables(spark, data_dir))


def occurrence_by_dip_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scintillation occurrence by dip latitude, month and local time."""
    return climatology.occurrence_by_dip_and_hour(
        *_read_station_minute_tables(spark, data_dir)
    )


def scintillation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive disturbed minutes per station and satellite."""
    return climatology.scintillation_events(
        *_read_station_minute_tables(spark, data_dir)
    )


def strongest_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten minutes by S4 for each station and month."""
    return climatology.strongest_minutes(*_read_station_minute_tables(spark, data_dir))


def station_sky_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate S4 by direction at each station to reveal multipath and obstructions."""
    return climatology.sky_profile(*_read_station_minute_tables(spark, data_dir))


def approx_index_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of S4 and sigma-phi per station."""
    return climatology.index_quantiles(*_read_station_minute_tables(spark, data_dir))
