"""Clean the legacy receivers' minute files and enrich them with station metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyripple.functions.values import present
from skyripple.operators.stations import with_stations

# Links at a high enough elevation that ground multipath is not mistaken for scintillation.
HIGH_ELEVATION_CONDITION = "elev > 20 AND elev <= 90"
# Minutes of sufficient quality to compare their phase index with a commercial receiver's.
COMPARABLE_CONDITION = (
    "elev > 30 AND elev <= 90 AND n_samples > 590 AND cycleslips < 10"
)
# Minutes missing fewer than ten of the 1,200 samples expected at 20 Hz.
FULLY_SAMPLED_CONDITION = "n_samples > 1190"


def clean_minutes(minutes: DataFrame) -> DataFrame:
    """Replace NaN and infinite measurements with null."""
    measurement_cols = ("sig_phi_l1", "s4", "tau", "elev", "azim")
    return minutes.withColumns({name: present(name) for name in measurement_cols})


def deduplicate_minutes(minutes: DataFrame, condition: str, *columns: str) -> DataFrame:
    """Clean and filter minute rows, then return the distinct rows of their key and `columns`."""
    filtered = clean_minutes(minutes).where(condition)
    return filtered.select("file_id", "minbin", "prn", *columns).distinct()


def enrich_minutes(
    minutes: DataFrame, recordings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add station code, position and dip latitude, dropping unmatched files and rows with nulls."""
    return (
        with_stations(clean_minutes(minutes), recordings, stations)
        .selectExpr(
            "file_id",
            "minbin",
            "prn",
            "sig_phi_l1",
            "n_samples",
            "cycleslips",
            "s4",
            "tau",
            "elev",
            "azim",
            "station_id",
            "code",
            "lat AS lat0",
            "lon AS lon0",
            "dip0",
        )
        .dropna()
    )
