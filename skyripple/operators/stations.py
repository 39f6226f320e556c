"""Match recordings to stations using the coordinates in their file names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, when

from skyripple.functions import geo
from skyripple.functions.paths import path_latitude, path_longitude
from skyripple.functions.values import present
from skyripple.operators.skew import prepare_lookup, prepare_medians

MATCH_TOLERANCE_KM = 1.0
# Search radii for positions with no nearby station; the last one covers the whole globe.
_FALLBACK_RADII_KM = (500.0, 20_100.0)


def _parse_path_positions(recordings: DataFrame) -> DataFrame:
    return recordings.select(
        "file_id",
        path_latitude("path").alias("lat"),
        path_longitude("path").alias("lon"),
    )


def file_positions(recordings: DataFrame) -> DataFrame:
    """Return `file_id`, `lat` and `lon` for recordings whose path contains coordinates."""
    return _parse_path_positions(recordings).where("lat IS NOT NULL")


def _find_nearest_station(
    positions: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Fill missing `nearest` values with the nearest station within `radius_km`."""
    station_cells = stations.select(
        explode(geo.neighbor_cell_ids("lat0", "lon0", radius_km)).alias("cell"),
        "station_id",
        "code",
        "inclination",
        "lat0",
        "lon0",
    )
    existing_match = "nearest" if "nearest" in positions.columns else "NULL"
    cell = when(
        expr(f"{existing_match} IS NULL"), geo.grid_cell_id("lat", "lon", radius_km)
    )
    candidate = (
        f"IF(km <= {radius_km}D, struct(km, station_id, code, inclination), NULL)"
    )
    return (
        positions.withColumn("cell", cell)
        .join(station_cells, "cell", "left")
        .withColumn("km", geo.distance_km("lat", "lon", "lat0", "lon0"))
        .groupBy("file_id", "lat", "lon")
        .agg(expr(f"min(coalesce({existing_match}, {candidate})) AS nearest"))
    )


def match_files_to_stations(
    recordings: DataFrame, stations: DataFrame, tolerance_km: float = MATCH_TOLERANCE_KM
) -> DataFrame:
    """Return recordings whose nearest station is within the tolerance and active (has a code).

    Each row has the file's `lat` and `lon` and the station's id, code and dip latitude `dip0`.
    """
    return (
        _find_nearest_station(file_positions(recordings), stations, tolerance_km)
        .where("nearest.code IS NOT NULL")
        .select(
            "file_id",
            "lat",
            "lon",
            "nearest.station_id",
            "nearest.code",
            geo.dip_latitude("nearest.inclination").alias("dip0"),
        )
    )


def with_stations(
    df: DataFrame, recordings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add the `match_files_to_stations` columns to `df`, dropping rows of unmatched files."""
    return df.join(
        prepare_lookup(match_files_to_stations(recordings, stations)), "file_id"
    )


def build_match_report(
    recordings: DataFrame, stations: DataFrame, tolerance_km: float = MATCH_TOLERANCE_KM
) -> DataFrame:
    """Return every recording with its match status and the distance to its nearest station."""
    positions = _parse_path_positions(recordings)
    for radius_km in (tolerance_km, *_FALLBACK_RADII_KM):
        positions = _find_nearest_station(positions, stations, radius_km)
    status = f"""CASE
        WHEN lat IS NULL THEN 'no_position'
        WHEN nearest IS NULL OR nearest.km > {tolerance_km}D THEN 'too_far'
        WHEN nearest.code IS NULL THEN 'no_code'
        ELSE 'matched' END"""
    return positions.withColumn("status", expr(status)).selectExpr(
        "file_id",
        "lat",
        "lon",
        "nearest.km AS distance_km",
        "status",
        "IF(status = 'matched', nearest.station_id, NULL) AS station_id",
        "IF(status = 'matched', nearest.code, NULL) AS code",
    )


def footprints(
    stations: DataFrame, elevation: float = 30, n_points: int = 360
) -> DataFrame:
    """Return each station's ionospheric footprint above `elevation` as a closed ring of points.

    Longitudes are not wrapped, so a ring that crosses the antimeridian stays contiguous.
    """
    lat, lon = geo.pierce_point("lat0", "lon0", f"{elevation}D", "azim")
    return (
        stations.withColumn("point_no", expr(f"explode(sequence(0, {n_points - 1}))"))
        .withColumn("azim", expr(f"360D * point_no / {n_points - 1}"))
        .withColumns({"lat": lat, "lon": lon, "dip0": geo.dip_latitude("inclination")})
        .select("station_id", "point_no", "code", "azim", "lat", "lon", "dip0")
    )


def check_positions(
    observations: DataFrame,
    recordings: DataFrame,
    tolerance_km: float = MATCH_TOLERANCE_KM,
) -> DataFrame:
    """Compare each file's median receiver position fix with the coordinates in its file name."""
    has_fix = "lat IS NOT NULL AND lon IS NOT NULL AND (lat != 0 OR lon != 0)"
    fixes = observations.withColumns(
        {"lat": present("lat"), "lon": present("lon")}
    ).selectExpr(
        "file_id",
        *(f"IF({has_fix}, double({name}), NULL) AS {name}" for name in ("lat", "lon")),
    )
    path_positions = file_positions(recordings).withColumnsRenamed(
        {"lat": "name_lat", "lon": "name_lon"}
    )
    fixes, median_exprs = prepare_medians(fixes, ["file_id"], ["lat", "lon"])
    return (
        fixes.groupBy("file_id")
        .agg(
            count("lat").alias("n_fixes"),
            expr(median_exprs["lat"]).alias("fix_lat"),
            expr(median_exprs["lon"]).alias("fix_lon"),
        )
        .join(path_positions, "file_id", "left")
        .withColumn(
            "offset_km", geo.distance_km("fix_lat", "fix_lon", "name_lat", "name_lon")
        )
        .withColumn("misplaced", col("offset_km") > tolerance_km)
    )
