"""Ionospheric pierce points, gridded scintillation maps and conjunctions between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, explode, expr, struct

from skyripple.functions import geo
from skyripple.functions.indices import DISTURBED_S4_THRESHOLD
from skyripple.functions.times import floor_time
from skyripple.operators.minutes import HIGH_ELEVATION_CONDITION, deduplicate_minutes
from skyripple.operators.skew import prepare_medians
from skyripple.operators.stations import file_positions, with_stations
from skyripple.session import checkpoint

# Only high-elevation links with an azimuth and an S4 value are mapped.
MAPPABLE_CONDITION = (
    f"{HIGH_ELEVATION_CONDITION} AND azim IS NOT NULL AND s4 IS NOT NULL"
)
# Target number of points per salt bucket when joining a station's points in one cell and minute.
_PACK_SIZE = 256


def with_pierce_points(links: DataFrame) -> DataFrame:
    """Add `ipp_lat` and `ipp_lon` to rows with a position (`lat`, `lon`), `elev` and `azim`."""
    lat, lon = geo.pierce_point("lat", "lon", "elev", "azim")
    points = links.withColumns({"ipp_lat": lat, "ipp_lon": lon})
    return points.withColumn("ipp_lon", geo.wrap_longitude("ipp_lon"))


def with_cells(points: DataFrame) -> DataFrame:
    """Add `lat_cell` and `lon_cell`, the one-degree cell of each pierce point."""
    return points.withColumns(
        {
            "lat_cell": geo.floor_degree("ipp_lat"),
            "lon_cell": geo.floor_degree("ipp_lon"),
        }
    )


def locate_pierce_points(links: DataFrame, recordings: DataFrame) -> DataFrame:
    """Add pierce points, keeping only the rows whose file name contains a position."""
    return with_pierce_points(links.join(file_positions(recordings), "file_id"))


def pierce_points(minutes: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compute the pierce point of every minute row with a direction above the horizon."""
    links = deduplicate_minutes(
        minutes, "elev BETWEEN 0 AND 90 AND azim IS NOT NULL", "elev", "azim"
    )
    return locate_pierce_points(links, recordings).select(
        "file_id", "minbin", "prn", "ipp_lat", "ipp_lon"
    )


def scintillation_map(
    minutes: DataFrame, recordings: DataFrame, window_seconds: int = 900
) -> DataFrame:
    """Aggregate amplitude and phase indices by time window and one-degree pierce point cell."""
    group_keys = ["window_start", "lat_cell", "lon_cell"]
    links = deduplicate_minutes(
        minutes, MAPPABLE_CONDITION, "elev", "azim", "s4", "sig_phi_l1"
    )
    points = with_cells(locate_pierce_points(links, recordings)).withColumn(
        "window_start", floor_time("minbin", window_seconds)
    )
    points = checkpoint(points.select(*group_keys, "file_id", "s4", "sig_phi_l1"))
    points, median_sql = prepare_medians(points, group_keys, ["sig_phi_l1"])
    return points.groupBy(*group_keys).agg(
        count("*").alias("n_minutes"),
        count_distinct("file_id").alias("n_files"),
        expr(f"count_if(s4 > {DISTURBED_S4_THRESHOLD}) AS n_disturbed"),
        avg("s4").alias("s4_mean"),
        F.max("s4").alias("s4_max"),
        expr(median_sql["sig_phi_l1"]).alias("sig_phi_median"),
    )


def _find_nearby_pairs(points: DataFrame, max_distance_km: float) -> DataFrame:
    """Find same-minute points `a` and `b` of different stations within `max_distance_km`.

    Their distance is returned in `km`. Each point is first joined to the other stations that
    occupy the surrounding cells, so a station is never compared with itself. Dense cells are
    salted to spread the join across tasks.
    """
    join_keys = ["minbin", "cell", "station_b"]
    point = struct("ipp_lat", "ipp_lon", "s4", "weight")
    indexed_points = points.select(
        "minbin",
        geo.grid_cell_id("ipp_lat", "ipp_lon", max_distance_km).alias("cell"),
        col("station_id").alias("station_b"),
        point.alias("b"),
    )
    occupied_cells = indexed_points.groupBy(*join_keys).agg(
        expr(f"ceil(count(*) / {_PACK_SIZE}) AS n_packs")
    )
    salt_expr = "pmod(xxhash64(b), n_packs) AS pack"
    salted_points = indexed_points.join(occupied_cells, join_keys).selectExpr(
        *join_keys, "b", salt_expr
    )
    probe_points = (
        points.select(
            "minbin",
            explode(geo.neighbor_cell_ids("ipp_lat", "ipp_lon", max_distance_km)).alias(
                "cell"
            ),
            col("station_id").alias("station_a"),
            point.alias("a"),
        )
        .join(occupied_cells, ["minbin", "cell"])
        .where("station_a < station_b")
        .selectExpr(
            *join_keys, "station_a", "a", "explode(sequence(0L, n_packs - 1)) AS pack"
        )
    )
    return (
        probe_points.join(salted_points, [*join_keys, "pack"])
        .withColumn(
            "km", geo.distance_km("a.ipp_lat", "a.ipp_lon", "b.ipp_lat", "b.ipp_lon")
        )
        .where(f"km <= {max_distance_km}")
    )


def summarize_conjunctions(
    minutes: DataFrame,
    recordings: DataFrame,
    stations: DataFrame,
    max_distance_km: float = 100,
) -> DataFrame:
    """Count pierce point conjunctions per station pair and measure S4 agreement during them."""
    links = deduplicate_minutes(minutes, MAPPABLE_CONDITION, "elev", "azim", "s4")
    points = (
        with_pierce_points(with_stations(links, recordings, stations))
        .groupBy("minbin", "station_id", "ipp_lat", "ipp_lon", "s4")
        .agg(count("*").alias("weight"))
    )
    return (
        _find_nearby_pairs(checkpoint(points), max_distance_km)
        .withColumn("weight", expr("a.weight * b.weight"))
        .groupBy("station_a", "station_b")
        .agg(
            F.sum("weight").alias("n_pairs"),
            count_distinct("minbin").alias("n_minutes"),
            expr(
                f"sum(IF(least(a.s4, b.s4) > {DISTURBED_S4_THRESHOLD}, weight, 0)) AS n_both_disturbed"
            ),
            expr("sum(weight * abs(a.s4 - b.s4)) / sum(weight) AS mean_abs_diff"),
            F.min("km").alias("min_km"),
        )
    )
