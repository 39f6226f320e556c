"""Geometry for a spherical Earth with a thin-shell ionosphere. Angles are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Earth radius of the thin-shell model, and the mean radius used for ground distances.
SHELL_EARTH_RADIUS_KM = 6371
MEAN_EARTH_RADIUS_KM = 6371.0088
SHELL_HEIGHT_KM = 350


def _clamped_asin(sine: str) -> str:
    """Build SQL for an arcsine that clamps rounding errors outside [-1, 1] and preserves nulls."""
    return f"nanvl(asin({sine}), signum({sine}) * pi() / 2)"


def _shell_zenith_sine(elev: str, height_km: float) -> str:
    radius = SHELL_EARTH_RADIUS_KM
    return f"({radius} * cos(radians({elev})) / {radius + height_km})"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term}"
    )
    return expr(f"2 * {MEAN_EARTH_RADIUS_KM}D * {_clamped_asin(f'sqrt({haversine})')}")


def pierce_point(
    lat: str, lon: str, elev: str, azim: str, height_km: float = SHELL_HEIGHT_KM
) -> tuple[Column, Column]:
    """Return the latitude and (unwrapped) longitude at which a line of sight crosses the shell."""
    arc = f"(pi() / 2 - radians({elev}) - asin({_shell_zenith_sine(elev, height_km)}))"
    lat_rad = f"radians({lat})"
    bearing = f"radians({azim})"
    pierce_lat = _clamped_asin(
        f"sin({lat_rad}) * cos({arc}) + cos({lat_rad}) * sin({arc}) * cos({bearing})"
    )
    lon_offset = _clamped_asin(f"sin({arc}) * sin({bearing}) / cos({pierce_lat})")
    return expr(f"degrees({pierce_lat})"), expr(f"{lon} + degrees({lon_offset})")


def vertical_factor(elev: str, height_km: float = SHELL_HEIGHT_KM) -> Column:
    """Return the factor that converts slant TEC at the given elevation to vertical TEC."""
    return expr(f"sqrt(1 - pow({_shell_zenith_sine(elev, height_km)}, 2))")


def wrap_longitude(lon: str) -> Column:
    """Normalize a longitude to [-180, 180)."""
    return expr(f"{lon} - 360D * floor(({lon} + 180) / 360)")


def floor_degree(angle: str) -> Column:
    """Floor an angle to a whole degree, ignoring floating-point noise past the sixth decimal."""
    return expr(f"int(floor(rint({angle} * 1e6) / 1e6))")


def dip_latitude(inclination: str) -> Column:
    """Compute the magnetic dip latitude from the field inclination; null if it is missing."""
    return expr(f"nanvl(degrees(atan(0.5D * tan(radians({inclination})))), NULL)")


def _grid_coordinates(lat: str, lon: str, radius_km: float) -> list[str]:
    scale = f"{MEAN_EARTH_RADIUS_KM / (2.001 * radius_km)!r}D"
    return [
        f"{scale} * cos(radians({lat})) * cos(radians({lon}))",
        f"{scale} * cos(radians({lat})) * sin(radians({lon}))",
        f"{scale} * sin(radians({lat}))",
    ]


def _grid_cell_key(x: str, y: str, z: str) -> str:
    return f"(floor({x}) * 2097152 + floor({y})) * 2097152 + floor({z})"


def grid_cell_id(lat: str, lon: str, radius_km: float) -> Column:
    """Return the id of the grid cell containing the point, used as a spatial join key.

    Cells are cubes twice as wide as the search radius. The grid is 3D Cartesian, so the poles and
    the antimeridian need no special handling.
    """
    return expr(_grid_cell_key(*_grid_coordinates(lat, lon, radius_km)))


def neighbor_cell_ids(lat: str, lon: str, radius_km: float) -> Column:
    """Return an array of the eight `grid_cell_id` values that cover the search radius."""
    corner = _grid_cell_key(
        *(f"{axis} - 0.5D" for axis in _grid_coordinates(lat, lon, radius_km))
    )
    offsets = ", ".join(
        _grid_cell_key(x, y, z) for x in "01" for y in "01" for z in "01"
    )
    return expr(
        f"zip_with(array_repeat({corner}, 8), array({offsets}), (a, b) -> a + b)"
    )
