"""Geospatial column expressions based on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, floor, radians, sin, sqrt, when

from farelane.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return whether coordinates are in range and not (0, 0), which a GPS receiver sends when it has no fix."""
    lat = as_column(latitude)
    lon = as_column(longitude)
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def grid_cell(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the grid cell index of a coordinate, rounding down. Exact for decimal input."""
    return floor(as_column(degrees) * cells_per_degree).cast("int")


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance with the haversine formula, which is accurate even at a few metres."""
    phi_a, phi_b = radians(lat_a), radians(lat_b)
    sin_half_dlat = sin((phi_b - phi_a) / 2)
    sin_half_dlon = sin((radians(lon_b) - radians(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(phi_a) * cos(phi_b) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(when(haversine > 1, 1.0).otherwise(sqrt(haversine)))
    )


def to_cartesian_km(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Convert to Earth-centred x, y and z, avoiding grid discontinuities at the poles and the antimeridian."""
    phi = radians(latitude)
    lam = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(phi)
    return [xy_radius * cos(lam), xy_radius * sin(lam), EARTH_RADIUS_KM * sin(phi)]
