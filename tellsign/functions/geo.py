"""Geospatial distance, speed and coordinate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellsign.functions.logic import ColumnOrName, as_column
from tellsign.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0
# Added to every travel time, so that simultaneous logins have a finite speed.
EPSILON_HOURS = 0.0001


def haversine_km(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Return the great-circle distance between two points given in degrees.

    The result is null unless all four coordinates are finite.
    """

    def haversine(angle1: ColumnOrName, angle2: ColumnOrName) -> Column:
        return F.pow(F.sin((F.radians(angle2) - F.radians(angle1)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    hav_central_angle = haversine(lat1, lat2) + cos_lat_product * haversine(lon1, lon2)
    # Rounding error can push the value outside [0, 1] near the poles and antipodes, giving NaN.
    clamped = F.least(F.greatest(hav_central_angle, F.lit(0.0)), F.lit(1.0))
    all_finite = is_finite(lat1) & is_finite(lon1) & is_finite(lat2) & is_finite(lon2)
    return F.when(all_finite, 2 * radius * F.asin(F.sqrt(clamped)))


def travel_speed_kmh(
    distance_km: ColumnOrName, hours: ColumnOrName, epsilon: float = EPSILON_HOURS
) -> Column:
    """Return the speed needed to cover a distance in the given time."""
    return F.try_divide(as_column(distance_km), as_column(hours) + epsilon)


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether latitude and longitude are both within their valid ranges."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def cartesian_km(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, which are continuous across the antimeridian."""
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(latitude))
    return {
        "x": axis_distance * F.cos(F.radians(longitude)),
        "y": axis_distance * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(latitude)),
    }
