"""Geometry on a spherical Earth. Coordinates are in degrees and distances in kilometres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column

# Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0
# A knot is one nautical mile per hour.
KM_PER_NAUTICAL_MILE = 1.852


def great_circle_km(
    lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName
) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null.

    For antipodal points, floating-point rounding can push the haversine above 1. The arcsine is then NaN
    and is replaced with pi / 2.
    """
    lat1, lng1, lat2, lng2 = map(as_column, (lat1, lng1, lat2, lng2))
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) * 0.5)
    sin_half_dlng = F.sin(F.radians(lng2 - lng1) * 0.5)
    haversine = F.pow(sin_half_dlat, 2.0) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(sin_half_dlng, 2.0)
    return F.nanvl(F.asin(F.sqrt(F.abs(haversine))), F.pi() / 2) * (2 * EARTH_RADIUS_KM)


def bearing(
    lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName
) -> Column:
    """Return the initial great-circle bearing from the first point, in degrees clockwise from north."""
    lat1, lng1, lat2, lng2 = map(F.radians, (lat1, lng1, lat2, lng2))
    east = F.sin(lng2 - lng1) * F.cos(lat2)
    north = F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(lng2 - lng1)
    return F.degrees(F.atan2(east, north))


def eastward_fraction(
    lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName
) -> Column:
    """Return the eastward component (-1 to 1) of the direction between two points, or 0 if they are equal or null."""
    lat1, lng1, lat2, lng2 = map(as_column, (lat1, lng1, lat2, lng2))
    east = wrap_degrees(lng2 - lng1) * F.cos(F.radians(lat1 + lat2) / 2)
    return F.zeroifnull(F.try_divide(east, F.hypot(east, lat2 - lat1)))


def is_valid_coordinate(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Check whether the latitude and longitude are within their valid ranges."""
    return as_column(lat).between(-90, 90) & as_column(lng).between(-180, 180)


def wrap_degrees(angle: Column) -> Column:
    """Normalize an angle to [-180, 180). Angles already in range are returned without rounding error."""
    return angle - F.floor((angle + 180) / 360) * 360.0


def cartesian_km(lat: ColumnOrName, lng: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert to geocentric Cartesian coordinates, which keep a grid continuous at the antimeridian and poles."""
    lat, lng = F.radians(lat), F.radians(lng)
    xy_radius = F.cos(lat) * EARTH_RADIUS_KM
    return xy_radius * F.cos(lng), xy_radius * F.sin(lng), F.sin(lat) * EARTH_RADIUS_KM
