"""City geography as native column expressions.

The city is the box lon -74.05..-73.7, lat 40.5..41.0, cut into a grid of
250 columns (0.0014 degrees of longitude each, counted westward from
-74.05 in absolute value) and 400 rows (0.00125 degrees of latitude each,
counted southward from 41.0).  Distances use the equirectangular
approximation with 110.25 km per degree.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounding box of the city and grid geometry.
LON_EAST, LON_WEST = -73.7, -74.05
LAT_SOUTH, LAT_NORTH = 40.5, 41.0
DELTA_LON, DELTA_LAT = 0.0014, 0.00125
GRID_COLUMNS, GRID_ROWS = 250, 400
KM_PER_DEGREE = 110.25


def _d(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")


def in_area(lon: Column | str, lat: Column | str) -> Column:
    """True when the point lies in the closed city box; null points are outside."""
    x, y = _d(lon), _d(lat)
    inside = x.between(LON_WEST, LON_EAST) & y.between(LAT_SOUTH, LAT_NORTH)
    return F.coalesce(inside, F.lit(False))


def grid_x(lon: Column | str) -> Column:
    return F.floor((F.lit(74.05) - F.abs(_d(lon))) / F.lit(DELTA_LON)).cast("int")


def grid_y(lat: Column | str) -> Column:
    return F.floor((F.lit(41.0) - _d(lat)) / F.lit(DELTA_LAT)).cast("int")


def cell_id(x: Column, y: Column) -> Column:
    return (x + F.lit(GRID_COLUMNS) * y).cast("int")


def cell_center_lon(x: Column) -> Column:
    return -(F.lit(74.05) - F.lit(DELTA_LON) * x - F.lit(DELTA_LON / 2))


def cell_center_lat(y: Column) -> Column:
    return F.lit(41.0) - F.lit(DELTA_LAT) * y - F.lit(DELTA_LAT / 2)


def distance_km(lon: Column | str, lat: Column | str, plon: float, plat: float) -> Column:
    """Equirectangular distance from (lon, lat) to a fixed point, in km."""
    x, y = _d(lon), _d(lat)
    return F.lit(KM_PER_DEGREE) * F.sqrt(
        F.pow(F.lit(plat) - y, 2) + F.pow((F.lit(plon) - x) * F.cos(F.radians(y)), 2))


def heading_deg(lon1, lat1, lon2, lat2) -> Column:
    """Compass heading from point 1 to point 2: 0 east, 90 south, 180 west, 270 north."""
    dlat = _d(lat2) - _d(lat1)
    dlon = _d(lon2) - _d(lon1)
    return F.pmod(F.degrees(F.atan2(-dlat, dlon * F.cos(F.radians(_d(lat1))))), F.lit(360.0))
