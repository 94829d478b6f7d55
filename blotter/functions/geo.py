"""Map projections, tiles and planar grids."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log, radians, tan, when

from blotter.functions.columns import ColumnOrName, as_column

# Radius of the Web Mercator (EPSG:3857) sphere, in metres.
EARTH_RADIUS = 6378137.0


def _mercator_angle(latitude: ColumnOrName) -> Column:
    angle = log(tan(math.pi / 4 + radians(latitude) / 2))
    return when(F.abs(latitude) < 90, angle)


def mercator_x(longitude: ColumnOrName) -> Column:
    return radians(longitude) * EARTH_RADIUS


def mercator_y(latitude: ColumnOrName) -> Column:
    """Return the Web Mercator northing in metres, or null at and beyond the poles."""
    return _mercator_angle(latitude) * EARTH_RADIUS


def tile_x(longitude: ColumnOrName, zoom: int) -> Column:
    return floor((as_column(longitude) + 180) * 2**zoom / 360)


def tile_y(latitude: ColumnOrName, zoom: int) -> Column:
    return floor((1 - _mercator_angle(latitude) / math.pi) * 2**zoom / 2)


def grid_cell_index(coordinate: ColumnOrName, cell_size: float) -> Column:
    """Return the index, along one axis, of the square grid cell containing a planar coordinate."""
    return floor(as_column(coordinate) / cell_size)


def squared_distance(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def is_finite_point(x: ColumnOrName, y: ColumnOrName) -> Column:
    return (F.abs(x) < math.inf) & (F.abs(y) < math.inf)
