"""Column expressions for trip coordinates and their spatial grid of 0.01-degree squares.

``endpoint`` is ``"origin"`` or ``"destination"``: the prefix of a pair of ``_lat`` and ``_lon`` columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SQUARES_PER_DEGREE = 100
EARTH_RADIUS_KM = 6371.0
ROUTE_COLUMNS = ("origin_y", "origin_x", "destination_y", "destination_x")

_MAX_Y = 90 * SQUARES_PER_DEGREE
_MAX_X = 180 * SQUARES_PER_DEGREE
_GRID_WIDTH = 2 * _MAX_X + 1
_GRID_SQUARES = (2 * _MAX_Y + 1) * _GRID_WIDTH


def _point_columns(endpoint: str) -> tuple[Column, Column]:
    return F.col(f"{endpoint}_lat"), F.col(f"{endpoint}_lon")


def is_valid_point(endpoint: str) -> Column:
    """Return whether the coordinates are in range and not (0, 0), which devices report when they have no GPS fix."""
    lat, lon = _point_columns(endpoint)
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def has_route() -> Column:
    return is_valid_point("origin") & is_valid_point("destination")


def square_id(endpoint: str) -> Column:
    """Encode the grid square of a valid point as an integer id. Ids sort by y, then x."""
    y, x = (
        F.floor(degrees * SQUARES_PER_DEGREE) for degrees in _point_columns(endpoint)
    )
    return (y + _MAX_Y) * _GRID_WIDTH + x + _MAX_X


def square_columns(square: Column, prefix: str) -> list[Column]:
    """Decode a square id into the columns ``<prefix>_y`` and ``<prefix>_x``."""
    y = F.call_function("div", square, F.lit(_GRID_WIDTH)) - _MAX_Y
    x = square % _GRID_WIDTH - _MAX_X
    return [y.cast("int").alias(f"{prefix}_y"), x.cast("int").alias(f"{prefix}_x")]


def tile_id(square: Column, tile_size: int) -> Column:
    """Return the id of the ``tile_size`` by ``tile_size`` tile that contains a grid square."""
    return F.floor(square / (_GRID_WIDTH * tile_size)) * _GRID_WIDTH + F.floor(
        square % _GRID_WIDTH / tile_size
    )


def route_id() -> Column:
    """Encode a trip's origin and destination squares as a collision-free integer id."""
    return square_id("origin") * _GRID_SQUARES + square_id("destination")


def route_columns(route: Column) -> list[Column]:
    """Decode a route id into the four ``ROUTE_COLUMNS``."""
    origin = F.call_function("div", route, F.lit(_GRID_SQUARES))
    return [
        *square_columns(origin, "origin"),
        *square_columns(route % _GRID_SQUARES, "destination"),
    ]


def trip_km() -> Column:
    """Return the haversine distance from origin to destination in kilometres."""
    lat1, lon1, lat2, lon2 = (
        F.radians(degrees)
        for degrees in (*_point_columns("origin"), *_point_columns("destination"))
    )
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2
        + F.cos(lat1) * F.cos(lat2) * F.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
