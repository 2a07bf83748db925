"""Distance and grid cell expressions for coordinates in degrees."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from odograph.functions.columns import ColumnOrName, to_column, is_finite

EARTH_RADIUS_KM = 6371.0

CELL_COLUMNS = ["cell_y", "cell_x"]
NEIGHBOUR_OFFSETS = [(north, east) for north in (-1, 0, 1) for east in (-1, 0, 1)]


def haversine_km(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Return the great-circle distance; null if a coordinate is null, NaN if one is not finite."""
    lat_a, lon_a, lat_b, lon_b = map(radians, (from_lat, from_lon, to_lat, to_lon))
    lat_term = F.pow(sin((lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin((lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(lat_a) * cos(lat_b) * lon_term
    # Antipodal points and out-of-range latitudes can push the value slightly outside [0, 1].
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    distance_km = 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))
    all_finite = is_finite(lat_a + lon_a + lat_b + lon_b)
    return when(all_finite, distance_km).when(~all_finite, float("nan"))


def is_valid_position(
    lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
) -> Column:
    """Return whether latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return to_column(lat).between(-90, 90) & to_column(lon).between(-180, 180)


def grid_cell(
    cells_per_degree: int,
    lat: ColumnOrName = "latitude",
    lon: ColumnOrName = "longitude",
) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` columns of the grid cell containing a position."""
    return [
        floor(to_column(degrees) * cells_per_degree).try_cast("int").alias(name)
        for degrees, name in ((lat, "cell_y"), (lon, "cell_x"))
    ]


def neighbour_cells(offsets: Iterable[tuple[int, int]]) -> Column:
    """Return an array of the cells at (north, east) ``offsets`` from ``cell_y``, ``cell_x``."""
    y, x = col("cell_y"), col("cell_x")
    cells = [
        struct((y + dy).alias("cell_y"), (x + dx).alias("cell_x")) for dy, dx in offsets
    ]
    return array(*cells)
