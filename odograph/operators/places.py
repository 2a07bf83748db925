"""Cluster stops to find depots, docks and other frequent stop locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, inline, when

from odograph.functions.geo import (
    CELL_COLUMNS,
    neighbour_cells,
    grid_cell,
    is_valid_position,
)
from odograph.primitives.graphs import connected_components
from odograph.primitives.joins import lookup
from odograph.scratch import materialize

# The cell itself and the four neighbours that sort after it, so each edge is generated once.
_NEIGHBOUR_OFFSETS = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]


def stop_places(
    stops: DataFrame, cells_per_degree: int = 1000, min_stops: int = 3
) -> DataFrame:
    """Cluster stops into connected components of grid cells, each keyed by its smallest cell."""
    located_stops = stops.filter(is_valid_position()).select(
        "vehicle_id",
        "latitude",
        "longitude",
        "dwell_secs",
        *grid_cell(cells_per_degree),
    )
    located_stops = materialize(
        located_stops.withColumn("node", _cell_id()), "located-stops"
    )
    cells = located_stops.select("node", *CELL_COLUMNS).distinct()
    neighbours = cells.select(
        col("node").alias("origin"), inline(neighbour_cells(_NEIGHBOUR_OFFSETS))
    )
    edges = neighbours.join(cells, CELL_COLUMNS).select("origin", "node")
    places = (
        lookup(located_stops, connected_components(edges), ["node"])
        .groupBy("root")
        .agg(
            *(
                F.max(when(expr("node = root"), col(name))).alias(name)
                for name in CELL_COLUMNS
            ),
            count_distinct("node").alias("cell_count"),
            count("*").alias("stop_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
            avg("latitude").alias("latitude"),
            avg("longitude").alias("longitude"),
            F.sum("dwell_secs").alias("dwell_secs"),
        )
    )
    return places.filter(col("stop_count") >= min_stops).drop("root")


def _cell_id() -> Column:
    """Return a unique numeric cell id that sorts by ``cell_y``, then ``cell_x``."""
    return col("cell_y").cast("long") * 2**32 + col("cell_x")
