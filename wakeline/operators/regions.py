"""Name positions: the built-in sea regions, or a user's own prioritised boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import region_name

# Grid cell size (degrees) used to turn the box-containment join into an
# equi-join: each box is listed once per cell it touches.
AREA_CELL_DEGREES = 1.0
# Largest number of (box, cell) rows that may be broadcast to every task.
MAX_BROADCAST_AREAS = 100_000


def tag_regions(points: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Distinct (lat, lon) pairs with their region name (nulls included as values)."""
    d = points.select(lat, lon).distinct()
    return d.select(lat, lon, region_name(F.col(lat), F.col(lon)).alias("region_name"))


def _cell(c, size: float):
    return F.floor(c / F.lit(size)).cast("long")


def within_areas(
    points: DataFrame,
    areas: DataFrame,
    cell: float = AREA_CELL_DEGREES,
    max_broadcast: int = MAX_BROADCAST_AREAS,
) -> DataFrame:
    """Each point (``lat``, ``lon``) with every area box that contains it, edges included.

    A range join done as an equi-join on grid cells: every box is exploded
    into the cells it overlaps, each point looks up its own cell, and the
    exact edge test filters the candidates.  The exploded box table is
    broadcast only when it has at most ``max_broadcast`` rows; otherwise
    both sides are shuffled on the cell.
    """
    lat_cells = F.sequence(_cell(F.col("south"), cell), _cell(F.col("north"), cell))
    lon_cells = F.sequence(_cell(F.col("west"), cell), _cell(F.col("east"), cell))
    box_cols = ["area_id", "area_name", "priority", "south", "north", "west", "east"]
    boxes = areas.select(*box_cols, F.explode(lat_cells).alias("__clat")).select(
        *box_cols, "__clat", F.explode(lon_cells).alias("__clon")
    )
    n_cells = boxes.count()
    side = F.broadcast(boxes) if n_cells <= max_broadcast else boxes
    keyed = points.select("*", _cell(F.col("lat"), cell).alias("__clat"), _cell(F.col("lon"), cell).alias("__clon"))
    hit = keyed.join(side, ["__clat", "__clon"], "inner").where(
        F.col("lat").between(F.col("south"), F.col("north")) & F.col("lon").between(F.col("west"), F.col("east"))
    )
    return hit.drop("__clat", "__clon")


def tag_custom_areas(
    points: DataFrame,
    areas: DataFrame,
    cell: float = AREA_CELL_DEGREES,
    max_broadcast: int = MAX_BROADCAST_AREAS,
) -> DataFrame:
    """Each distinct non-null (lat, lon) with the containing box of lowest priority, then id."""
    pts = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("lat", "lon").distinct()
    best = within_areas(pts, areas, cell, max_broadcast).groupBy("lat", "lon").agg(
        F.min_by(F.struct("area_id", "area_name"), F.struct("priority", "area_id")).alias("__a")
    )
    out = pts.join(best, ["lat", "lon"], "left")
    return out.select("lat", "lon", F.col("__a.area_id").alias("area_id"), F.col("__a.area_name").alias("area_name"))
