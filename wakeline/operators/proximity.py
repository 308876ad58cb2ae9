"""Vessel encounters: pairs of different vessels within a distance in the same minute.

A distance join done as an equi-join.  Positions become points on a sphere
of radius 3440.065 nm in three dimensions; the straight-line (chord)
distance never exceeds the great-circle distance, so two pings within
``max_nm`` differ by no more in any dimension.  Each ping is keyed by
(minute, cube) with cubes a few times wider than ``max_nm``; the other side of
the join is each ping copied to the cubes within its reach, mostly its own
alone and eight at most.  The exact great-circle test then filters the
candidates.  Work is spread over (minute, cube) keys, so no vessel or region
is gathered in one task, and the candidates per key are bounded by how many
pings fit in a small cube in one minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_NM, haversine_nm
from wakeline.functions.times import utc_minute
from wakeline.sources.pings import without_internal

PROXIMITY_CONFIDENCE = 0.75
# Side of a cube in reaches: wider cubes mean fewer copies, but more pairs to test.
CUBE_REACHES = 4
CUBE = ("cx", "cy", "cz")


def _xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_NM)
    return r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la)


def in_reached_cubes(pings: DataFrame, max_nm: float) -> DataFrame:
    """Each ping once for every cube that lies within ``max_nm`` of it in each dimension."""
    size = F.lit(float(max_nm * CUBE_REACHES))
    # A little more than the distance, for what rounding takes.
    reach = F.lit(max_nm + 1e-6)
    for c, at in zip(CUBE, _xyz(F.col("lat"), F.col("lon")), strict=True):
        pings = pings.select("*", F.explode(F.sequence(F.floor((at - reach) / size).cast("long"), F.floor((at + reach) / size).cast("long"))).alias(c))
    return pings


def detect_proximity(pings: DataFrame, max_nm: float = 0.5) -> DataFrame:
    """One row per pair of pings of different vessels (``vessel_a < vessel_b``),
    in the same UTC minute, at most ``max_nm`` nautical miles apart."""
    p = without_internal(pings).where(
        F.col("mmsi").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("lat").between(-90, 90)
        & F.col("lon").between(-180, 180)
    )
    size = F.lit(float(max_nm * CUBE_REACHES))
    base = p.select(
        "mmsi",
        "ts",
        "lat",
        "lon",
        utc_minute(F.col("ts")).alias("minute"),
        *[F.floor(at / size).cast("long").alias(c) for c, at in zip(CUBE, _xyz(F.col("lat"), F.col("lon")), strict=True)],
    )
    spread = in_reached_cubes(p, max_nm).select(
        F.col("mmsi").alias("vessel_b"),
        F.col("ts").alias("ts_b"),
        F.col("lat").alias("lat_b"),
        F.col("lon").alias("lon_b"),
        utc_minute(F.col("ts")).alias("minute"),
        *CUBE,
    )
    a = base.select(
        F.col("mmsi").alias("vessel_a"),
        F.col("ts").alias("ts_a"),
        F.col("lat").alias("lat_a"),
        F.col("lon").alias("lon_a"),
        "minute",
        "cx",
        "cy",
        "cz",
    )
    pairs = a.join(spread, ["minute", "cx", "cy", "cz"], "inner").where(F.col("vessel_a") < F.col("vessel_b"))
    dist = haversine_nm(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return (
        pairs.select("vessel_a", "ts_a", "vessel_b", "ts_b", "minute", dist.alias("distance_nm"))
        .where(F.col("distance_nm") <= max_nm)
        .select(
            "vessel_a",
            "ts_a",
            "vessel_b",
            "ts_b",
            "minute",
            "distance_nm",
            F.lit("PROXIMITY").alias("event_type"),
            F.lit(PROXIMITY_CONFIDENCE).alias("confidence_score"),
        )
    )
