"""Position and course expressions: named regions, turns, compass points, distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.config import COMPASS_WORDS, REGION_BOXES
from wakeline.functions.numbers import fmt

EARTH_RADIUS_NM = 3440.065


def open_ocean_name(lat: Column, lon: Column) -> Column:
    """'Open Ocean (12.3°N, 45.6°W)'; zero counts as north and east."""
    return F.concat(
        F.lit("Open Ocean ("),
        fmt(F.abs(lat), 1),
        F.lit("°"),
        F.when(lat >= 0, F.lit("N")).otherwise(F.lit("S")),
        F.lit(", "),
        fmt(F.abs(lon), 1),
        F.lit("°"),
        F.when(lon >= 0, F.lit("E")).otherwise(F.lit("W")),
        F.lit(")"),
    )


def region_name(lat: Column, lon: Column, boxes=REGION_BOXES) -> Column:
    """Name of the first box containing the point, edges inclusive.

    A null coordinate gives 'Unknown Location'; a point in no box gives its
    'Open Ocean (...)' text.  The boxes are one constant array that is searched
    for each row.  A CASE with a branch for each box would make generated code
    too long for the JVM to compile, and everything beside it slow.
    """
    fields = ("name", "south", "north", "west", "east")
    listed = F.array(*[F.struct(*[F.lit(v).alias(f) for f, v in zip(fields, box, strict=True)]) for box in boxes])
    around = F.filter(listed, lambda b: lat.between(b["south"], b["north"]) & lon.between(b["west"], b["east"]))
    return F.when(lat.isNull() | lon.isNull(), F.lit("Unknown Location")).otherwise(
        F.coalesce(F.get(around, F.lit(0))["name"], open_ocean_name(lat, lon))
    )


def bearing_change(previous: Column, current: Column) -> Column:
    """Shorter arc between two courses, 0 to 180 degrees."""
    d = F.abs(current - previous) % 360
    return F.least(d, 360 - d)


def turn_direction(previous: Column, current: Column) -> Column:
    """'starboard' if (current - previous) mod 360 <= 180, else 'port'."""
    return F.when(F.pmod(current - previous, F.lit(360)) <= 180, F.lit("starboard")).otherwise(
        F.lit("port")
    )


def compass_point(degrees: Column) -> Column:
    """One of eight direction words; round(deg / 45) ties to even; null gives 'unknown direction'."""
    words = F.array(*[F.lit(w) for w in COMPASS_WORDS])
    index = F.pmod(F.bround(degrees / 45, 0), F.lit(8)).cast("int")
    return F.when(degrees.isNull(), F.lit("unknown direction")).otherwise(F.element_at(words, index + 1))


def haversine_nm(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in nautical miles on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_NM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
