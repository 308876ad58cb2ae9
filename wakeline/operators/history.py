"""What a vessel's reports say over time: positions by the hour, declared destinations,
stays in port and visits to areas, silences, distances sailed, and jumps that no ship could make.

Tracks are cut into time buckets, and what lies before or after a bucket's edge is
carried over from the nearest bucket that has rows, so a vessel id that many
transponders share is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_SETTINGS, DetectionSettings
from wakeline.functions.geo import haversine_nm, region_name
from wakeline.operators.detect import is_arrival, is_departure
from wakeline.operators.regions import within_areas
from wakeline.operators.sequence import with_adjacent, with_neighbours
from wakeline.operators.tracks import track_rank_key, with_previous
from wakeline.session import materialize
from wakeline.sources.pings import BUCKET

HOUR = 3600


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(HOUR * 1e6)


def on_earth(lat: Column, lon: Column) -> Column:
    """Whether both coordinates are known and possible."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def _time_bucket(ts: Column, settings: DetectionSettings) -> Column:
    return F.floor(F.unix_seconds(ts) / settings.track_bucket_seconds)


def hourly_positions(pings: DataFrame, max_age_hours: float = 6) -> DataFrame:
    """Each vessel's position at every full hour, by its latest report of at most ``max_age_hours`` before.

    Reports are first reduced to the last one before each full hour.  That one then fills
    the hours up to the vessel's next, so no hour looks back over the reports.
    """
    p = pings.where(F.col("mmsi").isNotNull() & F.col("ts").isNotNull() & on_earth(F.col("lat"), F.col("lon")))
    hour = F.ceil(F.unix_micros("ts") / F.lit(HOUR * 1e6)).cast("long")
    last = p.groupBy("mmsi", hour.alias("hour")).agg(F.max(F.struct("ts", "lat", "lon")).alias("last"))
    upcoming = F.lead("hour").over(Window.partitionBy("mmsi").orderBy("hour")) - 1
    oldest = F.floor((F.unix_micros("last.ts") / F.lit(1e6) + max_age_hours * HOUR) / HOUR).cast("long")
    filled = last.withColumn("until", F.least(upcoming, oldest)).where("until >= hour")
    filled = filled.select("mmsi", F.explode(F.sequence("hour", "until")).alias("hour"), "last.*")
    return filled.select("mmsi", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour"), F.col("ts").alias("reported_at"),
                         "lat", "lon", region_name(F.col("lat"), F.col("lon")).alias("region_name"))


def destination_history(pings: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Periods in which a vessel declared one destination; the current one has no end.

    Case and padding by spaces or ``@`` don't count, and reports without a destination
    say nothing.  Of several declared at one time, the least counts.
    """
    declared = F.upper(F.regexp_replace("destination", "^[ @]+|[ @]+$", ""))
    p = pings.where(F.col("mmsi").isNotNull() & F.col("ts").isNotNull()).select("mmsi", "ts", declared.alias("destination"))
    p = p.where("destination <> ''").groupBy("mmsi", "ts").agg(F.min("destination").alias("destination"))
    bucket, time = _time_bucket(F.col("ts"), settings), F.struct("ts")
    changes = with_adjacent(p, "mmsi", bucket, time, F.struct("destination"), "before")
    changes = changes.where("before is null or before.destination <> destination")
    periods = with_adjacent(changes, "mmsi", bucket, time, F.struct("ts"), "next", forward=True)
    return periods.select("mmsi", "destination", F.col("ts").alias("declared_from"), F.col("next.ts").alias("declared_until"))


def port_stays(pings: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every arrival with the departure that ends it.

    The end is unknown if another arrival comes first, since a slow start is no
    departure, or if nothing comes.  Arrivals and departures are few next to the
    pings, so they are written once before each looks for the next.
    """
    t = with_previous(pings, ("sog",), settings)
    moves = t.where(F.col("ts").isNotNull() & (is_arrival(settings) | is_departure(settings))).withColumn("arrives", is_arrival(settings))
    moves = with_adjacent(materialize(moves), "mmsi", F.col(BUCKET), track_rank_key(), F.struct("arrives", "ts"), "next", forward=True)
    left = F.when(~F.col("next.arrives"), F.col("next.ts"))
    return moves.where("arrives").select(
        "mmsi", F.col("ts").alias("arrived_at"), left.alias("departed_at"), hours_between(F.col("ts"), left).alias("hours"),
        "lat", "lon", region_name(F.col("lat"), F.col("lon")).alias("region_name"))


def reporting_gaps(pings: DataFrame, min_hours: float = 6, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Silences of at least ``min_hours``: between two reports, or from a vessel's last report to the latest of all."""
    p = pings.where(F.col("mmsi").isNotNull() & F.col("ts").isNotNull())
    place = ("ts", "lat", "lon")
    heard = with_previous(p, place, settings).select("mmsi", F.struct(*[F.col(f"prev_{c}").alias(c) for c in place]).alias("a"), F.struct(*place).alias("b"))
    last = p.groupBy("mmsi").agg(F.max_by(F.struct(*place), track_rank_key()).alias("a"))
    silent = last.withColumn("b", F.lit(None).cast("struct<ts: timestamp, lat: double, lon: double>"))
    latest = p.select(F.max("ts")).scalar()
    hours = hours_between(F.col("a.ts"), F.coalesce("b.ts", "until"))
    both = heard.withColumn("until", F.lit(None).cast("timestamp")).unionByName(silent.withColumn("until", latest))
    known = on_earth(F.col("a.lat"), F.col("a.lon")) & on_earth(F.col("b.lat"), F.col("b.lon"))
    return both.withColumn("hours", hours).where(F.col("hours") >= min_hours).select(
        "mmsi", F.col("a.ts").alias("silent_from"), F.col("b.ts").alias("heard_again"), "hours",
        region_name(F.col("a.lat"), F.col("a.lon")).alias("last_region"),
        F.when(F.col("b").isNotNull(), region_name(F.col("b.lat"), F.col("b.lon"))).alias("next_region"),
        F.when(known, haversine_nm(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))).alias("moved_nm"))


def sailed_legs(pings: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each vessel's successive positions, with the distance and the hours between them."""
    p = pings.where(F.col("mmsi").isNotNull() & F.col("ts").isNotNull() & on_earth(F.col("lat"), F.col("lon")))
    p = p.select("mmsi", "ts", "lat", "lon").distinct()
    place = F.struct("ts", "lat", "lon")
    t = with_adjacent(p, "mmsi", _time_bucket(F.col("ts"), settings), place, place, "before").where("before is not null")
    t = t.select("mmsi", "ts", "lat", "lon", *[F.col(f"before.{c}").alias(f"prev_{c}") for c in ("ts", "lat", "lon")])
    t = t.withColumn("distance_nm", haversine_nm(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")))
    return t.withColumn("hours", hours_between(F.col("prev_ts"), F.col("ts")))


def is_jump(max_knots: float) -> Column:
    """Whether a leg is too far for ``max_knots``, with a minute to spare for times without seconds."""
    return F.col("distance_nm") > max_knots * (F.col("hours") + 1 / 60)


def implausible_jumps(pings: DataFrame, max_knots: float = 100, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Successive positions further apart than ``max_knots`` allows."""
    return sailed_legs(pings, settings).where(is_jump(max_knots))


def daily_sailing_log(pings: DataFrame, max_knots: float = 100, min_knots: float = 1, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distance sailed, and hours under way and stopped, of each vessel and UTC day.

    A leg over midnight is shared among its days by time.  A leg is under way above
    ``min_knots``; jumps that no ship could make are left out.
    """
    legs = sailed_legs(pings, settings).where(~is_jump(max_knots))
    start, end, day = F.unix_micros("prev_ts"), F.unix_micros("ts"), F.lit(24 * HOUR * 1_000_000)
    last = F.when(end > start, F.floor((end - 1) / day)).otherwise(F.floor(end / day))
    shared = legs.select("mmsi", "distance_nm", "hours", start.alias("start"), end.alias("end"),
                         F.explode(F.sequence(F.least(F.floor(start / day), last), last)).alias("day"))
    inside = F.least("end", (F.col("day") + 1) * day) - F.greatest("start", F.col("day") * day)
    hours = F.when(F.col("hours") > 0, inside / F.lit(HOUR * 1e6)).otherwise(0.0)
    distance = F.when(F.col("hours") > 0, F.col("distance_nm") * inside / (F.col("end") - F.col("start"))).otherwise(F.col("distance_nm"))
    sails = F.col("distance_nm") > min_knots * F.col("hours")
    return shared.groupBy("mmsi", F.date_from_unix_date(F.col("day").cast("int")).alias("day")).agg(
        F.sum(distance).alias("distance_nm"), F.sum(F.when(sails, hours).otherwise(0.0)).alias("hours_underway"),
        F.sum(F.when(sails, 0.0).otherwise(hours)).alias("hours_stopped"))


def area_visits(pings: DataFrame, areas: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every visit of a vessel to each area; one without ``left_at`` still goes on.

    A visit is an unbroken run of the vessel's report times inside the area.  Only times
    inside areas are followed; each knows the vessel's times before and after it.
    """
    p = pings.where(F.col("mmsi").isNotNull() & F.col("ts").isNotNull() & on_earth(F.col("lat"), F.col("lon"))).select("mmsi", "ts", "lat", "lon").distinct()
    bucket, time = _time_bucket(F.col("ts"), settings), F.struct("ts")
    times = with_neighbours(p.select("mmsi", "ts").distinct(), "mmsi", bucket, time, time, "earlier", "later")
    inside = within_areas(p, areas).select(F.struct("area_id", "area_name", "mmsi").alias("visit"), "mmsi", "ts").distinct()
    inside = materialize(inside.join(times, ["mmsi", "ts"]).select("visit", "ts", "earlier", "later"))
    runs = with_neighbours(inside, "visit", bucket, time, time, "before", "after")
    runs = runs.withColumn("first", F.coalesce(F.col("before.ts") != F.col("earlier.ts"), F.lit(True)))
    runs = runs.withColumn("last", F.coalesce(F.col("after.ts") != F.col("later.ts"), F.lit(True)))
    ends = with_adjacent(runs.where("first or last"), "visit", bucket, time, F.struct("ts", "later"), "end", forward=True)
    end = F.when(F.col("last"), F.struct("ts", "later")).otherwise(F.col("end"))
    return ends.where("first").select("visit.*", F.col("ts").alias("entered_at"), end["ts"].alias("last_inside_at"), end["later"]["ts"].alias("left_at"))
