"""Single-vessel lookup: match pings, latest ping, newest events and a report row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import region_name
from wakeline.functions.numbers import fmt
from wakeline.functions.text import activity_text
from wakeline.functions.times import report_time_text
from wakeline.operators.detect import type_rank
from wakeline.operators.reports import latest_key
from wakeline.sources.pings import quoted, without_internal

LOOKUP_PING_COLUMNS = ("mmsi", "ts", "lat", "lon", "sog", "cog", "vessel_name")
LATEST_PING_COLUMNS = ("mmsi", "ts", "lat", "lon", "sog", "cog", "vessel_name", "destination", "eta", "nav_status")


def match_vessel(pings: DataFrame, identifier: str) -> DataFrame:
    """Pings of a vessel by exact id, else by a case-insensitive name fragment.

    The identifier is trimmed.  If any ping's id equals it, those pings are
    returned; otherwise pings whose name contains it literally, case ignored
    (null names never match).  An empty identifier matches no id.  The choice is a scalar subquery that Spark
    evaluates once and inlines, so the pings are scanned in parallel.
    """
    ident = identifier.strip()
    p = without_internal(pings)
    by_id = (F.col("mmsi") == F.lit(ident)) & F.lit(ident != "")
    by_name = F.coalesce(F.upper(F.col("vessel_name")).contains(F.lit(ident.upper())), F.lit(False))
    any_id = p.where(by_id).select((F.count(F.lit(1)) > 0).alias("__any")).scalar()
    return p.where(F.when(any_id, by_id).otherwise(by_name))


def latest_ping(pings: DataFrame) -> DataFrame:
    """Per vessel, its latest whole prepared ping (fields are not filled from other rows)."""
    p = without_internal(pings).where(F.col("mmsi").isNotNull())
    row = F.struct(*[quoted(c) for c in p.columns])
    g = p.groupBy("mmsi").agg(F.max_by(row, latest_key()).alias("__row"))
    return g.select(*[F.col("__row").getField(c).alias(c) for c in p.columns])


def recent_events(events: DataFrame, n: int = 10) -> DataFrame:
    """Per vessel, its ``n`` newest events, newest first (ranks 1..n).

    Order: time descending with nulls last, then type rank.  The top-n is
    taken in hash slices of each vessel first, so a very busy vessel id is
    ranked by many tasks and the final ranking sees at most ``n`` rows per
    slice.
    """
    spread = 64
    tr = type_rank(F.col("event_type"))
    order = [F.desc_nulls_last("timestamp"), tr.asc(), F.col("event_id").asc()]
    sliced = events.withColumn("__slice", F.pmod(F.xxhash64("event_id"), F.lit(spread)))
    w1 = Window.partitionBy("vessel_id", "__slice").orderBy(*order)
    top1 = sliced.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= n)
    w2 = Window.partitionBy("vessel_id").orderBy(*order)
    top = top1.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= n)
    return top.select(
        "vessel_id", "rank", "event_id", "event_type", "timestamp", "region_name", "confidence_score", "event_label"
    )


def _event_line(e: Column) -> Column:
    return F.concat(
        F.lit("  "),
        e["rank"].cast("string"),
        F.lit(". "),
        F.coalesce(report_time_text(e["timestamp"]), F.lit("time unknown")),
        F.lit(" - "),
        F.coalesce(e["event_label"], e["event_type"]),
        F.lit(" near "),
        F.coalesce(e["region_name"], F.lit("Unknown Location")),
        F.lit(" (confidence "),
        F.coalesce(fmt(e["confidence_score"], 2), F.lit("n/a")),
        F.lit(")"),
    )


def vessel_lookup(pings: DataFrame, events: DataFrame, identifier: str, n_events: int = 10) -> DataFrame:
    """One-vessel report row: latest position, region, activity, status and newest events.

    The latest matching ping overall decides the vessel when several match.
    No match gives no row.  Only the result row ever reaches the driver.
    """
    matched = match_vessel(pings, identifier)
    row = F.struct(*[quoted(c) for c in matched.columns])
    top = matched.agg(F.max_by(row, latest_key()).alias("__p")).where(F.col("__p").isNotNull())
    v = top.select(*[F.col("__p").getField(c).alias(c) for c in matched.columns])
    mine = events.join(v.select(F.col("mmsi").alias("vessel_id")), "vessel_id", "left_semi")
    ev = recent_events(mine, n_events)
    packed = ev.groupBy("vessel_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("rank", "timestamp", "event_type", "event_label", "region_name", "confidence_score")
            )
        ).alias("recent_events")
    )
    j = v.join(packed, v["mmsi"] == packed["vessel_id"], "left")
    events_arr = F.coalesce(
        F.col("recent_events"),
        F.array().cast(
            "array<struct<rank:int,timestamp:timestamp,event_type:string,event_label:string,"
            "region_name:string,confidence_score:double>>"
        ),
    )
    name = F.coalesce(F.col("vessel_name"), F.col("mmsi"))
    region = region_name(F.col("lat"), F.col("lon"))
    activity = activity_text(F.col("sog"), F.col("cog"))

    def opt(label: str, c: Column) -> Column:
        return F.when(c.isNotNull(), F.concat(F.lit(f"\n{label}: "), c)).otherwise(F.lit(""))

    report = F.concat(
        F.lit("Vessel: "),
        name,
        F.lit("\nMMSI: "),
        F.col("mmsi"),
        F.lit("\nLast seen: "),
        F.coalesce(report_time_text(F.col("ts")), F.lit("unknown")),
        F.lit("\nRegion: "),
        region,
        F.lit("\nPosition: "),
        F.coalesce(fmt(F.col("lat"), 4), F.lit("?")),
        F.lit(", "),
        F.coalesce(fmt(F.col("lon"), 4), F.lit("?")),
        F.lit("\nActivity: "),
        activity,
        opt("Status", F.col("nav_status")),
        opt("Destination", F.col("destination")),
        opt("ETA", F.col("eta")),
        F.lit("\nRecent events:"),
        F.when(F.size(events_arr) == 0, F.lit("\n  none")).otherwise(
            F.concat(F.lit("\n"), F.array_join(F.transform(events_arr, _event_line), "\n"))
        ),
    )
    return j.select(
        "mmsi",
        name.alias("vessel_name"),
        F.col("ts").alias("last_seen"),
        "lat",
        "lon",
        region.alias("region_name"),
        activity.alias("activity"),
        "nav_status",
        "destination",
        "eta",
        events_arr.alias("recent_events"),
        report.alias("report"),
    )
