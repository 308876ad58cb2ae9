"""Fleet-wide analytics over events and pings: port calls, region counts,
deviation hotspots, activity mix, hourly fleet size and approximate
dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import region_name
from wakeline.functions.numbers import mean_hundredths
from wakeline.sources.pings import without_internal


def daily_port_calls(events: DataFrame) -> DataFrame:
    """Arrivals per UTC day and region, with distinct vessels."""
    a = events.where((F.col("event_type") == "ARRIVAL") & F.col("timestamp").isNotNull())
    return a.groupBy(F.to_date("timestamp").alias("day"), "region_name").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("vessel_id").alias("vessels")
    )


def region_event_counts(events: DataFrame) -> DataFrame:
    """Events per region and type, with distinct vessels and mean confidence."""
    return events.groupBy("region_name", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("vessel_id").alias("vessels"),
        mean_hundredths(F.col("confidence_score")).alias("avg_confidence"),
    )


def deviation_hotspots(events: DataFrame, top: int = 20, sharp_turn: float = 90.0) -> DataFrame:
    """The ``top`` regions with most route deviations, with their sharp-turn share.

    The per-region aggregate is reduced to ``top`` rows by a distributed
    top-k (``orderBy().limit()``) before ranks are numbered.
    """
    d = events.where(F.col("event_type") == "ROUTE_DEVIATION")
    g = d.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("deviations"),
        F.count_if(F.col("bearing_change") > sharp_turn).alias("sharp"),
    )
    best = g.orderBy(F.desc("deviations"), F.asc("region_name")).limit(top)
    w = Window.orderBy(F.desc("deviations"), F.asc("region_name"))
    return best.select(
        F.row_number().over(w).alias("rank"),
        "region_name",
        "deviations",
        "sharp",
        (F.col("sharp") / F.col("deviations")).alias("sharp_share"),
    )


def fleet_activity_mix(context: DataFrame) -> DataFrame:
    """Vessels per (coarse activity band, confidence band) from the vessel context."""
    return context.groupBy("activity", "deviation_confidence").agg(F.count(F.lit(1)).alias("vessels"))


def hourly_fleet_size(pings: DataFrame) -> DataFrame:
    """Distinct reporting vessels and reports per UTC hour."""
    p = without_internal(pings).where(F.col("mmsi").isNotNull() & F.col("ts").isNotNull())
    return p.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("mmsi").alias("vessels")
    )


def approx_vessels_per_region_day(pings: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct vessels per (UTC day, region) with mergeable HLL sketches.

    Sketches are built per task and merged, so no vessel list is shuffled.
    Below a few hundred vessels the sketch keeps exact coupons, so small
    counts come out exact (barring a 26-bit hash collision).
    """
    p = without_internal(pings).where(F.col("mmsi").isNotNull() & F.col("ts").isNotNull())
    g = p.groupBy(F.to_date("ts").alias("day"), region_name(F.col("lat"), F.col("lon")).alias("region_name")).agg(
        F.hll_sketch_agg("mmsi", lg_k).alias("__sketch")
    )
    return g.select("day", "region_name", F.round(F.hll_sketch_estimate("__sketch")).cast("long").alias("vessels"))


def approx_speed_quantiles_by_region(pings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per region.

    ``percentile_approx`` keeps a bounded summary per task; its rank error is
    at most n / ``accuracy``.
    """
    p = without_internal(pings).where(F.col("sog").isNotNull())
    g = p.groupBy(region_name(F.col("lat"), F.col("lon")).alias("region_name")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sog", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return g.select(
        "region_name", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )
