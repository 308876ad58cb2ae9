"""Per-vessel state, event statistics and the fleet and shipment reports.

Every report is a grouped aggregate.  "Latest" and "first" values are taken
with ``max_by`` / ``min_by`` over an ordering struct, which Spark combines
partially on the map side, so a vessel id shared by many transponders is
reduced before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import region_name
from wakeline.functions.numbers import hundredths, mean_hundredths, mean_hundredths_from, round_half_even
from wakeline.functions.text import (
    activity_band,
    activity_text,
    confidence_band,
    confidence_label,
)
from wakeline.operators.tracks import ORDER_KEYS
from wakeline.sources.pings import without_internal

STATE_FIELDS = ("lat", "lon", "sog", "cog", "vessel_name", "destination", "eta", "nav_status")


def latest_key() -> Column:
    """Ordering struct for 'latest': greatest time, null times lowest; ties
    by track order, the later winning."""
    parts = [F.col("ts").isNotNull().alias("has_ts"), F.col("ts").alias("ts")]
    for k in ORDER_KEYS[1:]:
        parts += [F.col(k).isNull().alias(f"{k}_null"), F.col(k).alias(k)]
    return F.struct(*parts)


def _latest_prefix(field: str) -> Column:
    """The 'latest' ordering up to and including ``field``.

    Pings that tie on every key up to ``field`` have equal ``field`` values,
    so the maximum of this shorter struct decides the field exactly.
    """
    parts = [F.col("ts").isNotNull().alias("has_ts"), F.col("ts").alias("ts")]
    for k in ORDER_KEYS[1:]:
        parts += [F.col(k).isNull().alias(f"{k}_null"), F.col(k).alias(k)]
        if k == field:
            break
    return F.struct(*parts)


def _latest_non_null(field: str) -> Column:
    if field in ORDER_KEYS:
        latest = F.max(F.when(F.col(field).isNotNull(), _latest_prefix(field)))
        return latest.getField(field).alias(field)
    return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), latest_key())).alias(field)


def last_known_state(pings: DataFrame) -> DataFrame:
    """Per vessel: ping count, last time, and the latest non-null value of each field."""
    p = without_internal(pings).where(F.col("mmsi").isNotNull())
    return p.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("ping_count"),
        F.max("ts").alias("last_seen"),
        *[_latest_non_null(f) for f in STATE_FIELDS],
    )


def vessel_event_stats(events: DataFrame) -> DataFrame:
    """Per vessel: events, deviations and mean deviation confidence (hundredths, half up)."""
    is_dev = F.col("event_type") == "ROUTE_DEVIATION"
    return events.groupBy("vessel_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(is_dev).alias("deviation_count"),
        mean_hundredths(F.when(is_dev, F.col("confidence_score"))).alias("mean_deviation_confidence"),
    )


def vessel_status(pings: DataFrame, events: DataFrame) -> DataFrame:
    """Fleet status table: one row per vessel.

    Both inputs are reduced to one row per vessel before they meet, so the
    join shuffles only the two aggregates.
    """
    return status_rows(last_known_state(pings), vessel_event_stats(events))


def status_rows(state: DataFrame, stats: DataFrame) -> DataFrame:
    """Fleet status rows from ``last_known_state`` and ``vessel_event_stats`` rows."""
    j = state.join(stats, state["mmsi"] == stats["vessel_id"], "left")
    dev = F.coalesce(F.col("deviation_count"), F.lit(0)).cast("long")
    return j.select(
        F.col("mmsi").alias("MMSI"),
        "vessel_name",
        "ping_count",
        "last_seen",
        region_name(F.col("lat"), F.col("lon")).alias("region_name"),
        "lat",
        "lon",
        activity_text(F.col("sog"), F.col("cog")).alias("activity"),
        dev.alias("deviation_count"),
        confidence_label(dev, F.col("mean_deviation_confidence")).alias("deviation_confidence"),
        F.coalesce(F.col("event_count"), F.lit(0)).cast("long").alias("event_count"),
        "destination",
        "eta",
    )


GROUP_KEYS = ("vessel_id", "vessel_name", "event_type")


def _event_latest_key() -> Column:
    return F.struct(F.col("timestamp").isNotNull().alias("has_ts"), F.col("timestamp").alias("ts"))


def _grouped_aggs() -> list[Column]:
    latest = F.max_by(F.struct("region_name", "latitude", "longitude"), _event_latest_key())
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        mean_hundredths(F.col("confidence_score")).alias("avg_confidence"),
        latest.alias("__latest"),
        F.sum(hundredths(F.col("confidence_score"))).alias("__hsum"),
        F.count("confidence_score").alias("__hn"),
    ]


def stats_from_groups(grouped: DataFrame) -> DataFrame:
    """``vessel_event_stats`` derived from per-(vessel, name, type) aggregates.

    Counts and integer score sums add up exactly, so the per-vessel figures
    equal those computed from the events themselves.
    """
    dev = F.col("event_type") == "ROUTE_DEVIATION"
    g = grouped.groupBy("vessel_id").agg(
        F.sum("event_count").cast("long").alias("event_count"),
        F.coalesce(F.sum(F.when(dev, F.col("event_count"))), F.lit(0)).cast("long").alias("deviation_count"),
        F.sum(F.when(dev, F.col("__hsum"))).alias("__s"),
        F.sum(F.when(dev, F.col("__hn"))).alias("__n"),
    )
    return g.select(
        "vessel_id", "event_count", "deviation_count",
        mean_hundredths_from(F.col("__s"), F.col("__n")).alias("mean_deviation_confidence"),
    )


def events_grouped(events: DataFrame) -> DataFrame:
    """Per (vessel id, name, type): count, first and last time, mean confidence, last region."""
    g = events.groupBy(*GROUP_KEYS).agg(*_grouped_aggs())
    return g.select(
        *GROUP_KEYS,
        "event_count",
        "first_event",
        "last_event",
        "avg_confidence",
        F.col("__latest.region_name").alias("last_region"),
    )


def summary_digest(events: DataFrame, n: int = 3, spread: int = 64, groups: DataFrame | None = None) -> DataFrame:
    """Per (vessel id, name, type): the first ``n`` distinct summaries in time order, joined by '; '.

    Never gathers a whole group: each distinct text keeps its first time
    (a partial aggregate), a top-``n`` is taken within ``spread`` hash slices
    of every group, and a final top-``n`` over at most ``n * spread`` rows
    per group.  Ties in time are broken by the text.
    """
    s = events.where(F.col("ai_summary").isNotNull())
    firsts = s.groupBy(*GROUP_KEYS, "ai_summary").agg(F.min("timestamp").alias("__t"))
    order = [F.asc_nulls_last("__t"), F.col("ai_summary")]
    sliced = firsts.withColumn("__slice", F.pmod(F.xxhash64("ai_summary"), F.lit(spread)))
    w1 = Window.partitionBy(*GROUP_KEYS, "__slice").orderBy(*order)
    top_slices = sliced.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= n)
    w2 = Window.partitionBy(*GROUP_KEYS).orderBy(*order)
    top = top_slices.withColumn("__r", F.row_number().over(w2)).where(F.col("__r") <= n)
    digest = top.groupBy(*GROUP_KEYS).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("__r").alias("r"), F.col("ai_summary").alias("s")))),
                lambda x: x["s"],
            ),
            "; ",
        ).alias("digest")
    )
    if groups is None:
        groups = events.select(*GROUP_KEYS).distinct()
    return groups.select(*GROUP_KEYS).join(digest, list(GROUP_KEYS), "left").select(*GROUP_KEYS, "digest")


def vessel_context(pings: DataFrame, events: DataFrame | None, stats: DataFrame | None = None) -> DataFrame:
    """Per vessel report context: last position and speed, first name,
    destination and ETA, event counts, and coarse activity and confidence bands.

    ``stats`` (``vessel_event_stats``) may be given instead of the events."""
    p = without_internal(pings).where(F.col("mmsi").isNotNull())

    def first_non_null(c: str) -> Column:
        # Pings tying on every track key up to ``c`` share its value, so the
        # minimum of that key prefix decides it exactly.
        parts = []
        for k in ORDER_KEYS:
            parts += [F.col(k).isNull().alias(f"{k}_null"), F.col(k).alias(k)]
            if k == c:
                break
        return F.min(F.when(F.col(c).isNotNull(), F.struct(*parts))).getField(c).alias(c)

    ctx = p.groupBy("mmsi").agg(
        F.max_by(F.struct("ts", "lat", "lon", "sog"), latest_key()).alias("__last"),
        first_non_null("vessel_name"),
        first_non_null("destination"),
        first_non_null("eta"),
    )
    if stats is None:
        stats = vessel_event_stats(events)
    j = ctx.join(stats, ctx["mmsi"] == stats["vessel_id"], "left")
    return j.select(
        "mmsi",
        F.col("__last.ts").alias("last_seen"),
        F.col("__last.lat").alias("last_lat"),
        F.col("__last.lon").alias("last_lon"),
        F.col("__last.sog").alias("last_sog"),
        "vessel_name",
        "destination",
        "eta",
        activity_band(F.col("__last.sog")).alias("activity"),
        F.coalesce(F.col("event_count"), F.lit(0)).cast("long").alias("vessel_total_events"),
        F.coalesce(F.col("deviation_count"), F.lit(0)).cast("long").alias("deviation_count"),
        confidence_band(F.col("mean_deviation_confidence")).alias("deviation_confidence"),
    )


SHIPMENT_COLUMNS = (
    "vessel_name",
    "vessel_id",
    "event_type",
    "event_count",
    "first_event",
    "last_event",
    "last_region",
    "last_lat",
    "last_lon",
    "avg_confidence",
    "ai_summary",
    "last_seen",
    "activity",
    "destination",
    "eta",
    "deviation_count",
    "deviation_confidence",
    "vessel_total_events",
)


def shipment_report(events: DataFrame, pings: DataFrame) -> DataFrame:
    """Grouped events per (vessel, name, type) with digest, last position and vessel context.

    ``events`` should carry summaries (``add_summaries``) for the digest.
    The context joins on the real vessel id.  Events are read by two
    aggregates only (the groups and the digest's first occurrences); the
    per-vessel event counts come from the groups.
    """
    g = events.groupBy(*GROUP_KEYS).agg(*_grouped_aggs())
    digest = summary_digest(events, groups=g)
    ctx = vessel_context(pings, None, stats_from_groups(g)).select(
        F.col("mmsi").alias("__mmsi"),
        "last_seen",
        "activity",
        "destination",
        "eta",
        "deviation_count",
        "deviation_confidence",
        "vessel_total_events",
    )
    r = g.join(digest, list(GROUP_KEYS), "left")
    r = r.join(ctx, r["vessel_id"] == ctx["__mmsi"], "left")
    return r.select(
        "vessel_name",
        "vessel_id",
        "event_type",
        "event_count",
        "first_event",
        "last_event",
        F.col("__latest.region_name").alias("last_region"),
        F.col("__latest.latitude").alias("last_lat"),
        F.col("__latest.longitude").alias("last_lon"),
        "avg_confidence",
        F.col("digest").alias("ai_summary"),
        "last_seen",
        "activity",
        "destination",
        "eta",
        "deviation_count",
        "deviation_confidence",
        "vessel_total_events",
    )


def run_summary(labeled: DataFrame, events: DataFrame) -> DataFrame:
    """One-row run metrics over labelled pings and (summarised) events.

    Both inputs are narrowed to the columns the metrics read and stacked, so
    a single global aggregate (partial per task) computes every metric.
    """
    lab = labeled.select(
        F.lit(True).alias("is_ping"), F.col("event_type"), F.lit(None).cast("string").alias("ai_summary")
    )
    ev = events.select(F.lit(False).alias("is_ping"), F.col("event_type"), F.col("ai_summary"))
    both = lab.unionByName(ev)
    ping, event = F.col("is_ping"), ~F.col("is_ping")

    def typed(t: str) -> Column:
        return F.count_if(event & (F.col("event_type") == t))

    m = both.agg(
        F.count_if(ping).alias("total_rows"),
        F.count_if(ping & F.col("event_type").isNotNull()).alias("labeled_rows"),
        typed("ARRIVAL").alias("arrivals"),
        typed("DEPARTURE").alias("departures"),
        typed("ANCHORING").alias("anchorings"),
        typed("ROUTE_DEVIATION").alias("deviations"),
        F.coalesce(F.bool_or(event & F.col("ai_summary").isNotNull()), F.lit(False)).alias("has_summaries"),
    )
    pct = F.when(
        F.col("total_rows") > 0, round_half_even(F.col("labeled_rows") * 100.0 / F.col("total_rows"), 2)
    ).otherwise(F.lit(0.0))
    return m.select(
        "total_rows",
        "labeled_rows",
        pct.alias("labeled_pct"),
        "arrivals",
        "departures",
        "anchorings",
        "deviations",
        "has_summaries",
    )
