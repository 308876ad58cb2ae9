"""Calls at terminals, and trips between them, over a vessel's whole history.

Rows are first joined into stays, unbroken runs at one terminal, and successive
stays then into trips.  Both steps only look at neighbouring rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_VOYAGE_SETTINGS, VoyageSettings
from wakeline.operators.sequence import with_adjacent, with_latest
from wakeline.operators.voyages import HOUR_MICROS, INFERRED_SOURCE, join_terminals, micros
from wakeline.session import materialize


def terminal_stays(tracks: DataFrame, settings: VoyageSettings = DEFAULT_VOYAGE_SETTINGS) -> DataFrame:
    """``mmsi``, ``terminal_id``, ``arrived`` and ``left`` of each stay that covers two different times at least.

    A row that is not in a terminal, or names none, ends a stay.
    """
    order = ["timestamp", "ais_int_id", "terminal_id", "in_terminal"]
    place = F.struct(*[part for c in order for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))])
    t = tracks.where(F.col("source") != INFERRED_SOURCE).select(
        "mmsi", F.col("timestamp").cast("timestamp").alias("time"), place.alias("place"), F.when(F.col("in_terminal") == 1, F.col("terminal_id")).alias("terminal_id"))
    bucket, here = _bucket("time", settings), F.struct("terminal_id")
    t = with_adjacent(t, "mmsi", bucket, F.col("place"), here, "before")
    t = with_adjacent(t, "mmsi", bucket, F.col("place"), here, "after", forward=True).where("terminal_id is not null")
    t = t.withColumn("first", ~F.col("before.terminal_id").eqNullSafe(F.col("terminal_id"))).withColumn("last", ~F.col("after.terminal_id").eqNullSafe(F.col("terminal_id")))
    ends = with_adjacent(t.where("first or last"), "mmsi", bucket, F.col("place"), F.struct("time"), "end", forward=True)
    return ends.where("first and not last and end.time > time").select("mmsi", "terminal_id", F.col("time").alias("arrived"), F.col("end.time").alias("left"))


def _bucket(time: str, settings: VoyageSettings) -> F.Column:
    return F.floor(micros(F.col(time)) / F.lit(settings.trend_bucket_hours * HOUR_MICROS))


def terminal_trips(tracks: DataFrame, terminals: DataFrame, settings: VoyageSettings = DEFAULT_VOYAGE_SETTINGS) -> DataFrame:
    """Every trip from one terminal to another, ``laden`` towards a customer and ``ballast`` towards a supplier."""
    stays = terminal_stays(tracks, settings)
    trips = with_adjacent(stays, "mmsi", _bucket("arrived", settings), F.struct("arrived"), F.struct("terminal_id", "left"), "origin")
    trips = join_terminals(trips.where("origin.terminal_id <> terminal_id"), terminals)
    leg = F.when(F.col("terminal_type") == "Supplier", F.lit("ballast")).when(F.col("terminal_type") == "Customer", F.lit("laden"))
    return trips.select(
        "mmsi", F.col("origin.terminal_id").alias("from_terminal_id"), F.col("terminal_id").alias("to_terminal_id"), F.col("origin.left").alias("left_at"),
        F.col("arrived").alias("arrived_at"), ((micros(F.col("arrived")) - micros(F.col("origin.left"))) / F.lit(float(HOUR_MICROS))).alias("hours"), leg.alias("leg_type"))


def terminal_calls(tracks: DataFrame, terminals: DataFrame, max_break_hours: float = 6, settings: VoyageSettings = DEFAULT_VOYAGE_SETTINGS) -> DataFrame:
    """Every call at a terminal, with the vessel's draught before and after it.

    A call goes on while the vessel is seen at the terminal again within
    ``max_break_hours`` and at no other one in between; rows outside terminals say
    nothing.  A terminal seen at one time only is no call.
    """
    t = tracks.where(F.col("mmsi").isNotNull() & F.col("timestamp").isNotNull() & (F.col("source") != INFERRED_SOURCE)).withColumn("time", F.col("timestamp").cast("timestamp"))
    bucket, place = _bucket("time", settings), F.struct("time", "terminal_id")
    seen = t.where("in_terminal = 1 and terminal_id is not null").select("mmsi", "time", "terminal_id").distinct()
    seen = with_adjacent(seen, "mmsi", bucket, place, place, "before")
    seen = with_adjacent(seen, "mmsi", bucket, place, place, "after", forward=True)

    def goes_on(other: str, wait: Column) -> Column:
        return F.coalesce((F.col(f"{other}.terminal_id") == F.col("terminal_id")) & (wait <= max_break_hours * HOUR_MICROS), F.lit(False))

    seen = seen.withColumn("first", ~goes_on("before", micros(F.col("time")) - micros(F.col("before.time"))))
    seen = seen.withColumn("last", ~goes_on("after", micros(F.col("after.time")) - micros(F.col("time")))).where("first <> last")
    calls = with_adjacent(seen, "mmsi", bucket, place, F.struct("time"), "end", forward=True).where("first")
    calls = materialize(calls.select("mmsi", "terminal_id", F.col("time").alias("arrived_at"), F.col("end.time").alias("left_at")))
    known = t.where("draught is not null and not isnan(draught)").groupBy("mmsi", "time").agg(F.max("draught").alias("draught"))
    for moment, name, later in (("arrived_at", "draught_before", False), ("left_at", "draught_after", True)):
        both = calls.withColumn("time", F.col(moment)).unionByName(known, allowMissingColumns=True)
        # A call stands on the far side of a draught of the same time, which thus doesn't count.
        order = F.struct("time", (F.col("draught").isNull() if later else F.col("draught").isNotNull()).alias("rank"))
        found = with_latest(both, "mmsi", bucket, order, F.col("draught"), name, forward=later)
        calls = materialize(found.where("arrived_at is not null").drop("time", "draught"))
    names = terminals.groupBy("terminal_id").agg(F.min("terminal_name").alias("terminal_name"))
    hours = (micros(F.col("left_at")) - micros(F.col("arrived_at"))) / F.lit(float(HOUR_MICROS))
    return calls.join(names, "terminal_id", "left").select(
        "mmsi", "terminal_id", "terminal_name", "arrived_at", "left_at", hours.alias("hours"), "draught_before", "draught_after")
