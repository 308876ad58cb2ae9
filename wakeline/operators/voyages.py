"""The voyage job: trends, terminal types, operating states, voyage numbers and legs.

Input is an integrated track table (one row per enriched ping, see
``TRACK_COLUMNS``) and a terminal list.  Every per-vessel computation runs
through ``operators.sequence``, so a vessel's track is processed in ordered
blocks by many tasks rather than sorted whole in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_VOYAGE_SETTINGS, VoyageSettings
from wakeline.operators import sequence as seq
from wakeline.session import materialize

TRACK_COLUMNS = (
    "ais_int_id", "mmsi", "timestamp", "ts_date", "latitude", "longitude", "course", "speed", "heading",
    "navigational_status", "imo", "vessel_name", "call_sign", "vessel_type", "draught", "estimated_destination",
    "geographic_zone", "ts_year", "ts_month", "ts_day", "ts_hour", "ts_minute", "prev_latitude", "prev_longitude",
    "prev_timestamp", "calculated_bearing", "calculated_distance", "on_river", "terminal_id", "in_terminal",
    "distance_to_terminal", "in_anchorage", "distance_to_anchorage", "event_description", "voyage_count",
    "voyage_leg_count", "voyage_leg_type", "eca", "source",
)
ID_COLUMNS = ("ais_int_id", "mmsi", "timestamp")
HOUR_MICROS = 3_600_000_000
INFERRED_SOURCE = "inferred_data"


def micros(c: Column) -> Column:
    """Microseconds since the epoch of a timestamp, with or without a zone (read as UTC)."""
    return F.unix_micros(c.cast("timestamp"))


def latest_voyage(tracks: DataFrame) -> DataFrame:
    """Rows of each vessel's highest stored voyage number, plus rows without one.

    The per-vessel maximum is an aggregate (one row per vessel) joined back
    on the vessel; a very large vessel is split by adaptive skew-join
    handling because the other side has a single row per key.
    """
    top = tracks.groupBy("mmsi").agg(F.max("voyage_count").alias("__max"))
    j = tracks.join(top, "mmsi", "left")
    keep = F.col("voyage_count").isNull() | (F.col("voyage_count") >= F.col("__max"))
    return j.where(keep).select(*tracks.columns)


def open_voyage_rows(tracks: DataFrame) -> DataFrame:
    """The voyage job's input: latest voyage, then without inferred or unknown-source rows."""
    lv = latest_voyage(tracks)
    return lv.where(F.col("source").isNotNull() & (F.col("source") != F.lit(INFERRED_SOURCE)))


def dedupe_by_key(tracks: DataFrame) -> DataFrame:
    """One row per ``ais_int_id``: the first by timestamp, then source (nulls first).

    Copies that tie on both are ordered by their remaining columns in table
    order (nulls first), so the choice is repeatable.
    """
    row = F.struct(*[F.col(c) for c in tracks.columns])
    rest = [c for c in tracks.columns if c not in ("timestamp", "source")]
    key = F.struct(*[F.col(c) for c in ("timestamp", "source", *rest)])
    g = tracks.groupBy("ais_int_id").agg(F.min_by(row, key).alias("__r"))
    return g.select(*[F.col(f"__r.{c}").alias(c) for c in tracks.columns])


def join_terminals(tracks: DataFrame, terminals: DataFrame, broadcast_limit: int = 1_000_000) -> DataFrame:
    """Add ``terminal_type`` by ``terminal_id``; unmatched rows keep a null type.

    The terminal list is broadcast only when its row count is at most
    ``broadcast_limit``; a larger list is joined by shuffle.
    """
    t = terminals.select("terminal_id", F.col("terminal_type").alias("terminal_type"))
    side = F.broadcast(t) if terminals.count() <= broadcast_limit else t
    return tracks.join(side, "terminal_id", "left").select(*tracks.columns, "terminal_type")


def _measure(c: str) -> Column:
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


def _trend(w, measure: str, key: Column) -> Column:
    x = _measure(measure)
    n = F.count(F.lit(1)).over(w)
    nn = F.count(x).over(w)
    first = F.min_by(x, key).over(w)
    last = F.max_by(x, key).over(w)
    return F.when((n >= 2) & (nn == n), (last - first) / (n - 1))


def rolling_trends(rows: DataFrame, settings: VoyageSettings = DEFAULT_VOYAGE_SETTINGS) -> DataFrame:
    """Add ``<prefix>_delta_3h``: mean step change over the trailing hours, frame (t - 3h, t].

    A marker stands where each row's frame begins.  Running totals at the row and at its
    marker then give the frame's counts, and its first and last rows, without reading
    the frame itself; the work grows with the rows, however dense a track is.  Rows
    near the end of a time bucket are copied into the next one.
    """
    reach, width = settings.trend_window_hours * HOUR_MICROS, settings.trend_bucket_hours * HOUR_MICROS
    if reach > width:
        raise ValueError("the trend window must not exceed its bucket")
    prefixes = [p for _, p in settings.measures]
    v, number = F.col("__v"), F.col("__number")
    bucket = F.floor(v / F.lit(width)).cast("long")

    def entry(bucket: Column, at: Column, kind: str) -> Column:
        return F.struct(bucket.alias("bucket"), at.alias("at"), F.lit(kind == "marker").alias("marker"), F.lit(kind == "home").alias("home"))

    copied = F.when(v - bucket * width >= width - reach, entry(bucket + 1, v, "copy"))
    entries = F.array_compact(F.array(entry(bucket, v, "home"), entry(bucket, v - reach, "marker"), copied))
    point = F.struct(v.alias("v"), F.col("ais_int_id").alias("id"), *[_measure(m).alias(p) for m, p in settings.measures])
    t = rows.withColumn("__v", micros(F.col("timestamp"))).withColumn("__number", F.monotonically_increasing_id())
    t = t.select("mmsi", number, point.alias("__point"), F.struct(*rows.columns).alias("__row"), F.explode(entries).alias("__e"))
    t = t.select("mmsi", "__number", "__e.*", F.when(~F.col("__e.marker"), F.col("__point")).alias("point"), F.when(F.col("__e.home"), F.col("__row")).alias("row"))

    # Rows at a marker's own time lie before it.
    upto = Window.partitionBy("mmsi", "bucket").orderBy("at", "marker")
    after = Window.partitionBy("mmsi", "bucket").orderBy(F.desc("at"), F.desc("marker"))
    totals = [F.count("point").over(upto).alias("n"), *[F.count(f"point.{p}").over(upto).alias(p) for p in prefixes]]
    t = t.select("*", F.max("point").over(upto).alias("last"), F.struct(*totals).alias("upto")).withColumn("first", F.min("point").over(after))
    begins = F.max(F.when(F.col("marker"), F.struct("upto", "first"))).over(Window.partitionBy("mmsi", "bucket", "__number"))
    t = t.withColumn("begins", begins).where("home")
    n = F.col("upto.n") - F.col("begins.upto.n")

    def delta(p: str) -> Column:
        known = F.col(f"upto.{p}") - F.col(f"begins.upto.{p}")
        return F.when((n >= 2) & (known == n), (F.col(f"last.{p}") - F.col(f"begins.first.{p}")) / (n - 1))

    return t.select(*[F.col("row").getField(c).alias(c) for c in rows.columns], *[delta(p).alias(f"{p}_delta_3h") for p in prefixes])


def adjacent_trends(rows: DataFrame, settings: VoyageSettings = DEFAULT_VOYAGE_SETTINGS) -> DataFrame:
    """Add ``<prefix>_delta_1i``: the same over the rows whose id is ``id - 1`` or ``id``."""
    key = F.struct(micros(F.col("timestamp")).alias("v"), F.col("ais_int_id").alias("id"))

    def compute(w):
        frame = w.rangeBetween(-1, 0)
        return [_trend(frame, m, key).alias(f"{p}_delta_1i") for m, p in settings.measures]

    return seq.range_window(rows, "mmsi", F.col("ais_int_id"), 1, settings.id_bucket, compute)


def _status(delta: Column) -> Column:
    return F.when(delta < 0, F.lit("decreasing")).when(delta > 0, F.lit("increasing")).otherwise(F.lit("stable"))


def trend_labels(rows: DataFrame, settings: VoyageSettings = DEFAULT_VOYAGE_SETTINGS) -> DataFrame:
    """Add ``<prefix>_delta`` (3-hour value, else adjacent-id value) and ``<prefix>_status``."""
    t = adjacent_trends(rolling_trends(rows, settings), settings)
    cols = []
    for _, p in settings.measures:
        delta = F.coalesce(F.col(f"{p}_delta_3h"), F.col(f"{p}_delta_1i"))
        cols += [delta.alias(f"{p}_delta")]
    t = t.select("*", *cols)
    return t.select("*", *[_status(F.col(f"{p}_delta")).alias(f"{p}_status") for _, p in settings.measures])


def operating_state(settings: VoyageSettings = DEFAULT_VOYAGE_SETTINGS) -> Column:
    """The first of ten operating states whose conditions all hold, else null."""
    nav, v = F.col("navigational_status"), F.col("speed")
    da, dt = F.col("distance_to_anchorage"), F.col("distance_to_terminal")
    typ, in_t = F.col("terminal_type"), F.col("in_terminal")
    near, slow = settings.near_distance, settings.slow_speed
    rules = [
        ((nav == 5) & (typ == "Supplier") & (in_t == 1), "berth_loading"),
        ((nav == 5) & (typ == "Customer") & (in_t == 1), "berth_discharging"),
        ((nav == 1) & (F.col("in_anchorage") == 1), "anchorage_idling"),
        ((da <= near) & (v <= slow) & (F.col("anchorage_status") == "increasing"), "anchorage_departure"),
        ((da <= near) & (v <= slow) & (F.col("anchorage_status") == "decreasing"), "anchorage_arrival"),
        ((dt <= near) & (v <= slow) & (F.col("terminal_status") == "increasing"), "berth_departure"),
        ((dt <= near) & (v <= slow) & (F.col("terminal_status") == "decreasing"), "berth_arrival"),
        ((v <= slow) & (nav == 0) & (F.col("on_river") == 0), "drifting"),
        ((nav == 5) & (in_t == 0) & (v <= settings.berth_idle_speed), "berth_unknown"),
        ((nav == 0) & (v > slow), "sailing"),
    ]
    expr = None
    for cond, name in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return expr


def vessel_order() -> list[Column]:
    """Order of a vessel's rows: time, then ping id (then source, for repeats)."""
    return [F.col("timestamp").asc(), F.col("ais_int_id").asc(), F.col("source").asc_nulls_first()]


def with_vessel_position(rows: DataFrame, settings: VoyageSettings = DEFAULT_VOYAGE_SETTINGS) -> DataFrame:
    """Add ``pos``, the row's place in its vessel's order (see ``sequence.with_position``)."""
    width = settings.trend_bucket_hours * HOUR_MICROS
    day = F.floor(micros(F.col("timestamp")) / F.lit(width)).cast("long")
    return seq.with_position(rows, "mmsi", vessel_order(), day, "pos")


def terminal_presence(positioned: DataFrame, settings: VoyageSettings = DEFAULT_VOYAGE_SETTINGS) -> DataFrame:
    """Add ``prev_in_terminal`` and the centred seven-row mean ``avg_terminal``.

    A missing or null neighbour counts as the row's own value; the mean is
    null when the row's own flag is null.
    """
    k = settings.presence_half_width
    own = F.col("in_terminal")

    def compute(w):
        lags = [F.coalesce(F.lag("in_terminal", i).over(w), own) for i in range(1, k + 1)]
        leads = [F.coalesce(F.lead("in_terminal", i).over(w), own) for i in range(1, k + 1)]
        total = own
        for c in lags + leads:
            total = total + c
        return [
            F.coalesce(F.lag("in_terminal", 1).over(w), own).cast("int").alias("prev_in_terminal"),
            F.when(own.isNotNull(), total / F.lit(2 * k + 1)).alias("avg_terminal"),
        ]

    return seq.neighbour_window(positioned, "mmsi", "pos", k, k, compute, settings.position_block)


def voyage_counter(presence: DataFrame, settings: VoyageSettings = DEFAULT_VOYAGE_SETTINGS) -> DataFrame:
    """Replace ``voyage_count`` with a count of terminal entries from the vessel's first row.

    flag = 1 on a row whose smoothed presence is at least the threshold
    while the previous flag was 0; null when either input is unknown.
    """
    avg, prev = F.col("avg_terminal"), F.col("prev_in_terminal")
    flag = F.when(avg.isNull() | prev.isNull(), F.lit(None).cast("int")).when(
        (avg >= settings.presence_threshold) & (prev == 0), F.lit(1)
    ).otherwise(F.lit(0))
    c = presence.withColumn("__flag", flag)
    c = seq.running_sum(c, "mmsi", "pos", F.col("__flag"), "__count", settings.position_block)
    return c.withColumn(
        "voyage_count", F.when(F.col("__flag").isNotNull(), F.col("__count").cast("double"))
    ).drop("__flag", "__count")


def voyage_leg_type(counted: DataFrame) -> DataFrame:
    """Label every row of a (vessel, voyage) with the voyage's leg type.

    Candidates have ``in_terminal = 1`` or ``prev_in_terminal = 1``; the latest
    candidate (greatest time, lowest id) decides: 'Supplier' gives ballast,
    'Customer' laden, any other type null; no candidate gives 'unknown'.
    One aggregate row per voyage is joined back (null voyage numbers match).
    """
    cand = F.coalesce((F.col("in_terminal") == 1) | (F.col("prev_in_terminal") == 1), F.lit(False))
    key = F.struct(F.col("timestamp").alias("t"), (-F.col("ais_int_id")).alias("i"))
    g = counted.groupBy("mmsi", "voyage_count").agg(
        F.bool_or(cand).alias("__any"),
        F.max_by(F.col("terminal_type"), F.when(cand, key)).alias("__type"),
    )
    label = (
        F.when(~F.col("__any"), F.lit("unknown"))
        .when(F.col("__type") == "Supplier", F.lit("ballast"))
        .when(F.col("__type") == "Customer", F.lit("laden"))
    )
    legs = g.select(F.col("mmsi").alias("__m"), F.col("voyage_count").alias("__vc"), label.alias("__leg"))
    cond = (counted["mmsi"] == legs["__m"]) & counted["voyage_count"].eqNullSafe(legs["__vc"])
    j = counted.join(legs, cond, "left")
    return j.withColumn("voyage_leg_type", F.col("__leg")).drop("__m", "__vc", "__leg")


def voyage_frame(
    tracks: DataFrame, terminals: DataFrame, settings: VoyageSettings = DEFAULT_VOYAGE_SETTINGS
) -> DataFrame:
    """Open-voyage rows with every derived voyage column.

    Adds trend deltas and statuses, ``terminal_type``, ``event_description``
    (operating state), ``prev_in_terminal``, ``avg_terminal``, the new
    ``voyage_count``, ``voyage_leg_type`` and the vessel position ``pos``.
    Each stage that several later branches read is checkpointed to the
    shared folder, so no branch recomputes the stages before it.
    """
    rows = materialize(join_terminals(open_voyage_rows(tracks), terminals))
    rows = trend_labels(rows, settings)
    rows = rows.withColumn("event_description", operating_state(settings))
    rows = materialize(with_vessel_position(rows, settings))
    rows = materialize(terminal_presence(rows, settings))
    rows = materialize(voyage_counter(rows, settings))
    return voyage_leg_type(rows)


def voyage_output(frame: DataFrame) -> DataFrame:
    """The 39-column staging layout, one row per ping id.

    Among rows sharing an id, the first by timestamp and then by the other
    output columns in table order (nulls first) is kept.
    """
    cols = [F.col(c).cast("double").alias(c) if c in ("voyage_count", "voyage_leg_count") else F.col(c)
            for c in TRACK_COLUMNS]
    out = frame.select(*cols)
    row = F.struct(*[F.col(c) for c in TRACK_COLUMNS])
    order = F.struct(*[F.col(c) for c in ("timestamp",) + tuple(c for c in TRACK_COLUMNS if c != "timestamp")])
    g = out.groupBy("ais_int_id").agg(F.min_by(row, order).alias("__r"))
    return g.select(*[F.col(f"__r.{c}").alias(c) for c in TRACK_COLUMNS])


def state_durations(frame: DataFrame, settings: VoyageSettings = DEFAULT_VOYAGE_SETTINGS) -> DataFrame:
    """Per (vessel, operating state): rows and hours until each row's next row."""

    def compute(w):
        nxt = F.lead(micros(F.col("timestamp")), 1).over(w)
        dur = F.coalesce(nxt - micros(F.col("timestamp")), F.lit(0))
        return [(dur / F.lit(float(HOUR_MICROS))).alias("__hours")]

    d = seq.neighbour_window(frame, "mmsi", "pos", 0, 1, compute, settings.position_block)
    return d.groupBy("mmsi", "event_description").agg(
        F.count(F.lit(1)).alias("pings"), F.sum("__hours").alias("hours")
    )


def voyage_summary(frame: DataFrame) -> DataFrame:
    """One row per (vessel, voyage): span, rows, terminal rows and leg type."""
    return frame.groupBy("mmsi", "voyage_count").agg(
        F.min("timestamp").alias("started"),
        F.max("timestamp").alias("ended"),
        F.count(F.lit(1)).alias("pings"),
        F.count_if(F.col("in_terminal") == 1).alias("terminal_pings"),
        F.first("voyage_leg_type", ignorenulls=True).alias("voyage_leg_type"),
    )


def terminal_usage(rows_with_type: DataFrame) -> DataFrame:
    """Per terminal: rows inside it and distinct vessels there."""
    r = rows_with_type.where((F.col("in_terminal") == 1) & F.col("terminal_id").isNotNull())
    return r.groupBy("terminal_id").agg(
        F.first("terminal_type", ignorenulls=True).alias("terminal_type"),
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("mmsi").alias("vessels"),
    )


def merge_staged(main: DataFrame, staged: DataFrame) -> DataFrame:
    """Set the three job columns of ``main`` to the staged values for every staged id.

    Other columns and rows are unchanged; no row is added or removed.
    Merging the same staged rows twice gives the same table.
    """
    s = staged.select(
        F.col("ais_int_id").alias("__sid"),
        F.col("event_description").alias("__ed"),
        F.col("voyage_count").alias("__vc"),
        F.col("voyage_leg_type").alias("__lt"),
    )
    j = main.join(s, main["ais_int_id"] == s["__sid"], "left")
    hit = F.col("__sid").isNotNull()
    repl = {"event_description": "__ed", "voyage_count": "__vc", "voyage_leg_type": "__lt"}
    cols = [
        F.when(hit, F.col(repl[c])).otherwise(F.col(c)).alias(c) if c in repl else F.col(c) for c in main.columns
    ]
    return j.select(*cols)
