"""Event detectors over vessel tracks, and the events table.

All four detectors read one window pass (``tracks.with_previous``): the
ping's own speed and course and those of the preceding track row.

* ARRIVAL: previous speed > 1.0 and own speed <= 1.0.
* DEPARTURE: previous speed <= 1.0 and own speed >= 1.5 (a gradual start is
  not a departure).
* ANCHORING: both speeds present and the lower one <= 0.5 (``sustained``:
  the higher one), so one slow ping after a moving one suffices.
* ROUTE_DEVIATION: both courses present and the shorter arc between them
  >= 45 degrees, at any speed.

A null comparison never matches.  Position plays no part in detection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.config import DEFAULT_SETTINGS, EVENT_TYPES, DetectionSettings
from wakeline.functions.geo import bearing_change, compass_point, region_name, turn_direction
from wakeline.functions.numbers import round_half_even
from wakeline.functions.scoring import confidence_score
from wakeline.functions.text import display_name, null_flags, turn_label
from wakeline.operators.tracks import MARKS, previous_from_marks, with_previous, with_recent
from wakeline.sources.pings import REPORT, header_of, quoted, report_key

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("vessel_id", T.StringType()),
        T.StructField("vessel_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField("null_flags", T.StringType()),
        T.StructField("event_label", T.StringType()),
        T.StructField("bearing_change", T.DoubleType()),
        T.StructField("cog_before", T.DoubleType()),
        T.StructField("cog_after", T.DoubleType()),
        T.StructField("turn_direction", T.StringType()),
        T.StructField("speed_kts", T.DoubleType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("ai_summary", T.StringType()),
    ]
)
EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)

SPEED_EVENT_COLUMNS = ("mmsi", "ts", "lat", "lon", "sog", "prev_sog", "confidence_score")


def type_rank(event_type: Column) -> Column:
    """Precedence of an event type: ARRIVAL 1 ... ROUTE_DEVIATION 4."""
    expr = F.when(F.lit(False), F.lit(0))
    for i, t in enumerate(EVENT_TYPES, start=1):
        expr = expr.when(event_type == t, F.lit(i))
    return expr.otherwise(F.lit(len(EVENT_TYPES) + 1))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_arrival(settings: DetectionSettings = DEFAULT_SETTINGS) -> Column:
    s, p = F.col("sog"), F.col("prev_sog")
    return _true((p > settings.arrival_speed_max) & (s <= settings.arrival_speed_max))


def is_departure(settings: DetectionSettings = DEFAULT_SETTINGS) -> Column:
    s, p = F.col("sog"), F.col("prev_sog")
    return _true((p <= settings.arrival_speed_max) & (s >= settings.departure_speed_min))


def is_anchoring(settings: DetectionSettings = DEFAULT_SETTINGS, sustained: bool = False) -> Column:
    if settings.stopped_min_rows != 2:
        speed = F.col("recent_greatest" if sustained else "recent_least")
        return _true((F.col("recent_known") == settings.stopped_min_rows) & (speed <= settings.anchoring_speed_max))
    s, p = F.col("sog"), F.col("prev_sog")
    pick = F.greatest if sustained else F.least
    return _true(s.isNotNull() & p.isNotNull() & (pick(s, p) <= settings.anchoring_speed_max))


def _with_recent_speeds(pings: DataFrame, settings: DetectionSettings) -> DataFrame:
    """Pings with what ``is_anchoring`` reads; the usual two speeds come with the previous ping."""
    return pings if settings.stopped_min_rows == 2 else with_recent(pings, "sog", settings.stopped_min_rows, settings)


def turn_size() -> Column:
    return bearing_change(F.col("prev_cog"), F.col("cog"))


def is_deviation(settings: DetectionSettings = DEFAULT_SETTINGS) -> Column:
    c, p = F.col("cog"), F.col("prev_cog")
    return _true(c.isNotNull() & p.isNotNull() & (turn_size() >= settings.deviation_bearing_threshold))


def _speed_rows(pings: DataFrame, condition: Column, event_type: str, settings: DetectionSettings) -> DataFrame:
    t = with_previous(pings, ("sog",), settings)
    return t.where(condition).select(
        "mmsi",
        "ts",
        "lat",
        "lon",
        "sog",
        "prev_sog",
        confidence_score(F.lit(event_type), F.col("sog")).alias("confidence_score"),
    )


def detect_arrivals(pings: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Pings where the vessel slows from above 1 knot to 1 knot or less."""
    return _speed_rows(pings, is_arrival(settings), "ARRIVAL", settings)


def detect_departures(pings: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Pings where a vessel at 1 knot or less speeds up to at least 1.5 knots."""
    return _speed_rows(pings, is_departure(settings), "DEPARTURE", settings)


def detect_anchoring(
    pings: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS, sustained: bool = False
) -> DataFrame:
    """Pings where the lower (``sustained``: higher) of the last speeds is <= 0.5.

    ``settings.stopped_min_rows`` says how many speeds count, two by default; all must be known.
    """
    return _speed_rows(_with_recent_speeds(pings, settings), is_anchoring(settings, sustained), "ANCHORING", settings)


def _turn_columns() -> list[Column]:
    turn = turn_size()
    return [
        round_half_even(turn, 1).alias("bearing_change"),
        round_half_even(F.col("prev_cog"), 1).alias("cog_before"),
        round_half_even(F.col("cog"), 1).alias("cog_after"),
        turn_direction(F.col("prev_cog"), F.col("cog")).alias("turn_direction"),
        round_half_even(F.col("sog"), 1).alias("speed_kts"),
        confidence_score(F.lit("ROUTE_DEVIATION"), F.col("sog"), turn).alias("confidence_score"),
        turn_label(
            turn, turn_direction(F.col("prev_cog"), F.col("cog")), F.col("prev_cog"), F.col("cog"), F.col("sog")
        ).alias("event_label"),
    ]


def detect_deviations(pings: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Pings whose course differs from the previous ping's by 45 degrees or more."""
    t = with_previous(pings, ("cog",), settings)
    return t.where(is_deviation(settings)).select("mmsi", "ts", "lat", "lon", *_turn_columns()).select(
        "mmsi",
        "ts",
        "lat",
        "lon",
        "bearing_change",
        "cog_before",
        "cog_after",
        "turn_direction",
        "speed_kts",
        "confidence_score",
        "event_label",
    )


def course_changes(pings: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every consecutive course pair of each track, without a threshold."""
    t = with_previous(pings, ("cog",), settings)
    return t.where(F.col("cog").isNotNull() & F.col("prev_cog").isNotNull()).select(
        "mmsi",
        "ts",
        "prev_cog",
        "cog",
        turn_size().alias("turn"),
        turn_direction(F.col("prev_cog"), F.col("cog")).alias("turn_direction"),
        compass_point(F.col("prev_cog")).alias("compass_before"),
        compass_point(F.col("cog")).alias("compass_after"),
    )


def event_id(row_key: Column, event_type: Column, digits: int) -> Column:
    """'EVT-' and upper-case hex digits of an md5 over the ping and type.

    Repeatable across runs; each distinct raw report is one ping, so ids are
    unique up to the hash.
    """
    return F.concat(F.lit("EVT-"), F.upper(F.substring(F.md5(F.concat_ws("|", row_key, event_type)), 1, digits)))


def ping_key(pings: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """Digest that identifies a prepared ping: that of its raw report, else of its own columns."""
    return F.col(REPORT) if REPORT in pings.columns else report_key(pings.drop(*exclude))


def detect_events(
    pings: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS, extra: tuple[str, ...] = ()
) -> DataFrame:
    """The events table: one row per (ping, event type) from all four detectors.

    One window pass computes every detector; matching pings are exploded into
    one row per type, and only then is the region named, so the region CASE
    runs on events rather than on every ping.  ``extra`` ping columns are
    carried to the output (after the event columns) and left out of the id.
    Pings from ``tracks.with_marks`` are not shuffled and sorted again.
    """
    marked = set(MARKS) <= set(pings.columns)
    key = ping_key(pings, (*extra, *MARKS))
    flags_speed = null_flags(
        (header_of(pings, "lat"), F.col("lat")),
        (header_of(pings, "lon"), F.col("lon")),
        (header_of(pings, "ts"), F.col("ts")),
        (header_of(pings, "sog"), F.col("sog")),
    )
    flags_turn = null_flags(
        (header_of(pings, "lat"), F.col("lat")),
        (header_of(pings, "lon"), F.col("lon")),
        (header_of(pings, "ts"), F.col("ts")),
        (header_of(pings, "cog"), F.col("cog")),
    )
    t = _with_recent_speeds(pings, settings).select("*", key.alias("__key"))
    t = previous_from_marks(t) if marked else with_previous(t, ("sog", "cog"), settings)
    arr, dep, anc, dev = is_arrival(settings), is_departure(settings), is_anchoring(settings), is_deviation(settings)
    hits = t.where(arr | dep | anc | dev).select(
        "*",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(arr, F.lit("ARRIVAL")),
                    F.when(dep, F.lit("DEPARTURE")),
                    F.when(anc, F.lit("ANCHORING")),
                    F.when(dev, F.lit("ROUTE_DEVIATION")),
                )
            )
        ).alias("event_type"),
    )
    is_dev = F.col("event_type") == "ROUTE_DEVIATION"
    turn = turn_size()
    direction = turn_direction(F.col("prev_cog"), F.col("cog"))

    def dev_only(c: Column) -> Column:
        return F.when(is_dev, c)

    return hits.select(
        event_id(F.col("__key"), F.col("event_type"), settings.event_id_digits).alias("event_id"),
        F.col("mmsi").alias("vessel_id"),
        display_name(F.col("vessel_name"), F.col("mmsi")).alias("vessel_name"),
        "event_type",
        F.col("ts").alias("timestamp"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        confidence_score(F.col("event_type"), F.col("sog"), F.when(is_dev, turn)).alias("confidence_score"),
        F.when(is_dev, flags_turn).otherwise(flags_speed).alias("null_flags"),
        dev_only(turn_label(turn, direction, F.col("prev_cog"), F.col("cog"), F.col("sog"))).alias("event_label"),
        dev_only(round_half_even(turn, 1)).alias("bearing_change"),
        dev_only(round_half_even(F.col("prev_cog"), 1)).alias("cog_before"),
        dev_only(round_half_even(F.col("cog"), 1)).alias("cog_after"),
        dev_only(direction).alias("turn_direction"),
        dev_only(round_half_even(F.col("sog"), 1)).alias("speed_kts"),
        region_name(F.col("lat"), F.col("lon")).alias("region_name"),
        F.lit(None).cast("string").alias("ai_summary"),
        *[quoted(c) for c in extra],
    )


def empty_events(spark) -> DataFrame:
    return spark.createDataFrame([], EVENT_SCHEMA)
