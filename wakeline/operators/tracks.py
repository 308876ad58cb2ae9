"""Track order and the 'previous ping' of every ping, without a per-vessel sort.

A track is one vessel's pings ordered by time (nulls last), then speed,
course, latitude and longitude (nulls last).  "Previous" is the preceding
track row however old it is.

A window partitioned by vessel alone would sort a whole track in one task,
and one placeholder id shared by many transponders can hold a large share of
all reports.  Instead the track is cut into time buckets (see
``sources.pings.time_bucket``): a window over (vessel, bucket) gives the
previous ping inside a bucket, and the first ping of a bucket takes the last
ping of the vessel's preceding non-empty bucket.  Those bucket tails are one
row per (vessel, bucket), computed by a partial aggregate on the existing
partitioning and ordered per vessel over a table that is tiny compared with
the pings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.config import DEFAULT_SETTINGS, DetectionSettings
from wakeline.operators import sequence as seq
from wakeline.sources.pings import BUCKET, quoted, with_bucket

TRACK_KEYS = ("ts", "sog", "cog", "lat", "lon")
# Pings equal in every track key keep a fixed order by their text fields, so
# which of them raises an event (and carries its name) is repeatable.
TIE_BREAK_KEYS = ("vessel_name", "destination", "eta", "nav_status")
ORDER_KEYS = TRACK_KEYS + TIE_BREAK_KEYS
# Columns that stored pings carry for detection (see ``with_marks``).
MARKS = ("__before", "__starts", "__ends")


def track_order() -> list[Column]:
    """Sort order of a track: each key ascending, nulls last."""
    return [F.asc_nulls_last(k) for k in ORDER_KEYS]


def track_rank_key() -> Column:
    """A struct that compares like the track order (nulls last per key)."""
    parts = []
    for k in ORDER_KEYS:
        parts += [F.col(k).isNull().alias(f"{k}_null"), F.col(k).alias(k)]
    return F.struct(*parts)


def track_window() -> Window:
    return Window.partitionBy("mmsi", BUCKET).orderBy(*track_order())


def with_recent(
    pings: DataFrame, field: str, rows: int, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``recent_known``, ``recent_least`` and ``recent_greatest`` of the track's latest ``rows`` values, the ping's own included."""
    p = with_bucket(pings, settings).where(F.col("mmsi").isNotNull())
    p = seq.with_position(p, "mmsi", track_order(), F.col(BUCKET), "__pos")

    def compute(w):
        frame = w.rowsBetween(1 - rows, 0)
        return [F.count(field).over(frame).alias("recent_known"), F.min(field).over(frame).alias("recent_least"),
                F.max(field).over(frame).alias("recent_greatest")]

    return seq.neighbour_window(p, "mmsi", "__pos", rows - 1, 0, compute).drop("__pos")


def with_previous(
    pings: DataFrame,
    fields: tuple[str, ...] = ("sog", "cog"),
    settings: DetectionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``prev_<field>`` for each field and ``has_prev``.

    Pings with a null id form no track and are dropped.  ``has_prev`` is
    false on the first ping of a track, where every ``prev_`` value is null.
    Only the carried fields' values cross bucket edges, and pings that tie in
    the whole track order carry equal values, so the result is exact.
    """
    p = with_bucket(pings, settings).where(F.col("mmsi").isNotNull())
    carried = F.struct(*[F.col(f).alias(f) for f in fields])
    tails = p.groupBy("mmsi", BUCKET).agg(F.max_by(carried, track_rank_key()).alias("__tail"))
    carry = tails.select(
        "mmsi",
        BUCKET,
        F.lag("__tail").over(Window.partitionBy("mmsi").orderBy(BUCKET)).alias("__carry"),
    ).where(F.col("__carry").isNotNull())
    joined = p.join(carry.hint("shuffle_hash"), ["mmsi", BUCKET], "left")
    w = track_window()
    first_in_bucket = F.row_number().over(w) == 1
    out = joined.select(
        "*",
        first_in_bucket.alias("__first"),
        *[F.lag(f).over(w).alias(f"__lag_{f}") for f in fields],
    )
    prev_cols = [
        F.when(F.col("__first"), F.col(f"__carry.{f}")).otherwise(F.col(f"__lag_{f}")).alias(f"prev_{f}")
        for f in fields
    ]
    has_prev = (~F.col("__first") | F.col("__carry").isNotNull()).alias("has_prev")
    keep = [c for c in pings.columns if c in p.columns] + ([BUCKET] if BUCKET not in pings.columns else [])
    return out.select(*[quoted(c) for c in keep], *prev_cols, has_prev)


def with_marks(
    pings: DataFrame, fields: tuple[str, ...] = ("sog", "cog"), settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """All pings with the ``MARKS`` from which ``previous_from_marks`` works.

    For jobs that store prepared pings before detection.  Prepared pings already lie
    together by track and bucket; once stored, they would be shuffled and sorted again.
    """
    w = track_window()
    return with_bucket(pings, settings).select(
        "*",
        F.struct(*[F.lag(f).over(w).alias(f) for f in fields]).alias("__before"),
        (F.row_number().over(w) == 1).alias("__starts"),
        F.lead(F.lit(True)).over(w).isNull().alias("__ends"),
    )


def previous_from_marks(marked: DataFrame, fields: tuple[str, ...] = ("sog", "cog")) -> DataFrame:
    """What ``with_previous`` returns, for pings from ``with_marks``.

    Only the first ping of each bucket is looked up, in the last pings of all buckets.
    """
    p = marked.where(F.col("mmsi").isNotNull())
    tails = p.where("__ends").select("mmsi", BUCKET, F.struct(*fields).alias("__tail"))
    before = F.lag("__tail").over(Window.partitionBy("mmsi").orderBy(BUCKET))
    carry = tails.select("mmsi", BUCKET, before.alias("__carry")).where(F.col("__carry").isNotNull())
    starts = p.where("__starts").join(carry.hint("shuffle_hash"), ["mmsi", BUCKET], "left")
    keep = [quoted(c) for c in marked.columns if c not in MARKS]

    def found(rows: DataFrame, previous: str, has_previous: Column) -> DataFrame:
        return rows.select(*keep, *[F.col(previous)[f].alias(f"prev_{f}") for f in fields], has_previous.alias("has_prev"))

    return found(p.where("not __starts"), "__before", F.lit(True)).unionByName(
        found(starts, "__carry", F.col("__carry").isNotNull()))
