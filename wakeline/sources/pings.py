"""Bind any feed's headers to typed ping fields and prepare them for detection.

A raw feed keeps its own header spelling.  `bind_columns` maps each ping field
to the first alias present (case-sensitive), and `prepare_pings` returns one
row per distinct input row with typed fields first and every other input
column passed through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from wakeline.config import (
    DEFAULT_SETTINGS,
    FIELD_ALIASES,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
    DetectionSettings,
)
from wakeline.functions.times import parse_report_time

PING_FIELDS = ("mmsi", "ts", "lat", "lon", "sog", "cog", "vessel_name", "destination", "eta", "nav_status")
# Internal column: time bucket used to spread one vessel's track over tasks.
BUCKET = "track_bucket"
# Internal column: digest of the whole raw report, which tells apart reports
# that differ only in how a value was written.
REPORT = "report_key"
INTERNAL = (BUCKET, REPORT)
# Buckets of pings without a time sort after every real bucket.  Such pings
# are ordered by speed first, so they are split by whole knots of speed
# (null speed last) and stay in track order across their buckets.
NULL_TIME_BUCKET = 9_000_000_000_000
NULL_SPEED_OFFSET = 1_000_000


def quoted(name: str) -> Column:
    """A column reference that tolerates dots and back-ticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def bind_columns(columns: list[str], aliases: dict[str, tuple[str, ...]] = FIELD_ALIASES) -> dict[str, str | None]:
    """Map each ping field to the first of its aliases found in `columns`."""
    present = list(columns)
    binding: dict[str, str | None] = {}
    for fld, names in aliases.items():
        binding[fld] = next((n for n in names if n in present), None)
    return binding


def require_fields(binding: dict[str, str | None], aliases: dict[str, tuple[str, ...]] = FIELD_ALIASES) -> None:
    missing = [f for f in REQUIRED_FIELDS if binding.get(f) is None]
    if missing:
        tried = "; ".join(f"{f}: {', '.join(aliases[f])}" for f in missing)
        raise ValueError(f"required ping fields not found (aliases tried: {tried})")


def time_bucket(ts: Column, sog: Column, seconds: int) -> Column:
    """Track bucket of a ping: whole periods of `seconds` since the epoch.

    Buckets are ordered like the track (time, then speed), so a track is the
    concatenation of its buckets in bucket order.
    """
    speed_part = F.when(sog.isNull(), F.lit(NULL_SPEED_OFFSET)).otherwise(
        F.floor(F.greatest(sog, F.lit(0.0))).cast("long")
    )
    null_time = F.lit(NULL_TIME_BUCKET) + speed_part
    return F.when(ts.isNull(), null_time).otherwise(F.floor(F.unix_seconds(ts) / F.lit(seconds)).cast("long"))


def report_time(raw: DataFrame, source: str) -> Column:
    """The time in column ``source`` of raw reports; real timestamps are taken as they are."""
    timed = raw.schema[source].dataType == TimestampType()
    return quoted(source) if timed else parse_report_time(quoted(source))


def _as_double(c: Column) -> Column:
    d = c.try_cast("double")
    return F.nanvl(d, F.lit(None).cast("double"))


def prepare_pings(
    raw: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    aliases: dict[str, tuple[str, ...]] = FIELD_ALIASES,
) -> DataFrame:
    """Typed, de-duplicated pings.

    * Rows equal in every input column (nulls equal, NaN equal) count once.
    * mmsi is the bound id as text, unchanged; ts is the report time parsed
      with the known layouts (null when unparseable, the row stays); lat, lon,
      sog and cog are doubles with NaN made null; name, destination, ETA and
      status are text, unchanged.  Absent optional fields are typed nulls.
    * Every other input column follows, unchanged, in input order.
    * Real timestamps are taken as they are, so prepared pings stay the same
      when they are prepared again.
    * Two internal columns come last: the track bucket and the digest of the
      raw report, by which events and incremental batches know a report.

    The de-duplication shuffle is hash-partitioned on (id, time bucket), the
    same key the track windows use, so detection downstream reuses it instead
    of shuffling the pings a second time.  Each output field carries the
    feed's header name in its metadata for null-field reports.
    """
    binding = bind_columns(raw.columns, aliases)
    require_fields(binding, aliases)
    used = {v for v in binding.values() if v is not None}
    passthrough = [c for c in raw.columns if c not in used and c not in INTERNAL]
    report = F.col(REPORT) if REPORT in raw.columns else report_key(raw)

    ts_src = binding["ts"]
    sog_src = binding["sog"]
    sog = _as_double(quoted(sog_src)) if sog_src else F.lit(None).cast("double")
    staged = raw.withColumn("__ts", report_time(raw, ts_src)).withColumn(
        BUCKET, time_bucket(F.col("__ts"), sog, settings.track_bucket_seconds)
    )
    staged = staged.repartition(quoted(binding["mmsi"]), F.col(BUCKET)).dropDuplicates()

    def meta(fld: str) -> dict:
        source = binding[fld]
        return {"header": raw.schema[source].metadata.get("header", source) if source else fld}

    cols: list[Column] = [
        quoted(binding["mmsi"]).cast("string").alias("mmsi", metadata=meta("mmsi")),
        F.col("__ts").alias("ts", metadata=meta("ts")),
    ]
    for fld in ("lat", "lon", "sog", "cog"):
        src = binding[fld]
        c = _as_double(quoted(src)) if src else F.lit(None).cast("double")
        cols.append(c.alias(fld, metadata=meta(fld)))
    for fld in TEXT_FIELDS:
        src = binding[fld]
        c = quoted(src).cast("string") if src else F.lit(None).cast("string")
        cols.append(c.alias(fld, metadata=meta(fld)))
    cols += [quoted(c) for c in passthrough]
    return staged.select(*cols, F.col(BUCKET), report.alias(REPORT))


def report_key(rows: DataFrame) -> Column:
    """Digest over all columns of a report, nulls told apart from empty texts."""
    return F.md5(F.to_json(F.struct(*[quoted(c) for c in rows.columns if c not in INTERNAL])))


def without_internal(pings: DataFrame) -> DataFrame:
    """Prepared pings as users see them."""
    return pings.drop(*INTERNAL)


def with_bucket(pings: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the track bucket to typed pings that lack it (e.g. other feeds)."""
    if BUCKET in pings.columns:
        return pings
    return pings.withColumn(BUCKET, time_bucket(F.col("ts"), F.col("sog"), settings.track_bucket_seconds))


def header_of(pings: DataFrame, fld: str) -> str:
    """The feed's header name behind a prepared field (for null-field reports)."""
    try:
        return pings.schema[fld].metadata.get("header", fld)
    except KeyError:
        return fld

