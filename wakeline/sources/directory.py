"""Vessel particulars from the messages of radio logs that carry names but no position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.sources import nmea

# Offset and width of each field in bits; message type 24 comes in two parts.
PARTICULARS: dict[str, dict[str, tuple[int, int]]] = {
    "5": {"imo": (40, 30), "call_sign": (70, 42), "vessel_name": (112, 120), "ship_type": (232, 8), "destination": (302, 120)},
    "24/0": {"vessel_name": (40, 120)},
    "24/1": {"ship_type": (40, 8), "call_sign": (90, 42)},
}
NUMBERS = {"imo": "long", "ship_type": "int"}
FIELDS = ("imo", "call_sign", "vessel_name", "ship_type", "destination")


def whole_messages(lines: DataFrame) -> DataFrame:
    """``ts`` and ``bits`` of every message: single sentences, and pairs of fragments put together.

    A second fragment belongs to the nearest earlier first one of its file, sequence id and
    channel, unless another has completed that before.  The time is the first fragment's.
    """
    s = nmea.valid_sentences(lines).where("total = 1 or total = 2")
    order = Window.partitionBy("file_name", "sequence", "channel").orderBy("line_no")
    pairs = s.where("total = 2 and number in (1, 2)").withColumn("opened", F.lag(F.struct("number", "ts", "bits")).over(order))
    pairs = pairs.where("number = 2 and opened.number = 1").select("opened.ts", F.concat("opened.bits", "bits").alias("bits"))
    return s.where("total = 1").select("ts", "bits").unionByName(pairs)


def vessel_directory(lines: DataFrame) -> DataFrame:
    """One row per vessel with the latest known value of each particular; of equally late ones, the greatest."""
    m = whole_messages(lines).where(F.length("bits") >= 40)
    kind = nmea.unsigned(F.col("bits"), 0, 6).cast("string")
    part = F.concat(kind, F.lit("/"), nmea.unsigned(F.col("bits"), 38, 2).cast("string"))
    m = m.withColumn("kind", F.when(kind == "24", part).otherwise(kind))
    needed = {k: max(offset + width for offset, width in fields.values()) for k, fields in PARTICULARS.items()}
    long_enough = F.lit(False)
    for k, bits in needed.items():
        long_enough = long_enough | ((F.col("kind") == k) & (F.length("bits") >= bits))
    m = m.where(long_enough).select(nmea.unsigned(F.col("bits"), 8, 30).cast("string").alias("mmsi"), "ts", *[_particular(f).alias(f) for f in FIELDS])
    latest = [F.max(F.when(F.col(f).isNotNull(), F.struct("ts", f))).alias(f) for f in FIELDS]
    return m.groupBy("mmsi").agg(*latest).select("mmsi", *[F.col(f"{f}.{f}").alias(f) for f in FIELDS])


def _particular(field: str) -> Column:
    """The field's value in whichever message kind has it; 0 and empty text mean unknown."""
    found = F.lit(None)
    for kind, fields in PARTICULARS.items():
        if field in fields:
            offset, width = fields[field]
            value = nmea.unsigned(F.col("bits"), offset, width) if field in NUMBERS else nmea.six_bit_text(F.col("bits"), offset, width)
            found = F.when(F.col("kind") == kind, value).otherwise(found)
    return F.nullif(found.cast(NUMBERS[field]), F.lit(0)) if field in NUMBERS else F.nullif(F.trim(F.substring_index(found, "@", 1)), F.lit(""))
