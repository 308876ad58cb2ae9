"""Report-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.config import TIME_LAYOUTS


def strip_space(col: Column) -> Column:
    """Text without surrounding white space (tabs and newlines included)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_report_time(text: Column, layouts=TIME_LAYOUTS) -> Column:
    """First layout that parses the trimmed text, else null.

    Impossible dates (such as 30 February) and any other text give null, so
    the row stays with an unknown time.  Parsing uses the session time zone,
    which the jobs pin to UTC.
    """
    t = strip_space(text.cast("string"))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(p)) for p in layouts])


def parse_any_time(text: Column) -> Column:
    """A report time in one of the known layouts, or in ISO form with a closing ``Z``."""
    t = strip_space(text)
    return F.coalesce(parse_report_time(t), F.when(t.endswith("Z"), t.try_cast("timestamp")))


def utc_minute(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def report_time_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm UTC' as used in event sentences."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm"), F.lit(" UTC"))
