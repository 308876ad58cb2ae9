"""Plain-English labels and sentences built from Column expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.geo import compass_point
from wakeline.functions.numbers import fmt
from wakeline.functions.times import report_time_text


def display_name(name: Column, mmsi: Column) -> Column:
    """The vessel name, else its id as text."""
    return F.coalesce(name, mmsi.cast("string"))


def null_flags(*named: tuple[str, Column]) -> Column:
    """Names of the null columns joined by ', ', or the text 'None'."""
    parts = [F.when(c.isNull(), F.lit(n)) for n, c in named]
    joined = F.concat_ws(", ", *parts)
    return F.when(joined == "", F.lit("None")).otherwise(joined)


def activity_text(sog: Column, cog: Column) -> Column:
    """Five speed bands with speed and, unless stopped, heading."""
    heading = F.when(cog.isNotNull(), F.concat(F.lit(", heading "), fmt(cog, 0), F.lit("°"))).otherwise(
        F.lit("")
    )
    speed = F.concat(F.lit("(SOG "), fmt(sog, 1), F.lit(" kts"))
    moving = F.concat(speed, heading, F.lit(")"))
    return (
        F.when(sog.isNull(), F.lit("Status unknown (speed data unavailable)"))
        .when(sog < 0.3, F.concat(F.lit("Stopped / at anchor "), speed, F.lit(")")))
        .when(sog < 1.5, F.concat(F.lit("Maneuvering slowly "), moving))
        .when(sog < 5.0, F.concat(F.lit("Moving at low speed "), moving))
        .when(sog < 15.0, F.concat(F.lit("Underway "), moving))
        .otherwise(F.concat(F.lit("Underway at high speed "), moving))
    )


def activity_band(sog: Column) -> Column:
    """Four coarse speed bands used by the shipment report."""
    return (
        F.when(sog.isNull(), F.lit("Unknown"))
        .when(sog < 0.5, F.lit("Stationary"))
        .when(sog < 3, F.lit("Slow / maneuvering"))
        .when(sog < 10, F.lit("Moderate speed"))
        .otherwise(F.lit("Underway at speed"))
    )


def confidence_label(deviation_count: Column, mean_score: Column) -> Column:
    """'High (0.91)', 'Medium (..)', 'Low (..)' or 'N/A' for the status table."""
    band = F.when(mean_score >= 0.88, F.lit("High")).when(mean_score >= 0.75, F.lit("Medium")).otherwise(
        F.lit("Low")
    )
    return F.when(
        (F.coalesce(deviation_count, F.lit(0)) == 0) | mean_score.isNull(), F.lit("N/A")
    ).otherwise(F.concat(band, F.lit(" ("), fmt(mean_score, 2), F.lit(")")))


def confidence_band(mean_score: Column) -> Column:
    """'High', 'Medium', 'Low' or 'N/A' on the report's coarser cut-offs."""
    return (
        F.when(mean_score.isNull(), F.lit("N/A"))
        .when(mean_score >= 0.8, F.lit("High"))
        .when(mean_score >= 0.5, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def turn_label(turn: Column, direction: Column, previous: Column, current: Column, sog: Column) -> Column:
    """'Turned 135° to port (COG 55°→280°) at 6.0 kts' from unrounded values."""
    return F.concat(
        F.lit("Turned "),
        fmt(turn, 0),
        F.lit("° to "),
        direction,
        F.lit(" (COG "),
        fmt(previous, 0),
        F.lit("°→"),
        fmt(current, 0),
        F.lit("°)"),
        F.when(sog.isNotNull(), F.concat(F.lit(" at "), fmt(sog, 1), F.lit(" kts"))).otherwise(F.lit("")),
    )


def _side(direction: Column) -> Column:
    d = F.lower(direction)
    return F.when(d == "starboard", F.lit("starboard (right)")).when(d == "port", F.lit("port (left)")).otherwise(
        direction
    )


def deviation_sentence(
    name: Column,
    region: Column,
    ts: Column,
    turn: Column,
    direction: Column,
    cog_before: Column,
    cog_after: Column,
    speed: Column,
) -> Column:
    """Sentence for a route deviation, from the event's rounded columns."""
    full = F.concat(
        name,
        F.lit(" made a "),
        fmt(turn, 0),
        F.lit("-degree course change to the "),
        _side(direction),
        F.lit(" near "),
        region,
        F.lit(" at "),
        report_time_text(ts),
        F.when(speed.isNotNull(), F.concat(F.lit(" at "), fmt(speed, 1), F.lit(" knots"))).otherwise(F.lit("")),
        F.lit(". The vessel's heading shifted from "),
        compass_point(cog_before),
        F.lit(" to "),
        compass_point(cog_after),
        F.lit("."),
    )
    partial = F.concat(
        name,
        F.lit(" made a significant course change near "),
        region,
        F.lit(" at "),
        report_time_text(ts),
        F.lit(". Heading shift detected but course data was incomplete."),
    )
    return F.when(turn.isNotNull() & cog_before.isNotNull() & cog_after.isNotNull(), full).otherwise(partial)


# Fixed sentence endings per event type (the arrival, departure, anchoring
# and proximity templates); deviations have their own builder above.
_SENTENCE_PARTS = {
    "ARRIVAL": (" arrived near ", ". Vessel decelerated to near-zero speed, indicating a port call or anchorage entry."),
    "DEPARTURE": (
        " departed from ",
        ". Vessel accelerated from a stationary or slow state, indicating the start of a transit.",
    ),
    "ANCHORING": (
        " anchored near ",
        ". Vessel held a near-stationary position across multiple consecutive pings.",
    ),
    "PROXIMITY": (
        " was detected in close proximity to another vessel near ",
        ". This may indicate a rendezvous, convoy operation, or potential collision risk.",
    ),
}
SENTENCE_TYPES = ("ROUTE_DEVIATION", *_SENTENCE_PARTS)


def event_sentence(
    event_type: Column,
    name: Column,
    region: Column,
    ts: Column,
    turn: Column,
    direction: Column,
    cog_before: Column,
    cog_after: Column,
    speed: Column,
    types: tuple[str, ...] | None = None,
) -> Column:
    """Template sentence for an event of any type (or only of ``types``).

    Without a time the sentence says the data was insufficient.  No model is
    called: the text is a fixed template per event type.  Limiting ``types``
    keeps unused templates out of the generated code.
    """
    wanted = SENTENCE_TYPES if types is None else tuple(types)
    when_time = report_time_text(ts)
    text = None
    for t in wanted:
        if t == "ROUTE_DEVIATION":
            branch = deviation_sentence(name, region, ts, turn, direction, cog_before, cog_after, speed)
        elif t in _SENTENCE_PARTS:
            middle, tail = _SENTENCE_PARTS[t]
            branch = F.concat(name, F.lit(middle), region, F.lit(" at "), when_time, F.lit(tail))
        else:
            continue
        text = F.when(event_type == t, branch) if text is None else text.when(event_type == t, branch)
    other = F.concat(name, F.lit(" triggered a "), event_type, F.lit(" event near "), region, F.lit(" at "),
                     when_time, F.lit("."))
    if types is None:
        text = other if text is None else text.otherwise(other)
    fallback = F.concat(name, F.lit(" triggered a "), event_type, F.lit(" event. (Insufficient data for full summary.)"))
    if text is None:
        return F.when(ts.isNull(), fallback)
    return F.when(ts.isNull(), fallback).otherwise(F.coalesce(text, fallback))
