"""Rule-based confidence of a detected event, in exact hundredths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _finish(hundredths: Column) -> Column:
    return F.least(F.greatest(hundredths, F.lit(0)), F.lit(100)) / F.lit(100.0)


def confidence_score(event_type: Column, sog: Column, turn: Column | None = None) -> Column:
    """Score in 0..1, two decimals, from event type, speed and turn size.

    ARRIVAL 0.80 (+0.10 if speed < 0.2); ANCHORING 0.85 (+0.10 if speed < 0.2);
    DEPARTURE 0.78 (+0.08 if speed > 5); ROUTE_DEVIATION 0.70, plus 0.17 for a
    turn over 135, 0.13 over 90 or 0.08 over 60, then +0.05 if speed > 5 or
    -0.10 if speed < 1.5; PROXIMITY 0.75; anything else 0.60.  A null input
    gives no adjustment.  Integer arithmetic keeps the values exact.
    """
    turn = turn if turn is not None else F.lit(None).cast("double")
    slow_bonus = F.when(sog < 0.2, 10).otherwise(0)
    turn_bonus = F.when(turn > 135, 17).when(turn > 90, 13).when(turn > 60, 8).otherwise(0)
    speed_adj = F.when(sog > 5, 5).when(sog < 1.5, -10).otherwise(0)
    h = (
        F.when(event_type == "ARRIVAL", 80 + slow_bonus)
        .when(event_type == "ANCHORING", 85 + slow_bonus)
        .when(event_type == "DEPARTURE", 78 + F.when(sog > 5, 8).otherwise(0))
        .when(event_type == "ROUTE_DEVIATION", 70 + turn_bonus + speed_adj)
        .when(event_type == "PROXIMITY", F.lit(75))
        .otherwise(F.lit(60))
    )
    return _finish(h)


def arrival_score(sog: Column) -> Column:
    return confidence_score(F.lit("ARRIVAL"), sog)


def departure_score(sog: Column) -> Column:
    return confidence_score(F.lit("DEPARTURE"), sog)


def anchoring_score(sog: Column) -> Column:
    return confidence_score(F.lit("ANCHORING"), sog)


def deviation_score(sog: Column, turn: Column) -> Column:
    return confidence_score(F.lit("ROUTE_DEVIATION"), sog, turn)
