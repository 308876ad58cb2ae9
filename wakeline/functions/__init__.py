"""Column-level building blocks: every function takes and returns Columns."""

from wakeline.functions.geo import (
    bearing_change,
    compass_point,
    haversine_nm,
    open_ocean_name,
    region_name,
    turn_direction,
)
from wakeline.functions.numbers import fmt, hundredths, mean_hundredths, mean_hundredths_from, round_half_even
from wakeline.functions.scoring import confidence_score
from wakeline.functions.text import (
    activity_band,
    activity_text,
    confidence_band,
    confidence_label,
    display_name,
    event_sentence,
    null_flags,
    turn_label,
)
from wakeline.functions.times import parse_report_time, report_time_text, strip_space, utc_minute

__all__ = [
    "activity_band",
    "activity_text",
    "bearing_change",
    "compass_point",
    "confidence_band",
    "confidence_label",
    "confidence_score",
    "display_name",
    "event_sentence",
    "fmt",
    "haversine_nm",
    "hundredths",
    "mean_hundredths",
    "mean_hundredths_from",
    "null_flags",
    "open_ocean_name",
    "parse_report_time",
    "region_name",
    "report_time_text",
    "round_half_even",
    "strip_space",
    "turn_direction",
    "turn_label",
    "utc_minute",
]
