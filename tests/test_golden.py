"""Worked examples: one track through every detector, regions, compass, text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wakeline.functions.geo import compass_point, region_name
from wakeline.operators import detect, reports
from wakeline.sources.pings import prepare_pings

RAW_SCHEMA = "MMSI string, BaseDateTime string, LAT double, LON double, SOG double, COG double, VesselName string"

# A made-up track: one vessel, nine pings a minute apart (ping 5 shares ping 4's minute).
TRACK = [
    ("111111111", "2024-01-01T00:00:00", 42.30, -71.00, 10.0, 350.0, "ALPHA"),
    ("111111111", "2024-01-01T00:01:00", 42.30, -71.00, 1.0, 10.0, "ALPHA"),
    ("111111111", "2024-01-01T00:02:00", 42.30, -71.00, 0.1, 55.0, "ALPHA"),
    ("111111111", "2024-01-01T00:03:00", 42.30, -71.00, 6.0, 280.0, "ALPHA"),
    ("111111111", "2024-01-01T00:03:30", 42.30, -71.00, 6.0, 280.0, "ALPHA"),
    ("111111111", "2024-01-01T00:04:00", 42.30, -71.00, None, 100.0, "ALPHA"),
    ("111111111", "2024-01-01T00:05:00", 42.30, -71.00, 0.0, None, "ALPHA"),
    ("111111111", "2024-01-01T00:06:00", 42.30, -71.00, 1.2, 100.0, "ALPHA"),
    ("111111111", "2024-01-01T00:07:00", 42.30, -71.00, 8.0, 100.0, "ALPHA"),
]


def _at(minute, second=0):
    return dt.datetime(2024, 1, 1, 0, minute, second)


@pytest.mark.parametrize(
    "lat,lon,name",
    [
        (42.20, -71.10, "Boston Harbor"),
        (29.90, -90.00, "Port of New Orleans"),
        (32.00, 123.00, "East China Sea"),
        (-65.00, 0.00, "South Atlantic Ocean"),
        (35.00, 160.00, "Open Ocean (35.0°N, 160.0°E)"),
        (-0.04, -0.04, "South Atlantic Ocean"),
        (None, 0.00, "Unknown Location"),
    ],
)
def test_region_names(spark, lat, lon, name):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert df.select(region_name(F.col("lat"), F.col("lon"))).first()[0] == name


def test_compass_ties_go_to_even(spark):
    df = spark.createDataFrame([(22.5,), (67.5,), (112.5,), (337.5,), (None,)], "d double")
    assert [r[0] for r in df.select(compass_point(F.col("d"))).collect()] == ["north", "east", "east", "north", "unknown direction"]


def test_missing_required_field_raises(spark):
    raw = spark.createDataFrame([("1", 1.0, 2.0)], "MMSI string, LAT double, LON double")
    with pytest.raises(ValueError, match="BaseDateTime"):
        prepare_pings(raw)


def test_missing_speed_column_gives_deviations_only(spark):
    rows = [("9", "2024-01-01T00:00:00", 1.0, 1.0, 10.0), ("9", "2024-01-01T00:01:00", 1.0, 1.0, 200.0)]
    raw = spark.createDataFrame(rows, "MMSI string, BaseDateTime string, LAT double, LON double, COG double")
    types = {r.event_type for r in detect.detect_events(prepare_pings(raw)).collect()}
    assert types == {"ROUTE_DEVIATION"}


def test_repeats_removed_but_same_time_kept(spark):
    rows = [
        ("7", "2024-01-01T00:00:00", 1.0, 1.0, 5.0, 10.0, None),
        ("7", "2024-01-01T00:00:00", 1.0, 1.0, 5.0, 10.0, None),
        ("7", "2024-01-01T00:00:00", 1.0, 1.0, 6.0, 10.0, None),
        (None, "2024-01-01T00:00:00", 1.0, 1.0, 6.0, 10.0, None),
    ]
    pings = prepare_pings(spark.createDataFrame(rows, RAW_SCHEMA))
    assert pings.count() == 3
    assert reports.last_known_state(pings).count() == 1


def test_bad_time_and_null_position_flags(spark):
    rows = [
        ("5", "2024-01-01T00:00:00", 1.0, 1.0, 5.0, 10.0, None),
        ("5", "not a time", None, 1.0, 0.4, 10.0, None),
    ]
    events = detect.detect_events(prepare_pings(spark.createDataFrame(rows, RAW_SCHEMA))).collect()
    assert {(e.event_type, e.null_flags) for e in events} == {
        ("ARRIVAL", "LAT, BaseDateTime"),
        ("ANCHORING", "LAT, BaseDateTime"),
    }
    assert all(e.vessel_name == "5" for e in events)
