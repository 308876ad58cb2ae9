"""Worked voyage sequences: presence smoothing, voyage counter and leg type."""

import datetime as dt

import pytest

from wakeline.config import VoyageSettings
from wakeline.operators import voyages

SCHEMA = "ais_int_id bigint, mmsi string, timestamp timestamp, source string, in_terminal int, terminal_type string"
T0 = dt.datetime(2024, 3, 4)

CASES = [
    ([0, 0, 0, 1, 1, 1, 1, 0, 0, 0], [0, 0, 0, 1, 1, 1, 1, 1, 1, 1]),
    ([0, 0, 0, 1, 0, 0, 0], [0, 0, 0, 0, 0, 0, 0]),
    ([1, 1, 1, 0, 0, 1, 1, 1], [0, 0, 0, 0, 1, 2, 2, 2]),
]


def _rows(flags, types):
    # Made-up track: one ping an hour; terminal types vary along the track.
    return [(i + 1, "999000001", T0 + dt.timedelta(hours=i), "feed", f, types[i % len(types)])
            for i, f in enumerate(flags)]


@pytest.mark.parametrize("settings", [VoyageSettings(), VoyageSettings(position_block=3, trend_bucket_hours=3)],
                         ids=["default-blocks", "tiny-blocks"])
@pytest.mark.parametrize("flags,counts", CASES)
def test_voyage_counter(spark, settings, flags, counts):
    df = spark.createDataFrame(_rows(flags, ["Supplier"]), SCHEMA)
    pos = voyages.with_vessel_position(df, settings)
    counted = voyages.voyage_counter(voyages.terminal_presence(pos, settings), settings)
    got = [int(r.voyage_count) for r in counted.orderBy("timestamp").collect()]
    assert got == counts


def test_latest_candidate_decides_the_leg(spark):
    flags = [0, 0, 0, 1, 1, 1, 1, 0, 0, 0]
    types = ["Other", "Other", "Other", "Supplier", "Supplier", "Supplier", "Supplier", "Customer", "Other", "Other"]
    df = spark.createDataFrame(_rows(flags, [None]), SCHEMA).drop("terminal_type")
    df = df.join(spark.createDataFrame([(i + 1, t) for i, t in enumerate(types)], "ais_int_id bigint, terminal_type string"),
                 "ais_int_id")
    pos = voyages.with_vessel_position(df)
    legs = voyages.voyage_leg_type(voyages.voyage_counter(voyages.terminal_presence(pos)))
    got = [(int(r.voyage_count), r.voyage_leg_type) for r in legs.orderBy("timestamp").collect()]
    assert got == [(0, "unknown")] * 3 + [(1, "laden")] * 7


def test_trends_left_open_frames_and_missing_ids(spark):
    cols = ", ".join(f"{c} double" for c in ("speed", "distance_to_anchorage", "distance_to_terminal", "draught"))
    schema = f"ais_int_id bigint, mmsi string, timestamp timestamp, {cols}"
    # Made-up track: ids 1-4 and 6 (5 missing), uneven times.
    points = [(1, 0, 10.0), (2, 1, 8.0), (3, 3, 2.0), (4, 8, 5.0), (6, 13, 1.0)]
    rows = [(i, "999000002", T0 + dt.timedelta(hours=h), v, 1.0, 1.0, 1.0) for i, h, v in points]
    labelled = voyages.trend_labels(spark.createDataFrame(rows, schema)).orderBy("ais_int_id").collect()
    assert [r.speed_delta_3h for r in labelled] == [None, -2.0, -6.0, None, None]
    assert [r.speed_delta_1i for r in labelled] == [None, -2.0, -6.0, 3.0, None]
    assert [r.speed_status for r in labelled] == ["stable", "decreasing", "decreasing", "increasing", "stable"]
    assert {r.draught_status for r in labelled} == {"stable"}
