"""Generated tracks: the detectors equal a plain-Python brute force, whatever the bucket size."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wakeline.config import DetectionSettings
from wakeline.operators import detect
from wakeline.sources.pings import prepare_pings

RAW_SCHEMA = "MMSI string, BaseDateTime string, LAT double, LON double, SOG double, COG double, VesselName string"
BASE = dt.datetime(2024, 3, 4)

# Made-up pings: a few vessels, coarse times so that repeats and ties happen.
ping = st.tuples(
    st.sampled_from(["111", "222", "333"]),
    st.one_of(st.none(), st.integers(0, 40).map(lambda m: (BASE + dt.timedelta(minutes=7 * m)).isoformat())),
    st.sampled_from([10.0, 10.5]),
    st.sampled_from([20.0, 20.5]),
    st.one_of(st.none(), st.sampled_from([0.0, 0.3, 0.5, 0.9, 1.0, 1.2, 1.5, 6.0])),
    st.one_of(st.none(), st.sampled_from([0.0, 10.0, 44.9, 45.0, 90.0, 180.0, 350.0])),
    st.one_of(st.none(), st.sampled_from(["A", "B"])),
)


def _nl(v):
    return (v is None, v if v is not None else 0)


def brute_force(rows):
    """Events as (vessel, time text, type) by sorting each track in Python."""
    out = []
    by_vessel = {}
    for r in set(rows):
        by_vessel.setdefault(r[0], []).append(r)
    for vessel, track in by_vessel.items():
        track.sort(key=lambda r: (_nl(r[1]), _nl(r[4]), _nl(r[5]), _nl(r[2]), _nl(r[3]), _nl(r[6])))
        for prev, cur in zip(track, track[1:]):
            ps, s, pc, c = prev[4], cur[4], prev[5], cur[5]
            if ps is not None and s is not None:
                if ps > 1.0 and s <= 1.0:
                    out.append((vessel, cur[1], "ARRIVAL"))
                if ps <= 1.0 and s >= 1.5:
                    out.append((vessel, cur[1], "DEPARTURE"))
                if min(ps, s) <= 0.5:
                    out.append((vessel, cur[1], "ANCHORING"))
            if pc is not None and c is not None:
                d = abs(c - pc) % 360
                if min(d, 360 - d) >= 45:
                    out.append((vessel, cur[1], "ROUTE_DEVIATION"))
    return sorted(out, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ping, min_size=1, max_size=40), bucket=st.sampled_from([60, 420, 3600, 86400]))
def test_detectors_equal_brute_force(spark, rows, bucket):
    s = DetectionSettings(track_bucket_seconds=bucket)
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    events = detect.detect_events(prepare_pings(raw, s), s).collect()
    got = sorted(
        ((e.vessel_id, None if e.timestamp is None else e.timestamp.isoformat(), e.event_type) for e in events),
        key=str,
    )
    assert got == brute_force(rows)
