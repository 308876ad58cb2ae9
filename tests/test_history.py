"""Vessel histories against plain loops over whole tracks, for several bucket widths."""

import math
import os
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from compare import diff, spark_rows
from wakeline.config import DEFAULT_SETTINGS
from wakeline.functions.geo import region_name
from wakeline.operators import history
from wakeline.sources.pings import prepare_pings
from pyspark.sql import functions as F

SCHEMA = "MMSI string, BaseDateTime string, LAT double, LON double, SOG double, COG double, VesselName string, Destination string"


def made_up_reports():
    """Two vessels and a shared id, with ties, padding, unknown values and long silences."""
    rows = []
    start = datetime(2024, 3, 5, 22, 0)
    for i in range(240):
        vessel = ("1", "2", "9")[i % 3]
        time = start + timedelta(minutes=(i * i * 7) % 2900, hours=9 if i % 40 > 35 else 0)
        goal = (None, "OSLO", " oslo@@", "", "@@", "RIGA ", "Ångö")[(i // 5) % 7]
        rows.append((vessel, None if i % 50 == 7 else time.isoformat(), None if i % 31 == 3 else 91.0 if i % 29 == 1 else 30.0 + i % 5, -90.0 - i % 3,
                     None if i % 17 == 2 else float((i * 5) % 7) / 2, float(i % 360), None if i % 4 else "ANNA", goal))
    return rows + rows[::9] + [(None, "2024-03-05T10:00:00", 1.0, 1.0, 1.0, 1.0, None, "OSLO"), ("3", "2024-03-05T10:00:00", 1.0, 1.0, 1.0, 1.0, None, None)]


@pytest.fixture(scope="module", params=["made up", "odd"])
def raw(request, spark, data_root):
    if request.param == "odd":
        return spark.read.parquet(os.path.join(data_root, "odd", "ais_pings.parquet")).cache()
    return spark.createDataFrame(made_up_reports(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tracks(raw):
    """Each vessel's timed pings in track order, with the name of their region."""
    rows = prepare_pings(raw).where("mmsi is not null and ts is not null").withColumn("region", region_name(F.col("lat"), F.col("lon"))).collect()
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: [(r[c] is None, r[c]) for c in ("ts", "sog", "cog", "lat", "lon", "vessel_name", "destination", "eta", "nav_status")]):
        found[row["mmsi"]].append(row)
    return found


def possible(row):
    return row["lat"] is not None and row["lon"] is not None and abs(row["lat"]) <= 90 and abs(row["lon"]) <= 180


def miles(a, b):
    la, lb, dl = math.radians(a["lat"]), math.radians(b["lat"]), math.radians(b["lon"] - a["lon"])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(dl / 2) ** 2
    return 2 * 3440.065 * math.asin(min(1, math.sqrt(h)))


def hours(a, b):
    return (b - a).total_seconds() / 3600


def check(found, expected):
    rounded = sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in expected), key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))
    got = spark_rows(found)
    assert got == rounded, diff(got, rounded)


WIDTHS = pytest.mark.parametrize("seconds", [600, 10**6])


def settings(seconds):
    return replace(DEFAULT_SETTINGS, track_bucket_seconds=seconds)


def test_hourly_positions(raw, tracks):
    expected = []
    for vessel, track in tracks.items():
        track = sorted((r["ts"], r["lat"], r["lon"], r["region"]) for r in track if possible(r))
        hour = track[0][0].replace(minute=0, second=0, microsecond=0) if track else None
        last = None
        while track and hour <= track[-1][0] + timedelta(hours=8) if track else last:
            while track and track[0][0] <= hour:
                last = track.pop(0)
            if last and hour - last[0] <= timedelta(hours=6):
                expected.append((vessel, hour, *last))
            if not track and hour - last[0] > timedelta(hours=6):
                break
            hour += timedelta(hours=1)
    check(history.hourly_positions(prepare_pings(raw)), expected)


@WIDTHS
def test_destination_history(raw, tracks, seconds):
    expected = []
    for vessel, track in tracks.items():
        said = {}
        for r in track:
            goal = (r["destination"] or "").strip(" @").upper()
            if goal:
                said[r["ts"]] = min(said.get(r["ts"], goal), goal)
        runs = [(t, g) for i, (t, g) in enumerate(sorted(said.items())) if i == 0 or sorted(said.items())[i - 1][1] != g]
        expected += [(vessel, goal, since, until) for (since, goal), (until, _) in zip(runs, [*runs[1:], (None, None)], strict=False)]
    check(history.destination_history(prepare_pings(raw), settings(seconds)), expected)


@WIDTHS
def test_port_stays(raw, tracks, seconds):
    expected = []
    for vessel, track in tracks.items():
        moves = []
        for a, b in pairwise(track):
            if a["sog"] is not None and b["sog"] is not None:
                if a["sog"] > 1 >= b["sog"]:
                    moves.append((True, b))
                elif a["sog"] <= 1 and b["sog"] >= 1.5:
                    moves.append((False, b))
        for (arrives, r), (again, after) in zip(moves, [*moves[1:], (True, None)], strict=False):
            left = None if again else after["ts"]
            if arrives:
                expected.append((vessel, r["ts"], left, left and hours(r["ts"], left), r["lat"], r["lon"], r["region"]))
    check(history.port_stays(prepare_pings(raw, settings(seconds)), settings(seconds)), expected)


@WIDTHS
def test_reporting_gaps(raw, tracks, seconds):
    latest = max(track[-1]["ts"] for track in tracks.values())
    expected = []
    for vessel, track in tracks.items():
        for a, b in pairwise(track):
            if hours(a["ts"], b["ts"]) >= 6:
                expected.append((vessel, a["ts"], b["ts"], hours(a["ts"], b["ts"]), a["region"], b["region"], miles(a, b) if possible(a) and possible(b) else None))
        if hours(track[-1]["ts"], latest) >= 6:
            expected.append((vessel, track[-1]["ts"], None, hours(track[-1]["ts"], latest), track[-1]["region"], None, None))
    assert any(row[2] is None for row in expected)
    check(history.reporting_gaps(prepare_pings(raw, settings(seconds)), settings=settings(seconds)), expected)


@WIDTHS
def test_implausible_jumps(raw, tracks, seconds):
    expected = []
    for vessel, track in tracks.items():
        places = sorted({(r["ts"], r["lat"], r["lon"]) for r in track if possible(r)})
        for a, b in pairwise([dict(zip(("ts", "lat", "lon"), p, strict=True)) for p in places]):
            if miles(a, b) > 100 * (hours(a["ts"], b["ts"]) + 1 / 60):
                expected.append((vessel, *b.values(), *a.values(), miles(a, b), hours(a["ts"], b["ts"])))
    check(history.implausible_jumps(prepare_pings(raw), settings=settings(seconds)), expected)


@WIDTHS
def test_daily_sailing_log(raw, tracks, seconds):
    days = defaultdict(lambda: [0.0, 0.0, 0.0])
    for vessel, track in tracks.items():
        places = sorted({(r["ts"], r["lat"], r["lon"]) for r in track if possible(r)})
        for a, b in pairwise([dict(zip(("ts", "lat", "lon"), p, strict=True)) for p in places]):
            far, long = miles(a, b), hours(a["ts"], b["ts"])
            if far > 100 * (long + 1 / 60):
                continue
            if not long:
                days[vessel, b["ts"].date()][0] += far
            now = a["ts"]
            while now < b["ts"]:
                until = min(b["ts"], datetime(now.year, now.month, now.day) + timedelta(days=1))
                days[vessel, now.date()][0] += far * hours(now, until) / long
                days[vessel, now.date()][1 if far / long > 1 else 2] += hours(now, until)
                now = until
    check(history.daily_sailing_log(prepare_pings(raw), settings=settings(seconds)), [(*key, *sums) for key, sums in days.items()])


AREAS = [(1, "Bay", 1, 30.0, 32.0, -92.0, -90.0), (2, "Bay", 2, 31.0, 90.0, -180.0, 180.0), (3, "Nowhere", 1, 0.0, 1.0, 0.0, 1.0)]


@WIDTHS
def test_area_visits(spark, raw, tracks, seconds):
    expected = []
    for vessel, track in tracks.items():
        times = sorted({r["ts"] for r in track if possible(r)})
        for number, name, _, south, north, west, east in AREAS:
            inside = {r["ts"] for r in track if possible(r) and south <= r["lat"] <= north and west <= r["lon"] <= east}
            entered = None
            for now, after in zip(times, [*times[1:], None], strict=True):
                if now in inside:
                    entered = entered or now
                    if after not in inside:
                        expected.append((number, name, vessel, entered, now, after))
                        entered = None
    areas = spark.createDataFrame(AREAS, "area_id long, area_name string, priority int, south double, north double, west double, east double")
    assert expected
    check(history.area_visits(prepare_pings(raw), areas, settings(seconds)), expected)


def test_no_reports(spark):
    pings = prepare_pings(spark.createDataFrame([], SCHEMA))
    for job in (history.hourly_positions, history.destination_history, history.port_stays, history.reporting_gaps, history.implausible_jumps, history.daily_sailing_log):
        assert job(pings).collect() == []
