"""Terminal trips on a track written by hand and against plain loops, and vessel particulars against a plain decoder."""

import os
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest

from compare import diff, spark_rows
from wakeline.config import DEFAULT_VOYAGE_SETTINGS
from wakeline.operators.trips import terminal_calls, terminal_trips
from wakeline.sources.directory import vessel_directory

TERMINALS = [(1, "A", "Supplier"), (2, "B", "Customer"), (3, "C", "customer")]
START = datetime(2024, 3, 5)


def at(hour):
    return START + timedelta(hours=hour)


def test_hand_written_track(spark):
    """A one-time stay, a flicker at the same terminal and a repeated row; the times are made up."""
    visits = [(0, 1, 1), (1, 1, 1), (2, 0, 1), (3, 1, 1), (4, 1, 1), (6, 1, 3), (8, 1, 2), (9, 1, 2), (9, 1, 2), (12, 1, 7), (15, 1, 7), (20, 1, 3), (22, 1, 3), (23, None, 3)]
    rows = [("5", at(hour), i, terminal, inside, "terrestrial") for i, (hour, inside, terminal) in enumerate(visits)]
    rows += rows[3:5] + [("5", at(7), 99, 1, 0, "inferred_data"), ("5", at(21), 98, 1, 0, None)]
    tracks = spark.createDataFrame(rows, "mmsi string, timestamp timestamp, ais_int_id long, terminal_id long, in_terminal int, source string")
    terminals = spark.createDataFrame(TERMINALS, "terminal_id long, terminal_name string, terminal_type string")
    for hours in (1, 24, 10_000):
        found = terminal_trips(tracks, terminals, replace(DEFAULT_VOYAGE_SETTINGS, trend_bucket_hours=hours))
        assert spark_rows(found) == [("5", 1, 2, at(4), at(8), 4.0, "laden"), ("5", 2, 7, at(9), at(12), 3.0, None), ("5", 7, 3, at(15), at(20), 5.0, None)]


@pytest.mark.parametrize("width", [1, 10_000])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_calls_match_plain_loops(spark, data_root, scale, width):
    tracks, terminals = (spark.read.parquet(os.path.join(data_root, scale, f"{name}.parquet")) for name in ("voyage_tracks", "terminals"))
    names = {r["terminal_id"]: r["terminal_name"] for r in terminals.collect()}
    vessels = defaultdict(list)
    for r in tracks.select("mmsi", "timestamp", "terminal_id", "in_terminal", "source", "draught").collect():
        if r["source"] not in (None, "inferred_data") and r["mmsi"] is not None and r["timestamp"] is not None:
            vessels[r["mmsi"]].append(r)
    expected = []
    for vessel, rows in vessels.items():
        known = {}
        for r in rows:
            if r["draught"] is not None and r["draught"] == r["draught"]:
                known[r["timestamp"]] = max(r["draught"], known.get(r["timestamp"], r["draught"]))
        runs = []
        for time, terminal in sorted({(r["timestamp"], r["terminal_id"]) for r in rows if r["in_terminal"] == 1 and r["terminal_id"] is not None}):
            if not runs or runs[-1][0] != terminal or time - runs[-1][2] > timedelta(hours=6):
                runs.append([terminal, time, time])
            runs[-1][2] = time
        for terminal, first, last in runs:
            if first < last:
                before, after = [t for t in known if t < first], [t for t in known if t > last]
                expected.append((vessel, terminal, names.get(terminal), first, last, round((last - first).total_seconds() / 3600, 6),
                                 known[max(before)] if before else None, known[min(after)] if after else None))
    assert expected
    got = spark_rows(terminal_calls(tracks, terminals, settings=replace(DEFAULT_VOYAGE_SETTINGS, trend_bucket_hours=width)))
    want = sorted(expected, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_trips_match_plain_loops(spark, data_root, scale):
    tracks, terminals = (spark.read.parquet(os.path.join(data_root, scale, f"{name}.parquet")) for name in ("voyage_tracks", "terminals"))
    types = {r["terminal_id"]: r["terminal_type"] for r in terminals.collect()}
    vessels = defaultdict(list)
    for r in tracks.select("mmsi", "timestamp", "ais_int_id", "terminal_id", "in_terminal", "source").collect():
        if r["source"] not in (None, "inferred_data"):
            vessels[r["mmsi"]].append(r)
    expected = []
    for vessel, rows in vessels.items():
        rows.sort(key=lambda r: [(r[c] is None, r[c]) for c in ("timestamp", "ais_int_id", "terminal_id", "in_terminal")])
        runs = [(t, [r["timestamp"] for r in run]) for t, run in groupby(rows, lambda r: r["terminal_id"] if r["in_terminal"] == 1 else None)]
        for (a, before), (b, after) in pairwise([(t, times) for t, times in runs if t is not None and times[0] < times[-1]]):
            if a != b:
                expected.append((vessel, a, b, before[-1], after[0], round((after[0] - before[-1]).total_seconds() / 3600, 6), {"Supplier": "ballast", "Customer": "laden"}.get(types.get(b))))
    got = spark_rows(terminal_trips(tracks, terminals))
    assert expected and got == sorted(expected, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)), diff(got, expected)


def decoded(line):
    """Fragment header and payload bits of a valid sentence, else None."""
    head, _, rest = (line or "").rpartition("!AIVDM,")
    parts = rest.rstrip().replace("*", ",").split(",")
    if len(parts) != 7 or not parts[4] or not (parts[0].isdigit() and parts[1].isdigit()) or len(parts[5]) != 1 or len(parts[6]) != 2:
        return None
    total = 0
    for ch in "AIVDM," + rest.rsplit("*", 1)[0]:
        total ^= ord(ch)
    if total != int(parts[6], 16):
        return None
    values = [ord(ch) - 48 for ch in parts[4]]
    bits = "".join(format(v - 8 if v > 40 else v, "06b") for v in values)
    tag = [p[2:] for p in head.strip("\\").split("*")[0].split(",") if p.startswith("c:")]
    return int(parts[0]), int(parts[1]), (parts[2], parts[3]), bits[:len(bits) - int(parts[5])], tag[0] if tag else None


def number(bits, offset, width):
    return int(bits[offset:offset + width], 2) or None


def words(bits, offset, width):
    codes = [int(bits[i:i + 6], 2) for i in range(offset, offset + width, 6)]
    return "".join(chr(c + 64 if c < 32 else c) for c in codes).split("@")[0].strip(" ") or None


def expected_directory(lines):
    open_first, messages = {}, []
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        found = decoded(r["line"])
        if found is None:
            continue
        total, part, channel, bits, tag = found
        time = datetime(1970, 1, 1) + timedelta(seconds=int(tag)) if tag else r["received_at"]
        key = (r["file_name"], channel)
        if total == 1:
            messages.append((time, bits))
        elif total == 2 and part == 1:
            open_first[key] = (time, bits)
        elif total == 2 and part == 2 and key in open_first:
            time, first = open_first.pop(key)
            messages.append((time, first + bits))
    vessels = defaultdict(lambda: defaultdict(list))
    for time, bits in messages:
        kind, size = int(bits[:6] or "0", 2), len(bits)
        half = int(bits[38:40], 2) if size >= 40 else None
        if kind == 5 and size >= 422:
            found = {"imo": number(bits, 40, 30), "call_sign": words(bits, 70, 42), "vessel_name": words(bits, 112, 120), "ship_type": number(bits, 232, 8), "destination": words(bits, 302, 120)}
        elif kind == 24 and half == 0 and size >= 160:
            found = {"vessel_name": words(bits, 40, 120)}
        elif kind == 24 and half == 1 and size >= 132:
            found = {"ship_type": number(bits, 40, 8), "call_sign": words(bits, 90, 42)}
        else:
            continue
        fields = vessels[str(int(bits[8:38], 2))]
        for name, value in found.items():
            fields[name] += [(time, value)] if value is not None else []
    return [(m, *[max(f[name])[1] if f[name] else None for name in ("imo", "call_sign", "vessel_name", "ship_type", "destination")]) for m, f in vessels.items()]


@pytest.mark.parametrize("orphans", [False, True])
def test_directory_matches_plain_decoder(spark, data_root, orphans):
    """With ``orphans``, some fragments are lost and others come twice."""
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "ais_nmea_lines.parquet"))
    if orphans:
        lines = lines.where("line_no % 7 <> 3 or line not like '%AIVDM,2,%'").unionByName(lines.where("line_no % 5 = 1").withColumn("line_no", lines["line_no"] + 1000))
    got, want = spark_rows(vessel_directory(lines)), expected_directory(lines.collect())
    assert want and got == sorted(want, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)), diff(got, want)
