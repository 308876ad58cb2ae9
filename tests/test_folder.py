"""The event job on folders of feed files written by hand (all reports are made up for the tests)."""

import json
import random
from dataclasses import replace

import pytest
from wakeline.config import DEFAULT_SETTINGS
from wakeline.operators.detect import detect_anchoring
from wakeline.sources.pings import prepare_pings

HEADER = ["MMSI", "BaseDateTime", "LAT", "LON", "SOG", "COG", "VesselName", "Destination", "ETA", "Status"]
OTHER = ["vessel_id", "timestamp", "latitude", "longitude", "speed", "course", "name", "dest", "eta", "status"]
REPORTS = [("7", f"2024-03-0{5 + i // 6}T1{i % 6}:00:00", 30.5, -90.0 - i, float(i * 7 % 4), float(i * 50 % 360), "AN,NA" if i % 2 else None, None, None, "0.0") for i in range(12)]


def as_csv(rows, header=HEADER):
    quoted = [["" if v is None else f'"{v}"' if "," in str(v) else str(v) for v in row] for row in rows]
    return "\n".join(",".join(row) for row in [header, *quoted]) + "\n"


def as_json(rows, keys):
    return [{k: v for k, v in zip(keys, row, strict=True) if v is not None} for row in rows]


@pytest.mark.parametrize("rows", [1, 3, 5])
def test_anchoring_after_several_speeds(spark, rows):
    pick = random.Random(rows)
    speeds = [pick.choice([0.2, 0.4, 3.0, 5.0, 7.0, None]) for _ in range(60)]
    raw = [("1", f"2024-03-05T{i // 10:02d}:{i % 10 * 6:02d}:00", 1.0, 1.0, s) for i, s in enumerate(speeds)]
    pings = prepare_pings(spark.createDataFrame(raw, "MMSI string, BaseDateTime string, LAT double, LON double, SOG double"))
    recent = [speeds[i + 1 - rows:i + 1] if i + 1 >= rows else [None] for i in range(60)]
    for sustained, pick_one in ((False, min), (True, max)):
        found = detect_anchoring(pings, replace(DEFAULT_SETTINGS, stopped_min_rows=rows), sustained)
        hits = {r["ts"].hour * 10 + r["ts"].minute // 6 for r in found.collect()}
        assert hits == {i for i, last in enumerate(recent) if None not in last and pick_one(last) <= 0.5}
