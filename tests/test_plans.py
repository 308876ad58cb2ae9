"""Physical plans: built-in expressions only, and detection shuffles on track keys only."""

import os
import re

import pytest

from wakeline.plans import events as E
from wakeline.plans import ingest as I
from wakeline.plans import voyages as V

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [E.prepare_pings, E.detect_events, E.label_pings, E.vessel_status, E.vessel_lookup, E.detect_proximity,
     E.tag_custom_areas, E.approx_vessels_per_region_day, I.json_ping_ingest, I.nmea_ping_ingest,
     V.rolling_trend, V.adjacent_trend, V.terminal_presence, V.voyage_counter],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_detection_shuffles_only_on_track_keys(spark, data_root):
    plan = _plan(E.detect_events(spark, os.path.join(data_root, "sf0.001")))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert keys, plan
    for k in keys:
        cols = [c.split("#")[0].strip() for c in k.split(",")[:-1]]
        assert cols in (["MMSI", "track_bucket"], ["mmsi", "track_bucket"], ["mmsi"]), k
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
