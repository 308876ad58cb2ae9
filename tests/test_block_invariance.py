"""Results do not depend on how tracks are cut into blocks and buckets.

The per-vessel work is split into time buckets and position blocks so that
no task sorts a whole track; these tests shrink the blocks until nearly every
row sits on an edge and check that nothing changes.
"""

import os

from compare import spark_rows
from wakeline.config import DetectionSettings, VoyageSettings
from wakeline.operators import detect, voyages
from wakeline.plans import events as E
from wakeline.plans import voyages as VJ
from wakeline.sources.pings import prepare_pings


def test_events_independent_of_track_bucket(spark, data_root):
    raw = E.raw_pings(spark, os.path.join(data_root, "odd"))
    results = []
    for seconds in (60, 3600, 7 * 86400):
        s = DetectionSettings(track_bucket_seconds=seconds)
        results.append(spark_rows(detect.detect_events(prepare_pings(raw, s), s)))
    assert results[0] == results[1] == results[2]


def test_course_pairs_independent_of_track_bucket(spark, data_root):
    raw = E.raw_pings(spark, os.path.join(data_root, "sf0.001"))
    a = DetectionSettings(track_bucket_seconds=60)
    b = DetectionSettings(track_bucket_seconds=30 * 86400)
    assert spark_rows(detect.course_changes(prepare_pings(raw, a), a)) == spark_rows(
        detect.course_changes(prepare_pings(raw, b), b)
    )


def test_voyage_frame_independent_of_blocks(spark, data_root):
    folder = os.path.join(data_root, "odd")
    tracks, terms = VJ.tracks(spark, folder), VJ.terminals(spark, folder)
    cols = list(voyages.TRACK_COLUMNS) + ["prev_in_terminal", "avg_terminal", "pos", "terminal_type",
                                          "speed_delta", "terminal_status"]
    small = VoyageSettings(position_block=3, trend_bucket_hours=3, id_bucket=2)
    default = spark_rows(voyages.voyage_frame(tracks, terms).select(*cols))
    tiny = spark_rows(voyages.voyage_frame(tracks, terms, small).select(*cols))
    assert default == tiny
