"""Reports that say the same in another layout stay apart, in one run and over batches (rows made up for the tests)."""
from wakeline.operators.detect import detect_events
from wakeline.sources.pings import prepare_pings

SCHEMA = "MMSI string, BaseDateTime string, LAT double, LON double, SOG double, COG double"
REPORTS = [("7", "2024-03-05T10:00:00", 30.0, -90.0, 9.0, 10.0), ("7", "2024-03-05T10:05:00", 30.0, -90.0, 0.2, 10.0),
           ("7", "2024-03-05 10:05:00", 30.0, -90.0, 0.2, 10.0), ("7", "03/05/2024 10:05", 30.0, -90.0, 0.2, 10.0),
           ("7", "2024-03-06T01:00:00", 30.0, -90.0, 5.0, 90.0), ("7", None, 30.0, -90.0, 0.1, None)]


def test_event_ids_are_unique_over_time_layouts(spark):
    events = detect_events(prepare_pings(spark.createDataFrame(REPORTS * 2, SCHEMA)))
    ids = [r["event_id"] for r in events.collect()]
    assert len(ids) == len(set(ids)) == 9
