"""Each job equals its reference SQL (run by DuckDB) on the small and odd tables."""

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from wakeline.plans import events as E
from wakeline.plans import events_sql as S

CASES = [
    (E.prepare_pings, S.PREPARED_PINGS_SQL),
    (E.parse_timestamps, S.TIME_TEXTS_SQL),
    (E.dedupe_pings, S.DISTINCT_RAW_PINGS_SQL),
    (E.filter_dates, S.PINGS_ON_DAYS_SQL),
    (E.detect_arrivals, S.ARRIVALS_SQL),
    (E.detect_departures, S.DEPARTURES_SQL),
    (E.detect_anchoring, S.ANCHORING_SQL),
    (E.detect_sustained_anchoring, S.SUSTAINED_ANCHORING_SQL),
    (E.detect_deviations, S.DEVIATIONS_SQL),
    (E.course_changes, S.COURSE_PAIRS_SQL),
    (E.tag_regions, S.POSITION_REGIONS_SQL),
    (E.tag_custom_areas, S.POSITION_AREAS_SQL),
    (E.dataset_profile, S.RAW_PROFILE_SQL),
    (E.date_label, S.RUN_DATE_LABEL_SQL),
    (E.vessel_data_quality, S.PER_VESSEL_QUALITY_SQL),
    (E.last_known_state, S.LAST_STATE_SQL),
    (E.latest_ping, S.LATEST_WHOLE_PING_SQL),
    (E.vessel_event_stats, S.EVENT_STATS_SQL),
    (E.vessel_status, S.FLEET_STATUS_SQL),
    (E.events_grouped, S.EVENTS_BY_VESSEL_TYPE_SQL),
    (E.summary_digest, S.SUMMARY_DIGEST_SQL),
    (E.vessel_context, S.VESSEL_CONTEXT_SQL),
    (E.shipment_report, S.SHIPMENT_REPORT_SQL),
    (E.match_vessel, S.VESSEL_PINGS_BY_IDENTIFIER_SQL),
    (E.daily_port_calls, S.PORT_CALLS_SQL),
    (E.region_event_counts, S.REGION_TYPE_COUNTS_SQL),
    (E.deviation_hotspots, S.DEVIATION_HOTSPOTS_SQL),
    (E.fleet_activity_mix, S.ACTIVITY_MIX_SQL),
    (E.hourly_fleet_size, S.HOURLY_FLEET_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    sdf = job(spark, folder)
    got = spark_rows(sdf)
    want = duck_rows(duck(folder), sql, sdf.columns)
    assert got == want, diff(got, want)
