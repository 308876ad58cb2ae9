"""Each voyage job equals its reference SQL (run by DuckDB) on the small and odd tables."""

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from wakeline.plans import voyages as V
from wakeline.plans import voyages_sql as S

CASES = [
    (V.latest_voyage, S.LATEST_VOYAGE_ROWS_SQL),
    (V.open_voyage_rows, S.OPEN_VOYAGE_ROWS_SQL),
    (V.dedupe_by_key, S.ONE_ROW_PER_PING_ID_SQL),
    (V.rolling_trend, S.ROLLING_TRENDS_SQL),
    (V.adjacent_trend, S.ADJACENT_TRENDS_SQL),
    (V.trend_labels, S.TREND_STATUS_SQL),
    (V.join_terminals, S.TERMINAL_TYPES_SQL),
    (V.operating_state, S.OPERATING_STATES_SQL),
    (V.terminal_presence, S.TERMINAL_PRESENCE_SQL),
    (V.voyage_counter, S.VOYAGE_NUMBERS_SQL),
    (V.voyage_leg_type, S.VOYAGE_LEGS_SQL),
    (V.voyage_output, S.STAGING_ROWS_SQL),
    (V.voyage_summary, S.VOYAGE_SPANS_SQL),
    (V.operating_state_durations, S.STATE_HOURS_SQL),
    (V.terminal_usage, S.TERMINAL_VISITS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_voyage_job_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    sdf = job(spark, folder)
    got = spark_rows(sdf)
    want = duck_rows(duck(folder), sql, sdf.columns)
    assert got == want, diff(got, want)
