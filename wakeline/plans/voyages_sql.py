"""Reference SQL (DuckDB dialect) for the voyage-side jobs.

States, independently of the Spark code, what each job in ``plans.voyages``
returns over the raw ``voyage_tracks`` and ``terminals`` tables.  Written
for clarity: every per-vessel window sorts a whole track.
"""

from __future__ import annotations

_OPEN = """
mx AS (SELECT mmsi, max(voyage_count) AS m FROM voyage_tracks GROUP BY mmsi),
lv AS (SELECT t.* FROM voyage_tracks t LEFT JOIN mx ON mx.mmsi = t.mmsi
       WHERE t.voyage_count IS NULL OR t.voyage_count >= mx.m),
ov AS (SELECT * FROM lv WHERE source IS NOT NULL AND source <> 'inferred_data')"""

_MEASURES = (("speed", "speed"), ("distance_to_anchorage", "anchorage"),
             ("distance_to_terminal", "terminal"), ("draught", "draught"))


def _trend(m: str, w: str) -> str:
    key = "struct_pack(v := epoch_us(timestamp), i := ais_int_id)"
    return (f"CASE WHEN count(*) OVER {w} >= 2 AND count({m}) OVER {w} = count(*) OVER {w} "
            f"THEN (arg_max({m}, {key}) OVER {w} - arg_min({m}, {key}) OVER {w}) / (count(*) OVER {w} - 1) END")


_TRENDS = f"""
tr AS (
  SELECT ov.*,
         {", ".join(_trend(m, "w3") + f" AS {p}_delta_3h" for m, p in _MEASURES)},
         {", ".join(_trend(m, "w1") + f" AS {p}_delta_1i" for m, p in _MEASURES)}
  FROM ov
  WINDOW w3 AS (PARTITION BY mmsi ORDER BY epoch_us(timestamp) RANGE BETWEEN 10799999999 PRECEDING AND CURRENT ROW),
         w1 AS (PARTITION BY mmsi ORDER BY ais_int_id RANGE BETWEEN 1 PRECEDING AND CURRENT ROW)),
lab AS (
  SELECT tr.*,
         {", ".join(f"COALESCE({p}_delta_3h, {p}_delta_1i) AS {p}_delta" for _, p in _MEASURES)},
         {", ".join(f"CASE WHEN COALESCE({p}_delta_3h, {p}_delta_1i) < 0 THEN 'decreasing' "
                    f"WHEN COALESCE({p}_delta_3h, {p}_delta_1i) > 0 THEN 'increasing' ELSE 'stable' END AS {p}_status"
                    for _, p in _MEASURES)}
  FROM tr)"""

_STATE = """CASE
  WHEN navigational_status = 5 AND terminal_type = 'Supplier' AND in_terminal = 1 THEN 'berth_loading'
  WHEN navigational_status = 5 AND terminal_type = 'Customer' AND in_terminal = 1 THEN 'berth_discharging'
  WHEN navigational_status = 1 AND in_anchorage = 1 THEN 'anchorage_idling'
  WHEN distance_to_anchorage <= 5000 AND speed <= 2 AND anchorage_status = 'increasing' THEN 'anchorage_departure'
  WHEN distance_to_anchorage <= 5000 AND speed <= 2 AND anchorage_status = 'decreasing' THEN 'anchorage_arrival'
  WHEN distance_to_terminal <= 5000 AND speed <= 2 AND terminal_status = 'increasing' THEN 'berth_departure'
  WHEN distance_to_terminal <= 5000 AND speed <= 2 AND terminal_status = 'decreasing' THEN 'berth_arrival'
  WHEN speed <= 2 AND navigational_status = 0 AND on_river = 0 THEN 'drifting'
  WHEN navigational_status = 5 AND in_terminal = 0 AND speed <= 0.1 THEN 'berth_unknown'
  WHEN navigational_status = 0 AND speed > 2 THEN 'sailing'
END"""

_ORDER = "timestamp, ais_int_id, source NULLS FIRST"


def _lag(fn: str, k: int) -> str:
    return f"COALESCE({fn}(in_terminal, {k}) OVER v, in_terminal)"


_FULL = f"""
st AS (
  SELECT lab.* EXCLUDE (event_description), tm.terminal_type, {_STATE} AS event_description
  FROM lab LEFT JOIN terminals tm ON tm.terminal_id = lab.terminal_id),
pr AS (
  SELECT st.*, CAST({_lag("LAG", 1)} AS INTEGER) AS prev_in_terminal,
         CASE WHEN in_terminal IS NOT NULL THEN
           (in_terminal + {" + ".join(_lag("LAG", k) for k in (1, 2, 3))} + {" + ".join(_lag("LEAD", k) for k in (1, 2, 3))}) / 7.0
         END AS avg_terminal
  FROM st WINDOW v AS (PARTITION BY mmsi ORDER BY {_ORDER})),
fl AS (
  SELECT pr.*, CASE WHEN avg_terminal IS NULL OR prev_in_terminal IS NULL THEN NULL
                    WHEN avg_terminal >= 0.5 AND prev_in_terminal = 0 THEN 1 ELSE 0 END AS flag
  FROM pr),
vc AS (
  SELECT fl.* REPLACE (CASE WHEN flag IS NOT NULL THEN CAST(COALESCE(SUM(flag) OVER (PARTITION BY mmsi ORDER BY {_ORDER}
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DOUBLE) END AS voyage_count)
  FROM fl),
legs AS (
  SELECT mmsi, voyage_count,
         bool_or(COALESCE(in_terminal = 1 OR prev_in_terminal = 1, false)) AS any_c,
         first(terminal_type ORDER BY timestamp DESC, ais_int_id ASC)
           FILTER (WHERE COALESCE(in_terminal = 1 OR prev_in_terminal = 1, false)) AS lt
  FROM vc GROUP BY mmsi, voyage_count),
fr AS (
  SELECT vc.* REPLACE (CASE WHEN NOT l.any_c THEN 'unknown' WHEN l.lt = 'Supplier' THEN 'ballast'
                            WHEN l.lt = 'Customer' THEN 'laden' END AS voyage_leg_type)
  FROM vc LEFT JOIN legs l ON l.mmsi = vc.mmsi AND l.voyage_count IS NOT DISTINCT FROM vc.voyage_count)"""

_WITH_OPEN = "WITH " + _OPEN + "\n"
_WITH_TRENDS = "WITH " + _OPEN + "," + _TRENDS + "\n"
_WITH_FULL = "WITH " + _OPEN + "," + _TRENDS + "," + _FULL + "\n"

_TRACK_COLUMNS = (
    "ais_int_id, mmsi, timestamp, ts_date, latitude, longitude, course, speed, heading, navigational_status, imo, "
    "vessel_name, call_sign, vessel_type, draught, estimated_destination, geographic_zone, ts_year, ts_month, "
    "ts_day, ts_hour, ts_minute, prev_latitude, prev_longitude, prev_timestamp, calculated_bearing, "
    "calculated_distance, on_river, terminal_id, in_terminal, distance_to_terminal, in_anchorage, "
    "distance_to_anchorage, event_description, voyage_count, voyage_leg_count, voyage_leg_type, eca, source"
)

LATEST_VOYAGE_ROWS_SQL = _WITH_OPEN + "SELECT * FROM lv"

OPEN_VOYAGE_ROWS_SQL = _WITH_OPEN + "SELECT * FROM ov"

ONE_ROW_PER_PING_ID_SQL = f"""
SELECT * EXCLUDE (r) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ais_int_id ORDER BY timestamp, source NULLS FIRST,
         {", ".join(c.strip() + " NULLS FIRST" for c in _TRACK_COLUMNS.split(",") if c.strip() not in ("timestamp", "source"))}) AS r
  FROM voyage_tracks) WHERE r = 1"""

ROLLING_TRENDS_SQL = _WITH_TRENDS + (
    "SELECT ais_int_id, mmsi, timestamp, speed_delta_3h, anchorage_delta_3h, terminal_delta_3h, draught_delta_3h "
    "FROM tr")

ADJACENT_TRENDS_SQL = _WITH_TRENDS + (
    "SELECT ais_int_id, mmsi, timestamp, speed_delta_1i, anchorage_delta_1i, terminal_delta_1i, draught_delta_1i "
    "FROM tr")

TREND_STATUS_SQL = _WITH_TRENDS + """
SELECT ais_int_id, mmsi, timestamp, speed_delta, anchorage_delta, terminal_delta, draught_delta,
       speed_status, anchorage_status, terminal_status, draught_status FROM lab"""

TERMINAL_TYPES_SQL = _WITH_OPEN + """
SELECT ov.ais_int_id, ov.mmsi, ov.timestamp, ov.terminal_id, tm.terminal_type
FROM ov LEFT JOIN terminals tm ON tm.terminal_id = ov.terminal_id"""

OPERATING_STATES_SQL = _WITH_FULL + "SELECT ais_int_id, mmsi, timestamp, event_description FROM st"

TERMINAL_PRESENCE_SQL = _WITH_FULL + "SELECT ais_int_id, mmsi, timestamp, prev_in_terminal, avg_terminal FROM pr"

VOYAGE_NUMBERS_SQL = _WITH_FULL + "SELECT ais_int_id, mmsi, timestamp, voyage_count FROM vc"

VOYAGE_LEGS_SQL = _WITH_FULL + "SELECT ais_int_id, mmsi, timestamp, voyage_count, voyage_leg_type FROM fr"

STAGING_ROWS_SQL = _WITH_FULL + f"""
SELECT * EXCLUDE (r) FROM (
  SELECT {_TRACK_COLUMNS}, ROW_NUMBER() OVER (PARTITION BY ais_int_id ORDER BY timestamp,
         {", ".join(c.strip() + " NULLS FIRST" for c in _TRACK_COLUMNS.split(",") if c.strip() != "timestamp")}) AS r
  FROM (SELECT * REPLACE (CAST(voyage_count AS DOUBLE) AS voyage_count,
                          CAST(voyage_leg_count AS DOUBLE) AS voyage_leg_count) FROM fr)) WHERE r = 1"""

VOYAGE_SPANS_SQL = _WITH_FULL + """
SELECT mmsi, voyage_count, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS pings,
       count(*) FILTER (WHERE in_terminal = 1) AS terminal_pings, max(voyage_leg_type) AS voyage_leg_type
FROM fr GROUP BY mmsi, voyage_count"""

STATE_HOURS_SQL = _WITH_FULL + f"""
SELECT mmsi, event_description, count(*) AS pings, sum(d) / 3600000000.0 AS hours
FROM (SELECT mmsi, event_description,
             COALESCE(LEAD(epoch_us(timestamp)) OVER (PARTITION BY mmsi ORDER BY {_ORDER}) - epoch_us(timestamp), 0) AS d
      FROM fr) GROUP BY mmsi, event_description"""

TERMINAL_VISITS_SQL = _WITH_OPEN + """
SELECT ov.terminal_id, max(tm.terminal_type) AS terminal_type, count(*) AS pings, count(DISTINCT ov.mmsi) AS vessels
FROM ov LEFT JOIN terminals tm ON tm.terminal_id = ov.terminal_id
WHERE ov.in_terminal = 1 AND ov.terminal_id IS NOT NULL GROUP BY ov.terminal_id"""
