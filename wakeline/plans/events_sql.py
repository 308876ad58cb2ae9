"""Reference SQL (DuckDB dialect) for the event-side jobs.

Each constant states, independently of the Spark code, what one job in
``plans.events`` returns, over the raw tables registered as views under
their own names (``ais_pings``, ``sea_areas``).  The test suite runs both
and compares them row for row.  The SQL is written for clarity, not speed:
it sorts whole tracks in one window per vessel.
"""

from __future__ import annotations

from wakeline.config import REGION_BOXES

_TRIM = r"regexp_replace(BaseDateTime, '^\s+|\s+$', '', 'g')"

# Typed, distinct pings (same rules as prepare_pings).
PREPARED_CTE = f"""
raw AS (SELECT DISTINCT * FROM ais_pings),
prep AS (
  SELECT MMSI AS mmsi,
         COALESCE(try_strptime({_TRIM}, '%Y-%m-%dT%H:%M:%S'),
                  try_strptime({_TRIM}, '%Y-%m-%d %H:%M:%S'),
                  try_strptime({_TRIM}, '%m/%d/%Y %H:%M')) AS ts,
         CASE WHEN isnan(LAT) THEN NULL ELSE LAT END AS lat,
         CASE WHEN isnan(LON) THEN NULL ELSE LON END AS lon,
         CASE WHEN isnan(SOG) THEN NULL ELSE SOG END AS sog,
         CASE WHEN isnan(COG) THEN NULL ELSE COG END AS cog,
         VesselName AS vessel_name, Destination AS destination, ETA AS eta, Status AS nav_status,
         Heading, IMO, CallSign, VesselType, Length, Width, Draft, Cargo, TransceiverClass
  FROM raw)"""

# Each vessel's pings with the previous track row's speed and course.
TRACK_CTE = """
trk AS (
  SELECT *,
         LAG(sog) OVER w AS prev_sog,
         LAG(cog) OVER w AS prev_cog,
         ROW_NUMBER() OVER w AS rn
  FROM prep WHERE mmsi IS NOT NULL
  WINDOW w AS (PARTITION BY mmsi ORDER BY ts NULLS LAST, sog NULLS LAST, cog NULLS LAST,
                                          lat NULLS LAST, lon NULLS LAST, vessel_name NULLS LAST,
                                          destination NULLS LAST, eta NULLS LAST, nav_status NULLS LAST))"""

_BOX_ROWS = ",\n    ".join(
    f"({i}, '{name}', {s}, {n}, {w}, {e})" for i, (name, s, n, w, e) in enumerate(REGION_BOXES, start=1)
)
BOXES_CTE = f"""
boxes(pri, name, s, n, w, e) AS (VALUES
    {_BOX_ROWS})"""


def region_sql(lat: str, lon: str) -> str:
    """Region name of a point: first containing box, else the open-ocean text."""
    return f"""CASE WHEN {lat} IS NULL OR {lon} IS NULL THEN 'Unknown Location'
     ELSE COALESCE(
       (SELECT b.name FROM boxes b
         WHERE {lat} BETWEEN b.s AND b.n AND {lon} BETWEEN b.w AND b.e ORDER BY b.pri LIMIT 1),
       'Open Ocean (' || printf('%.1f', abs({lat})) || '°' || CASE WHEN {lat} >= 0 THEN 'N' ELSE 'S' END
         || ', ' || printf('%.1f', abs({lon})) || '°' || CASE WHEN {lon} >= 0 THEN 'E' ELSE 'W' END || ')')
     END"""


def _turn(prev: str = "prev_cog", cur: str = "cog") -> str:
    d = f"(abs({cur} - {prev}) % 360)"
    return f"least({d}, 360 - {d})"


_DIRECTION = "CASE WHEN (((cog - prev_cog) % 360) + 360) % 360 <= 180 THEN 'starboard' ELSE 'port' END"

_DEV_SCORE = f"""round(greatest(0, least(100, 70
   + CASE WHEN {_turn()} > 135 THEN 17 WHEN {_turn()} > 90 THEN 13 WHEN {_turn()} > 60 THEN 8 ELSE 0 END
   + CASE WHEN sog > 5 THEN 5 WHEN sog < 1.5 THEN -10 ELSE 0 END)) / 100.0, 2)"""


def _r1(x: str) -> str:
    return f"CAST(printf('%.1f', {x}) AS DOUBLE)"


_LABEL = f"""'Turned ' || printf('%.0f', {_turn()}) || '° to ' || {_DIRECTION}
   || ' (COG ' || printf('%.0f', prev_cog) || '°→' || printf('%.0f', cog) || '°)'
   || CASE WHEN sog IS NOT NULL THEN ' at ' || printf('%.1f', sog) || ' kts' ELSE '' END"""

# The events table without its ids: one row per (ping, type).
EVENTS_CTE = f"""
hits AS (
  SELECT t.*, 'ARRIVAL' AS event_type FROM trk t WHERE prev_sog > 1.0 AND sog <= 1.0
  UNION ALL SELECT t.*, 'DEPARTURE' FROM trk t WHERE prev_sog <= 1.0 AND sog >= 1.5
  UNION ALL SELECT t.*, 'ANCHORING' FROM trk t
     WHERE sog IS NOT NULL AND prev_sog IS NOT NULL AND least(sog, prev_sog) <= 0.5
  UNION ALL SELECT t.*, 'ROUTE_DEVIATION' FROM trk t
     WHERE cog IS NOT NULL AND prev_cog IS NOT NULL AND {_turn()} >= 45),
ev AS (
  SELECT mmsi AS vessel_id, COALESCE(vessel_name, mmsi) AS vessel_name, event_type,
         ts AS timestamp, lat AS latitude, lon AS longitude,
         CASE event_type
           WHEN 'ARRIVAL' THEN CASE WHEN sog < 0.2 THEN 0.90 ELSE 0.80 END
           WHEN 'ANCHORING' THEN CASE WHEN sog < 0.2 THEN 0.95 ELSE 0.85 END
           WHEN 'DEPARTURE' THEN CASE WHEN sog > 5 THEN 0.86 ELSE 0.78 END
           ELSE {_DEV_SCORE} END::DOUBLE AS confidence_score,
         COALESCE(NULLIF(concat_ws(', ',
             CASE WHEN lat IS NULL THEN 'LAT' END, CASE WHEN lon IS NULL THEN 'LON' END,
             CASE WHEN ts IS NULL THEN 'BaseDateTime' END,
             CASE WHEN event_type = 'ROUTE_DEVIATION'
                  THEN CASE WHEN cog IS NULL THEN 'COG' END
                  ELSE CASE WHEN sog IS NULL THEN 'SOG' END END), ''), 'None') AS null_flags,
         CASE WHEN event_type = 'ROUTE_DEVIATION' THEN {_LABEL} END AS event_label,
         CASE WHEN event_type = 'ROUTE_DEVIATION' THEN {_r1(_turn())} END AS bearing_change,
         CASE WHEN event_type = 'ROUTE_DEVIATION' THEN {_r1("prev_cog")} END AS cog_before,
         CASE WHEN event_type = 'ROUTE_DEVIATION' THEN {_r1("cog")} END AS cog_after,
         CASE WHEN event_type = 'ROUTE_DEVIATION' THEN {_DIRECTION} END AS turn_direction,
         CASE WHEN event_type = 'ROUTE_DEVIATION' THEN {_r1("sog")} END AS speed_kts,
         {region_sql("lat", "lon")} AS region_name,
         CAST(NULL AS VARCHAR) AS ai_summary
  FROM hits)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_BASE = with_ctes(PREPARED_CTE)
_TRACK = with_ctes(PREPARED_CTE, TRACK_CTE)
_EVENTS = with_ctes(PREPARED_CTE, TRACK_CTE, BOXES_CTE, EVENTS_CTE)

PREPARED_PINGS_SQL = _BASE + "SELECT * FROM prep"

DISTINCT_RAW_PINGS_SQL = "SELECT DISTINCT * FROM ais_pings"

TIME_TEXTS_SQL = f"""
SELECT BaseDateTime AS raw_time,
       COALESCE(try_strptime({_TRIM}, '%Y-%m-%dT%H:%M:%S'),
                try_strptime({_TRIM}, '%Y-%m-%d %H:%M:%S'),
                try_strptime({_TRIM}, '%m/%d/%Y %H:%M')) AS ts,
       count(*) AS rows
FROM ais_pings GROUP BY BaseDateTime"""

PINGS_ON_DAYS_SQL = _BASE + "SELECT * FROM prep WHERE CAST(ts AS DATE) IN (DATE '2024-03-05', DATE '2024-03-07')"

_SPEED_COLS = "mmsi, ts, lat, lon, sog, prev_sog"

ARRIVALS_SQL = _TRACK + f"""
SELECT {_SPEED_COLS}, CASE WHEN sog < 0.2 THEN 0.90 ELSE 0.80 END::DOUBLE AS confidence_score
FROM trk WHERE prev_sog > 1.0 AND sog <= 1.0"""

DEPARTURES_SQL = _TRACK + f"""
SELECT {_SPEED_COLS}, CASE WHEN sog > 5 THEN 0.86 ELSE 0.78 END::DOUBLE AS confidence_score
FROM trk WHERE prev_sog <= 1.0 AND sog >= 1.5"""

ANCHORING_SQL = _TRACK + f"""
SELECT {_SPEED_COLS}, CASE WHEN sog < 0.2 THEN 0.95 ELSE 0.85 END::DOUBLE AS confidence_score
FROM trk WHERE sog IS NOT NULL AND prev_sog IS NOT NULL AND least(sog, prev_sog) <= 0.5"""

SUSTAINED_ANCHORING_SQL = _TRACK + f"""
SELECT {_SPEED_COLS}, CASE WHEN sog < 0.2 THEN 0.95 ELSE 0.85 END::DOUBLE AS confidence_score
FROM trk WHERE sog IS NOT NULL AND prev_sog IS NOT NULL AND greatest(sog, prev_sog) <= 0.5"""

DEVIATIONS_SQL = _TRACK + f"""
SELECT mmsi, ts, lat, lon, {_r1(_turn())} AS bearing_change, {_r1("prev_cog")} AS cog_before,
       {_r1("cog")} AS cog_after, {_DIRECTION} AS turn_direction, {_r1("sog")} AS speed_kts,
       {_DEV_SCORE}::DOUBLE AS confidence_score, {_LABEL} AS event_label
FROM trk WHERE cog IS NOT NULL AND prev_cog IS NOT NULL AND {_turn()} >= 45"""

_COMPASS = "['north','northeast','east','southeast','south','southwest','west','northwest']"


def _compass(x: str) -> str:
    return f"{_COMPASS}[CAST(((CAST(round_even({x} / 45, 0) AS BIGINT) % 8) + 8) % 8 AS INTEGER) + 1]"


COURSE_PAIRS_SQL = _TRACK + f"""
SELECT mmsi, ts, prev_cog, cog, {_turn()} AS turn, {_DIRECTION} AS turn_direction,
       {_compass("prev_cog")} AS compass_before, {_compass("cog")} AS compass_after
FROM trk WHERE cog IS NOT NULL AND prev_cog IS NOT NULL"""

POSITION_REGIONS_SQL = with_ctes(PREPARED_CTE, BOXES_CTE) + f"""
SELECT lat, lon, {region_sql("lat", "lon")} AS region_name FROM (SELECT DISTINCT lat, lon FROM prep) d"""

POSITION_AREAS_SQL = _BASE + """,
pts AS (SELECT DISTINCT lat, lon FROM prep WHERE lat IS NOT NULL AND lon IS NOT NULL),
hit AS (
  SELECT p.lat, p.lon, a.area_id, a.area_name,
         ROW_NUMBER() OVER (PARTITION BY p.lat, p.lon ORDER BY a.priority, a.area_id) AS r
  FROM pts p JOIN sea_areas a
    ON p.lat BETWEEN a.south AND a.north AND p.lon BETWEEN a.west AND a.east)
SELECT p.lat, p.lon, h.area_id, h.area_name
FROM pts p LEFT JOIN hit h ON h.lat = p.lat AND h.lon = p.lon AND h.r = 1"""

RAW_PROFILE_SQL = _BASE + """
SELECT (SELECT count(*) FROM ais_pings) AS raw_rows,
       count(*) AS distinct_rows,
       (SELECT count(*) FROM ais_pings) - count(*) AS duplicates_removed,
       min(CAST(ts AS DATE)) AS first_date, max(CAST(ts AS DATE)) AS last_date,
       count(DISTINCT mmsi) AS vessels,
       count(*) FILTER (WHERE ts IS NULL) AS null_time_rows
FROM prep"""

RUN_DATE_LABEL_SQL = _BASE + """
SELECT CASE WHEN count(*) = 0 THEN 'full_dataset'
            WHEN count(*) = 1 THEN strftime(min(d), '%Y-%m-%d')
            ELSE strftime(min(d), '%Y-%m-%d') || '_to_' || strftime(max(d), '%Y-%m-%d') END AS label,
       count(*) AS days
FROM (SELECT DISTINCT CAST(ts AS DATE) AS d FROM prep WHERE ts IS NOT NULL)"""

PER_VESSEL_QUALITY_SQL = f"""
WITH g AS (SELECT *, count(*) AS n FROM ais_pings WHERE MMSI IS NOT NULL GROUP BY ALL)
SELECT MMSI AS mmsi, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS repeats,
       sum(CASE WHEN BaseDateTime IS NULL THEN n ELSE 0 END)::BIGINT AS null_time,
       sum(CASE WHEN BaseDateTime IS NOT NULL AND COALESCE(
             try_strptime({_TRIM}, '%Y-%m-%dT%H:%M:%S'), try_strptime({_TRIM}, '%Y-%m-%d %H:%M:%S'),
             try_strptime({_TRIM}, '%m/%d/%Y %H:%M')) IS NULL THEN n ELSE 0 END)::BIGINT AS bad_time,
       sum(CASE WHEN LAT IS NULL OR LON IS NULL THEN n ELSE 0 END)::BIGINT AS null_position,
       sum(CASE WHEN LAT = 91 OR LON = 181 THEN n ELSE 0 END)::BIGINT AS na_position,
       sum(CASE WHEN SOG IS NULL OR isnan(SOG) THEN n ELSE 0 END)::BIGINT AS null_speed,
       sum(CASE WHEN SOG = 102.3 THEN n ELSE 0 END)::BIGINT AS na_speed,
       sum(CASE WHEN COG IS NULL THEN n ELSE 0 END)::BIGINT AS null_course,
       sum(CASE WHEN COG = 360 THEN n ELSE 0 END)::BIGINT AS na_course
FROM g GROUP BY MMSI"""

HOURLY_FLEET_SQL = _BASE + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS pings, count(DISTINCT mmsi) AS vessels
FROM prep WHERE mmsi IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""


_RANKED = f"""
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY mmsi ORDER BY (ts IS NULL), ts DESC,
            (sog IS NULL) DESC, sog DESC, (cog IS NULL) DESC, cog DESC,
            (lat IS NULL) DESC, lat DESC, (lon IS NULL) DESC, lon DESC,
            (vessel_name IS NULL) DESC, vessel_name DESC, (destination IS NULL) DESC, destination DESC,
            (eta IS NULL) DESC, eta DESC, (nav_status IS NULL) DESC, nav_status DESC) AS latest_rank
  FROM prep WHERE mmsi IS NOT NULL)"""


def _latest_field(c: str) -> str:
    return (
        f"(SELECT r2.{c} FROM ranked r2 WHERE r2.mmsi = r.mmsi AND r2.{c} IS NOT NULL "
        f"ORDER BY r2.latest_rank LIMIT 1) AS {c}"
    )


LAST_STATE_SQL = with_ctes(PREPARED_CTE, _RANKED) + f"""
SELECT r.mmsi, count(*) AS ping_count, max(r.ts) AS last_seen,
       {", ".join(_latest_field(c) for c in ("lat", "lon", "sog", "cog", "vessel_name", "destination", "eta", "nav_status"))}
FROM ranked r GROUP BY r.mmsi"""

LATEST_WHOLE_PING_SQL = with_ctes(PREPARED_CTE, _RANKED) + """
SELECT mmsi, ts, lat, lon, sog, cog, vessel_name, destination, eta, nav_status
FROM ranked WHERE latest_rank = 1"""

_MEAN_H = "CASE WHEN count({x}) > 0 THEN ((2 * sum(CAST(round({x} * 100) AS BIGINT)) + count({x})) // (2 * count({x}))) / 100.0 END"


def _mean_h(x: str) -> str:
    return _MEAN_H.format(x=x)


_STATS = f"""
stats AS (
  SELECT vessel_id, count(*) AS event_count,
         count(*) FILTER (WHERE event_type = 'ROUTE_DEVIATION') AS deviation_count,
         {_mean_h("CASE WHEN event_type = 'ROUTE_DEVIATION' THEN confidence_score END")} AS mean_deviation_confidence
  FROM ev GROUP BY vessel_id)"""

EVENT_STATS_SQL = _EVENTS + "," + _STATS + "\nSELECT * FROM stats"

PORT_CALLS_SQL = _EVENTS + """
SELECT CAST(timestamp AS DATE) AS day, region_name, count(*) AS arrivals, count(DISTINCT vessel_id) AS vessels
FROM ev WHERE event_type = 'ARRIVAL' AND timestamp IS NOT NULL GROUP BY 1, 2"""

REGION_TYPE_COUNTS_SQL = _EVENTS + f"""
SELECT region_name, event_type, count(*) AS events, count(DISTINCT vessel_id) AS vessels,
       {_mean_h("confidence_score")} AS avg_confidence
FROM ev GROUP BY 1, 2"""

DEVIATION_HOTSPOTS_SQL = _EVENTS + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY deviations DESC, region_name) AS INTEGER) AS rank, *
FROM (SELECT region_name, count(*) AS deviations, count(*) FILTER (WHERE bearing_change > 90) AS sharp,
             count(*) FILTER (WHERE bearing_change > 90) / count(*) AS sharp_share
      FROM ev WHERE event_type = 'ROUTE_DEVIATION' GROUP BY region_name)
QUALIFY rank <= 20"""

_GROUPED = f"""
grp AS (
  SELECT vessel_id, vessel_name, event_type, count(*) AS event_count,
         min(timestamp) AS first_event, max(timestamp) AS last_event,
         {_mean_h("confidence_score")} AS avg_confidence,
         arg_max(region_name, struct_pack(a := timestamp IS NOT NULL, b := timestamp)) AS last_region
  FROM ev GROUP BY 1, 2, 3)"""

EVENTS_BY_VESSEL_TYPE_SQL = _EVENTS + "," + _GROUPED + "\nSELECT * FROM grp"

_ACTIVITY = """CASE WHEN sog IS NULL THEN 'Status unknown (speed data unavailable)'
     WHEN sog < 0.3 THEN 'Stopped / at anchor (SOG ' || printf('%.1f', sog) || ' kts)'
     ELSE CASE WHEN sog < 1.5 THEN 'Maneuvering slowly' WHEN sog < 5 THEN 'Moving at low speed'
               WHEN sog < 15 THEN 'Underway' ELSE 'Underway at high speed' END
          || ' (SOG ' || printf('%.1f', sog) || ' kts'
          || CASE WHEN cog IS NOT NULL THEN ', heading ' || printf('%.0f', cog) || '°' ELSE '' END || ')' END"""

FLEET_STATUS_SQL = (
    with_ctes(PREPARED_CTE, TRACK_CTE, BOXES_CTE, EVENTS_CTE, _RANKED)
    + ","
    + _STATS
    + f""",
state AS (
  SELECT r.mmsi, count(*) AS ping_count, max(r.ts) AS last_seen,
         {", ".join(_latest_field(c) for c in ("lat", "lon", "sog", "cog", "vessel_name", "destination", "eta"))}
  FROM ranked r GROUP BY r.mmsi)
SELECT s.mmsi AS MMSI, s.vessel_name, s.ping_count, s.last_seen, {region_sql("s.lat", "s.lon")} AS region_name,
       s.lat, s.lon, {_ACTIVITY.replace("sog", "s.sog").replace("cog", "s.cog")} AS activity,
       COALESCE(st.deviation_count, 0) AS deviation_count,
       CASE WHEN COALESCE(st.deviation_count, 0) = 0 OR st.mean_deviation_confidence IS NULL THEN 'N/A'
            ELSE CASE WHEN st.mean_deviation_confidence >= 0.88 THEN 'High'
                      WHEN st.mean_deviation_confidence >= 0.75 THEN 'Medium' ELSE 'Low' END
                 || ' (' || printf('%.2f', st.mean_deviation_confidence) || ')' END AS deviation_confidence,
       COALESCE(st.event_count, 0) AS event_count, s.destination, s.eta
FROM state s LEFT JOIN stats st ON st.vessel_id = s.mmsi"""
)

_FIRST_ORDER = (
    "ts NULLS LAST, sog NULLS LAST, cog NULLS LAST, lat NULLS LAST, lon NULLS LAST, vessel_name NULLS LAST, "
    "destination NULLS LAST, eta NULLS LAST, nav_status NULLS LAST"
)

_CONTEXT = f"""
ctx AS (
  SELECT r.mmsi,
         max(CASE WHEN latest_rank = 1 THEN ts END) AS last_seen,
         max(CASE WHEN latest_rank = 1 THEN lat END) AS last_lat,
         max(CASE WHEN latest_rank = 1 THEN lon END) AS last_lon,
         max(CASE WHEN latest_rank = 1 THEN sog END) AS last_sog,
         first(vessel_name ORDER BY {_FIRST_ORDER}) FILTER (WHERE vessel_name IS NOT NULL) AS vessel_name,
         first(destination ORDER BY {_FIRST_ORDER}) FILTER (WHERE destination IS NOT NULL) AS destination,
         first(eta ORDER BY {_FIRST_ORDER}) FILTER (WHERE eta IS NOT NULL) AS eta
  FROM ranked r GROUP BY r.mmsi),
context AS (
  SELECT c.mmsi, c.last_seen, c.last_lat, c.last_lon, c.last_sog, c.vessel_name, c.destination, c.eta,
         CASE WHEN c.last_sog IS NULL THEN 'Unknown' WHEN c.last_sog < 0.5 THEN 'Stationary'
              WHEN c.last_sog < 3 THEN 'Slow / maneuvering' WHEN c.last_sog < 10 THEN 'Moderate speed'
              ELSE 'Underway at speed' END AS activity,
         COALESCE(st.event_count, 0) AS vessel_total_events,
         COALESCE(st.deviation_count, 0) AS deviation_count,
         CASE WHEN st.mean_deviation_confidence IS NULL THEN 'N/A'
              WHEN st.mean_deviation_confidence >= 0.8 THEN 'High'
              WHEN st.mean_deviation_confidence >= 0.5 THEN 'Medium' ELSE 'Low' END AS deviation_confidence
  FROM ctx c LEFT JOIN stats st ON st.vessel_id = c.mmsi)"""

VESSEL_CONTEXT_SQL = (
    with_ctes(PREPARED_CTE, TRACK_CTE, BOXES_CTE, EVENTS_CTE, _RANKED) + "," + _STATS + "," + _CONTEXT
    + "\nSELECT * FROM context"
)

ACTIVITY_MIX_SQL = (
    with_ctes(PREPARED_CTE, TRACK_CTE, BOXES_CTE, EVENTS_CTE, _RANKED) + "," + _STATS + "," + _CONTEXT
    + "\nSELECT activity, deviation_confidence, count(*) AS vessels FROM context GROUP BY 1, 2"
)

_SUMMARY = f"""vessel_name || ' made a ' || printf('%.0f', bearing_change) || '-degree course change to the '
   || CASE turn_direction WHEN 'starboard' THEN 'starboard (right)' ELSE 'port (left)' END
   || ' near ' || region_name || ' at ' || strftime(timestamp, '%Y-%m-%d %H:%M') || ' UTC'
   || CASE WHEN speed_kts IS NOT NULL THEN ' at ' || printf('%.1f', speed_kts) || ' knots' ELSE '' END
   || '. The vessel''s heading shifted from ' || {_compass("cog_before")} || ' to ' || {_compass("cog_after")} || '.'"""

_SUMMARIZED = f"""
sev AS (
  SELECT * REPLACE (CASE WHEN event_type <> 'ROUTE_DEVIATION' THEN NULL
       WHEN timestamp IS NULL THEN vessel_name || ' triggered a ' || event_type
                                   || ' event. (Insufficient data for full summary.)'
       ELSE {_SUMMARY} END AS ai_summary)
  FROM ev)"""

_DIGEST = """
firsts AS (
  SELECT vessel_id, vessel_name, event_type, ai_summary,
         min(struct_pack(a := timestamp IS NULL, b := timestamp)) AS k
  FROM sev WHERE ai_summary IS NOT NULL GROUP BY ALL),
dig AS (
  SELECT vessel_id, vessel_name, event_type, string_agg(ai_summary, '; ' ORDER BY k, ai_summary) AS digest
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY vessel_id, vessel_name, event_type ORDER BY k, ai_summary) AS r
        FROM firsts) WHERE r <= 3 GROUP BY ALL),
groups AS (SELECT DISTINCT vessel_id, vessel_name, event_type FROM sev)"""

SUMMARY_DIGEST_SQL = (
    _EVENTS + "," + _SUMMARIZED + "," + _DIGEST
    + """
SELECT g.vessel_id, g.vessel_name, g.event_type, d.digest
FROM groups g LEFT JOIN dig d USING (vessel_id, vessel_name, event_type)"""
)

SHIPMENT_REPORT_SQL = (
    with_ctes(PREPARED_CTE, TRACK_CTE, BOXES_CTE, EVENTS_CTE, _RANKED)
    + ","
    + _STATS
    + ","
    + _CONTEXT
    + ","
    + _SUMMARIZED
    + ","
    + _DIGEST
    + f""",
g2 AS (
  SELECT vessel_id, vessel_name, event_type, count(*) AS event_count,
         min(timestamp) AS first_event, max(timestamp) AS last_event,
         {_mean_h("confidence_score")} AS avg_confidence,
         arg_max(struct_pack(r := region_name, la := latitude, lo := longitude),
                 struct_pack(a := timestamp IS NOT NULL, b := timestamp)) AS latest
  FROM sev GROUP BY 1, 2, 3)
SELECT g2.vessel_name, g2.vessel_id, g2.event_type, g2.event_count, g2.first_event, g2.last_event,
       g2.latest.r AS last_region, g2.latest.la AS last_lat, g2.latest.lo AS last_lon, g2.avg_confidence,
       d.digest AS ai_summary, c.last_seen, c.activity, c.destination, c.eta, c.deviation_count,
       c.deviation_confidence, c.vessel_total_events
FROM g2 LEFT JOIN dig d USING (vessel_id, vessel_name, event_type)
LEFT JOIN context c ON c.mmsi = g2.vessel_id"""
)

VESSEL_PINGS_BY_IDENTIFIER_SQL = _BASE + """
SELECT mmsi, ts, lat, lon, sog, cog, vessel_name FROM prep
WHERE CASE WHEN EXISTS (SELECT 1 FROM prep WHERE mmsi = '987654321') THEN mmsi = '987654321'
           ELSE COALESCE(contains(upper(vessel_name), '987654321'), false) END"""
