"""Event-side jobs over the stored raw reports (``ais_pings``) in a folder.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame; nothing is collected.  They share the same
building blocks, so a job that needs pings and events computes each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.config import DEFAULT_SETTINGS
from wakeline.operators import detect as D
from wakeline.operators import fleet, history, labels, lookup, profile, proximity, regions, reports
from wakeline.session import materialize, use_utc
from wakeline.sources.pings import prepare_pings as _prepare
from wakeline.sources.pings import without_internal
from wakeline.sources.tables import read_table

DEFAULT_DAYS = ("2024-03-05", "2024-03-07")
DEFAULT_IDENTIFIER = " 987654321 "


def raw_pings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "ais_pings")


def pings(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared pings with the internal track bucket (for chaining operators)."""
    return _prepare(raw_pings(spark, folder), DEFAULT_SETTINGS)


def events(spark: SparkSession, folder: str) -> DataFrame:
    return D.detect_events(pings(spark, folder), DEFAULT_SETTINGS)


def prepare_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated pings (one row per distinct raw report)."""
    return without_internal(pings(spark, folder))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return profile.parse_timestamps(raw_pings(spark, folder))


def dedupe_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw reports, every column unchanged."""
    return raw_pings(spark, folder).dropDuplicates()


def filter_dates(spark: SparkSession, folder: str, days: tuple[str, ...] = DEFAULT_DAYS) -> DataFrame:
    return without_internal(profile.filter_dates(pings(spark, folder), days))


def detect_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return D.detect_arrivals(pings(spark, folder))


def detect_departures(spark: SparkSession, folder: str) -> DataFrame:
    return D.detect_departures(pings(spark, folder))


def detect_anchoring(spark: SparkSession, folder: str) -> DataFrame:
    return D.detect_anchoring(pings(spark, folder))


def detect_sustained_anchoring(spark: SparkSession, folder: str) -> DataFrame:
    return D.detect_anchoring(pings(spark, folder), sustained=True)


def detect_deviations(spark: SparkSession, folder: str) -> DataFrame:
    return D.detect_deviations(pings(spark, folder))


def detect_events(spark: SparkSession, folder: str) -> DataFrame:
    return events(spark, folder)


def course_changes(spark: SparkSession, folder: str) -> DataFrame:
    return D.course_changes(pings(spark, folder))


def tag_regions(spark: SparkSession, folder: str) -> DataFrame:
    return regions.tag_regions(pings(spark, folder))


def tag_custom_areas(spark: SparkSession, folder: str) -> DataFrame:
    return regions.tag_custom_areas(pings(spark, folder), read_table(spark, folder, "sea_areas"))


def first_event_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return labels.first_event_per_minute(events(spark, folder))


def label_pings(spark: SparkSession, folder: str) -> DataFrame:
    p = pings(spark, folder)
    return labels.label_pings(p, labels.first_event_per_minute(D.detect_events(p)))


def labeled_only(spark: SparkSession, folder: str) -> DataFrame:
    return labels.labeled_only(label_pings(spark, folder)).select(
        "mmsi", "ts", "event_id", "event_type", "confidence_score"
    )


def add_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return labels.add_summaries(events(spark, folder)).select("event_id", "event_type", "ai_summary")


def event_summaries_all_types(spark: SparkSession, folder: str) -> DataFrame:
    return labels.event_summaries(events(spark, folder))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_pings(spark, folder)
    return profile.dataset_profile(raw, _prepare(raw))


def date_label(spark: SparkSession, folder: str) -> DataFrame:
    return profile.date_label(pings(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.preview(raw_pings(spark, folder), 10)


def vessel_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.vessel_data_quality(raw_pings(spark, folder))


def last_known_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.last_known_state(pings(spark, folder))


def vessel_event_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vessel_event_stats(events(spark, folder))


def vessel_status(spark: SparkSession, folder: str) -> DataFrame:
    p = pings(spark, folder)
    return reports.vessel_status(p, D.detect_events(p))


def events_grouped(spark: SparkSession, folder: str) -> DataFrame:
    return reports.events_grouped(events(spark, folder))


def summary_digest(spark: SparkSession, folder: str) -> DataFrame:
    return reports.summary_digest(materialize(labels.add_summaries(events(spark, folder))))


def vessel_context(spark: SparkSession, folder: str) -> DataFrame:
    p = pings(spark, folder)
    return reports.vessel_context(p, D.detect_events(p))


def shipment_report(spark: SparkSession, folder: str) -> DataFrame:
    p = pings(spark, folder)
    return reports.shipment_report(materialize(labels.add_summaries(D.detect_events(p))), p)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    p = pings(spark, folder)
    ev = materialize(labels.add_summaries(D.detect_events(p)))
    labeled = labels.label_pings(p, labels.first_event_per_minute(ev))
    return reports.run_summary(labeled, ev)


def latest_ping(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.latest_ping(pings(spark, folder)).select(*lookup.LATEST_PING_COLUMNS)


def recent_events(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.recent_events(events(spark, folder))


def match_vessel(spark: SparkSession, folder: str, identifier: str = DEFAULT_IDENTIFIER) -> DataFrame:
    return lookup.match_vessel(pings(spark, folder), identifier).select(*lookup.LOOKUP_PING_COLUMNS)


def vessel_lookup(spark: SparkSession, folder: str, identifier: str = DEFAULT_IDENTIFIER) -> DataFrame:
    p = pings(spark, folder)
    return lookup.vessel_lookup(p, D.detect_events(p), identifier)


def daily_port_calls(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.daily_port_calls(events(spark, folder))


def region_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.region_event_counts(events(spark, folder))


def deviation_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.deviation_hotspots(events(spark, folder))


def fleet_activity_mix(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.fleet_activity_mix(vessel_context(spark, folder))


def hourly_fleet_size(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.hourly_fleet_size(pings(spark, folder))


def approx_vessels_per_region_day(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.approx_vessels_per_region_day(pings(spark, folder))


def approx_speed_quantiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.approx_speed_quantiles_by_region(pings(spark, folder))


def detect_proximity(spark: SparkSession, folder: str, max_nm: float = 0.5) -> DataFrame:
    return proximity.detect_proximity(pings(spark, folder), max_nm)


def hourly_positions(spark: SparkSession, folder: str) -> DataFrame:
    return history.hourly_positions(pings(spark, folder))


def destination_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.destination_history(pings(spark, folder))


def port_stays(spark: SparkSession, folder: str) -> DataFrame:
    return history.port_stays(pings(spark, folder))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.reporting_gaps(pings(spark, folder))


def implausible_jumps(spark: SparkSession, folder: str) -> DataFrame:
    return history.implausible_jumps(pings(spark, folder))


def daily_sailing_log(spark: SparkSession, folder: str) -> DataFrame:
    return history.daily_sailing_log(pings(spark, folder))


def area_visits(spark: SparkSession, folder: str) -> DataFrame:
    return history.area_visits(pings(spark, folder), read_table(spark, folder, "sea_areas"))
