"""Voyage-side jobs over the stored integrated tracks (``voyage_tracks``) and
terminal list (``terminals``) in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import trips
from wakeline.operators import voyages as V
from wakeline.session import use_utc
from wakeline.sources.tables import read_table
from wakeline.sources.staging import replace_staging_table, write_main_table


def tracks(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "voyage_tracks")


def terminals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "terminals")


def frame(spark: SparkSession, folder: str) -> DataFrame:
    return V.voyage_frame(tracks(spark, folder), terminals(spark, folder))


def latest_voyage(spark: SparkSession, folder: str) -> DataFrame:
    return V.latest_voyage(tracks(spark, folder))


def open_voyage_rows(spark: SparkSession, folder: str) -> DataFrame:
    return V.open_voyage_rows(tracks(spark, folder))


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return V.dedupe_by_key(tracks(spark, folder))


def rolling_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = V.rolling_trends(V.open_voyage_rows(tracks(spark, folder)))
    return t.select(*V.ID_COLUMNS, "speed_delta_3h", "anchorage_delta_3h", "terminal_delta_3h", "draught_delta_3h")


def adjacent_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = V.adjacent_trends(V.open_voyage_rows(tracks(spark, folder)))
    return t.select(*V.ID_COLUMNS, "speed_delta_1i", "anchorage_delta_1i", "terminal_delta_1i", "draught_delta_1i")


def trend_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = V.trend_labels(V.open_voyage_rows(tracks(spark, folder)))
    prefixes = ("speed", "anchorage", "terminal", "draught")
    return t.select(
        *V.ID_COLUMNS, *[f"{p}_delta" for p in prefixes], *[f"{p}_status" for p in prefixes]
    )


def join_terminals(spark: SparkSession, folder: str) -> DataFrame:
    rows = V.join_terminals(V.open_voyage_rows(tracks(spark, folder)), terminals(spark, folder))
    return rows.select(*V.ID_COLUMNS, "terminal_id", "terminal_type")


def operating_state(spark: SparkSession, folder: str) -> DataFrame:
    rows = V.join_terminals(V.open_voyage_rows(tracks(spark, folder)), terminals(spark, folder))
    rows = V.trend_labels(rows)
    return rows.select(*V.ID_COLUMNS, V.operating_state().alias("event_description"))


def terminal_presence(spark: SparkSession, folder: str) -> DataFrame:
    rows = V.with_vessel_position(V.open_voyage_rows(tracks(spark, folder)))
    return V.terminal_presence(rows).select(*V.ID_COLUMNS, "prev_in_terminal", "avg_terminal")


def voyage_counter(spark: SparkSession, folder: str) -> DataFrame:
    rows = V.with_vessel_position(V.open_voyage_rows(tracks(spark, folder)))
    return V.voyage_counter(V.terminal_presence(rows)).select(*V.ID_COLUMNS, "voyage_count")


def voyage_leg_type(spark: SparkSession, folder: str) -> DataFrame:
    return frame(spark, folder).select(*V.ID_COLUMNS, "voyage_count", "voyage_leg_type")


def voyage_output(spark: SparkSession, folder: str) -> DataFrame:
    return V.voyage_output(frame(spark, folder))


def voyage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return V.voyage_summary(frame(spark, folder))


def operating_state_durations(spark: SparkSession, folder: str) -> DataFrame:
    return V.state_durations(frame(spark, folder))


def terminal_usage(spark: SparkSession, folder: str) -> DataFrame:
    rows = V.join_terminals(V.open_voyage_rows(tracks(spark, folder)), terminals(spark, folder))
    return V.terminal_usage(rows)


def voyage_staging_run(spark: SparkSession, folder: str) -> DataFrame:
    """Whole voyage job: staged rows (sorted by time) written to the staging table, read back."""
    out = V.voyage_output(frame(spark, folder)).orderBy("timestamp", "ais_int_id")
    return replace_staging_table(spark, out)


def voyage_staging_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the staging table's rows with a new voyage result; returns the table read back."""
    return voyage_staging_run(spark, folder)


def voyage_staging_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the staged results into the main track table (one row per ping id)."""
    main = V.dedupe_by_key(tracks(spark, folder))
    staged = V.voyage_output(frame(spark, folder))
    merged = V.merge_staged(main, staged)
    return write_main_table(spark, merged.select(*[F.col(c) for c in main.columns]))


def terminal_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips between terminals over all voyages; stored voyage numbers play no part."""
    return trips.terminal_trips(tracks(spark, folder), terminals(spark, folder))


def terminal_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls at terminals over all voyages."""
    return trips.terminal_calls(tracks(spark, folder), terminals(spark, folder))
