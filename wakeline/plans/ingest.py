"""Feed ingest jobs over the stored raw feeds in a folder: JSON feed files
(``ais_json_files``), radio log lines (``ais_nmea_lines``) and all feeds
combined with the CSV-style reports (``ais_pings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.session import use_utc
from wakeline.sources import directory, dispatch, json_feed, nmea
from wakeline.sources.pings import prepare_pings
from wakeline.sources.tables import read_table


def json_ping_ingest(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    parsed = json_feed.parse_json_files(read_table(spark, folder, "ais_json_files"))
    return parsed.pings.select(*json_feed.JSON_PING_COLUMNS)


def json_skipped_lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return json_feed.parse_json_files(read_table(spark, folder, "ais_json_files")).skipped


def nmea_ping_ingest(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return nmea.decode_lines(read_table(spark, folder, "ais_nmea_lines")).pings.select(*nmea.NMEA_PING_COLUMNS)


def nmea_dropped_lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return nmea.decode_lines(read_table(spark, folder, "ais_nmea_lines")).dropped


def unified_ping_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """CSV-style reports, JSON feed files and radio logs as one ping table."""
    use_utc(spark)
    csv_like = dispatch.to_common(prepare_pings(read_table(spark, folder, "ais_pings")), "csv")
    js = dispatch.to_common(json_feed.parse_json_files(read_table(spark, folder, "ais_json_files")).pings, "json")
    nm = dispatch.to_common(nmea.decode_lines(read_table(spark, folder, "ais_nmea_lines")).pings, "nmea")
    return dispatch.unify(csv_like, js, nm)


def nmea_vessel_directory(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return directory.vessel_directory(read_table(spark, folder, "ais_nmea_lines"))
