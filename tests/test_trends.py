"""Trends on a dense track made up for the test: thousands of reports in each three-hour frame."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from wakeline.operators.voyages import rolling_trends


def test_dense_track(spark):
    """Speed rises by one a row and every ping has one second, so each frame of two rows or more has the trend 1."""
    start = datetime(2024, 3, 5)
    rows = spark.range(40_000).select(
        F.lit("1").alias("mmsi"), F.col("id").alias("ais_int_id"), (F.lit(start) + F.make_dt_interval(secs=F.col("id"))).alias("timestamp"),
        F.col("id").cast("double").alias("speed"), F.when(F.col("id") != 20_000, F.lit(5.0)).alias("draught"),
        (F.col("id") % 2).cast("double").alias("distance_to_anchorage"), F.lit(None).cast("double").alias("distance_to_terminal"))
    found = {r["timestamp"]: r for r in rolling_trends(rows).collect()}
    assert len(found) == 40_000
    assert found.pop(start)["speed_delta_3h"] is None
    assert {r["speed_delta_3h"] for r in found.values()} == {1.0} and {r["terminal_delta_3h"] for r in found.values()} == {None}
    unknown = [t for t, r in found.items() if r["draught_delta_3h"] is None]
    assert (min(unknown), len(unknown)) == (start + timedelta(seconds=20_000), 3 * 3600)
    assert found[start + timedelta(seconds=1)]["anchorage_delta_3h"] == 1.0
