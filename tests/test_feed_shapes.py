"""Feed texts, staging tables and prepared pings in shapes written by hand (all made up for the tests)."""

from pyspark.sql import functions as F

from wakeline.operators.lookup import match_vessel
from wakeline.sources.pings import prepare_pings


def test_prepared_pings_stay_the_same(spark):
    raw = spark.createDataFrame([("1", "2024-03-05T01:02:03", 1.0, 2.0, 3.0, "x"), ("1", "bad", 1.0, 2.0, None, None)],
                                "MMSI string, BaseDateTime string, LAT double, LON double, SOG double, other string")
    once = prepare_pings(raw)
    twice = prepare_pings(once)
    assert twice.columns == once.columns
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))
    assert twice.schema["lat"].metadata == {"header": "LAT"}


def test_empty_identifier_matches_no_id(spark):
    rows = spark.createDataFrame([("", "ANNA"), ("5", "BEA")], "mmsi string, vessel_name string")
    assert match_vessel(rows, " ").count() == 2
    assert match_vessel(rows, "5").select(F.first("vessel_name")).first()[0] == "BEA"
