"""Values before and after each row, found in one pass."""

from compare import spark_rows
from pyspark.sql import functions as F
from test_stored_tracks import exchanges
from wakeline.operators.sequence import with_adjacent, with_neighbours


def test_neighbours_equal_two_passes_and_shuffle_half_as_often(spark):
    rows = spark.range(300).selectExpr("id % 7 as k", "id * 37 % 1009 as t").where("k <> 3 or t < 50")
    bucket, value = F.floor(F.col("t") / 100), F.struct("t")
    twice = with_adjacent(with_adjacent(rows, "k", bucket, value, value, "a"), "k", bucket, value, value, "b", forward=True)
    once = with_neighbours(rows, "k", bucket, value, value, "a", "b")
    assert spark_rows(once) == spark_rows(twice)
    assert 2 * len(exchanges(once)) <= len(exchanges(twice))
