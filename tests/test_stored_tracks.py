"""Detection on stored pings, and how much it shuffles and compiles (rows made up for the tests)."""

import re

from compare import spark_rows
from wakeline.operators.detect import detect_events
from wakeline.operators.tracks import with_marks
from wakeline.session import materialize
from wakeline.sources.pings import prepare_pings

SCHEMA = "MMSI string, BaseDateTime string, LAT double, LON double, SOG double, COG double"
REPORTS = [("7" if i % 3 else "8", f"2024-03-05T{10 + i // 4:02d}:{i % 4 * 15:02d}:00", 30.0 + i, -90.0, i * 7 % 5 / 2, i * 50.0 % 360) for i in range(40)]
REPORTS += [(None, "2024-03-05T10:00:00", 30.0, -90.0, 9.0, 10.0), (None, "2024-03-05T10:01:00", 30.0, -90.0, 0.1, 200.0),
            ("7", None, None, -90.0, 0.1, None), ("7", "never", 30.0, None, None, 10.0), ("7", None, 30.0, -90.0, 8.0, 300.0)]


def exchanges(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", df._jdf.queryExecution().executedPlan().toString())


def test_stored_pings_give_the_same_events(spark):
    pings = prepare_pings(spark.createDataFrame(REPORTS * 2, SCHEMA))
    stored = materialize(with_marks(pings))
    assert stored.count() == len(REPORTS)
    events = spark_rows(detect_events(pings))
    assert events and spark_rows(detect_events(stored)) == events


def test_stored_pings_are_marked_without_another_shuffle(spark):
    pings = prepare_pings(spark.createDataFrame(REPORTS, SCHEMA))
    assert len(exchanges(with_marks(pings))) == len(exchanges(pings)) == 1


def test_generated_code_is_short_enough_to_be_compiled(spark, capsys):
    # The JVM leaves methods of more than 8,000 bytes to its interpreter.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        detect_events(materialize(prepare_pings(spark.createDataFrame(REPORTS, SCHEMA)))).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
