"""Distance and containment joins against brute force, and join strategy independence."""

import math
import os
from collections import defaultdict

from compare import spark_rows
from pyspark.sql import functions as F

from wakeline.operators import proximity, regions
from wakeline.plans import events as E
from wakeline.sources.tables import read_table

R = 3440.065


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def test_proximity_matches_all_pairs_per_minute(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pings = E.pings(spark, folder)
    max_nm = 600.0
    got = sorted((r.vessel_a, r.ts_a, r.vessel_b, r.ts_b) for r in proximity.detect_proximity(pings, max_nm).collect())
    by_minute = defaultdict(list)
    for r in pings.select("mmsi", "ts", "lat", "lon").collect():
        if None in (r.mmsi, r.ts, r.lat, r.lon) or not (-90 <= r.lat <= 90 and -180 <= r.lon <= 180):
            continue
        by_minute[r.ts.replace(second=0, microsecond=0)].append(r)
    want = []
    for rows in by_minute.values():
        for a in rows:
            for b in rows:
                if a.mmsi < b.mmsi and _haversine((a.lat, a.lon), (b.lat, b.lon)) <= max_nm:
                    want.append((a.mmsi, a.ts, b.mmsi, b.ts))
    assert got == sorted(want)
    assert want, "the test distance should find some pairs"


def test_area_join_same_with_and_without_broadcast(spark, data_root):
    folder = os.path.join(data_root, "odd")
    pings, areas = E.pings(spark, folder), read_table(spark, folder, "sea_areas")
    broadcast = spark_rows(regions.tag_custom_areas(pings, areas))
    shuffled = spark_rows(regions.tag_custom_areas(pings, areas, max_broadcast=0))
    coarse = spark_rows(regions.tag_custom_areas(pings, areas, cell=7.5))
    assert broadcast == shuffled == coarse


def test_pings_are_copied_to_few_cubes(spark):
    """Positions made up for the test."""
    places = spark.range(20000).select((F.rand(1) * 180 - 90).alias("lat"), (F.rand(2) * 360 - 180).alias("lon"))
    assert places.count() < proximity.in_reached_cubes(places, 0.5).count() < 4 * places.count()
