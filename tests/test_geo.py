"""Distance and speed: the reference's own cases, boundaries and laws."""

import pytest
from pyspark.sql import functions as F

from helpers import LON, NYC
from tripwire.functions.geo import haversine_km, travel_speed_kmh


def _distance(spark, a, b):
    row = spark.range(1).select(haversine_km(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1])).alias("d")).first()
    return row["d"]


def _speed(spark, a, b, gap_ms, min_distance_km=0.0):
    d = haversine_km(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1]))
    s = travel_speed_kmh(d, F.lit(gap_ms).cast("bigint"), F.lit(True), 1200.0, min_distance_km)
    return spark.range(1).select(s.alias("s")).first()["s"]


def test_known_distance(spark):
    assert _distance(spark, NYC, LON) == pytest.approx(5587.0145, abs=1e-3)


def test_zero_distance(spark):
    assert _distance(spark, (10.0, 10.0), (10.0, 10.0)) < 0.001


def test_antipodes_and_antimeridian(spark):
    assert _distance(spark, (0.0, 0.0), (0.0, 180.0)) == pytest.approx(20015.1144, abs=1e-3)
    assert _distance(spark, (0.0, 179.5), (0.0, -179.5)) == pytest.approx(111.1951, abs=1e-3)


def test_symmetric(spark):
    pairs = [((12.5, -3.25), (-45.0, 170.0)), ((89.9, 0.0), (-89.9, 179.9)), (NYC, LON)]
    for a, b in pairs:
        assert _distance(spark, a, b) == pytest.approx(_distance(spark, b, a), abs=1e-9)


def test_null_point_gives_null_distance(spark):
    row = spark.range(1).select(
        haversine_km(F.lit(None).cast("double"), F.lit(None).cast("double"), F.lit(1.0), F.lit(2.0)).alias("d")
    ).first()
    assert row["d"] is None


def test_impossible_speed(spark):
    speed = _speed(spark, NYC, LON, 1_800_000)
    assert speed == pytest.approx(11174.03, abs=0.01)
    assert speed > 10000


def test_believable_speed(spark):
    speed = _speed(spark, (34.0, -118.0), (34.8983, -118.0), 3_600_000)
    assert 90 < speed < 110


def test_near_simultaneous_hits_guard(spark):
    # 14 m in 10 ms: the guard reports twice the limit whatever the distance
    assert _speed(spark, (34.0, -118.0), (34.0001, -118.0001), 10) == 2400.0


def test_near_simultaneous_passes_with_min_distance(spark):
    assert _speed(spark, (34.0, -118.0), (34.0001, -118.0001), 10, min_distance_km=0.1) == 0.0
    assert _speed(spark, NYC, LON, 10, min_distance_km=0.1) == 2400.0


def test_guard_boundary(spark):
    assert _speed(spark, LON, LON, 359) == 2400.0
    assert _speed(spark, LON, LON, 360) == 0.0
    assert _speed(spark, LON, LON, -5) == 2400.0
