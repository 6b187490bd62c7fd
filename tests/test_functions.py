"""Test column expressions against equivalent calculations in plain Python."""

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, count, lit

from farelane.functions import geo, keys, numbers, timestamps
from tests.helpers import at, create_df, rows_of

# Covers pre-epoch times, the session time zone's DST gap and overlap, and the minimum and maximum dates.
EDGE_CASE_TIMESTAMPS = [
    at("1969-12-31 23:59:59.999999"),
    at("1900-01-01 00:04:59.5"),
    at("2024-03-10 02:34:56.789"),
    at("2024-11-03 01:30:00.000001"),
    at("2024-02-29 23:59:59.999999"),
    at("0001-01-01 00:00:00.25"),
    at("9999-12-31 23:59:59.999999"),
]


@pytest.fixture(scope="module")
def instants(spark):
    return create_df(spark, "ts timestamp_ntz", [(ts,) for ts in EDGE_CASE_TIMESTAMPS])


@pytest.mark.parametrize("step", [1, 60, 300])
def test_floor_time_rounds_down_regardless_of_session_time_zone(instants, step):
    floored_df = instants.select(
        timestamps.floor_time("ts", step).cast("string"), timestamps.epoch_seconds("ts")
    )
    epoch_seconds = [
        (ts - timestamps.EPOCH) // timedelta(seconds=1) for ts in EDGE_CASE_TIMESTAMPS
    ]
    expected = [
        (str(timestamps.EPOCH + timedelta(seconds=secs - secs % step)), secs)
        for secs in epoch_seconds
    ]
    assert rows_of(floored_df) == sorted(expected)


def test_timestamp_ntz_to_ltz_round_trip_is_lossless(instants):
    assert instants.filter(
        timestamps.to_timestamp_ntz(timestamps.to_timestamp_ltz("ts")) != col("ts")
    ).isEmpty()


def test_run_timestamp_is_utc_truncated_to_seconds():
    assert timestamps.run_instant("2025-01-01T03:00:00.9+03:00") == datetime(2025, 1, 1)
    assert timestamps.run_instant("2025-01-01") == datetime(2025, 1, 1)
    assert timestamps.run_instant().microsecond == 0


def test_weeks_start_on_monday_and_peak_hours_exclude_weekends(spark):
    times = [
        "2024-12-29 08:00:00",
        "2024-12-30 06:59:59",
        "2024-12-30 09:59:59",
        "2025-01-03 20:00:00",
    ]
    calendar_df = create_df(
        spark, "ts timestamp_ntz", [(at(text),) for text in times]
    ).select(
        timestamps.week_start("ts"),
        timestamps.is_weekend("ts"),
        timestamps.is_peak("ts"),
    )
    assert list(map(tuple, calendar_df.collect())) == [
        (date(2024, 12, 23), True, False),
        (date(2024, 12, 30), False, False),
        (date(2024, 12, 30), False, True),
        (date(2024, 12, 30), False, False),
    ]


@pytest.mark.parametrize(
    "decimal_type, places, digits", [(numbers.MONEY, 2, 9), (numbers.DEGREES, 6, 8)]
)
def test_decimal_cast_rounds_half_away_from_zero_despite_floating_point_error(
    spark, decimal_type, places, digits
):
    rng = random.Random(1)
    unscaled_values = [
        rng.randint(-(10**size), 10**size)
        for size in range(1, digits + 1)
        for _ in range(500)
    ]
    midpoints = [
        Decimal(10 * unscaled + 5).scaleb(-places - 1) for unscaled in unscaled_values
    ]
    values_df = create_df(
        spark, "value double", [(float(midpoint),) for midpoint in midpoints]
    )
    expected = [
        midpoint.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
        for midpoint in midpoints
    ]
    assert [
        value
        for (value,) in values_df.select(col("value").try_cast(decimal_type)).collect()
    ] == expected


def test_rounded_mean_avoids_double_rounding(spark):
    # The mean is 0.00499995, which would round up to 0.01 if first rounded to six decimal places.
    speeds_df = spark.range(100_001).selectExpr(
        "CAST(if(id < 50000, 0.01, 0) AS decimal(6,2)) AS speed_kmh"
    )
    mean = numbers.rounded_mean(
        numbers.speed_total(), count("speed_kmh"), numbers.SPEED
    )
    assert speeds_df.agg(mean).first()[0] == Decimal("0.00")


def test_correlation_with_a_constant_is_null(spark):
    points_df = create_df(
        spark,
        "x double, y double, flat double",
        [(1, 6, 0.1), (2, 4, 0.1), (3, 2, 0.1)],
    )
    actual = points_df.agg(
        numbers.correlation("x", "y"), numbers.correlation("x", "flat")
    ).first()
    assert tuple(actual) == (pytest.approx(-1), None)


def test_distance_handles_antimeridian_and_antipodal_points(spark):
    pairs_df = create_df(
        spark,
        "a double, b double, c double, d double",
        [(0, 179.5, 0, -179.5), (10, 0, -10, 180)],
    )
    actual = [
        km for (km,) in pairs_df.select(geo.distance_km("a", "b", "c", "d")).collect()
    ]
    assert actual == pytest.approx([111.19493, 20015.0868])


def test_portable_key_matches_md5_digest_prefix(spark):
    key = spark.range(1).select(keys.portable_key(lit("7#-2208988800"))).first()[0]
    assert key == int(hashlib.md5(b"7#-2208988800").hexdigest()[:15], 16)
