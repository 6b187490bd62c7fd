"""Test that sketch-based estimates are within tolerance of the exact values."""

import math

import pytest

from farelane.plans.marts.queries import approx_duration_quantiles
from farelane.plans.riders.activity import daily_rider_sketches, estimate_monthly_riders
from farelane.plans.riders.queries import approx_distinct_riders
from farelane.plans.telemetry.queries import approx_speed_quantiles
from tests.helpers import query_reference_rows, rows_of


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(f"{request.param}_source")


def assert_quantiles(
    actual_rows: list[tuple],
    reference_rows: list[tuple],
    quantiles: tuple,
    error: float,
) -> None:
    """Assert that each quantile estimate is within the given relative rank error.

    All rows start with two key columns. In reference rows, these are followed by the group's sorted values.
    """
    values_by_group = {(key1, key2): values for key1, key2, values in reference_rows}
    assert len(actual_rows) == len(values_by_group)
    for key1, key2, count, *estimates in actual_rows:
        values = values_by_group[key1, key2]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            min_rank = math.floor((quantile - error) * count)
            max_rank = math.ceil((quantile + error) * count)
            assert estimate in values[max(min_rank, 1) - 1 : max_rank]


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, source):
    reference_sql = """SELECT route_id_nk, isodow(start_ts) >= 6, list_sort(list(ride_duration_sec))
        FROM fact_ride WHERE ride_duration_sec IS NOT NULL GROUP BY ALL"""
    actual = rows_of(approx_duration_quantiles(spark, source))
    assert_quantiles(
        actual,
        query_reference_rows(source, reference_sql),
        (0.5, 0.9, 0.99),
        error=0.005,
    )


def test_speed_quantile_rank_error_is_within_two_percent(spark, source):
    reference_sql = """SELECT route_number, hour(event_time), list_sort(list(speed_kmh))
        FROM stg_vehicle_positions WHERE route_number IS NOT NULL AND speed_kmh > 0 GROUP BY ALL"""
    actual = rows_of(approx_speed_quantiles(spark, source))
    assert_quantiles(
        actual,
        query_reference_rows(source, reference_sql),
        (0.15, 0.5, 0.85),
        error=0.02,
    )


def test_monthly_rider_estimates_are_within_five_percent(spark, source):
    reference_sql = """SELECT route_id_nk, month, count(*), count(DISTINCT user_id_nk)
        FROM (SELECT *, date_trunc('month', start_ts)::DATE AS month FROM fact_ride)
        GROUP BY GROUPING SETS ((route_id_nk, month), (month))"""
    expected = {
        (route, month, rides): riders
        for route, month, rides, riders in query_reference_rows(source, reference_sql)
    }
    actual = {row[:3]: row[3] for row in rows_of(approx_distinct_riders(spark, source))}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_rider_sketches_stay_small_and_accurate_for_a_million_riders(spark):
    rides_df = spark.range(3_000_000).selectExpr(
        "1L AS route_id_nk",
        "DATE '2025-01-01' + int(id % 7) AS ride_date",
        "id % 1000000 AS user_id_nk",
    )
    sketches_df = daily_rider_sketches(rides_df)
    assert max(len(row.riders) for row in sketches_df.collect()) < 10_000
    assert estimate_monthly_riders(sketches_df).first().approx_riders == pytest.approx(
        1_000_000, rel=0.05
    )
