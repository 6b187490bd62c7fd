"""Tests for inferring route shapes from noisy GPS traces."""

import math
import random
from datetime import timedelta

import pytest

from farelane.operators.proximity import (
    grid_cube_id,
    explode_points_to_cubes,
    explode_paths_to_cubes,
)
from farelane.plans.star import Star
from farelane.plans.telemetry.queries import route_shape_inference
from farelane.plans.telemetry.shapes import (
    CORRIDOR_KM,
    _with_nearest_waypoint,
    infer_route_shapes,
)
from tests.helpers import (
    at,
    get_executed_plan,
    create_df,
    collect_to_pandas,
    create_raw_data,
    rows_of,
)

KM_PER_DEGREE = 111.195
LENGTH_KM = 6


def corner(km: float) -> tuple[float, float]:
    return min(km, 3), max(km - 3, 0)


def ring(km: float) -> tuple[float, float]:
    radius = LENGTH_KM / math.tau
    return radius * math.sin(km / radius), radius * math.cos(km / radius)


# Route ID -> (path function returning km north and east, origin longitude, whether it is a round trip).
ROUTES = {1: (corner, 30, False), 2: (ring, 180, False), 3: (corner, -70, True)}


def generate_trace(rng: random.Random, route: int, vehicle: int) -> list[dict]:
    """Generate position events for a 24 km/h trip with 10 m of noise and outliers. Vehicle 0 ends its trip early."""
    path, longitude, is_round_trip = ROUTES[route]
    trip_km = 2 if vehicle == 0 else LENGTH_KM * (2 if is_round_trip else 1)
    events = []
    for second in range(rng.randrange(15), 150 * trip_km, 15):
        distance_km, noise_km = second / 150, 5 if rng.random() < 0.03 else 0.01
        north, east = (
            km + rng.gauss(0, noise_km)
            for km in path(min(distance_km, 2 * LENGTH_KM - distance_km))
        )
        coordinates = (
            1 + north / KM_PER_DEGREE,
            (longitude + east / KM_PER_DEGREE + 180) % 360 - 180,
        )
        event_time = at("2025-01-06 08:00") + timedelta(hours=route, seconds=second)
        id_fields = dict(
            event_id=f"{route}/{vehicle}/{second}",
            vehicle_id=vehicle,
            route_number=str(route),
        )
        events.append(
            dict(
                **id_fields,
                event_time=event_time,
                received_at=event_time,
                coordinates=coordinates,
            )
        )
    return events


# Route ID -> km ranges reported by (even, odd) vehicles on a route running 12 km due north. The cases are a
# six-minute signal gap, two overlapping partial trips in opposite directions, and stationary vehicles.
PARTIAL_ROUTE_SEGMENTS = {
    4: ([(0, 4.8), (7.2, 12)],) * 2,
    5: ([(0, 7)], [(12, 5)]),
    6: ([(3, 3)],) * 2,
}


def generate_partial_trace(rng: random.Random, route: int, vehicle: int) -> list[dict]:
    events = []
    for start_km, end_km in PARTIAL_ROUTE_SEGMENTS[route][vehicle % 2]:
        for step in range(round(abs(end_km - start_km) * 10) + 1):
            north = (
                start_km
                + math.copysign(step / 10, end_km - start_km)
                + rng.gauss(0, 0.01)
            )
            coordinates = (
                1 + north / KM_PER_DEGREE,
                50 + rng.gauss(0, 0.01) / KM_PER_DEGREE,
            )
            event_time = at("2025-01-06 08:00") + timedelta(
                hours=route, seconds=150 * start_km + 15 * step
            )
            id_fields = dict(
                event_id=f"{route}/{vehicle}/{event_time}",
                vehicle_id=vehicle,
                route_number=str(route),
            )
            events.append(
                dict(
                    **id_fields,
                    event_time=event_time,
                    received_at=event_time,
                    coordinates=coordinates,
                )
            )
    return events


@pytest.fixture(scope="module")
def shapes(spark):
    rng = random.Random(1)
    events = [
        event
        for route in ROUTES
        for vehicle in range(12)
        for event in generate_trace(rng, route, vehicle)
    ]
    events += [
        event
        for route in PARTIAL_ROUTE_SEGMENTS
        for vehicle in range(12)
        for event in generate_partial_trace(rng, route, vehicle)
    ]
    routes = [
        dict(route_id=n, route_number=str(n), snapshot_ts=at("2025-01-01"))
        for n in (*ROUTES, *PARTIAL_ROUTE_SEGMENTS)
    ]
    star = Star(
        create_raw_data(spark, vehicle_positions=events, route_snapshots=routes)
    )
    return collect_to_pandas(
        infer_route_shapes(star.stg_positions, star.dim_route)
    ).sort_values("point_no")


@pytest.mark.parametrize("route", ROUTES)
def test_inferred_shape_covers_full_path_once(shapes, route):
    (path, longitude, _), shape = ROUTES[route], shapes[shapes.route_id_nk == route]
    east = (shape.longitude - longitude + 180) % 360 - 180
    points = list(zip((shape.latitude - 1) * KM_PER_DEGREE, east * KM_PER_DEGREE))
    expected_points = [path(metres / 1000) for metres in range(0, LENGTH_KM * 1000, 5)]

    assert list(shape.point_no) == list(range(1, len(shape) + 1))
    assert (
        max(
            min(math.dist(point, expected) for expected in expected_points)
            for point in points
        )
        < 0.04
    )
    assert (
        max(
            min(math.dist(point, expected) for point in points)
            for expected in expected_points
        )
        < 0.2
    )
    assert shape.distance_km.max() == pytest.approx(LENGTH_KM, rel=0.06)


@pytest.mark.parametrize(
    ("route", "segments"), [(4, [0, 4.8, 7.2, 12]), (5, [0, 12]), (6, [3, 3])]
)
def test_inferred_shape_covers_all_segments_with_positions(shapes, route, segments):
    shape = shapes[shapes.route_id_nk == route]
    north = (shape.latitude - 1) * KM_PER_DEGREE
    segment_bounds = (
        north.groupby(shape.segment_no).agg(["min", "max"]).to_numpy().ravel()
    )
    assert sorted(segment_bounds) == pytest.approx(segments, abs=0.2)
    assert shape.distance_km.max() == pytest.approx(
        sum(segments[1::2]) - sum(segments[::2]), rel=0.06
    )
    assert shape.share_on_line.min() > 0.98


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_edge_case_traces_yield_valid_coordinates_and_unique_keys(spark, request, data):
    points = route_shape_inference(
        spark, request.getfixturevalue(f"{data}_source")
    ).collect()
    assert all(
        abs(point.latitude) <= 90 and abs(point.longitude) <= 180 for point in points
    )
    assert len({(point.route_id_nk, point.point_no) for point in points}) == len(points)


def test_explode_paths_to_cubes_deduplicates_without_shuffle(spark):
    outbound_points = [
        dict(x=step / 20 - 0.5, y=step / 30, z=-4000.0) for step in range(20)
    ]
    schema = "leg int, points array<struct<x double, y double, z double>>"
    paths_df = create_df(
        spark,
        schema,
        [(1, outbound_points), (2, outbound_points + outbound_points[::-1]), (3, [])],
    )
    path_cubes_df = explode_paths_to_cubes(paths_df, "points", 0.125, 0.25)
    point_cubes_df = explode_points_to_cubes(
        paths_df.selectExpr("leg", "inline(points)"), 0.125, 0.25
    )
    assert rows_of(path_cubes_df) == rows_of(
        point_cubes_df.select("leg", "cube").distinct()
    )
    assert "Exchange" not in get_executed_plan(path_cubes_df)


def test_finds_nearest_waypoint_without_sort_aggregate(spark):
    def create_collinear_points(id_col: str, offsets_km: list[float]):
        rows = [
            (1, point_id, km, 0.0, 0.0) for point_id, km in enumerate(offsets_km, 1)
        ]
        return create_df(
            spark, f"route_id_nk int, {id_col} int, x double, y double, z double", rows
        )

    points_df = create_collinear_points("spot", [-0.1, 0.0625, 0.1, 0.35]).withColumn(
        "cube", grid_cube_id(2 * CORRIDOR_KM)
    )
    nearest_df = _with_nearest_waypoint(
        points_df, create_collinear_points("mark", [0.0, 0.125])
    )
    assert rows_of(nearest_df, "spot", "mark") == [(1, 1), (2, 1), (3, 2)]
    assert "SortAggregate" not in get_executed_plan(nearest_df)
