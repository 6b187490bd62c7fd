"""Proximity search on geographic points using a 3D grid index to avoid pairwise comparison."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, struct

from farelane.functions.geo import to_cartesian_km, distance_km
from farelane.operators.joins import lookup_join
from farelane.sources.scratch import materialize

AXES = ("x", "y", "z")

# Bits per axis when packing three cube indices into one bigint. Supports cubes down to seven metres.
_AXIS_BITS = 21
# Search cube side as a multiple of the radius. At this size a search probes two cubes on average.
_SEARCH_CUBE_RADII = 8


def with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Add Earth-centred ``x``, ``y`` and ``z`` in kilometres, derived from ``latitude`` and ``longitude``."""
    return points.withColumns(dict(zip(AXES, to_cartesian_km("latitude", "longitude"))))


def _cube_id_sql(indices: Sequence[str]) -> str:
    return " + ".join(
        f"shiftleft({index}, {n * _AXIS_BITS})" for n, index in enumerate(indices)
    )


def _index_range_sql(coordinate: str, radius_km: float, side_km: float) -> str:
    low, high = (
        f"floor(({coordinate} {sign} {radius_km}D) / {side_km}D)" for sign in "-+"
    )
    return f"sequence({low}, {high})"


def grid_cube_id(side_km: float) -> Column:
    """Return the id of the grid cube containing a point's ``x``, ``y`` and ``z`` coordinates."""
    return expr(_cube_id_sql([f"floor({axis} / {side_km}D)" for axis in AXES]))


def explode_points_to_cubes(
    points: DataFrame, radius_km: float, side_km: float
) -> DataFrame:
    """Explode each point into one row per ``cube`` within ``radius_km`` of it along every axis."""
    indices = [f"_index_{axis}" for axis in AXES]
    for index, axis in zip(indices, AXES):
        points = points.withColumn(
            index, expr(f"explode({_index_range_sql(axis, radius_km, side_km)})")
        )
    return points.withColumn("cube", expr(_cube_id_sql(indices))).drop(*indices)


def explode_paths_to_cubes(
    paths: DataFrame, points_col: str, radius_km: float, side_km: float
) -> DataFrame:
    """Explode each path into one row per distinct ``cube`` near any point in the array ``points_col``."""
    indices = [f"_index_{axis}" for axis in AXES]
    cubes_sql = f"array({_cube_id_sql(indices)})"
    for index, axis in zip(indices, AXES):
        range_sql = _index_range_sql(f"_point.{axis}", radius_km, side_km)
        cubes_sql = f"flatten(transform({range_sql}, {index} -> {cubes_sql}))"
    distinct_cubes = expr(
        f"array_distinct(flatten(transform(`{points_col}`, _point -> {cubes_sql})))"
    )
    return paths.withColumn("cube", explode(distinct_cubes)).drop(points_col)


def count_points_with_neighbours(
    points: DataFrame, group_cols: Sequence[str], radius_km: float
) -> DataFrame:
    """Count all ``points`` and those with a same-group neighbour within ``radius_km`` (``neighboured``).

    The input must have ``group_cols``, ``latitude`` and ``longitude``. The result contains partial
    counts, with several rows per group, which the caller sums to the required grain.

    Points in the same cube are neighbours if its diagonal is at most the radius, so dense cubes only
    need a count. Distances are computed only for points that are alone in their cube. The number of
    those near any other point is bounded, so the comparison count is linear in the input size.
    """
    position_cols = ("latitude", "longitude")
    materialized = materialize(
        points.select(
            *group_cols, *(col(name).cast("double") for name in position_cols)
        )
    )
    indexed = with_cartesian_coordinates(materialized).withColumn(
        "home", grid_cube_id(0.999 * radius_km / math.sqrt(3))
    )
    cube_counts = indexed.groupBy(*group_cols, "home").agg(
        count("*").alias("points"), *(F.min(name).alias(name) for name in position_cols)
    )

    search_side_km = _SEARCH_CUBE_RADII * radius_km
    probes = explode_points_to_cubes(
        with_cartesian_coordinates(cube_counts.filter("points = 1")),
        radius_km,
        search_side_km,
    )
    candidates = indexed.select(
        *group_cols,
        grid_cube_id(search_side_km).alias("cube"),
        struct("home", *position_cols).alias("other"),
    )
    is_within_radius = (
        distance_km(*position_cols, "other.latitude", "other.longitude") <= radius_km
    )
    matches = lookup_join(
        probes,
        candidates,
        [*group_cols, "cube"],
        "inner",
        expr("home != other.home") & is_within_radius,
    )

    same_cube_counts = cube_counts.selectExpr(
        *group_cols, "points", "if(points > 1, points, 0) AS neighboured"
    )
    return same_cube_counts.union(
        matches.select(*group_cols, "home").distinct().selectExpr(*group_cols, "0", "1")
    )
