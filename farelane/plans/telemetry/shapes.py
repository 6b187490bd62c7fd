"""Infer each route's shape from noisy GPS traces.

A point cloud shows where a route runs but has no ordering, while a single trip is ordered but carries all
of its receiver's noise. Trips are therefore used as reference paths: each grid cell is assigned to the
best-ranked trip covering it, the resulting segments are stitched together, and each waypoint is moved to the
centroid of nearby positions. This handles curves, loops, and routes that no single trip fully covers.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    floor,
    inline,
    lag,
    least,
    lit,
    row_number,
    struct,
    when,
)

from farelane.functions.geo import distance_km, is_valid_position
from farelane.functions.timestamps import HOUR, day_of, epoch_seconds, is_valid_at
from farelane.operators.joins import lookup_join, semi_join, anti_join
from farelane.operators.ordered import OrderedGroups
from farelane.operators.proximity import (
    AXES,
    grid_cube_id,
    explode_points_to_cubes,
    explode_paths_to_cubes,
    with_cartesian_coordinates,
)
from farelane.operators.survivors import deduplicate_by_key
from farelane.plans.dimensions.routes import resolve_route_number_owners
from farelane.plans.telemetry.fleet import MAX_REPORT_INTERVAL_SECONDS, MAX_SPEED_KMH
from farelane.sources.scratch import materialize

POINT_SPACING_KM = 0.15
# Positions further than this from the reference path are treated as off-route.
CORRIDOR_KM = 0.2
# Between points further apart than this, the path is unknown and a new segment starts.
GAP_KM = 0.6

_TRACE_STEP_SECONDS = 20
_APPROACH_SECONDS = 180
_COVERAGE_CELL_KM = 0.5
_POSITION_CELL_KM = 0.025
# Threshold on a trip's final-to-peak score ratio: about 1 for a one-way trip, about 0 for a round trip.
_ONE_WAY_SHARE = 0.8
_LAT_LON_EXPRS = (
    "degrees(atan2(z, hypot(x, y))) AS latitude",
    "degrees(atan2(y, x)) AS longitude",
)
_TRACE_KEY = ("route_id_nk", "vehicle_id", "day")
_TRIP_KEY = (*_TRACE_KEY, "trip")
_RANKED_TRIP_KEY = ("route_id_nk", "trip_rank")
_LEG_KEY = (*_RANKED_TRIP_KEY, "is_return")
# Added to a return leg's rank so that it sorts after all outbound legs.
_RETURN_RANK_OFFSET = 2**62
# A leg covers the grid cells within this radius.
_OVERLAP_RADIUS_KM = 0.125
# Cells below this share of a route's maximum traffic indicate a detour or a wrong route number.
_MIN_TRAFFIC_SHARE = 0.1


def _trace_window(*partition_cols: str) -> WindowSpec:
    """Return a time-ordered window. A trace has at most one row per second of its day, regardless of event volume."""
    return Window.partitionBy(*partition_cols).orderBy("second")


def _step_km(window: WindowSpec, offset: int = 1) -> Column:
    lagged_position = [
        lag(name, offset).over(window) for name in ("latitude", "longitude")
    ]
    return distance_km(*lagged_position, "latitude", "longitude")


def _is_reachable(offset: int) -> Column:
    """Check whether the vehicle could have driven between this position and the one ``offset`` rows away."""
    window = _trace_window(*_TRACE_KEY)
    elapsed = F.abs(col("second") - lag("second", offset).over(window))
    is_within_range = (
        _step_km(window, offset) <= _POSITION_CELL_KM + elapsed * MAX_SPEED_KMH / HOUR
    )
    return coalesce(
        (elapsed <= MAX_REPORT_INTERVAL_SECONDS) & is_within_range, lit(False)
    )


def _split_into_trips(positions_df: DataFrame) -> DataFrame:
    """Drop outlier positions and split each vehicle's trace into trips at reporting gaps and position jumps.

    Positions are averaged over short time buckets so that a stationary vehicle's jitter isn't counted as distance.
    """
    position_cols = ("latitude", "longitude")
    connected_df = (
        deduplicate_by_key(
            positions_df, [*_TRACE_KEY, "second"], position_cols, filled=position_cols
        )
        .withColumn("is_connected", _is_reachable(1) | _is_reachable(-1))
        .filter("is_connected")
        .withColumn("departs", ~_is_reachable(1))
        .withColumn("trip", count_if("departs").over(_trace_window(*_TRACE_KEY)))
    )
    return (
        with_cartesian_coordinates(connected_df)
        .groupBy(*_TRIP_KEY, floor(col("second") / _TRACE_STEP_SECONDS))
        .agg(F.min("second").alias("second"), *(avg(axis).alias(axis) for axis in AXES))
        .select(*_TRIP_KEY, "second", *AXES)
    )


def _score_trips(trips_df: DataFrame) -> DataFrame:
    """Score each trip by its overlap with the route's other trips before it doubles back.

    A cell's traffic is added to the running score on the first visit and subtracted if the trip returns,
    so the score peaks at the far end. Short-turn trips score low, as do vehicles reporting the wrong route
    number, which cover cells that no other trip does.
    """
    is_cell_entry = ~col("cube").eqNullSafe(lag("cube").over(_trace_window(*_TRIP_KEY)))
    visits_df = (
        trips_df.withColumn("enters", is_cell_entry)
        .groupBy(*_TRIP_KEY, "cube")
        .agg(
            expr("min(second) AS first"),
            expr("if(count_if(enters) > 1, max(second), NULL) AS again"),
        )
    )
    traffic_df = visits_df.groupBy("route_id_nk", "cube").agg(
        count("first").alias("traffic")
    )
    return (
        lookup_join(visits_df, traffic_df, ["route_id_nk", "cube"], "inner")
        .selectExpr(
            *_TRIP_KEY,
            "cube",
            "stack(2, first, traffic, again, -traffic) AS (second, gain)",
        )
        .filter("second IS NOT NULL")
        .withColumn("score", F.sum("gain").over(_trace_window(*_TRIP_KEY)))
        .groupBy(*_TRIP_KEY)
        .agg(
            F.max(struct("score", "second", "cube")).alias("peak"),
            F.sum("gain").alias("final_score"),
        )
    )


def _split_into_legs(trips_df: DataFrame) -> DataFrame:
    """Add ``trip_rank`` (lowest is a route's best) to each position and split round trips into two legs.

    Range partitioning by trip spreads a busy route across many tasks while keeping a small route's trips
    together, so their shared cells are partially aggregated before the shuffle.
    """
    cube_id = grid_cube_id(_COVERAGE_CELL_KM)
    scored_df = materialize(
        _score_trips(trips_df.withColumn("cube", cube_id)).withColumn(
            "shortfall", -col("peak.score")
        )
    )
    ordered_trips = OrderedGroups.of(
        scored_df, ["route_id_nk"], ["shortfall", *_TRIP_KEY[1:]]
    ).with_position("trip_rank")
    ranked_df = materialize(
        ordered_trips.rows.select(*_TRIP_KEY, "trip_rank", "peak", "final_score")
    )
    trip_window = Window.partitionBy(*_RANKED_TRIP_KEY)
    # The turnaround is the point furthest from the trip's position a few minutes before its score peaked.
    position = struct("second", "latitude", "longitude")
    is_before_approach = expr(f"second < peak.second - {_APPROACH_SECONDS}")
    approach_point = coalesce(
        F.max(when(is_before_approach, position)).over(trip_window),
        F.min(position).over(trip_window),
    )
    approach_distance = distance_km(
        "approach.latitude", "approach.longitude", "latitude", "longitude"
    )
    is_near_peak = expr(
        "cube = peak.cube OR second BETWEEN approach.second AND peak.second"
    )
    furthest_point = F.min(when(is_near_peak, struct(-approach_distance, "second")))
    is_one_way = col("final_score") > _ONE_WAY_SHARE * col("peak.score")
    return (
        lookup_join(trips_df, ranked_df, _TRIP_KEY, "inner")
        .repartitionByRange(*_RANKED_TRIP_KEY)
        .selectExpr("*", *_LAT_LON_EXPRS)
        .withColumn("cube", cube_id)
        .withColumn("approach", approach_point)
        .withColumn("turn", furthest_point.over(trip_window))
        .withColumn("is_return", ~is_one_way & expr("second > turn.second"))
    )


def _resample_waypoints(legs_df: DataFrame) -> DataFrame:
    """Return each leg's ``rank`` and evenly spaced, numbered waypoints (``marks``) in Earth-centred coordinates.

    The array size is bounded by the distance a vehicle can drive in one day.
    """
    leg_window = _trace_window(*_LEG_KEY)
    steps_df = (
        legs_df.withColumns(
            {f"from_{axis}": lag(axis).over(leg_window) for axis in AXES}
        )
        .withColumn("length", _step_km(leg_window) / POINT_SPACING_KM)
        .withColumn("reached", F.sum("length").over(leg_window))
        .filter("length > 0 AND ceil(reached - length) <= reached")
        .withColumn(
            "mark", explode(expr("sequence(ceil(reached - length), floor(reached))"))
        )
    )
    interpolation_exprs = [
        f"{axis} - ({axis} - from_{axis}) * (reached - mark) / length AS {axis}"
        for axis in AXES
    ]
    return (
        steps_df.selectExpr(
            *_LEG_KEY, f"struct(mark, {', '.join(interpolation_exprs)}) AS point"
        )
        .groupBy(*_LEG_KEY)
        .agg(collect_list("point").alias("marks"))
        .selectExpr(
            "route_id_nk",
            f"trip_rank + if(is_return, {_RETURN_RANK_OFFSET}, 0) AS rank",
            "marks",
        )
    )


def _select_segments(legs_df: DataFrame) -> DataFrame:
    """Select runs of waypoints from the best-ranked leg in each well-travelled cell, padded by one at each end.

    Legs that rank first in none of those cells are filtered out early to avoid shuffling their waypoints.
    """
    coverage_df = (
        explode_paths_to_cubes(
            legs_df, "marks", _OVERLAP_RADIUS_KM, 2 * _OVERLAP_RADIUS_KM
        )
        .groupBy("route_id_nk", "cube")
        .agg(F.min("rank").alias("owner"), count("*").alias("traffic"))
    )
    coverage_df = materialize(coverage_df, dense=True)
    route_stats_df = coverage_df.groupBy("route_id_nk").agg(
        F.max("traffic").alias("heaviest"), F.min("owner").alias("best")
    )
    route_cells_df = lookup_join(
        coverage_df, route_stats_df, ["route_id_nk"], "inner"
    ).filter(
        expr("owner = best") | (col("traffic") >= _MIN_TRAFFIC_SHARE * col("heaviest"))
    )
    leg_keys_df = materialize(
        route_cells_df.selectExpr("route_id_nk", "owner AS rank").distinct()
    )
    waypoints_df = semi_join(legs_df, leg_keys_df, leg_keys_df.columns).select(
        *leg_keys_df.columns, inline("marks")
    )
    leg_window = Window.partitionBy("route_id_nk", "rank").orderBy("mark")
    return (
        lookup_join(
            waypoints_df.withColumn("cube", grid_cube_id(2 * _OVERLAP_RADIUS_KM)),
            route_cells_df,
            ["route_id_nk", "cube"],
        )
        .withColumn(
            "is_guide",
            F.max(expr("rank <=> owner")).over(leg_window.rowsBetween(-1, 1)),
        )
        .filter("is_guide")
        .withColumn(
            "piece",
            struct(
                "rank", (col("mark") - dense_rank().over(leg_window)).alias("skipped")
            ),
        )
        .select("route_id_nk", "piece", "mark", *AXES)
    )


def _stitch_segments(segments_df: DataFrame) -> DataFrame:
    """Renumber each route's waypoints, placing other segments before or after the best one, nearer end first."""

    def squared_distance(endpoint: str, main_endpoint: str) -> Column:
        return expr(
            " + ".join(
                f"pow({endpoint}.{axis} - main.{main_endpoint}.{axis}, 2)"
                for axis in AXES
            )
        )

    route_window = Window.partitionBy("route_id_nk")
    segment_window = Window.partitionBy("route_id_nk", "piece")
    point = struct("mark", *AXES)
    with_endpoints_df = segments_df.withColumns(
        {
            "head": F.min(point).over(segment_window),
            "tail": F.max(point).over(segment_window),
        }
    )
    with_endpoints_df = with_endpoints_df.withColumn(
        "main", F.min(struct("piece", "head", "tail")).over(route_window)
    )
    head_dist_sq, tail_dist_sq = (
        least(squared_distance("head", endpoint), squared_distance("tail", endpoint))
        for endpoint in ("head", "tail")
    )
    is_main = expr("piece = main.piece")
    segment_order = (
        when(is_main, 0)
        .when(head_dist_sq < tail_dist_sq, -1 - head_dist_sq)
        .otherwise(1 + tail_dist_sq)
    )
    is_forward = when(
        head_dist_sq < tail_dist_sq, squared_distance("tail", "head") == head_dist_sq
    ).otherwise(squared_distance("head", "tail") == tail_dist_sq)
    waypoint_order = when(is_main | is_forward, col("mark")).otherwise(-col("mark"))
    return with_endpoints_df.select(
        "route_id_nk",
        row_number()
        .over(route_window.orderBy(segment_order, "piece", waypoint_order))
        .alias("mark"),
        *AXES,
    )


def _with_nearest_waypoint(
    centroids_df: DataFrame, waypoints_df: DataFrame
) -> DataFrame:
    """Keep centroids within their route's corridor and add the nearest waypoint, breaking ties by lowest ``mark``.

    A cell's candidate waypoints come from the few legs selected there. They are joined as a single array
    and searched in place, which avoids exploding and sorting centroid-waypoint pairs.
    """
    candidates_df = (
        explode_points_to_cubes(waypoints_df, CORRIDOR_KM, 2 * CORRIDOR_KM)
        .groupBy("route_id_nk", "cube")
        .agg(collect_list(struct("mark", *AXES)).alias("marks"))
    )
    squared_km = " + ".join(f"pow({axis} - near.{axis}, 2)" for axis in AXES)
    nearest_expr = f"array_min(transform(marks, near -> struct({squared_km} AS squared_km, near.mark AS mark)))"
    # The generator blocks predicate pushdown. Without it, the filter below would evaluate the search again.
    return (
        lookup_join(centroids_df, candidates_df, ["route_id_nk", "cube"], "inner")
        .selectExpr(*centroids_df.columns, f"inline(array({nearest_expr}))")
        .filter(col("squared_km") <= CORRIDOR_KM**2)
    )


def _recentre_waypoints(waypoints_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Move each waypoint to the centroid of its nearest positions, dropping waypoints that have none.

    A route with no vehicle movement gets a single waypoint, in the cell with the most positions.
    """
    centroids_df = materialize(
        with_cartesian_coordinates(positions_df)
        .groupBy("route_id_nk", grid_cube_id(_POSITION_CELL_KM).alias("spot"))
        .agg(count("*").alias("fixes"), *(avg(axis).alias(axis) for axis in AXES))
        .withColumn("cube", grid_cube_id(2 * CORRIDOR_KM)),
        dense=True,
    )
    stationary_df = anti_join(
        centroids_df, waypoints_df.filter("mark = 1"), ["route_id_nk"]
    )
    densest_cells_df = deduplicate_by_key(
        stationary_df, ["route_id_nk"], ["spot"], first_by="-fixes"
    )
    waypoints_df = waypoints_df.unionByName(
        densest_cells_df.selectExpr("route_id_nk", "1 AS mark", *AXES)
    )
    return (
        _with_nearest_waypoint(centroids_df, waypoints_df)
        .groupBy("route_id_nk", "mark")
        .agg(
            F.sum("fixes").alias("fixes"),
            *(F.sum(col(axis) * col("fixes")).alias(axis) for axis in AXES),
        )
    )


def infer_route_shapes(events_df: DataFrame, dim_route_df: DataFrame) -> DataFrame:
    """Return each route's ordered shape points with their cumulative distance and GPS fix count.

    Events are matched to the route that held their route number at event time, and every route with a position
    gets at least one point. Shapes are split into segments at gaps in coverage; gaps add no distance.
    ``share_on_line`` is the share of the route's positions that lie within the corridor of its points.
    """
    is_owned_at_event_time = is_valid_at("event_time", "owned_from", "owned_to")
    route_lookup_df = materialize(
        resolve_route_number_owners(dim_route_df).select(
            "route_number", "route_id_nk", "owned_from", "owned_to"
        )
    )
    positions_df = materialize(
        lookup_join(
            events_df.filter(is_valid_position()),
            route_lookup_df,
            ["route_number"],
            "inner",
            is_owned_at_event_time,
        ).select(
            "route_id_nk",
            "vehicle_id",
            day_of("event_time").alias("day"),
            epoch_seconds("event_time").alias("second"),
            "latitude",
            "longitude",
        ),
        dense=True,
    )
    legs_df = materialize(
        _resample_waypoints(
            _split_into_legs(materialize(_split_into_trips(positions_df), dense=True))
        ),
        dense=True,
    )
    points_df = _recentre_waypoints(
        materialize(_stitch_segments(_select_segments(legs_df))), positions_df
    ).selectExpr("*", *_LAT_LON_EXPRS)
    route_window = Window.partitionBy("route_id_nk")
    ordered_window = route_window.orderBy("mark")
    is_gap = col("step_km") > GAP_KM
    return (
        lookup_join(
            points_df,
            positions_df.groupBy("route_id_nk").count(),
            ["route_id_nk"],
            "inner",
        )
        .withColumn("step_km", coalesce(_step_km(ordered_window), lit(0.0)))
        .select(
            "route_id_nk",
            (count_if(is_gap).over(ordered_window) + 1).cast("int").alias("segment_no"),
            row_number().over(ordered_window).alias("point_no"),
            *(F.round(name, 6).alias(name) for name in ("latitude", "longitude")),
            F.round(
                F.sum(when(is_gap, 0).otherwise(col("step_km"))).over(ordered_window), 3
            ).alias("distance_km"),
            "fixes",
            (F.sum("fixes").over(route_window) / col("count")).alias("share_on_line"),
        )
    )
