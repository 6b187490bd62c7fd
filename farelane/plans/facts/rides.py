"""Surrogate key lookups for rides: user, vehicle, start and end time, and route version."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farelane.functions.keys import time_key
from farelane.functions.timestamps import day_of, floor_time, is_valid_at
from farelane.operators.joins import lookup_join

# Column expressions that reconstruct the staged ride from a linked row.
AS_STAGED = (
    "ride_id_nk AS ride_id",
    "user_id_nk AS user_id",
    "route_id_nk AS route_id",
    "as_staged.vehicle_id",
    "as_staged.start_time",
    "as_staged.end_time",
    "fare_amount",
    "ride_duration_sec",
    "is_completed",
    "as_staged.landed_at",
)


def link_rides(
    stg_rides: DataFrame,
    dim_user: DataFrame,
    dim_route: DataFrame,
    dim_vehicle: DataFrame | None,
    *passthrough_cols: str
) -> DataFrame:
    """Map every staged ride to the fact schema, using the route version valid at its start time.

    A surrogate key is null if the dimension has no match. The vehicle key is optional, so callers that
    don't need it can pass None for ``dim_vehicle`` to skip a join. ``passthrough_cols`` are kept unchanged.
    """
    route_versions_df = dim_route.selectExpr(
        "route_id_nk AS route_id", "route_sk", "valid_from", "valid_to"
    )
    rides_df = lookup_join(
        stg_rides, route_versions_df, ["route_id"], where=is_valid_at("start_time")
    )
    if dim_vehicle is None:
        rides_df = rides_df.selectExpr("*", "bigint(NULL) AS vehicle_sk")
    else:
        vehicles_df = dim_vehicle.selectExpr(
            "vehicle_id_nk AS vehicle_id", "vehicle_sk"
        )
        rides_df = lookup_join(rides_df, vehicles_df, ["vehicle_id"])
    return lookup_join(
        rides_df, dim_user.selectExpr("user_id_nk AS user_id", "user_sk"), ["user_id"]
    ).select(
        expr("ride_id AS ride_id_nk"),
        "user_sk",
        "route_sk",
        "vehicle_sk",
        time_key("start_time").alias("start_time_sk"),
        time_key("end_time").alias("end_time_sk"),
        expr("user_id AS user_id_nk"),
        expr("route_id AS route_id_nk"),
        expr("valid_from AS route_valid_from"),
        expr("if(vehicle_sk IS NULL, NULL, vehicle_id) AS vehicle_id_nk"),
        floor_time("start_time").alias("start_ts"),
        floor_time("end_time").alias("end_ts"),
        "fare_amount",
        "ride_duration_sec",
        "is_completed",
        expr("struct(vehicle_id, start_time, end_time, landed_at) AS as_staged"),
        day_of("start_time").alias("ride_date"),
        *passthrough_cols,
    )
