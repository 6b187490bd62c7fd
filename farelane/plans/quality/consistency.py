"""Consistency checks across cleaned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    translate,
    trim,
)

from farelane.functions.numbers import safe_divide
from farelane.operators.joins import lookup_join, union_all
from farelane.operators.ordered import OrderedGroups
from farelane.sources.scratch import materialize

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _explode_entity_ids(
    df: DataFrame, source_entity: str, entities: Sequence[str]
) -> DataFrame:
    """Emit one row per non-null ``<entity>_id`` value in a single pass, tagged with ``source_entity``."""
    id_structs = ", ".join(
        f"struct('{entity}' AS entity, string({entity}_id) AS id)"
        for entity in entities
    )
    return df.selectExpr(
        f"'{source_entity}' AS owner", f"inline(array({id_structs}))"
    ).filter("id IS NOT NULL")


def find_orphaned_foreign_keys(
    *,
    users: DataFrame,
    routes: DataFrame,
    vehicles: DataFrame,
    rides: DataFrame,
    payments: DataFrame,
    positions: DataFrame,
) -> DataFrame:
    """Find foreign keys with no parent row in staging, with the number of rows referencing each.

    Primary and foreign keys are unioned and aggregated instead of joined, so partial aggregation
    reduces hot keys before the shuffle.
    """
    entity_ids = union_all(
        _explode_entity_ids(users, "user", ["user"]),
        _explode_entity_ids(routes, "route", ["route"]),
        _explode_entity_ids(vehicles, "vehicle", ["vehicle", "route"]),
        _explode_entity_ids(rides, "ride", ["ride", "user", "route", "vehicle"]),
        _explode_entity_ids(payments, "payment", ["user", "ride"]),
        _explode_entity_ids(positions, "position", ["vehicle"]),
    )
    child_entities = ["vehicle", "ride", "payment", "position"]
    reference_counts = [
        count_if(col("owner") == child).alias(child) for child in child_entities
    ]
    return (
        entity_ids.groupBy("entity", "id")
        .agg(expr("bool_or(owner = entity) AS is_known"), *reference_counts)
        .filter("NOT is_known")
        .unpivot(["entity", "id"], child_entities, "owner", "referring_rows")
        .filter("referring_rows > 0")
        .selectExpr(
            "owner || '_' || entity AS relationship",
            "id AS missing_key",
            "referring_rows",
        )
    )


def find_duplicate_emails(dim_user: DataFrame) -> DataFrame:
    """Find email addresses shared by multiple users, ignoring surrounding spaces and ASCII case."""
    return (
        dim_user.withColumn(
            "email_key", translate(trim("email"), _UPPER_CASE, _UPPER_CASE.lower())
        )
        .filter("email_key != ''")
        .groupBy("email_key")
        .agg(
            count("*").alias("user_count"),
            count_distinct("email").alias("spellings"),
            F.min("user_id_nk").alias("first_user_id"),
            F.max("user_id_nk").alias("last_user_id"),
        )
        .filter("user_count > 1")
    )


def find_invalid_ride_times(stg_rides: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Find rides that end before they start, precede sign-up, or overlap any earlier ride by the same user."""
    rides = stg_rides.select("user_id", "start_time", "ride_id", "end_time")
    ordered = OrderedGroups.of(rides, ["user_id"], ["start_time", "ride_id"])
    signups = dim_user.selectExpr("user_id_nk AS user_id", "created_at")
    checks = {
        "ends_before_start": "end_time < start_time",
        "starts_before_signup": "start_time < created_at",
        "overlaps_earlier": "start_time < busy_until",
    }
    return (
        lookup_join(
            ordered.with_earlier_max("busy_until", col("end_time")).rows,
            signups,
            ["user_id"],
        )
        .selectExpr(
            "ride_id",
            "user_id",
            *(f"({condition}) IS TRUE AS {name}" for name, condition in checks.items()),
        )
        .filter(" OR ".join(checks))
    )


def find_vehicle_route_mismatches(
    fact_movement: DataFrame, dim_vehicle: DataFrame
) -> DataFrame:
    """Find vehicles reporting a route other than their assigned one, with the share of windows affected."""
    reported_routes = materialize(
        fact_movement.groupBy(
            "vehicle_id_nk", col("route_id_nk").alias("reported_route_id")
        ).agg(
            count("*").alias("window_count"),
            F.sum("events_count").alias("events_count"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
    )
    vehicles = (
        reported_routes.groupBy("vehicle_id_nk")
        .agg(F.sum("window_count").alias("all_windows"))
        .join(
            dim_vehicle.selectExpr("vehicle_id_nk", "route_id_nk AS assigned_route_id"),
            "vehicle_id_nk",
        )
    )
    is_mismatch = col("reported_route_id") != col("assigned_route_id")
    return lookup_join(
        reported_routes, vehicles, ["vehicle_id_nk"], "inner", is_mismatch
    ).select(
        "vehicle_id_nk",
        "reported_route_id",
        "assigned_route_id",
        "window_count",
        "events_count",
        "first_window",
        "last_window",
        safe_divide("window_count", "all_windows").alias("window_share"),
    )
