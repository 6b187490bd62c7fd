"""Dimension queries over a folder of raw tables. Queries that accept a ``target`` write their tables there."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelane.functions.timestamps import MINUTE, instant
from farelane.operators.changes import compare_states
from farelane.plans.defaults import CUTOFF
from farelane.plans.dimensions import routes
from farelane.plans.dimensions.entities import upsert_dimension
from farelane.plans.dimensions.exported_keys import portable_keys, serial_keys
from farelane.plans.dimensions.instants import (
    append_instants,
    get_business_timestamps,
    unpivot_timestamps,
    build_time_dimension,
)
from farelane.plans.facts.movement import with_window
from farelane.plans.staging.cleaning import USER_ATTRIBUTES
from farelane.plans.star import Star
from farelane.plans.warehouse import Warehouse
from farelane.sources.raw import ROUTES, USERS, VEHICLES, RawData


def _get_staged_timestamps(star: Star) -> DataFrame:
    return get_business_timestamps(star.stg_users, star.stg_rides, star.stg_payments)


def dim_user(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Run a full refresh of the user dimension."""
    table = Warehouse(spark, target).dim_user
    table.replace(Star.from_folder(spark, source).dim_user)
    return table.read()


def dim_vehicle(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run a full refresh of the vehicle dimension."""
    table = Warehouse(spark, target).dim_vehicle
    table.replace(Star.from_folder(spark, source).dim_vehicle)
    return table.read()


def dim_user_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Load users that arrived by ``cutoff``, upsert later arrivals, and return each user's merge action."""
    raw = RawData.from_folder(spark, source)
    table = Warehouse(spark, target).dim_user
    table.replace(Star(raw.arrived_until(cutoff)).dim_user)
    before = table.read()
    upsert_dimension(table, Star(raw.arrived_after(cutoff)).dim_user)
    return compare_states(
        before, table.read(), ["user_id_nk"], USER_ATTRIBUTES
    ).selectExpr(
        "user_id_nk",
        "new.user_sk",
        "old.user_sk AS previous_user_sk",
        *(f"new.{name}" for name in USER_ATTRIBUTES),
        "merge_action",
    )


def dim_datetime(spark: SparkSession, source: str) -> DataFrame:
    """Build the time dimension at one-second grain from user, ride and payment timestamps."""
    return build_time_dimension(_get_staged_timestamps(Star.from_folder(spark, source)))


def dim_datetime_minute(spark: SparkSession, source: str) -> DataFrame:
    """Build the time dimension at one-minute grain, also covering position events and their window starts."""
    star = Star.from_folder(spark, source)
    telemetry = unpivot_timestamps(
        with_window(star.stg_positions), "event_time", "window_start"
    )
    return build_time_dimension(
        _get_staged_timestamps(star).unionByName(telemetry), MINUTE
    )


def dim_datetime_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Load timestamps that arrived by ``cutoff``, append the rest, and report which run added each row."""
    raw = RawData.from_folder(spark, source)
    table = Warehouse(spark, target).dim_datetime
    append_instants(table, _get_staged_timestamps(Star(raw.arrived_until(cutoff))))
    before = table.read().selectExpr("ts", "time_sk AS previous_time_sk")
    append_instants(table, _get_staged_timestamps(Star(raw)))
    return (
        table.read()
        .join(before, "ts", "left")
        .selectExpr(
            "ts",
            "if(previous_time_sk IS NULL, 2, 1) AS added_in_run",
            "time_sk",
            "previous_time_sk",
        )
    )


def dim_route(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Merge the latest route snapshot into the stored dimension, backfilling the table if it doesn't exist."""
    star = Star.from_folder(spark, source)
    warehouse = Warehouse(spark, target)
    if latest_ts := star.raw.last_arrival(ROUTES):
        is_latest = col("snapshot_ts") == instant(latest_ts)
        if not warehouse.dim_route.exists():
            warehouse.dim_route.replace(
                routes.build_route_dimension(star.stg_routes.filter(~is_latest))
            )
        routes.apply_snapshot(warehouse, star.stg_routes.filter(is_latest), latest_ts)
    return warehouse.dim_route.read()


def scd2_classify(spark: SparkSession, source: str) -> DataFrame:
    """Classify each route as new, changed, unchanged or absent in each snapshot."""
    star = Star.from_folder(spark, source)
    return routes.classify_snapshots(star.stg_routes, star.dim_route)


def scd2_from_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Build the route history from snapshots with null-safe change detection, preserving nulls."""
    return routes.build_null_safe_route_history(
        Star.from_folder(spark, source).stg_routes
    ).drop("route_sk")


def scd2_as_of(
    spark: SparkSession, source: str, as_of_ts: datetime = CUTOFF
) -> DataFrame:
    """Return the routes and fares that were valid at ``as_of_ts``."""
    return routes.get_routes_as_of(
        Star.from_folder(spark, source).dim_route, as_of_ts
    ).drop("route_sk")


def key_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Return gapless sequential keys for users and vehicles, assigned in arrival order."""
    raw = RawData.from_folder(spark, source)
    return serial_keys(raw[USERS], raw[VEHICLES])


def key_hash(spark: SparkSession, source: str) -> DataFrame:
    """Return database-portable hash keys for users, vehicles and route versions, with collision flags."""
    star = Star.from_folder(spark, source)
    return portable_keys(star.raw[USERS], star.raw[VEHICLES], star.dim_route)
