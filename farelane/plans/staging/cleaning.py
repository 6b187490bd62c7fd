"""Clean the raw tables: cast types, drop incomplete rows and deduplicate by key.

Casts use ``try_cast``, so NaN, infinity and out-of-range values become null instead of failing the
load. Decimals are rounded half away from zero. Strings are never trimmed or case-folded; the quality
reports surface those issues. Exports hold mutable state, so the latest row is kept. Events are
immutable, so the first delivery is kept. Tie-breakers only make deduplication deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from farelane.functions.numbers import DEGREES, MONEY, SPEED
from farelane.functions.timestamps import epoch_seconds, descending_time_key
from farelane.operators.survivors import deduplicate_by_key
from farelane.sources.raw import (
    PAYMENTS,
    POSITIONS,
    RIDES,
    ROUTES,
    USERS,
    VEHICLES,
    RawTable,
)

USER_ATTRIBUTES = ("name", "email", "city", "created_at")
VEHICLE_ATTRIBUTES = ("route_id", "license_plate", "capacity")
ROUTE_ATTRIBUTES = ("route_number", "vehicle_type", "base_fare")
RIDE_ATTRIBUTES = (
    "start_time",
    "end_time",
    "user_id",
    "route_id",
    "vehicle_id",
    "fare_amount",
)
PAYMENT_ATTRIBUTES = (
    "ride_id",
    "user_id",
    "amount",
    "payment_method",
    "status",
    "created_at",
)
EVENT_ATTRIBUTES = (
    "vehicle_id",
    "route_number",
    "event_time",
    "latitude",
    "longitude",
    "speed_kmh",
    "passengers_estimated",
)
# Sort order for deduplicating events; the first row in ascending order is kept.
EVENT_PRECEDENCE = ("received_at", *EVENT_ATTRIBUTES)


def is_complete(table: RawTable) -> Column:
    """Return a predicate that is true when all of the table's required columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in table.required))


def _cast_columns(df: DataFrame, **column_types: str) -> DataFrame:
    return df.withColumns(
        {
            name: expr(f"try_cast({name} AS {dtype})")
            for name, dtype in column_types.items()
        }
    )


def _get_latest_records(
    df: DataFrame, table: RawTable, tie_breakers: Sequence[str]
) -> DataFrame:
    complete_rows = df.filter(is_complete(table))
    return deduplicate_by_key(
        complete_rows,
        table.key,
        tie_breakers,
        descending_time_key(table.arrival),
        table.required,
    )


def stage_users(raw: DataFrame) -> DataFrame:
    """Return the latest record for each user."""
    return _get_latest_records(raw, USERS, USER_ATTRIBUTES)


def stage_vehicles(raw: DataFrame) -> DataFrame:
    """Return the latest record for each vehicle."""
    return _get_latest_records(
        _cast_columns(raw, capacity="int"), VEHICLES, VEHICLE_ATTRIBUTES
    )


def stage_routes(raw: DataFrame) -> DataFrame:
    """Return one row per route in each snapshot."""
    complete_rows = _cast_columns(raw, base_fare=MONEY).filter(is_complete(ROUTES))
    return deduplicate_by_key(complete_rows, ROUTES.key, ROUTE_ATTRIBUTES)


def _with_duration(rides: DataFrame) -> DataFrame:
    if "ride_duration_sec" in rides.columns:
        duration = col("ride_duration_sec")
    else:
        duration = epoch_seconds("end_time") - epoch_seconds("start_time")
    return rides.withColumns(
        {
            "ride_duration_sec": duration.try_cast("int"),
            "is_completed": isnotnull("end_time"),
        }
    )


def stage_rides(raw: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Return the latest record for each ride, with its duration and completion flag.

    Uses ``ride_duration_sec`` if the source has that column. Otherwise the duration is end time minus
    start time in whole seconds. Previously ``staged`` rides are deduplicated together with the raw rows.
    """
    rides = _cast_columns(raw, fare_amount=MONEY)
    if staged is not None:
        rides = _with_duration(rides).unionByName(staged)
    return _with_duration(_get_latest_records(rides, RIDES, RIDE_ATTRIBUTES))


def stage_payments(raw: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Return the latest record for each payment across the raw and previously ``staged`` rows."""
    payments = _cast_columns(raw, amount=MONEY)
    if staged is not None:
        payments = payments.unionByName(staged)
    return _get_latest_records(payments, PAYMENTS, PAYMENT_ATTRIBUTES)


def flatten_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten position events, cast their readings and append ``extra_columns``."""
    return events.selectExpr(
        "event_id",
        "vehicle_id",
        "route_number",
        "event_time",
        f"try_cast(coordinates.latitude AS {DEGREES}) AS latitude",
        f"try_cast(coordinates.longitude AS {DEGREES}) AS longitude",
        f"try_cast(speed_kmh AS {SPEED}) AS speed_kmh",
        "passengers_estimated",
        "received_at",
        *extra_columns,
    )


def event_copies(raw: DataFrame) -> DataFrame:
    """Return all complete archived position events, flattened and typed, including duplicates."""
    return flatten_events(raw.filter(is_complete(POSITIONS)))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per event, keeping the one that the broker received first."""
    non_null_columns = (*POSITIONS.required, POSITIONS.arrival)
    return deduplicate_by_key(
        events, POSITIONS.key, EVENT_PRECEDENCE, filled=non_null_columns
    )


def stage_positions(raw: DataFrame) -> DataFrame:
    """Flatten, cast and deduplicate archived position events. Implausible readings are not filtered out."""
    return deduplicate_events(event_copies(raw))
