"""Live fleet monitoring for dispatchers: latest vehicle positions, activity sessions and overload alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.timestamps import MINUTE, day_of, floor_time, seconds
from farelane.operators.days import distinct_days
from farelane.operators.joins import lookup_join, semi_join, union_all
from farelane.plans.facts.movement import with_window
from farelane.plans.warehouse import Warehouse
from farelane.sources.scratch import materialize
from farelane.sources.tables import TableSpec
from farelane.streaming.runner import (
    deduplicate_across_batches,
    start_aggregate,
    start_stream,
    with_history,
)

FLEET_BOARD = TableSpec(
    "fleet_board",
    """vehicle_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, event_id string,
       route_number string, latitude decimal(9,6), longitude decimal(9,6), speed_kmh decimal(6,2),
       passengers_estimated int, license_plate string, capacity int""",
    key=("vehicle_id",),
)
# Sessions that span midnight are stored as one row per day, so a micro-batch reads only its own date partitions.
VEHICLE_SESSIONS = TableSpec(
    "vehicle_sessions",
    "vehicle_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, reports bigint, service_date date",
    key=("vehicle_id", "session_start"),
    partition_by="service_date",
)
OVERLOAD_ALERTS = TableSpec(
    "overload_alerts",
    """vehicle_id bigint, window_start timestamp_ntz, capacity int, first_overload_at timestamp_ntz,
       peak_passengers int, service_date date""",
    key=("vehicle_id", "window_start"),
    partition_by="service_date",
)

# A vehicle that is inactive for longer than this is considered out of service.
SESSION_GAP_SECONDS = 10 * MINUTE

# Sort columns for picking each vehicle's latest event, i.e. its last known position.
_RECENCY_ORDER = (
    "event_time",
    "received_at",
    "event_id",
    "route_number",
    "latitude",
    "longitude",
    "speed_kmh",
    "passengers_estimated",
)


def _read_vehicles(warehouse: Warehouse) -> DataFrame:
    return warehouse.dim_vehicle.read().selectExpr(
        "vehicle_id_nk AS vehicle_id", "license_plate", "capacity"
    )


def start_fleet_board(
    copies: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each vehicle's latest position, license plate and capacity. State holds one row per vehicle.

    Events timestamped after their arrival are ignored, so a fast device clock cannot block later updates.
    """

    def upsert_positions(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.live(FLEET_BOARD, batch_id).merge(
            lookup_join(batch_df, _read_vehicles(warehouse), ["vehicle_id"])
        )

    latest_positions = (
        copies.filter("event_time <= received_at")
        .groupBy("vehicle_id")
        .agg(F.max(struct(*_RECENCY_ORDER)).alias("latest"))
        .select("vehicle_id", "latest.*")
    )
    return start_aggregate(
        latest_positions, warehouse, FLEET_BOARD.name, upsert_positions, every
    )


def _merge_sessions(intervals: DataFrame, *group_cols: str) -> DataFrame:
    """Sessionize each group by merging intervals that are at most ``SESSION_GAP_SECONDS`` apart."""
    window_spec = Window.partitionBy(*group_cols).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("session_start") <= max_previous_end + seconds(
        SESSION_GAP_SECONDS
    )
    return (
        intervals.withColumn(
            "opens", when(is_same_session, None).otherwise(col("session_start"))
        )
        .withColumn("session_start", F.max("opens").over(window_spec))
        .groupBy(*group_cols, "session_start")
        .agg(
            F.max("session_end").alias("session_end"), F.sum("reports").alias("reports")
        )
    )


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Read all sessions, merging each multi-day session into a single row."""
    return _merge_sessions(warehouse.live(VEHICLE_SESSIONS).read(), "vehicle_id")


def start_sessions(
    copies: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize each vehicle's position reports. A late report can extend a session or merge two.

    Reports in the same ten-minute tumbling window always belong to the same session, so they are
    pre-aggregated. A task then sorts at most 144 windows per vehicle per day, regardless of event volume.
    """
    report_key = ["vehicle_id", "event_time"]
    vehicle_day_key = ["vehicle_id", "service_date"]

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        sessions = warehouse.live(VEHICLE_SESSIONS, batch_id)
        reports = deduplicate_across_batches(batch_df, report_key).withColumn(
            "service_date", day_of("event_time")
        )
        intervals = materialize(
            reports.groupBy(
                *vehicle_day_key,
                floor_time("event_time", SESSION_GAP_SECONDS).alias("slot")
            ).agg(
                F.min("event_time").alias("session_start"),
                F.max("event_time").alias("session_end"),
                count("*").alias("reports"),
            )
        )
        existing = semi_join(
            sessions.read(distinct_days(intervals, "service_date")),
            intervals,
            vehicle_day_key,
        )
        merged = materialize(
            _merge_sessions(union_all(intervals, existing), *vehicle_day_key).select(
                *existing.columns
            )
        )
        sessions.merge(merged.subtract(existing), outdated=existing.subtract(merged))

    reports_with_counts = with_history(
        copies.select(*report_key), report_key, count("*")
    )
    return start_aggregate(
        reports_with_counts, warehouse, VEHICLE_SESSIONS.name, upsert_sessions, every
    )


def _aggregate_alerts(overloads: DataFrame) -> DataFrame:
    """Aggregate overloads into alerts. Min and max are idempotent, so duplicates and replayed batches are safe."""
    return overloads.groupBy(
        *OVERLOAD_ALERTS.key, day_of("window_start").alias("service_date")
    ).agg(
        F.min("capacity").alias("capacity"),
        F.min("first_overload_at").alias("first_overload_at"),
        F.max("peak_passengers").alias("peak_passengers"),
    )


def start_overload_alerts(
    copies: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert per vehicle and five-minute window in which the passenger count exceeds capacity."""

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts = warehouse.live(OVERLOAD_ALERTS, batch_id)
        is_overload = expr("capacity > 0 AND passengers_estimated > capacity")
        overloads = with_window(
            lookup_join(
                batch_df,
                _read_vehicles(warehouse),
                ["vehicle_id"],
                "inner",
                is_overload,
            )
        )
        column_mapping = {
            "event_time": "first_overload_at",
            "passengers_estimated": "peak_passengers",
        }
        new_alerts = materialize(
            _aggregate_alerts(overloads.withColumnsRenamed(column_mapping))
        )
        existing = semi_join(
            alerts.read(distinct_days(new_alerts, "service_date")),
            new_alerts,
            OVERLOAD_ALERTS.key,
        )
        alerts.merge(_aggregate_alerts(new_alerts.unionByName(existing)))

    return start_stream(copies, warehouse, OVERLOAD_ALERTS.name, upsert_alerts, every)
