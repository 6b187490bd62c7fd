"""Exact window aggregates, recomputed when a late event or an earlier duplicate of a stored event arrives.

Deduplicated events are stored in a table partitioned by day. Streaming state tracks the dates on which each
event ID occurs, so a micro-batch reads only the affected partitions instead of the full history.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.numbers import safe_divide, speed_total
from farelane.functions.timestamps import (
    MINUTE,
    day_of,
    floor_time,
    run_instant,
    seconds,
)
from farelane.operators.days import distinct_days
from farelane.operators.joins import semi_join, union_all
from farelane.plans.loads.events import EventMerge
from farelane.plans.loads.movement import apply_events
from farelane.plans.staging.cleaning import EVENT_PRECEDENCE, deduplicate_events
from farelane.plans.staging.messages import (
    filter_accepted_messages,
    decode_messages,
    rejected_messages,
)
from farelane.plans.warehouse import POSITION_EVENTS, REJECTED_MESSAGES, Warehouse
from farelane.session import run_concurrently
from farelane.sources.scratch import materialize
from farelane.sources.tables import StoredTable, TableSpec
from farelane.streaming.runner import start_aggregate, with_history

ROUTE_SPEED_EVENTS = replace(POSITION_EVENTS, name="route_speed_events")
ROUTE_SPEEDS = TableSpec(
    "route_speed_windows",
    """route_number string, window_start timestamp_ntz, events_count bigint, avg_speed_kmh double,
       max_speed_kmh decimal(6,2), service_date date""",
    key=("route_number", "window_start"),
    partition_by="service_date",
)
# Route speed windows span three five-minute panes and slide by one pane.
PANE_SECONDS = 5 * MINUTE
PANES_PER_WINDOW = 3


def _with_day_history(copies: DataFrame) -> DataFrame:
    """Add history rows to each micro-batch, listing all dates on which each event ID occurs.

    Parquet can't push down predicates on arrays, so readers filter on the ``is_history`` flag instead.
    """
    df = with_history(copies, ["event_id"], collect_set(day_of("event_time")))
    return df.withColumn("is_history", isnotnull("history"))


def _build_event_merge(
    table: StoredTable, copies: DataFrame, batch_df: DataFrame
) -> EventMerge:
    events = deduplicate_events(copies.select("event_id", *EVENT_PRECEDENCE))
    history_df = batch_df.filter("is_history AND event_id IS NOT NULL")
    affected_days = (
        distinct_days(history_df, explode("history")) if table.folders() else set()
    )
    return EventMerge.of_earliest(table, events, affected_days)


def start_movement_load(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally load the movement fact from a message stream, with the same result as the batch job."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge = _build_event_merge(
            warehouse.position_events, filter_accepted_messages(batch_df), batch_df
        )
        run_concurrently(
            warehouse.spark,
            lambda: apply_events(warehouse, merge, run_instant(), batch_id),
            lambda: warehouse.live(REJECTED_MESSAGES, batch_id).merge(
                rejected_messages(batch_df)
            ),
        )

    return start_aggregate(
        _with_day_history(decode_messages(messages)),
        warehouse,
        "movement",
        process_batch,
        every,
    )


def _assign_panes(events: DataFrame) -> DataFrame:
    valid_events = events.filter("route_number IS NOT NULL AND speed_kmh IS NOT NULL")
    return valid_events.select(
        "route_number",
        "speed_kmh",
        floor_time("event_time", PANE_SECONDS).alias("pane"),
    )


def _explode_to_windows(panes: DataFrame) -> DataFrame:
    window_starts = [
        col("pane") - seconds(offset * PANE_SECONDS)
        for offset in range(PANES_PER_WINDOW)
    ]
    return panes.withColumn("window_start", explode(array(*window_starts)))


def _aggregate_panes(readings: DataFrame) -> DataFrame:
    return readings.groupBy("route_number", "pane").agg(
        count("speed_kmh").alias("events"),
        speed_total().alias("total"),
        F.max("speed_kmh").alias("top"),
    )


def _aggregate_changed_panes(merge: EventMerge) -> DataFrame:
    """Aggregate the added events by pane. Panes with only removed events are included with a count of zero."""
    removed = (
        []
        if merge.displaced is None
        else [_assign_panes(merge.displaced).drop("speed_kmh")]
    )
    return _aggregate_panes(union_all(_assign_panes(merge.added), *removed))


def _aggregate_window_speeds(changed: DataFrame, unchanged: DataFrame) -> DataFrame:
    """Roll up both sets of pane totals into sliding windows, keeping those that contain a ``changed`` pane."""
    return (
        _explode_to_windows(
            union_all(changed.withColumn("is_changed", lit(True)), unchanged)
        )
        .groupBy(*ROUTE_SPEEDS.key)
        .agg(
            F.sum("events").alias("events_count"),
            safe_divide(F.sum("total"), F.sum("events")).alias("avg_speed_kmh"),
            F.max("top").alias("max_speed_kmh"),
            bool_or("is_changed").alias("is_changed"),
        )
        .filter("is_changed")
        .withColumn("service_date", day_of("window_start"))
    )


def start_route_speeds(
    copies: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain per-route speed aggregates over 15-minute windows that slide every five minutes."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge = _build_event_merge(
            warehouse.table(ROUTE_SPEED_EVENTS),
            batch_df.filter("NOT is_history"),
            batch_df,
        )
        if not merge.days:
            return merge.commit()
        changed = materialize(_aggregate_changed_panes(merge))
        # Re-aggregate only panes that share a window with a changed pane; near midnight they can fall on another day.
        neighbors = [
            col("pane") + seconds(n * PANE_SECONDS)
            for n in range(1 - PANES_PER_WINDOW, PANES_PER_WINDOW)
        ]
        pane_keys = changed.select(
            "route_number", explode(array(*neighbors)).alias("pane")
        )
        existing = _assign_panes(
            merge.unchanged_on(distinct_days(pane_keys, day_of("pane")))
        )
        speeds = _aggregate_window_speeds(
            changed,
            _aggregate_panes(
                semi_join(existing, pane_keys.distinct(), pane_keys.columns)
            ),
        )
        windows = warehouse.live(ROUTE_SPEEDS, batch_id)
        if merge.displaced is None:
            windows.merge(speeds)
        else:
            speeds = materialize(speeds)
            windows.merge(
                speeds.filter("events_count > 0"),
                outdated=speeds.filter("events_count = 0"),
            )
        merge.commit()

    return start_aggregate(
        _with_day_history(copies), warehouse, ROUTE_SPEEDS.name, process_batch, every
    )
