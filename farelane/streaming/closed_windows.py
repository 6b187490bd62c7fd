"""Append-only five-minute movement windows, emitted after a fixed watermark delay.

The watermark identifies late events correctly only if they are processed in broker arrival order, but backlog
files are unordered. Input is therefore bucketed into slices by ``received_at``, and the windowing query processes
the slices in order. Its state covers one slice plus the watermark delay, never the whole backlog.
"""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, percentile_approx, size, window
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.timestamps import (
    DAY,
    to_timestamp_ltz,
    to_timestamp_ntz,
    day_of,
    epoch_seconds,
)
from farelane.operators.survivors import deduplicate_by_key
from farelane.plans.facts.movement import WINDOW_KEY, WINDOW_MINUTES, window_measures
from farelane.plans.warehouse import WINDOW_MEASURES_SCHEMA, Warehouse
from farelane.sources.files import Location
from farelane.sources.schemas import create_empty_df
from farelane.sources.tables import TableSpec
from farelane.streaming.runner import monitor_query, start_file_sink, start_stream

log = logging.getLogger(__name__)

CLOSED_WINDOWS = TableSpec(
    "closed_movement_windows",
    f"""vehicle_id bigint, route_number string, window_start timestamp_ntz, {WINDOW_MEASURES_SCHEMA},
        service_date date""",
    key=WINDOW_KEY,
    partition_by="service_date",
)
# Each slice is bounded by an event count and by a fixed 14-day interval.
SLICE_EVENTS = 50_000_000
SLICE_SECONDS = 14 * DAY

_EVENT_SCHEMA = """event_id string, vehicle_id bigint, route_number string, event_time timestamp_ntz,
    speed_kmh decimal(6,2), passengers_estimated int, received_at timestamp_ntz"""
_PENDING_EVENTS = TableSpec(
    "closed_windows_waiting",
    f"{_EVENT_SCHEMA}, slice bigint",
    key=(),
    partition_by="slice",
)
_STREAM_INPUT_FOLDER = "closed_windows_fed"


def start_closed_windows(
    copies: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    lateness: str = "10 minutes",
) -> StreamingQuery:
    """Emit each window once event time is ``lateness`` past its end, then evict it and its event IDs from state.

    Events for a closed window are dropped; ``read_late_event_count`` returns how many. Events timestamped after
    their arrival are ignored, since one fast device clock could otherwise close all vehicles' windows hours early.
    """
    pending = warehouse.batches(_PENDING_EVENTS)
    input_dir = warehouse.root / _STREAM_INPUT_FOLDER

    def process_available_slices() -> None:
        events = (
            warehouse.spark.readStream.schema(_EVENT_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(input_dir.uri)
        )
        report = monitor_query(
            start_file_sink(
                _aggregate_closed_windows(events, lateness), warehouse, CLOSED_WINDOWS
            )
        )
        _late_count_location(warehouse).write_lines(
            [str(read_late_event_count(warehouse) + report.late_rows)]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if pending.folder(batch_id).exists() and input_dir.exists():
            process_available_slices()
        pending.write(_with_arrival_bucket(batch_df), batch_id)
        slice_names = [
            name
            for name in pending.folder(batch_id).names()
            if name.startswith("slice=")
        ]
        for name in sorted(
            slice_names, key=lambda name: int(name.removeprefix("slice="))
        ):
            (pending.folder(batch_id) / name).move_to(
                input_dir / f"batch={batch_id}" / name
            )
            process_available_slices()
        log.info(
            "%d events have been dropped as late so far",
            read_late_event_count(warehouse),
        )

    return start_stream(
        copies.filter("event_time <= received_at"),
        warehouse,
        _PENDING_EVENTS.name,
        process_batch,
        every,
    )


def read_closed_windows(warehouse: Warehouse) -> DataFrame:
    """Read the windows emitted so far."""
    folder = warehouse.root / CLOSED_WINDOWS.name
    schema = CLOSED_WINDOWS.schema
    if not folder.exists():
        return create_empty_df(warehouse.spark, schema)
    return warehouse.spark.read.schema(schema).parquet(folder.uri)


def read_late_event_count(warehouse: Warehouse) -> int:
    """Return the number of late events dropped by the watermark, as reported by Spark."""
    return sum(map(int, _late_count_location(warehouse).read_lines()))


def _late_count_location(warehouse: Warehouse) -> Location:
    return warehouse.root / CLOSED_WINDOWS.name / "_late_events"


def _with_arrival_bucket(events: DataFrame) -> DataFrame:
    """Add a ``slice`` ID that is non-decreasing in ``received_at``."""
    arrival_seconds = epoch_seconds("received_at")
    num_slices = math.ceil(events.count() / SLICE_EVENTS)
    slice_id = floor(arrival_seconds / SLICE_SECONDS)
    if quantiles := [i / num_slices for i in range(1, num_slices)]:
        boundaries = events.agg(
            percentile_approx(arrival_seconds, quantiles, 100 * num_slices)
        ).first()[0]
        slice_id += size(
            F.filter(lit(boundaries), lambda boundary: boundary < arrival_seconds)
        )
    return events.withColumn("slice", slice_id)


def _aggregate_closed_windows(events: DataFrame, lateness: str) -> DataFrame:
    group_cols = ["vehicle_id", "route_number", "window"]
    metric_cols = ["speed_kmh", "passengers_estimated"]
    windowed = (
        events.withColumn("clock", to_timestamp_ltz("event_time"))
        .withWatermark("clock", lateness)
        .withColumn("window", window("clock", f"{WINDOW_MINUTES} minutes"))
        .select(*group_cols, "event_id", "received_at", *metric_cols)
    )
    # Unlike dropDuplicates, an aggregation combines the duplicates of a hot key before the shuffle.
    deduped = deduplicate_by_key(
        windowed, [*group_cols, "event_id"], ["received_at", *metric_cols]
    )
    closed = (
        deduped.groupBy(*group_cols)
        .agg(*window_measures())
        .withColumn("window_start", to_timestamp_ntz("window.start"))
    )
    return closed.withColumn("service_date", day_of("window_start"))
