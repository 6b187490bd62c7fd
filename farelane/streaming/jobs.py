"""Registry of streaming jobs by name, with the raw tables each one reads."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelane.plans.loads.movement import relink_windows
from farelane.plans.staging.cleaning import event_copies
from farelane.plans.staging.messages import decode_messages, extract_event_records
from farelane.plans.warehouse import Warehouse
from farelane.sources.raw import (
    BYTES_PER_BATCH,
    FILES_PER_BATCH,
    MESSAGES,
    PAYMENTS,
    POSITIONS,
    RIDES,
    RawTable,
    stream_table,
)
from farelane.sources.tables import TableSpec
from farelane.sources.topic import MessageSource
from farelane.streaming import (
    closed_windows,
    corrected_windows,
    fleet,
    ingest,
    payments,
)
from farelane.streaming.runner import StreamReport, monitor_query


@dataclass(frozen=True)
class Stream:
    """A streaming job's start function, source tables and step for compacting batches into the stored tables.

    With ``sorts_backlog``, the job reads all available input at once and splits it into batches itself. With
    ``counts_rows``, it keeps a count for each row of a batch in task memory, so batches are limited by byte size.
    """

    start: Callable[..., StreamingQuery]
    follows: tuple[RawTable, ...]
    fold: Callable[[Warehouse], None] = lambda warehouse: None
    sorts_backlog: bool = False
    counts_rows: bool = False


def _make_compactor(spec: TableSpec) -> Callable[[Warehouse], None]:
    return lambda warehouse: warehouse.live(spec).fold()


STREAMS = {
    "ingest": Stream(ingest.start_ingest, (MESSAGES,)),
    "dedup": Stream(ingest.start_deduplication, (POSITIONS,), counts_rows=True),
    "closed-windows": Stream(
        closed_windows.start_closed_windows, (POSITIONS,), sorts_backlog=True
    ),
    "movement": Stream(
        corrected_windows.start_movement_load, (MESSAGES,), relink_windows
    ),
    "route-speeds": Stream(
        corrected_windows.start_route_speeds,
        (POSITIONS,),
        _make_compactor(corrected_windows.ROUTE_SPEEDS),
    ),
    "fleet-board": Stream(
        fleet.start_fleet_board, (POSITIONS,), _make_compactor(fleet.FLEET_BOARD)
    ),
    "sessions": Stream(
        fleet.start_sessions,
        (POSITIONS,),
        _make_compactor(fleet.VEHICLE_SESSIONS),
        counts_rows=True,
    ),
    "overloads": Stream(
        fleet.start_overload_alerts,
        (POSITIONS,),
        _make_compactor(fleet.OVERLOAD_ALERTS),
    ),
    "payments": Stream(
        payments.start_payment_fact, (PAYMENTS,), payments.fold_payments
    ),
    "ride-matching": Stream(
        payments.start_ride_matching,
        (RIDES, PAYMENTS),
        _make_compactor(payments.RIDE_MATCHES),
    ),
}
# Stream-owned tables to which each micro-batch appends a directory.
APPEND_ONLY_TABLES = (
    corrected_windows.ROUTE_SPEED_EVENTS,
    payments.SUCCESSFUL_PAYMENTS,
)


@dataclass(frozen=True)
class StreamSources:
    """Streaming inputs: raw table files under ``folder``, and ``messages`` from a topic.

    If ``messages`` is set, position events are decoded from the topic instead of read from the archive.
    A non-default ``files_per_batch`` also applies to streams that would otherwise limit batches by byte size.
    """

    folder: str | None = None
    messages: MessageSource | None = None
    files_per_batch: int | None = FILES_PER_BATCH

    def stream(
        self,
        spark: SparkSession,
        table: RawTable,
        read_all: bool = False,
        limit_by_size: bool = False,
    ) -> DataFrame:
        """Return a raw table as a streaming DataFrame. Position events are flattened and typed."""
        if self.messages and table == MESSAGES:
            return self.messages.stream(spark, read_all)
        if self.messages and table == POSITIONS:
            return extract_event_records(
                decode_messages(self.messages.stream(spark, read_all))
            )
        if not self.folder:
            raise ValueError(f"following {table.name} needs a folder of raw tables")
        max_bytes = (
            BYTES_PER_BATCH
            if limit_by_size and self.files_per_batch == FILES_PER_BATCH
            else None
        )
        raw_df = stream_table(
            spark,
            table,
            table.path_in(self.folder),
            None if read_all else self.files_per_batch,
            max_bytes,
        )
        return event_copies(raw_df) if table == POSITIONS else raw_df


def start(
    name: str, sources: StreamSources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream, resuming from its checkpoint if it has run on this warehouse before."""
    stream = STREAMS[name]
    input_dfs = (
        sources.stream(warehouse.spark, table, stream.sorts_backlog, stream.counts_rows)
        for table in stream.follows
    )
    return stream.start(*input_dfs, warehouse, every)


def run(
    name: str, sources: StreamSources, warehouse: Warehouse, every: str | None = None
) -> StreamReport:
    """Run a stream until it catches up or is stopped, then compact its batches into the stored tables."""
    report = monitor_query(start(name, sources, warehouse, every))
    STREAMS[name].fold(warehouse)
    return report
