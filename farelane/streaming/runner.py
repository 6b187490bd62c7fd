"""Helpers to start and monitor streaming queries that write micro-batches to a warehouse."""

import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelane.operators.joins import union_all
from farelane.operators.survivors import deduplicate_by_key
from farelane.plans.warehouse import Warehouse
from farelane.sources.scratch import materialize, is_local_mode, scratch_scope
from farelane.sources.tables import TableSpec

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# State grows with key cardinality, so use RocksDB to keep it on executor disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 5
_start_lock = threading.Lock()


@dataclass
class StreamReport:
    """Metrics for a single run of a stream."""

    batches: int = 0
    input_rows: int = 0
    late_rows: int = 0


@contextmanager
def _temporary_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies the session config at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition gets its own state store, and the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _start_query(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_state_defaults(warehouse.spark):
        return writer.start(
            checkpointLocation=f"{warehouse.location}/_checkpoints/{name}"
        )


def start_file_sink(
    rows: DataFrame, warehouse: Warehouse, spec: TableSpec
) -> StreamingQuery:
    """Append all available rows to a plain Parquet directory with exactly-once semantics."""
    writer = (
        spec.conform(rows).writeStream.format("parquet").partitionBy(spec.partition_by)
    )
    return _start_query(
        writer.option("path", (warehouse.root / spec.name).uri),
        warehouse,
        spec.name,
        None,
    )


def start_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``handler``. The ID is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            handler(batch_df, batch_id)

    return _start_query(
        rows.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        warehouse,
        name,
        trigger_interval,
    )


def start_aggregate(
    aggregate_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    trigger_interval: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a streaming aggregation that passes each micro-batch's updated or finalized rows to ``handler``.

    The rows are materialized first, so state is updated exactly once no matter how often they are read. This also
    gives the handler's joins and writes adaptive query execution, which a stateful query's own session disables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(materialize(batch_df, read_with=warehouse.spark), batch_id)

    return start_stream(
        aggregate_df, warehouse, name, process_batch, trigger_interval, output_mode
    )


def with_history(
    rows: DataFrame, key_columns: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Union each micro-batch with one ``history`` row for each of its keys. Requires update output mode.

    ``history`` is ``agg_expr`` over all rows seen for the key. Only this aggregate is kept in state, not the rows.
    """
    return union_all(rows, rows.groupBy(*key_columns).agg(agg_expr.alias("history")))


def deduplicate_across_batches(
    batch_df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row by ``order_by`` for each key not seen in earlier batches. ``history`` must be a row count.

    ``dropDuplicates`` would send all duplicates of a key to one task, whereas counts are partially aggregated
    before the shuffle. A key is new if its row count in this batch equals its cumulative count.
    """
    is_new = count_if(isnull("history")) == F.max("history")
    deduplicated_df = deduplicate_by_key(
        batch_df, key_columns, order_by, first_by="history IS NOT NULL", is_new=is_new
    )
    return deduplicated_df.filter("is_new").drop("history", "is_new")


def monitor_query(query: StreamingQuery) -> StreamReport:
    """Wait for a query to terminate, logging counts of input rows and dropped late rows. Raise if it fails."""
    report = StreamReport()
    last_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and progress.numInputRows:
                late_row_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                last_batch_id = progress.batchId
                log.info(
                    "batch %d: %d rows, %d dropped as late",
                    last_batch_id,
                    progress.numInputRows,
                    late_row_count,
                )
                report.batches += 1
                report.input_rows += progress.numInputRows
                report.late_rows += late_row_count
    return report
