"""Tests that streams produce the same tables regardless of input order, batch boundaries or failures."""

import json
import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farelane.plans.definitions import get_sql_definition
from farelane.plans.staging.queries import stg_position_messages
from farelane.plans.warehouse import (
    FACT_PAYMENT,
    FACT_VEHICLE_MOVEMENT,
    MOVEMENT_QUARANTINE,
    Warehouse,
)
from farelane.sources.batches import BatchFolders
from farelane.sources.raw import MESSAGES
from farelane.sources.topic import MessageFolder
from farelane.streaming import (
    closed_windows,
    corrected_windows,
    fleet,
    ingest,
    payments,
    queries,
)
from farelane.streaming.jobs import StreamSources, run, start
from farelane.streaming.runner import monitor_query
from tests import awkward_data
from tests.helpers import (
    Interruption,
    assert_matches_definition,
    at,
    query_reference_pandas,
    partitions_read,
    rows_of,
    run_sql,
)

# Stream name -> table at which a failure is injected, right after its folder for the second batch is written.
FAILURE_POINTS = {
    "stream_movement_load": "fact_vehicle_movement_updates",
    "stream_payment_upsert": "streamed_payments",
    "stream_route_speed_sliding": "route_speed_windows_updates",
    "stream_ride_payment_match": "ride_payment_matches_updates",
    "stream_vehicle_sessions": "vehicle_sessions_updates",
    "stream_overload_alerts": "overload_alerts_updates",
    "stream_vehicle_latest": "fleet_board_updates",
    "stream_position_ingest": "dead_letters",
    "stream_dedup": "stg_distinct_events",
}
STREAMED_TABLES = (
    "raw_rides",
    "raw_payments",
    "vehicle_positions",
    "position_messages",
)
NUM_BATCHES = 3


def write_batch(source_dir: Path, tables: dict[str, list[dict]], batch_id: int) -> None:
    """Write a random third of each streamed table. Static tables are written in full with the first batch."""
    for name, rows in tables.items():
        if name in STREAMED_TABLES:
            rows = random.Random(3).sample(rows, len(rows))[batch_id::NUM_BATCHES]
        if name in STREAMED_TABLES or batch_id == 0:
            awkward_data.write_file(
                source_dir / f"{name}.parquet" / f"{batch_id}.parquet", name, rows
            )


@pytest.fixture(scope="module")
def replays(spark, tmp_path_factory):
    """Run each stream three times, failing the second run. Return (source, warehouse, result) futures by name."""
    tables = awkward_data.generate_raw_tables(seed=2)
    pending_failures = set()
    original_write = BatchFolders.write

    def write_and_fail(table: BatchFolders, *args, **kwargs) -> None:
        original_write(table, *args, **kwargs)
        if table.root.uri in pending_failures:
            pending_failures.remove(table.root.uri)
            raise Interruption(table.spec.name)

    def replay_stream(name: str, base_dir: Path):
        source = str(base_dir / "raw")
        target = str(base_dir / "warehouse")
        result_df = None
        for batch_id in range(NUM_BATCHES):
            write_batch(base_dir / "raw", tables, batch_id)
            expectation = nullcontext()
            if batch_id == 1:
                pending_failures.add(f"{target}/{FAILURE_POINTS[name]}")
                expectation = pytest.raises(
                    StreamingQueryException, match="Interruption"
                )
            with expectation:
                result_df = getattr(queries, name)(spark, source, target)
        return source, Warehouse(spark, target), result_df

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(BatchFolders, "write", write_and_fail)
        return {
            name: pool.submit(replay_stream, name, tmp_path_factory.mktemp(name))
            for name in FAILURE_POINTS
        }


def test_deduplication_keeps_one_intact_row_per_event(replays):
    source, _, result_df = replays["stream_dedup"].result()
    _, event_copies = run_sql(source, get_sql_definition("event_copies"))
    deduplicated_rows = rows_of(result_df)
    assert sorted(row[0] for row in deduplicated_rows) == sorted(
        {event[0] for event in event_copies}
    )
    assert set(deduplicated_rows) <= {event[:-1] for event in event_copies}


def test_streamed_facts_have_valid_keys_and_rejects_are_quarantined(replays):
    source, warehouse, _ = replays["stream_movement_load"].result()
    warehouse.validate([FACT_VEHICLE_MOVEMENT])
    quarantined_df = warehouse.movement_quarantine.read()
    assert_matches_definition(
        quarantined_df, "movement_quarantine__of_messages", source
    )
    outcomes = query_reference_pandas(source, "decoded_messages").outcome
    assert warehouse.rejected_messages.read().count() == (outcomes != "accepted").sum()

    source, warehouse, _ = replays["stream_payment_upsert"].result()
    warehouse.validate([FACT_PAYMENT])
    expected_keys = (
        query_reference_pandas(source, "fact_quarantine")
        .query("fact_name == 'fact_payment'")
        .natural_key
    )
    assert rows_of(warehouse.fact_quarantine.read(), "natural_key") == sorted(
        (key,) for key in expected_keys
    )


def test_closed_windows_apply_ten_minute_watermark_and_count_late_events(
    tmp_path, warehouse
):
    def process_batch(batch_id: str, *events: tuple[str, int, int, float]):
        """Process (event ID, event minute, received minute, speed) tuples, with minutes counted from 10:00."""
        rows = [
            dict(
                event_id=event_id,
                vehicle_id=1,
                event_time=at_minute(sent),
                received_at=at_minute(received),
                speed_kmh=kmh,
            )
            for event_id, sent, received, kmh in events
        ]
        awkward_data.write_file(
            tmp_path / "vehicle_positions.parquet" / batch_id, "vehicle_positions", rows
        )
        monitor_query(start("closed-windows", StreamSources(str(tmp_path)), warehouse))
        windows_df = closed_windows.read_closed_windows(warehouse)
        return closed_windows.read_late_event_count(warehouse), rows_of(
            windows_df, "window_start", "events_count", "avg_speed_kmh"
        )

    def at_minute(minutes: int):
        return at("2025-01-06 10:00") + timedelta(minutes=minutes)

    first_window = (at_minute(0), 2, Decimal("15.00"))
    assert process_batch(
        "1", ("a", 1, 1, 10), ("b", 13, 13, 5), ("fast clock", 180, 13, 1)
    ) == (0, [])
    assert process_batch(
        "2", ("a", 1, 14, 10), ("just in time", 4, 14, 20), ("c", 16, 16, 5)
    ) == (0, [first_window])
    assert process_batch("3", ("too late", 2, 17, 99), ("d", 25, 25, 5)) == (
        1,
        [first_window, (at_minute(10), 1, Decimal("5.00"))],
    )


def report(event_id: str, event_time: datetime) -> dict:
    return dict(
        event_id=event_id,
        vehicle_id=1,
        route_number="7",
        event_time=event_time,
        received_at=event_time,
        speed_kmh=20.0,
    )


def test_out_of_order_backlog_keeps_on_time_events_after_failure_between_slices(
    tmp_path, warehouse, monkeypatch
):
    events = [
        report(str(minute), at("2025-01-06 10:00") + timedelta(minutes=minute))
        for minute in range(131)
    ]
    events.append(
        report("late", at("2025-01-06 10:00"))
        | dict(received_at=at("2025-01-06 12:10"))
    )
    random.Random(1).shuffle(events)
    for part in range(6):
        path = tmp_path / "vehicle_positions.parquet" / str(part)
        awkward_data.write_file(path, "vehicle_positions", events[part::6])
    sources = StreamSources(str(tmp_path), files_per_batch=1)
    sink_calls = []
    start_file_sink = closed_windows.start_file_sink

    def fail_on_second_call(*args):
        sink_calls.append(args)
        if len(sink_calls) == 2:
            raise Interruption("between two slices")
        return start_file_sink(*args)

    monkeypatch.setattr(closed_windows, "SLICE_EVENTS", 50)
    monkeypatch.setattr(closed_windows, "start_file_sink", fail_on_second_call)
    with pytest.raises(StreamingQueryException, match="between two slices"):
        run("closed-windows", sources, warehouse)
    run("closed-windows", sources, warehouse)
    assert (
        rows_of(closed_windows.read_closed_windows(warehouse), "events_count")
        == [(5,)] * 24
    )
    assert len(sink_calls) == 4 and closed_windows.read_late_event_count(warehouse) == 1


@pytest.mark.parametrize(
    ("name", "spec", "consulted", "written"),
    [
        ("sessions", fleet.VEHICLE_SESSIONS, "vehicle_sessions", 1),
        ("route-speeds", corrected_windows.ROUTE_SPEEDS, "route_speed_events", 3),
        ("movement", MOVEMENT_QUARANTINE, "stg_position_events", 1),
    ],
)
def test_small_batch_writes_only_changed_rows_and_prunes_partitions(
    tmp_path, warehouse, name, spec, consulted, written
):
    def write_messages(batch_id: int, event_times: list[datetime]) -> StreamSources:
        events = [
            report(str(ts), ts)
            | dict(event_time=f"{ts.isoformat()}Z", received_at=None)
            for ts in event_times
        ]
        rows = [
            dict(message_id=n, received_at=event_times[n], payload=json.dumps(e))
            for n, e in enumerate(events)
        ]
        awkward_data.write_file(
            tmp_path / "messages" / str(batch_id), "position_messages", rows
        )
        return StreamSources(messages=MessageFolder(str(tmp_path / "messages")))

    run(
        name,
        write_messages(
            0, [datetime(2025, 1, day, hour) for day in (5, 6, 7) for hour in range(24)]
        ),
        warehouse,
    )
    folders_before = warehouse.table(spec).folders()
    with partitions_read(consulted) as scanned_partitions:
        monitor_query(
            start(name, write_messages(1, [at("2025-01-06 12:01")]), warehouse)
        )
    assert (
        scanned_partitions == {"2025-01-06"}
        and warehouse.table(spec).folders() == folders_before
    )
    assert warehouse.live(spec).updates.read().count() == written


def test_streamed_payments_are_immediately_visible_without_rewriting_fact_table(
    spark, tmp_path, warehouse
):
    tables = awkward_data.generate_raw_tables(seed=2)
    source = tmp_path / "raw"
    write_batch(source, tables, 0)
    queries.stream_payment_upsert(spark, str(source), warehouse.location)
    folders_before = warehouse.fact_payment.folders()
    write_batch(source, tables, 1)
    with partitions_read("fact_payment") as scanned_partitions:
        monitor_query(start("payments", StreamSources(str(source)), warehouse))
    assert not scanned_partitions and warehouse.fact_payment.folders() == folders_before
    assert_matches_definition(
        payments.read_current_payments(warehouse), "fact_payment", str(source)
    )


def test_long_running_stream_reads_events_from_message_source(
    spark, awkward_source, warehouse
):
    sources = StreamSources(messages=MessageFolder(MESSAGES.path_in(awkward_source)))
    query = start("dedup", sources, warehouse, every="1 second")
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    stored_df = warehouse.batches(ingest.DISTINCT_EVENTS).read().drop("service_date")
    assert rows_of(stored_df) == rows_of(stg_position_messages(spark, awkward_source))


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, awkward_source, warehouse
):
    conf_before = spark.conf.getAll
    query = start("fleet-board", StreamSources(awkward_source), warehouse)
    monitor_query(query)
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("name", ["sessions", "dedup"])
def test_backlog_of_large_files_is_processed_in_size_limited_batches(
    tmp_path, warehouse, monkeypatch, name
):
    event_times = [
        at("2025-01-06 10:00") + timedelta(minutes=6 * step) for step in range(10)
    ]
    positions_dir = tmp_path / "vehicle_positions.parquet"
    for part in range(2):
        events = [report(str(ts), ts) for ts in (event_times[0], *event_times[part::2])]
        awkward_data.write_file(positions_dir / str(part), "vehicle_positions", events)
    max_file_bytes = max(path.stat().st_size for path in positions_dir.iterdir())
    monkeypatch.setattr(
        "farelane.streaming.jobs.BYTES_PER_BATCH", max_file_bytes, raising=False
    )

    assert run(name, StreamSources(str(tmp_path)), warehouse).batches == 2
    if name == "sessions":
        assert rows_of(fleet.read_sessions(warehouse)) == [
            (1, event_times[0], event_times[-1], len(event_times))
        ]
    else:
        assert rows_of(
            warehouse.batches(ingest.DISTINCT_EVENTS).read(), "event_id"
        ) == [(str(ts),) for ts in event_times]
