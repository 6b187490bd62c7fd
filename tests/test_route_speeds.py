"""Tests that the route speed stream aggregates a batch once and retracts events superseded by earlier duplicates."""

from farelane.streaming.corrected_windows import ROUTE_SPEEDS
from farelane.streaming.jobs import StreamSources, run
from tests import awkward_data
from tests.helpers import at, rows_of, count_rows_read


def event(
    event_id: str | None,
    event_time: str,
    speed_kmh: float | None,
    received="2025-01-08",
    route: str | None = "7",
) -> dict:
    """Create a synthetic vehicle position event."""
    timestamps = dict(event_time=at(event_time), received_at=at(received))
    return dict(
        event_id=event_id,
        vehicle_id=1,
        route_number=route,
        speed_kmh=speed_kmh,
        **timestamps,
    )


def process_batch(source_dir, warehouse, batch_id: int, *events: dict) -> None:
    awkward_data.write_file(
        source_dir / "vehicle_positions.parquet" / str(batch_id),
        "vehicle_positions",
        list(events),
    )
    run("route-speeds", StreamSources(str(source_dir)), warehouse)


def windows(warehouse) -> dict[str, tuple]:
    rows = rows_of(
        warehouse.table(ROUTE_SPEEDS).read(),
        "window_start",
        "events_count",
        "avg_speed_kmh",
    )
    return {f"{start:%d %H:%M}": (count, speed) for start, count, speed in rows}


def test_backlog_is_aggregated_in_one_scan(spark, tmp_path, warehouse):
    events = [event(str(i), "2025-01-06 10:00", 20.0) for i in range(2_000)]
    rows_read = count_rows_read(
        spark, lambda: process_batch(tmp_path, warehouse, 0, *events)
    )
    assert windows(warehouse) == dict.fromkeys(
        ["06 09:50", "06 09:55", "06 10:00"], (len(events), 20.0)
    )
    # The other scans update the state, write the batch to storage and deduplicate events.
    assert rows_read // len(events) == 4


def test_earlier_duplicate_retracts_event_from_overlapping_windows_across_midnight(
    tmp_path, warehouse
):
    retained = event("a", "2025-01-05 23:52", 10.0)
    superseded = event("b", "2025-01-06 00:01", 30.0)
    invalid_events = [
        event("c", "2025-01-06 00:01", None),
        event("d", "2025-01-06 00:01", 99.0, route=None),
    ]
    process_batch(tmp_path, warehouse, 0, event(None, "2025-01-06 00:01", 99.0))
    assert windows(warehouse) == {}

    process_batch(tmp_path, warehouse, 1, retained, retained)
    process_batch(tmp_path, warehouse, 2, superseded, *invalid_events)
    base_windows = dict.fromkeys(["05 23:40", "05 23:45", "05 23:50"], (1, 10.0))
    assert windows(warehouse) == base_windows | {
        "05 23:50": (2, 20.0),
        "05 23:55": (1, 30.0),
        "06 00:00": (1, 30.0),
    }

    process_batch(
        tmp_path,
        warehouse,
        3,
        retained,
        event("b", "2025-01-07 12:00", None, received="2025-01-07"),
    )
    assert windows(warehouse) == base_windows
