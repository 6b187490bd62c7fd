"""Incremental load of position messages into the five-minute vehicle movement fact table."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelane.functions.timestamps import run_instant
from farelane.operators.days import distinct_days
from farelane.operators.joins import semi_join
from farelane.plans.dimensions.entities import upsert_dimension
from farelane.plans.dimensions.instants import append_instants, unpivot_timestamps
from farelane.plans.dimensions.routes import (
    merge_snapshots,
    resolve_route_number_owners,
)
from farelane.plans.facts.movement import (
    REQUIRED_DIMENSIONS,
    MEASURES,
    WINDOW_KEY,
    merge_streamed_movement,
    link_windows,
    build_movement_fact,
    aggregate_movement_windows,
    get_quarantined_windows,
    with_ids,
    with_window,
)
from farelane.plans.facts.quarantine import reason, with_load_timestamp
from farelane.plans.loads.batch import refresh_dimensions
from farelane.plans.loads.events import EventMerge
from farelane.plans.loads.relinking import find_rows_on_changed_routes
from farelane.plans.staging.load import ingest_messages
from farelane.plans.star import Star
from farelane.plans.warehouse import (
    DIM_ROUTE,
    DIM_VEHICLE,
    FACT_VEHICLE_MOVEMENT,
    MOVEMENT_QUARANTINE,
    Warehouse,
)
from farelane.session import run_concurrently
from farelane.sources.basis import SourceLineage
from farelane.sources.batches import MergeOnReadTable
from farelane.sources.raw import ROUTES, RawData
from farelane.sources.scratch import materialize, scratch_scope
from farelane.sources.tables import StoredTable, TableSpec
from farelane.sources.topic import MessageSource

_MOVEMENT_TABLES = (FACT_VEHICLE_MOVEMENT, MOVEMENT_QUARANTINE)


def load_fleet_dimensions(raw: RawData, warehouse: Warehouse) -> None:
    """Merge vehicles and route snapshots into their dimensions, preserving existing rows and their keys."""
    star = Star(raw)

    def load_vehicles() -> None:
        if warehouse.dim_vehicle.exists():
            upsert_dimension(warehouse.dim_vehicle, star.dim_vehicle)
        else:
            refresh_dimensions(star, warehouse, [DIM_VEHICLE])

    def load_routes() -> None:
        if not warehouse.dim_route.exists():
            refresh_dimensions(star, warehouse, [DIM_ROUTE])
        elif latest_ts := raw.last_arrival(ROUTES):
            merge_snapshots(warehouse, star.stg_routes, latest_ts)

    run_concurrently(raw.spark, load_vehicles, load_routes)


def _link_to_dimensions(warehouse: Warehouse, windows: DataFrame) -> DataFrame:
    return link_windows(
        windows, warehouse.dim_vehicle.read(), warehouse.dim_route.read()
    )


class _WindowUpdate(NamedTuple):
    """A pending update that replaces the ``touched`` windows, all within ``days``, with the ``linked`` rows.

    Batch jobs rewrite those partitions. Streams set ``batch`` to the micro-batch ID and write only the windows.
    """

    warehouse: Warehouse
    linked: DataFrame
    touched: DataFrame
    days: set[date]
    run_ts: datetime
    batch: int | None = None

    def table(self, spec: TableSpec) -> StoredTable | MergeOnReadTable:
        return (
            self.warehouse.table(spec)
            if self.batch is None
            else self.warehouse.live(spec, self.batch)
        )

    def write_instants(self) -> None:
        append_instants(
            self.warehouse.dim_datetime, unpivot_timestamps(self.linked, "window_start")
        )

    def write_fact(self) -> None:
        fact = self.table(FACT_VEHICLE_MOVEMENT)
        affected = self.touched.withColumnRenamed("vehicle_id", "vehicle_id_nk")
        existing = semi_join(fact.read(self.days), affected, fact.spec.key)
        windows = build_movement_fact(self.linked)
        self.write(fact, windows, with_ids(windows, existing, self.warehouse), affected)

    def write_quarantine(self) -> None:
        windows = get_quarantined_windows(self.linked)
        self.write(self.table(MOVEMENT_QUARANTINE), windows, windows, self.touched)

    def write(
        self,
        table: StoredTable | MergeOnReadTable,
        windows: DataFrame,
        rows: DataFrame,
        affected: DataFrame,
    ) -> None:
        """Replace the table's ``affected`` windows with ``rows``, which has one row per window in ``windows``."""
        rows = with_load_timestamp(rows, self.run_ts)
        key = table.spec.key
        if self.batch is not None:
            return table.merge(
                rows, outdated=semi_join(table.read(self.days), affected, key)
            )
        # Partitions that receive a window are rewritten anyway, so scan only the others for deletes.
        days = distinct_days(windows, "service_date")
        if table.folders(other_days := self.days - days):
            days |= distinct_days(
                semi_join(table.read(other_days), affected, key), "service_date"
            )
        table.merge(rows, outdated=affected, partitions=days)


def apply_events(
    warehouse: Warehouse,
    merge: EventMerge,
    run_ts: datetime,
    batch_id: int | None = None,
) -> None:
    """Recompute the windows affected by a merge, reading only their partitions, then commit the merge."""
    if not merge.table.exists():
        if warehouse.fact_vehicle_movement.exists():
            raise ValueError(
                "the movement fact was stored without its events; backfill it before merging"
            )
        merge.table.publish()
        warehouse.note_links(*_MOVEMENT_TABLES)
    if not merge.days:
        return merge.commit()
    affected = with_window(merge.changed).select(*WINDOW_KEY).distinct()
    existing_events = semi_join(
        with_window(merge.unchanged_on(merge.days)), affected, WINDOW_KEY
    )
    windows = aggregate_movement_windows(
        merge.added.unionByName(existing_events.drop("window_start"))
    )
    linked = materialize(_link_to_dimensions(warehouse, windows))
    if merge.displaced is None:
        # No events were removed, so the aggregates cover every affected window and are far smaller than the events.
        affected = linked.withColumnRenamed("vehicle_id_nk", "vehicle_id")
    update = _WindowUpdate(warehouse, linked, affected, merge.days, run_ts, batch_id)
    run_concurrently(warehouse.spark, update.write_instants, update.write_quarantine)
    update.write_fact()
    merge.commit()


def _plan_window_update(
    warehouse: Warehouse, linked: DataFrame, run_ts: datetime
) -> _WindowUpdate | None:
    linked = materialize(linked)
    affected = linked.withColumnRenamed("vehicle_id_nk", "vehicle_id")
    days = distinct_days(linked, "service_date")
    return _WindowUpdate(warehouse, linked, affected, days, run_ts) if days else None


def _relink_fact(warehouse: Warehouse, run_ts: datetime) -> None:
    def get_periods(dim_route: DataFrame) -> DataFrame:
        owners = resolve_route_number_owners(dim_route)
        return owners.selectExpr(
            "route_number", "route_sk", "owned_from AS starts", "owned_to AS ends"
        )

    fact = warehouse.fact_vehicle_movement
    candidates = find_rows_on_changed_routes(
        fact, warehouse.dim_route, get_periods, "route_number", "window_start"
    ).selectExpr(
        "vehicle_id_nk AS vehicle_id",
        "route_number",
        "window_start",
        *MEASURES,
        "route_sk AS stored_sk",
    )
    if update := _plan_window_update(
        warehouse,
        _link_to_dimensions(warehouse, candidates).filter("NOT route_sk <=> stored_sk"),
        run_ts,
    ):
        update.write_quarantine()
        update.write_fact()


def _retry_quarantine(warehouse: Warehouse, run_ts: datetime) -> None:
    quarantined = warehouse.movement_quarantine.read().select(
        *WINDOW_KEY, *MEASURES, "reason"
    )
    changed = _link_to_dimensions(warehouse, quarantined).filter(
        ~reason(*REQUIRED_DIMENSIONS).eqNullSafe(col("reason"))
    )
    if update := _plan_window_update(warehouse, changed, run_ts):
        update.write_fact()
        update.write_quarantine()


def relink_windows(warehouse: Warehouse, run_ts: datetime | str | None = None) -> None:
    """Merge the streamed windows, then relink any windows affected by route or vehicle changes.

    Windows are reassigned to the route version that now owns their route number, and may enter or leave
    quarantine. They are written to the new table before deletion from the old one, so a failure loses no data.
    """
    merge_streamed_movement(warehouse)
    fact = warehouse.fact_vehicle_movement
    quarantine = warehouse.movement_quarantine
    dimensions = (warehouse.dim_route, warehouse.dim_vehicle)
    dimensions_changed = any(
        SourceLineage(quarantine, dimension).has_changed for dimension in dimensions
    )
    if fact.folders() and SourceLineage(fact, warehouse.dim_route).has_changed:
        _relink_fact(warehouse, run_instant(run_ts))
    if quarantine.folders() and dimensions_changed:
        _retry_quarantine(warehouse, run_instant(run_ts))
    if fact.exists():
        warehouse.note_links(*_MOVEMENT_TABLES)


def load_events(
    warehouse: Warehouse, events: DataFrame, run_ts: datetime | str | None = None
) -> None:
    """Merge staged events into the fact table regardless of lateness, skipping those already stored."""
    spark, run_ts = warehouse.spark, run_instant(run_ts)
    with scratch_scope(spark):
        merge, _ = run_concurrently(
            spark,
            lambda: EventMerge.of_unseen(warehouse.position_events, events),
            lambda: relink_windows(warehouse, run_ts),
        )
        apply_events(warehouse, merge, run_ts)
        warehouse.note_links(*_MOVEMENT_TABLES)


def load_movement(
    source: MessageSource, warehouse: Warehouse, run_ts: datetime | str | None = None
) -> None:
    """Decode messages from a topic range or a folder, and merge the events into the fact table."""
    with scratch_scope(warehouse.spark):
        load_events(
            warehouse, ingest_messages(source.read(warehouse.spark), warehouse), run_ts
        )
