"""Incremental load of the ride and payment fact tables.

Dimension keys are resolved only for incoming rows, quarantined rows, and stored rides affected by
dimension changes. Only date partitions with changed rows are rewritten.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelane.functions.timestamps import instant, run_instant, is_valid_at
from farelane.operators.changes import compare_states
from farelane.operators.constraints import find_orphan_keys, enforce_constraints
from farelane.operators.joins import lookup_join, semi_join
from farelane.plans.dimensions.entities import upsert_dimension
from farelane.plans.dimensions.instants import (
    append_instants,
    unpivot_draft_timestamps,
    unpivot_timestamps,
)
from farelane.plans.dimensions.routes import backfill_route_history
from farelane.plans.facts.quarantine import with_load_timestamp
from farelane.plans.facts.transactions import PAYMENT_FACT, RIDE_FACT, TransactionFact
from farelane.plans.loads.movement import load_fleet_dimensions, relink_windows
from farelane.plans.loads.relinking import find_rows_on_changed_routes
from farelane.plans.quality.history import validate_route_history
from farelane.plans.star import Star
from farelane.plans.warehouse import FACT_RIDE, Warehouse
from farelane.session import run_concurrently
from farelane.sources.basis import SourceLineage, lookup_candidate_rows
from farelane.sources.raw import PAYMENTS, RIDES, RawData
from farelane.sources.schemas import create_empty_df
from farelane.sources.scratch import materialize, scratch_scope
from farelane.sources.tables import StoredTable


class FactChanges(NamedTuple):
    """Result of a merge: the changed fact rows as ``old`` and ``new`` structs, and the pre-merge quarantine."""

    key: str
    differences: DataFrame
    quarantine: DataFrame

    def report(self, columns: Sequence[str]) -> DataFrame:
        """Return the rows where any of ``columns`` changed, with their new values (old values for deletes)."""
        quarantined = self.quarantine.selectExpr(f"natural_key AS {self.key}", "reason")
        return (
            self.differences.filter(
                " OR ".join(f"NOT old.{name} <=> new.{name}" for name in columns)
            )
            .join(quarantined, self.key, "left")
            .selectExpr(
                self.key,
                "merge_action",
                "reason IS NOT NULL AS was_quarantined",
                *(
                    f"if(new IS NULL, old.{name}, new.{name}) AS {name}"
                    for name in columns
                ),
            )
        )


def _lookup_stored_rows(
    table: StoredTable, ids: DataFrame, extra_keys: DataFrame | None
) -> DataFrame:
    """Return the stored rows matching ``ids`` or ``extra_keys``.

    A correction does not identify the date partition of its stored row, so an ID index is used to prune
    partitions first. Hash collisions may return additional rows, but relinking those is a no-op.
    """
    lookup_keys = (
        ids if extra_keys is None else ids.union(extra_keys.select(*table.spec.key))
    )
    return materialize(lookup_candidate_rows(table, lookup_keys))


def _diff_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    compare_cols = [name for name in after.columns if name not in key]
    return compare_states(before, after, key, compare_cols).filter(
        "merge_action != 'kept'"
    )


def _apply_changes(
    table: StoredTable,
    changes: DataFrame,
    run_ts: datetime,
    unseen: DataFrame | None = None,
) -> None:
    table.merge(
        with_load_timestamp(
            changes.filter("new IS NOT NULL").select(*table.spec.key, "new.*"), run_ts
        ),
        outdated=changes.filter("old IS NOT NULL").select(*table.spec.key, "old.*"),
        unseen=None if unseen is None else with_load_timestamp(unseen, run_ts),
    )


def _upsert(
    warehouse: Warehouse,
    fact: TransactionFact,
    raw: DataFrame,
    run_ts: datetime,
    stale_keys: DataFrame | None = None,
) -> FactChanges:
    """Upsert raw rows into a fact table, and reprocess its quarantined rows and those in ``stale_keys``.

    Stored rows and their corrections are deduplicated with the staging rules, so the upsert is idempotent
    and independent of delivery order. Rows with new IDs are inserted without a comparison.
    """
    table, quarantine, (key,) = (
        warehouse.table(fact.table),
        warehouse.fact_quarantine,
        fact.table.key,
    )
    quarantined = quarantine.read([fact.table.name])
    retry_rows = quarantined.select(f"{fact.record}.*")
    if not table.exists():
        draft = fact.draft(
            warehouse, fact.link(fact.stage(raw, retry_rows), warehouse), run_ts
        )
        append_instants(
            warehouse.dim_datetime, unpivot_draft_timestamps(draft, *fact.times)
        )
        fact.publish(warehouse, draft, run_ts)
        return FactChanges(
            key, _diff_rows(draft.rows.limit(0), draft.rows, [key]), quarantined
        )

    ids = raw.select(*fact.source.key).union(retry_rows.select(*fact.source.key))
    existing = _lookup_stored_rows(table, ids.toDF(key), stale_keys)
    existing_staged = fact.unlink(existing)
    # Staged rows are already partitioned by ID, so this join doesn't shuffle them again.
    stored_flags = existing_staged.selectExpr(*fact.source.key, "true AS was_stored")
    staged = fact.stage(raw, retry_rows.unionByName(existing_staged)).join(
        stored_flags, list(fact.source.key), "left"
    )
    linked = materialize(fact.link(staged, warehouse, "was_stored"), dense=True)
    updates = fact.accepted(linked).filter("was_stored").drop("was_stored")
    inserts = fact.accepted(linked).filter("was_stored IS NULL").drop("was_stored")
    fact_changes, quarantine_changes, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(_diff_rows(existing, updates, [key])),
        lambda: materialize(
            _diff_rows(quarantined, fact.quarantined(linked), quarantine.spec.key)
        ),
        lambda: append_instants(
            warehouse.dim_datetime, unpivot_timestamps(linked, *fact.times)
        ),
    )
    # Write the fact first: if the job fails between the writes, resolved rows remain quarantined for retry.
    _apply_changes(table, fact_changes, run_ts, inserts)
    _apply_changes(quarantine, quarantine_changes, run_ts)
    return FactChanges(
        key,
        fact_changes.unionByName(_diff_rows(existing.limit(0), inserts, [key])),
        quarantined,
    )


def _find_stale_rides(warehouse: Warehouse) -> DataFrame:
    """Find stored rides whose route version is no longer valid at their start time, or whose vehicle arrived late.

    Candidates are derived from dimension changes. If the dimensions are unchanged, no rides are read.
    """

    def get_periods(dim_route: DataFrame) -> DataFrame:
        return dim_route.selectExpr(
            "route_id_nk", "route_sk", "valid_from AS starts", "valid_to AS ends"
        )

    fact = warehouse.fact_ride
    start_col = "as_staged.start_time"
    candidates = find_rows_on_changed_routes(
        fact, warehouse.dim_route, get_periods, "route_id_nk", start_col
    )
    versions = warehouse.dim_route.read().select("route_sk", "valid_from", "valid_to")
    stale = lookup_join(
        candidates, versions, ["route_sk"], "left_anti", is_valid_at(start_col)
    ).select(*FACT_RIDE.address)

    lineage = SourceLineage(fact, warehouse.dim_vehicle)
    new_vehicles = warehouse.dim_vehicle.read().select("vehicle_id_nk")
    if (previous_vehicles := lineage.earlier_rows()) is not None:
        new_vehicles = new_vehicles.subtract(previous_vehicles.select("vehicle_id_nk"))
    if not lineage.has_changed or new_vehicles.isEmpty():
        return stale
    unmatched_rides = (
        fact.read()
        .filter("vehicle_sk IS NULL")
        .withColumn("vehicle_id_nk", col("as_staged.vehicle_id"))
    )
    return stale.union(
        semi_join(unmatched_rides, new_vehicles, ["vehicle_id_nk"]).select(
            *FACT_RIDE.address
        )
    )


def upsert_rides(
    warehouse: Warehouse, raw: DataFrame, run_ts: datetime | str | None = None
) -> FactChanges:
    """Upsert new, late and corrected raw rides into the fact table, and retry quarantined rides."""
    changes = _upsert(
        warehouse, RIDE_FACT, raw, run_instant(run_ts), _find_stale_rides(warehouse)
    )
    warehouse.note_links(FACT_RIDE)
    return changes


def upsert_payments(
    warehouse: Warehouse, raw: DataFrame, run_ts: datetime | str | None = None
) -> FactChanges:
    """Upsert new, late and settled raw payments into the fact table, and retry quarantined payments."""
    return _upsert(warehouse, PAYMENT_FACT, raw, run_instant(run_ts))


def update_users(delivery: RawData, warehouse: Warehouse) -> None:
    """Upsert a delivery's users into the user dimension and add their sign-up timestamps to the time dimension."""
    star = Star(delivery)
    run_concurrently(
        warehouse.spark,
        lambda: upsert_dimension(warehouse.dim_user, star.dim_user),
        lambda: append_instants(
            warehouse.dim_datetime, unpivot_timestamps(star.stg_users, "created_at")
        ),
    )


def update_dimensions(delivery: RawData, warehouse: Warehouse) -> None:
    """Merge a delivery's users, vehicles and route snapshots into the stored dimensions."""
    run_concurrently(
        warehouse.spark,
        lambda: update_users(delivery, warehouse),
        lambda: load_fleet_dimensions(delivery, warehouse),
    )


def merge_incremental_batch(
    delivery: RawData, warehouse: Warehouse, run_ts: datetime | str | None = None
) -> None:
    """Run the nightly load: merge new raw rows into the dimensions, then into the ride and payment facts."""
    run_ts = run_instant(run_ts)
    with scratch_scope(warehouse.spark):
        update_dimensions(delivery, warehouse)
        upsert_rides(warehouse, delivery[RIDES], run_ts)
        upsert_payments(warehouse, delivery[PAYMENTS], run_ts)


def backfill_late_snapshot(
    warehouse: Warehouse,
    stg_routes: DataFrame,
    snapshot_ts: datetime,
    run_ts: datetime | str | None = None,
) -> DataFrame:
    """Backfill the late-arriving snapshot taken at ``snapshot_ts`` into the SCD2 route history.

    ``stg_routes`` must contain all snapshots. Stored rides are relinked to the correct route version. Returns
    the rides released from quarantine as a result, and those whose ``valid_from`` or ``base_fare`` changed.
    """
    before = warehouse.dim_route.read()
    late_snapshot = stg_routes.filter(col("snapshot_ts") == instant(snapshot_ts))
    history_draft = warehouse.dim_route.draft(
        backfill_route_history(before, stg_routes, late_snapshot)
    )
    validate_route_history(history_draft.rows)
    history_draft.replace()
    upsert_rides(warehouse, create_empty_df(warehouse.spark, RIDES.schema), run_ts)
    relink_windows(warehouse, run_ts)
    fact = warehouse.fact_ride.read()
    after = warehouse.dim_route.read()
    enforce_constraints(
        {
            "fact_ride foreign key to dim_route": find_orphan_keys(
                fact, ["route_sk"], after, "route_sk"
            )
        }
    )

    old_versions = before.selectExpr(
        "route_id_nk",
        "valid_from AS old_valid_from",
        "valid_to",
        "base_fare AS old_base_fare",
    )
    new_versions = after.selectExpr(
        "route_sk", "valid_from AS new_valid_from", "base_fare AS new_base_fare"
    )
    rides = lookup_join(
        fact,
        old_versions,
        ["route_id_nk"],
        where=is_valid_at("as_staged.start_time", "old_valid_from"),
    )
    return (
        lookup_join(rides, new_versions, ["route_sk"], "inner")
        .filter(
            "NOT (old_valid_from <=> new_valid_from AND old_base_fare <=> new_base_fare)"
        )
        .select(
            "ride_id_nk",
            "route_id_nk",
            "start_ts",
            "old_valid_from",
            "old_base_fare",
            "new_valid_from",
            "new_base_fare",
        )
    )
