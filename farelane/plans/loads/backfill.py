"""Full warehouse backfill from the entire raw history, with every route snapshot applied."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from farelane.functions.timestamps import run_instant
from farelane.operators.constraints import enforce_constraints
from farelane.plans.facts.movement import (
    write_movement_draft,
    link_windows,
    aggregate_movement_windows,
)
from farelane.plans.facts.transactions import TRANSACTION_FACTS, TransactionFact
from farelane.plans.loads.batch import (
    FactDrafts,
    write_transaction_drafts,
    refresh_dimensions,
)
from farelane.plans.loads.events import with_service_date
from farelane.plans.star import Star
from farelane.plans.warehouse import (
    DIM_DATETIME,
    FACT_VEHICLE_MOVEMENT,
    FACTS,
    FOREIGN_KEYS,
    MOVEMENT_QUARANTINE,
    POSITION_EVENTS,
    Warehouse,
)
from farelane.session import run_concurrently
from farelane.sources.raw import RawData
from farelane.sources.tables import Draft, TableSpec


def backfill(
    raw_data: RawData,
    warehouse: Warehouse,
    run_ts: datetime | str | None = None,
    tables: Collection[TableSpec] = (*FACTS, POSITION_EVENTS),
) -> None:
    """Overwrite the given tables and the dimensions they reference, validating each before publishing.

    The position events table is only needed if new events will later be merged into the movement fact.
    """
    star, spark, run_ts = Star(raw_data), raw_data.spark, run_instant(run_ts)

    def publish(fact: TransactionFact, draft: Draft) -> None:
        fact.publish(warehouse, draft, run_ts)
        warehouse.note_links(fact.table)

    def write_drafts() -> FactDrafts:
        facts = [fact for fact in TRANSACTION_FACTS if fact.table in tables]
        return (
            write_transaction_drafts(raw_data, warehouse, run_ts, facts)
            if facts
            else {}
        )

    def stage_events() -> DataFrame:
        if POSITION_EVENTS in tables:
            warehouse.position_events.replace(with_service_date(star.stg_positions))
            return warehouse.position_events.read()
        return star.stg_positions

    def load_transactions(drafts: FactDrafts) -> None:
        enforce_constraints(
            warehouse.violations(
                {fact.table: draft.rows for fact, draft in drafts.items()}
            )
        )
        run_concurrently(
            spark,
            *(partial(publish, *fact_and_draft) for fact_and_draft in drafts.items())
        )

    def load_movement_windows(events_df: DataFrame) -> None:
        if FACT_VEHICLE_MOVEMENT in tables:
            linked_df = link_windows(
                aggregate_movement_windows(events_df),
                warehouse.dim_vehicle.read(),
                warehouse.dim_route.read(),
            )
            warehouse.publish_checked(
                write_movement_draft(warehouse, linked_df, run_ts)
            )
            warehouse.note_links(FACT_VEHICLE_MOVEMENT, MOVEMENT_QUARANTINE)

    referenced_dimensions = {
        dimension for table in tables for dimension in FOREIGN_KEYS.get(table, ())
    }
    refresh_dimensions(star, warehouse, referenced_dimensions - {DIM_DATETIME})
    # Load windows after the transaction drafts: concurrent writes to the time dimension would conflict and force a retry.
    drafts, events_df = run_concurrently(spark, write_drafts, stage_events)
    run_concurrently(
        spark,
        partial(load_transactions, drafts),
        partial(load_movement_windows, events_df),
    )
