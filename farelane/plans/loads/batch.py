"""Batch load of five raw tables into four dimensions, two fact tables and the quarantine table.

Users, vehicles and facts are fully refreshed; the time and route dimensions are loaded incrementally.
Every table is validated before it is published and all keys are deterministic, so an interrupted run
leaves the tables readable and can be completed by rerunning it.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from farelane.functions.numbers import MONEY, sum_money
from farelane.functions.timestamps import instant, run_instant
from farelane.operators.joins import lookup_join, union_all
from farelane.plans import warehouse as tables
from farelane.plans.dimensions.instants import (
    append_instants,
    unpivot_draft_timestamps,
    unpivot_timestamps,
)
from farelane.plans.dimensions.routes import apply_snapshot
from farelane.plans.facts.quarantine import with_load_timestamp
from farelane.plans.facts.transactions import TRANSACTION_FACTS, TransactionFact
from farelane.plans.star import Star
from farelane.plans.warehouse import Warehouse
from farelane.session import run_concurrently
from farelane.sources.raw import ROUTES, RawData
from farelane.sources.tables import Draft, TableSpec

FactDrafts = dict[TransactionFact, Draft]

# Tables loaded by this job, mapped to their monetary column, if any.
_LOADED_TABLES = {
    tables.DIM_USER: None,
    tables.DIM_VEHICLE: None,
    tables.DIM_ROUTE: None,
    tables.DIM_DATETIME: None,
    tables.FACT_RIDE: "fare_amount",
    tables.FACT_PAYMENT: "amount",
    tables.FACT_QUARANTINE: None,
}


def refresh_dimensions(
    star: Star, warehouse: Warehouse, specs: Iterable[TableSpec]
) -> None:
    """Overwrite each given user, vehicle or route dimension if it passes key validation."""

    def refresh(spec: TableSpec) -> None:
        warehouse.publish_checked(warehouse.table(spec).draft(getattr(star, spec.name)))

    run_concurrently(warehouse.spark, *(partial(refresh, spec) for spec in specs))


def write_transaction_drafts(
    raw: RawData,
    warehouse: Warehouse,
    run_ts: datetime,
    facts: Sequence[TransactionFact] = TRANSACTION_FACTS,
) -> FactDrafts:
    """Stage raw fact rows, resolve their dimension keys, write unpublished drafts and extend the time dimension.

    Timestamps are read from the drafts, so the large tables are staged and written only once.
    """

    def write_draft(fact: TransactionFact) -> Draft:
        return fact.draft(
            warehouse, fact.link(fact.stage(raw[fact.source]), warehouse), run_ts
        )

    drafts = dict(
        zip(
            facts,
            run_concurrently(
                raw.spark, *(partial(write_draft, fact) for fact in facts)
            ),
        )
    )
    fact_timestamps = [
        unpivot_draft_timestamps(drafts[fact], *fact.times) for fact in facts
    ]
    signup_timestamps = unpivot_timestamps(warehouse.dim_user.read(), "created_at")
    append_instants(
        warehouse.dim_datetime, union_all(signup_timestamps, *fact_timestamps)
    )
    return drafts


def load_dimensions(raw: RawData, warehouse: Warehouse, run_ts: datetime) -> FactDrafts:
    """Update the four dimensions, applying only the latest route snapshot, and write the fact drafts."""
    star = Star(raw)

    def apply_latest_route_snapshot() -> None:
        if latest_ts := raw.last_arrival(ROUTES):
            apply_snapshot(
                warehouse,
                star.stg_routes.filter(col("snapshot_ts") == instant(latest_ts)),
                run_ts,
            )

    entity_specs = (tables.DIM_USER, tables.DIM_VEHICLE)
    run_concurrently(
        raw.spark,
        apply_latest_route_snapshot,
        partial(refresh_dimensions, star, warehouse, entity_specs),
    )
    return write_transaction_drafts(raw, warehouse, run_ts)


def load_facts(warehouse: Warehouse, drafts: FactDrafts, run_ts: datetime) -> None:
    """Validate and publish both fact drafts and the quarantine table."""

    def publish_quarantine() -> None:
        quarantined = union_all(
            *(fact.quarantined(draft.set_aside) for fact, draft in drafts.items())
        )
        warehouse.publish_checked(
            warehouse.fact_quarantine.draft(with_load_timestamp(quarantined, run_ts))
        )

    run_concurrently(
        warehouse.spark,
        partial(warehouse.publish_checked, *drafts.values()),
        publish_quarantine,
        partial(warehouse.validate, [tables.DIM_DATETIME]),
    )
    warehouse.note_links(tables.FACT_RIDE)


def load_warehouse(
    raw: RawData, warehouse: Warehouse, run_ts: datetime | str | None = None
) -> DataFrame:
    """Run the full batch load as of ``run_ts`` (default: now) and return ``table_counts``."""
    run_ts = run_instant(run_ts)
    load_facts(warehouse, load_dimensions(raw, warehouse, run_ts), run_ts)
    return table_counts(warehouse)


def table_counts(warehouse: Warehouse) -> DataFrame:
    """Return each table's current row count and each fact's total amount, as a post-load smoke test."""
    counts = [
        warehouse.table(spec)
        .read()
        .agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            sum_money(amount_col or lit(None).cast(MONEY)).alias("amount_total"),
        )
        for spec, amount_col in _LOADED_TABLES.items()
    ]
    return union_all(*counts)


def daily_fact_summary(warehouse: Warehouse) -> DataFrame:
    """Aggregate rides and payments by day. Inner joins on surrogate keys drop rows with orphaned keys."""
    rides = warehouse.fact_ride.read().selectExpr(
        "'fact_ride' AS fact_name",
        "user_sk",
        "route_sk",
        "start_time_sk AS time_sk",
        "fare_amount AS amount",
    )
    rides = lookup_join(
        rides,
        warehouse.dim_route.read().select("route_sk", "is_current"),
        ["route_sk"],
        "inner",
    )
    payments = warehouse.fact_payment.read().selectExpr(
        "'fact_payment' AS fact_name", "user_sk", "time_sk", "amount"
    )
    facts = union_all(rides, payments)
    facts = lookup_join(
        facts,
        warehouse.dim_datetime.read().select("time_sk", "date"),
        ["time_sk"],
        "inner",
    )
    facts = lookup_join(
        facts,
        warehouse.dim_user.read().select("user_sk", "user_id_nk"),
        ["user_sk"],
        "inner",
    )
    return facts.groupBy("fact_name", col("date").alias("fact_date")).agg(
        count("*").alias("row_count"),
        count_distinct("user_id_nk").alias("user_count"),
        sum_money("amount").alias("amount_total"),
        count_if(~col("is_current")).alias("closed_version_rows"),
    )
