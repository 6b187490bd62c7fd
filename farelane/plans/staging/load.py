"""Load the staging layer and reconcile its row counts with the raw tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from farelane.operators.joins import union_all
from farelane.plans.staging import cleaning
from farelane.plans.staging.messages import (
    decode_messages,
    rejected_messages,
    stage_messages,
)
from farelane.plans.warehouse import (
    STAGED_EVENT_SCHEMA,
    STAGED_PAYMENT_SCHEMA,
    STAGED_RIDE_SCHEMA,
    Warehouse,
)
from farelane.session import run_concurrently
from farelane.sources import raw as sources
from farelane.sources.raw import RawData, RawTable
from farelane.sources.scratch import materialize
from farelane.sources.tables import TableSpec

STG_USERS = TableSpec(
    "stg_users",
    "user_id bigint, name string, email string, city string, created_at timestamp_ntz",
    key=("user_id",),
)
STG_ROUTES = TableSpec(
    "stg_routes",
    """snapshot_ts timestamp_ntz, route_id bigint, route_number string, vehicle_type string,
       base_fare decimal(10,2)""",
    key=("snapshot_ts", "route_id"),
)
STG_VEHICLES = TableSpec(
    "stg_vehicles",
    "vehicle_id bigint, route_id bigint, license_plate string, capacity int",
    key=("vehicle_id",),
)
STG_RIDES = TableSpec("stg_rides", STAGED_RIDE_SCHEMA, key=("ride_id",))
STG_PAYMENTS = TableSpec("stg_payments", STAGED_PAYMENT_SCHEMA, key=("payment_id",))
STG_VEHICLE_POSITIONS = TableSpec(
    "stg_vehicle_positions", STAGED_EVENT_SCHEMA, key=("event_id",)
)

_STAGING_BY_SOURCE = {
    sources.USERS: (cleaning.stage_users, STG_USERS),
    sources.ROUTES: (cleaning.stage_routes, STG_ROUTES),
    sources.VEHICLES: (cleaning.stage_vehicles, STG_VEHICLES),
    sources.RIDES: (cleaning.stage_rides, STG_RIDES),
    sources.PAYMENTS: (cleaning.stage_payments, STG_PAYMENTS),
    sources.POSITIONS: (cleaning.stage_positions, STG_VEHICLE_POSITIONS),
}


def _load_staging_table(
    raw: RawData, warehouse: Warehouse, source: RawTable
) -> DataFrame:
    """Overwrite one staging table and return its row count reconciliation."""
    transform, spec = _STAGING_BY_SOURCE[source]
    table = warehouse.table(spec)
    table.replace(transform(raw[source]))
    complete_count = count_if(cleaning.is_complete(source))
    staged_count = table.read().agg(count("*")).scalar()
    return (
        raw[source]
        .agg(count("*").alias("raw_rows"), complete_count.alias("complete_rows"))
        .withColumn("staged_rows", staged_count)
        .selectExpr(
            f"'{spec.name}' AS table_name",
            "raw_rows",
            "raw_rows - complete_rows AS incomplete_rows",
            "complete_rows - staged_rows AS duplicate_rows",
            "staged_rows",
        )
    )


def load_staging(raw: RawData, warehouse: Warehouse) -> DataFrame:
    """Overwrite the six staging tables and return their raw, incomplete, duplicate and staged row counts."""
    return union_all(
        *run_concurrently(
            raw.spark,
            *(
                partial(_load_staging_table, raw, warehouse, table)
                for table in _STAGING_BY_SOURCE
            ),
        )
    )


def ingest_messages(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Decode messages once, merge rejected ones into the dead-letter table and return the staged events."""
    decoded = materialize(decode_messages(messages), dense=True)
    warehouse.rejected_messages.merge(rejected_messages(decoded))
    return stage_messages(decoded)
