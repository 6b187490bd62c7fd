"""SCD Type 1 user and vehicle dimensions, which keep only the latest attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from farelane.functions.keys import entity_key
from farelane.operators.changes import compare_states
from farelane.plans.staging.cleaning import USER_ATTRIBUTES
from farelane.plans.warehouse import SURROGATE_KEYS
from farelane.sources.scratch import materialize
from farelane.sources.tables import StoredTable


def build_user_dimension(stg_users: DataFrame) -> DataFrame:
    """Return one row per staged user, with a surrogate key."""
    return stg_users.select(
        entity_key("user_id").alias("user_sk"),
        col("user_id").alias("user_id_nk"),
        *USER_ATTRIBUTES,
    )


def build_vehicle_dimension(stg_vehicles: DataFrame) -> DataFrame:
    """Return one row per staged vehicle, with a surrogate key and its assigned route."""
    return stg_vehicles.select(
        entity_key("vehicle_id").alias("vehicle_sk"),
        col("vehicle_id").alias("vehicle_id_nk"),
        col("route_id").alias("route_id_nk"),
        "license_plate",
        "capacity",
    )


def upsert_dimension(table: StoredTable, updates: DataFrame) -> None:
    """Upsert an incremental batch into a stored SCD Type 1 dimension.

    Incoming attributes, including nulls, overwrite existing values. Existing surrogate keys are
    preserved, no rows are deleted, and nothing is written if the batch contains no changes.
    """
    key_cols = table.spec.key
    surrogate_key = SURROGATE_KEYS[table.spec]
    attributes = [
        name for name in updates.columns if name not in (*key_cols, surrogate_key)
    ]
    changed = (
        compare_states(table.read(), updates, key_cols, attributes)
        .filter("new IS NOT NULL AND merge_action != 'kept'")
        .select(
            *key_cols,
            coalesce(f"old.{surrogate_key}", f"new.{surrogate_key}").alias(
                surrogate_key
            ),
            *(f"new.{name}" for name in attributes),
        )
    )
    table.merge(materialize(changed))
