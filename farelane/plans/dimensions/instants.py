"""Sparse time dimension, with rows only for timestamps that occur in the data."""

import threading

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, dayofweek, explode, expr

from farelane.functions.columns import ColumnOrName
from farelane.functions.keys import time_key
from farelane.functions.timestamps import day_of, floor_time, is_weekend
from farelane.operators.days import distinct_days, date_filter
from farelane.operators.joins import union_all
from farelane.sources.scratch import materialize
from farelane.sources.tables import Draft, StoredTable

# Makes the conflict check and publish atomic across a job's threads.
_append_lock = threading.Lock()


def unpivot_timestamps(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Unpivot several timestamp columns into one ``ts`` column in a single pass."""
    return df.select(explode(array(*columns)).alias("ts"))


def unpivot_draft_timestamps(draft: Draft, *columns: str) -> DataFrame:
    """Unpivot the timestamp columns of a fact table draft, including its ``set_aside`` rows."""
    return unpivot_timestamps(draft.rows.unionByName(draft.set_aside), *columns)


def get_business_timestamps(
    users: DataFrame, rides: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the sign-up, ride start, ride end and payment timestamps from the staged tables."""
    return union_all(
        unpivot_timestamps(users, "created_at"),
        unpivot_timestamps(rides, "start_time", "end_time"),
        unpivot_timestamps(payments, "created_at"),
    )


def _with_calendar_attributes(instants: DataFrame) -> DataFrame:
    return instants.select(
        time_key("ts").alias("time_sk"),
        "ts",
        day_of("ts").alias("date"),
        *(
            expr(f"{part}(ts) AS {part}")
            for part in ("year", "month", "day", "hour", "minute")
        ),
        dayofweek("ts").alias("day_of_week"),
        is_weekend("ts").alias("is_weekend"),
    )


def build_time_dimension(instants: DataFrame, grain_seconds: int = 1) -> DataFrame:
    """Return one row per distinct timestamp, truncated to the grain, with its calendar attributes."""
    return _with_calendar_attributes(
        instants.dropna().select(floor_time("ts", grain_seconds).alias("ts")).distinct()
    )


def append_instants(table: StoredTable, instants: DataFrame) -> None:
    """Append missing timestamps to the stored dimension at one-second grain, preserving existing rows.

    Only existing rows for the affected dates are read. All fact jobs and streams share this table, so the
    append uses optimistic concurrency and retries if another writer commits first.
    """
    incoming = build_time_dimension(instants).select("ts")
    while True:
        missing = incoming
        existing_folders = table.folders()
        if existing_folders:
            incoming = materialize(incoming)
            existing = table.rows_in(existing_folders).filter(
                date_filter("date", distinct_days(incoming, day_of("ts")))
            )
            missing = incoming.join(existing.select("ts"), "ts", "left_anti")
        draft = table.draft(
            _with_calendar_attributes(missing.sortWithinPartitions("ts"))
        )
        if draft.rows.isEmpty():
            return draft.discard()
        with _append_lock:
            if table.folders() == existing_folders:
                return table.publish(draft.folders)
        draft.discard()
