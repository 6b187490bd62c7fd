"""Movement fact table: speed and passenger measures per vehicle, route and five-minute window."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, pmod, window, xxhash64

from farelane.functions.keys import time_key
from farelane.functions.numbers import MEAN_PASSENGERS, SPEED, rounded_mean, speed_total
from farelane.functions.timestamps import day_of, is_valid_at
from farelane.operators.joins import lookup_join
from farelane.plans.dimensions.instants import append_instants, unpivot_draft_timestamps
from farelane.plans.dimensions.routes import resolve_route_number_owners
from farelane.plans.facts.quarantine import (
    write_fact_draft,
    filter_resolved,
    with_load_timestamp,
    filter_unresolved,
)
from farelane.plans.warehouse import (
    FACT_VEHICLE_MOVEMENT,
    MOVEMENT_QUARANTINE,
    REJECTED_MESSAGES,
    Warehouse,
)
from farelane.session import run_concurrently
from farelane.sources.basis import SourceLineage
from farelane.sources.tables import Draft

WINDOW_MINUTES = 5
WINDOW_KEY = ("vehicle_id", "route_number", "window_start")
MEASURES = (
    "avg_speed_kmh",
    "max_speed_kmh",
    "avg_passengers_estimated",
    "events_count",
)
# Business columns of the fact table, excluding surrogate keys and audit columns.
NATURAL_COLUMNS = (
    "vehicle_id_nk",
    "route_id_nk",
    "window_start",
    "route_valid_from",
    *MEASURES,
)
# A window is quarantined if it has no match in one of these dimensions.
REQUIRED_DIMENSIONS = ("vehicle", "route")

_IDS_PER_LOAD = 2**40
_ID_BUCKETS = 2**16


def with_window(events: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Add ``window_start``, the start of the clock-aligned tumbling window containing each event."""
    return events.withColumn(
        "window_start", window("event_time", f"{minutes} minutes")["start"]
    )


def window_measures() -> list[Column]:
    """Return the per-window aggregate expressions shared by batch and streaming jobs."""
    avg_passengers = rounded_mean(
        F.sum("passengers_estimated"), count("passengers_estimated"), MEAN_PASSENGERS
    )
    return [
        rounded_mean(speed_total(), count("speed_kmh"), SPEED).alias("avg_speed_kmh"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        avg_passengers.alias("avg_passengers_estimated"),
        count("*").cast("int").alias("events_count"),
    ]


def aggregate_movement_windows(
    events: DataFrame, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Aggregate events by vehicle, reported route number and window. Empty windows produce no rows."""
    return with_window(events, minutes).groupBy(*WINDOW_KEY).agg(*window_measures())


def link_windows(
    windows: DataFrame, dim_vehicle: DataFrame, dim_route: DataFrame
) -> DataFrame:
    """Look up each window's dimension keys, resolving its route number as of the window start.

    Keys are null where the dimension has no match. The fact table's ``id`` is assigned later.
    """
    is_valid_owner = is_valid_at("window_start", "owned_from", "owned_to")
    with_routes = lookup_join(
        windows,
        resolve_route_number_owners(dim_route),
        ["route_number"],
        where=is_valid_owner,
    )
    renamed = with_routes.withColumnsRenamed(
        {"vehicle_id": "vehicle_id_nk", "valid_from": "route_valid_from"}
    )
    return (
        lookup_join(
            renamed,
            dim_vehicle.select("vehicle_id_nk", "vehicle_sk"),
            ["vehicle_id_nk"],
        )
        .withColumns(
            {
                "time_sk": time_key("window_start"),
                "service_date": day_of("window_start"),
            }
        )
        .drop("owned_from", "owned_to")
    )


def build_movement_fact(linked_windows: DataFrame) -> DataFrame:
    """Return the windows whose required dimension keys are all resolved."""
    return filter_resolved(linked_windows, *REQUIRED_DIMENSIONS)


def get_quarantined_windows(linked_windows: DataFrame) -> DataFrame:
    """Return the windows with an unknown vehicle or route, along with the quarantine reason."""
    unresolved = filter_unresolved(
        linked_windows, *REQUIRED_DIMENSIONS
    ).withColumnRenamed("vehicle_id_nk", "vehicle_id")
    return unresolved.select(
        *WINDOW_KEY, *MEASURES, "reason", day_of("window_start").alias("service_date")
    )


def with_ids(df: DataFrame, existing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Assign a unique ``id`` to each fact row, preserving the ids of windows already in ``existing``.

    There are too many windows for a 64-bit hash to be collision-free. Instead, each load reserves its
    own id range, and rows are hashed into buckets that are numbered in parallel within that range.
    """
    counter_file = warehouse.fact_vehicle_movement.root / "_last_id_range"
    key_cols = FACT_VEHICLE_MOVEMENT.key
    load_number = max(map(int, counter_file.read_lines()), default=-1) + 1
    counter_file.write_lines([str(load_number)])
    bucket = pmod(xxhash64(*key_cols), _ID_BUCKETS)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*key_cols))
        .cast("bigint")
    )
    numbered = df.withColumn(
        "new_id", row_number * _ID_BUCKETS + bucket + load_number * _IDS_PER_LOAD
    )
    joined = lookup_join(numbered, existing.select(*key_cols, "id"), key_cols)
    return joined.withColumn("id", coalesce("id", "new_id")).drop("new_id")


def merge_streamed_movement(warehouse: Warehouse) -> None:
    """Merge pending movement stream updates into the stored tables. Batch jobs call this before writing."""
    linked_specs = (FACT_VEHICLE_MOVEMENT, MOVEMENT_QUARANTINE)
    dimensions = (warehouse.dim_route, warehouse.dim_vehicle)
    if any(
        warehouse.live(spec).updates.unfolded()
        for spec in (*linked_specs, REJECTED_MESSAGES)
    ):
        lineages = [
            SourceLineage(warehouse.table(spec), dimension)
            for spec in linked_specs
            for dimension in dimensions
        ]
        run_concurrently(
            warehouse.spark,
            *(warehouse.live(spec).fold for spec in (*linked_specs, REJECTED_MESSAGES)),
        )
        # If a dimension is unchanged since the stored windows were joined to it, the stream used the same version.
        for lineage in lineages:
            if not lineage.has_changed:
                lineage.note()


def write_movement_draft(
    warehouse: Warehouse, linked_windows: DataFrame, run_ts: datetime
) -> Draft:
    """Write a movement fact draft, overwrite its quarantine table and append missing time dimension rows."""
    merge_streamed_movement(warehouse)
    fact = warehouse.fact_vehicle_movement
    draft = write_fact_draft(
        fact,
        with_ids(linked_windows, fact.read(), warehouse),
        run_ts,
        *REQUIRED_DIMENSIONS,
    )
    run_concurrently(
        warehouse.spark,
        lambda: append_instants(
            warehouse.dim_datetime, unpivot_draft_timestamps(draft, "window_start")
        ),
        lambda: warehouse.movement_quarantine.replace(
            with_load_timestamp(get_quarantined_windows(draft.set_aside), run_ts)
        ),
    )
    return draft
