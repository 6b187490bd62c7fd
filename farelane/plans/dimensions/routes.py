"""SCD Type 2 route dimension, with one row per route version.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A snapshot creates a new
version only if an attribute differs from the current version and both values are non-null, so a value
missing from one export is not a change. Routes absent from a snapshot are left unchanged.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline_outer,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from farelane.functions.keys import version_key
from farelane.functions.numbers import MONEY
from farelane.functions.timestamps import instant, is_valid_at
from farelane.operators.changes import compare_states
from farelane.operators.joins import lookup_join, semi_join, anti_join, union_all
from farelane.operators.survivors import deduplicate_by_key
from farelane.plans.staging.cleaning import ROUTE_ATTRIBUTES
from farelane.plans.warehouse import DIM_ROUTE, Warehouse

log = logging.getLogger(__name__)

# Sentinel dates: first versions start early enough to match every ride; current versions are open-ended.
MIN_VALID_FROM = datetime(1900, 1, 1)
MAX_VALID_TO = datetime(9999, 12, 31)

CHANGE_FLAGS = dict(
    zip(ROUTE_ATTRIBUTES, ("number_changed", "type_changed", "fare_changed"))
)


@dataclass(frozen=True)
class SnapshotMergeResult:
    """Counts of new and changed routes from a snapshot merge."""

    new_routes: int
    changed_routes: int


def _snapshot_attributes() -> Column:
    return struct(*ROUTE_ATTRIBUTES)


def _to_stored_attributes(incoming: Column) -> Column:
    """Convert snapshot attributes to their stored form, replacing a null fare with zero."""
    return incoming.withField(
        "base_fare", coalesce(incoming["base_fare"], lit(0).cast(MONEY))
    )


def _attribute_changed(incoming: Column, existing: Column, attribute: str) -> Column:
    return coalesce(incoming[attribute] != existing[attribute], lit(False))


def _any_attribute_changed(incoming: Column, existing: Column) -> Column:
    return greatest(
        *(_attribute_changed(incoming, existing, name) for name in ROUTE_ATTRIBUTES)
    )


def _snapshot_order_window() -> WindowSpec:
    """Return a per-route window in snapshot order. Partitions stay small: at most one row per batch run."""
    return Window.partitionBy("route_id").orderBy("snapshot_ts")


def _drop_consecutive_duplicates(stg_routes: DataFrame) -> DataFrame:
    """Drop snapshot records whose attributes match the route's previous record."""
    is_duplicate = _snapshot_attributes().eqNullSafe(
        lag(_snapshot_attributes()).over(_snapshot_order_window())
    )
    return (
        stg_routes.withColumn("repeats", is_duplicate)
        .filter("NOT repeats")
        .drop("repeats")
    )


def _build_versions(change_records: DataFrame) -> DataFrame:
    """Convert change records into dimension rows with validity intervals and surrogate keys."""
    is_first = row_number().over(_snapshot_order_window()) == 1
    next_start = lead("snapshot_ts").over(_snapshot_order_window())
    versions = change_records.select(
        col("route_id").alias("route_id_nk"),
        when(is_first, instant(MIN_VALID_FROM))
        .otherwise(col("snapshot_ts"))
        .alias("valid_from"),
        coalesce(next_start, instant(MAX_VALID_TO)).alias("valid_to"),
        next_start.isNull().alias("is_current"),
        *ROUTE_ATTRIBUTES,
    )
    return _with_surrogate_key(versions)


def _with_surrogate_key(versions: DataFrame) -> DataFrame:
    return versions.select(
        version_key("route_id_nk", "valid_from").alias("route_sk"), "*"
    )


def build_route_dimension(stg_routes: DataFrame) -> DataFrame:
    """Build the dimension from all staged snapshots in one shuffle instead of one job per snapshot.

    Whether a record starts a version depends on which earlier records did, which a window function can't
    express. Each route's records are folded in snapshot order instead; there is at most one per batch run.
    """

    def to_version_array(record: Column) -> Column:
        return array(_to_stored_attributes(record))

    def append_if_changed(acc: Column, record: Column) -> Column:
        is_changed = _any_attribute_changed(record, element_at(acc, -1))
        return when(is_changed, concat(acc, to_version_array(record))).otherwise(acc)

    sorted_records = sort_array(collect_list(struct("snapshot_ts", *ROUTE_ATTRIBUTES)))
    routes = (
        _drop_consecutive_duplicates(stg_routes)
        .groupBy("route_id")
        .agg(sorted_records.alias("listings"))
    )
    change_records = aggregate(
        "listings", to_version_array(get("listings", 0)), append_if_changed
    )
    return _build_versions(routes.select("route_id", inline_outer(change_records)))


def build_null_safe_route_history(stg_routes: DataFrame) -> DataFrame:
    """Build the route history, preserving nulls and treating changes to or from null as new versions."""
    return _build_versions(_drop_consecutive_duplicates(stg_routes))


def extend_route_dimension(dim_route: DataFrame, stg_routes: DataFrame) -> DataFrame:
    """Apply new snapshots to the dimension, using its existing versions in place of earlier snapshots."""
    existing = dim_route.selectExpr(
        "route_id_nk AS route_id", "valid_from AS snapshot_ts", *ROUTE_ATTRIBUTES
    )
    records = union_all(stg_routes.withColumn("is_new", lit(True)), existing)
    return build_route_dimension(
        deduplicate_by_key(records, ["route_id", "snapshot_ts"], ["is_new"])
    )


def append_route_versions(dim_route: DataFrame, stg_routes: DataFrame) -> DataFrame:
    """Append versions to an externally written history, modifying existing rows only to close current versions.

    Existing versions keep their key and ``valid_from``. Records at or before the current version's start are ignored.
    """
    current = get_current_routes(dim_route)
    existing_keys = current.selectExpr(
        "route_id_nk", "route_sk AS stored_sk", "valid_from AS stored_from"
    )
    records = lookup_join(
        stg_routes,
        existing_keys.selectExpr("route_id_nk AS route_id", "stored_from"),
        ["route_id"],
    )
    newer_records = records.filter(
        "stored_from IS NULL OR snapshot_ts > stored_from"
    ).drop("stored_from")
    is_existing = isnotnull("stored_sk") & (
        col("valid_from") == instant(MIN_VALID_FROM)
    )
    restored_cols = {
        name: when(is_existing, col(original)).otherwise(col(name))
        for name, original in (("route_sk", "stored_sk"), ("valid_from", "stored_from"))
    }
    extended = (
        extend_route_dimension(current, newer_records)
        .join(existing_keys, "route_id_nk", "left")
        .withColumns(restored_cols)
    )
    return dim_route.filter("NOT is_current").unionByName(
        extended.drop("stored_sk", "stored_from")
    )


def merge_snapshots(
    warehouse: Warehouse, stg_routes: DataFrame, latest_ts: datetime
) -> SnapshotMergeResult:
    """Merge staged snapshots, the most recent taken at ``latest_ts``, into the stored dimension.

    Closed and new versions are published atomically, and existing versions keep their keys. The merge is
    idempotent, and a corrected snapshot replaces the versions it previously created. Raises ValueError
    if a current version is newer than all the snapshots; use ``backfill_route_history`` in that case.
    """
    existing = warehouse.dim_route.read()
    key_cols = DIM_ROUTE.key
    draft = warehouse.dim_route.draft(
        extend_route_dimension(existing, stg_routes)
        .join(
            existing.selectExpr(*key_cols, "route_sk AS stored_sk"),
            list(key_cols),
            "left",
        )
        .withColumn("route_sk", coalesce("stored_sk", "route_sk"))
    )
    is_inserted = col("merge_action") == "inserted"
    is_first = col("valid_from") == instant(MIN_VALID_FROM)
    new_count, changed_count, diff_count, last_change_ts = (
        compare_states(
            existing,
            draft.rows,
            key_cols,
            ("valid_to", "is_current", *ROUTE_ATTRIBUTES),
        )
        .agg(
            count_if(is_inserted & is_first),
            count_if(is_inserted & ~is_first),
            count_if(col("merge_action") != "kept"),
            F.max(when(~is_inserted, col("valid_from"))),
        )
        .first()
    )
    if last_change_ts and latest_ts < last_change_ts:
        draft.discard()
        raise ValueError(
            f"run_ts {latest_ts} is earlier than a current route version from {last_change_ts}"
        )
    if diff_count:
        warehouse.publish_checked(draft)
    else:
        draft.discard()
    log.info(
        "route snapshots up to %s: %d new, %d changed",
        latest_ts,
        new_count,
        changed_count,
    )
    return SnapshotMergeResult(new_count, changed_count)


def apply_snapshot(
    warehouse: Warehouse, snapshot: DataFrame, run_ts: datetime
) -> SnapshotMergeResult:
    """Merge one staged snapshot into the stored dimension, with changes effective from ``run_ts``."""
    return merge_snapshots(
        warehouse, snapshot.withColumn("snapshot_ts", instant(run_ts)), run_ts
    )


def backfill_route_history(
    dim_route: DataFrame, stg_routes: DataFrame, late_snapshot: DataFrame
) -> DataFrame:
    """Rebuild the history of routes in a late-arriving snapshot, leaving other routes unchanged.

    ``stg_routes`` must contain all snapshots, including the late one. The dimension doesn't record which
    later snapshots repeated an old value, and those would close a version opened by the late snapshot.
    """
    rebuilt = build_route_dimension(semi_join(stg_routes, late_snapshot, ["route_id"]))
    late_routes = late_snapshot.select(col("route_id").alias("route_id_nk"))
    return anti_join(dim_route, late_routes, ["route_id_nk"]).unionByName(rebuilt)


def classify_snapshots(stg_routes: DataFrame, dim_route: DataFrame) -> DataFrame:
    """For each snapshot, classify every route seen so far as 'new', 'changed', 'unchanged' or 'absent'."""
    # The collected set is small: one timestamp per batch run, regardless of the number of routes.
    run_timestamps = stg_routes.agg(collect_set("snapshot_ts")).scalar()
    next_snapshot_ts = coalesce(
        lead("snapshot_ts").over(_snapshot_order_window()), instant(datetime.max)
    )
    records = stg_routes.select(
        col("route_id").alias("route_id_nk"),
        col("snapshot_ts").alias("listed_at"),
        next_snapshot_ts.alias("listed_next"),
        (row_number().over(_snapshot_order_window()) == 1).alias("is_first"),
        _snapshot_attributes().alias("listed"),
    ).withColumn("runs", run_timestamps)
    # Each record covers its own run and any runs the route is absent from before its next record.
    covered_runs = F.filter(
        "runs", lambda run_ts: is_valid_at(run_ts, "listed_at", "listed_next")
    )
    is_present = col("snapshot_ts") == col("listed_at")
    joined = lookup_join(
        records.withColumn("snapshot_ts", explode(covered_runs)),
        dim_route.select(
            "route_id_nk",
            "valid_from",
            "valid_to",
            _snapshot_attributes().alias("stored"),
        ),
        ["route_id_nk"],
        where=is_present
        & expr("NOT is_first AND valid_from < snapshot_ts AND snapshot_ts <= valid_to"),
    )
    incoming = col("listed")
    existing = col("stored")
    change_kind = (
        when(~is_present, "absent")
        .when(col("is_first"), "new")
        .when(_any_attribute_changed(incoming, existing), "changed")
        .otherwise("unchanged")
    )
    flags = [
        _attribute_changed(incoming, existing, name).alias(flag)
        for name, flag in CHANGE_FLAGS.items()
    ]
    return joined.select(
        "snapshot_ts", "route_id_nk", change_kind.alias("change_kind"), *flags
    )


def get_routes_as_of(dim_route: DataFrame, as_of_ts: datetime) -> DataFrame:
    """Return the version of each route that was valid at ``as_of_ts``."""
    return dim_route.filter(is_valid_at(instant(as_of_ts)))


def get_current_routes(dim_route: DataFrame) -> DataFrame:
    """Return the current version of each route."""
    return dim_route.filter("is_current")


def with_previous_fare(dim_route: DataFrame) -> DataFrame:
    """Add a 1-based ``version_no`` and the preceding version's fare as ``previous_fare``."""
    version_window = Window.partitionBy("route_id_nk").orderBy("valid_from")
    return dim_route.withColumns(
        {
            "version_no": row_number().over(version_window),
            "previous_fare": lag("base_fare").over(version_window),
        }
    )


def resolve_route_number_owners(dim_route: DataFrame) -> DataFrame:
    """Map each public route number to one version per non-overlapping period [owned_from, owned_to).

    If several routes share a number, the lowest route id takes precedence. Resolving this on the
    dimension prevents fan-out in joins on route number. Each number has at most one period per
    batch run.
    """
    versions = dim_route.filter("route_number IS NOT NULL").select(
        "route_number", "route_id_nk", "route_sk", "valid_from", "valid_to"
    )
    boundaries = versions.select(
        "route_number", explode(array("valid_from", "valid_to")).alias("owned_from")
    )
    boundary_window = Window.partitionBy("route_number").orderBy("owned_from")
    periods = boundaries.distinct().withColumn(
        "owned_to", lead("owned_from").over(boundary_window)
    )
    candidates = lookup_join(
        versions, periods, ["route_number"], "inner", is_valid_at("owned_from")
    )
    return deduplicate_by_key(
        candidates.drop("valid_to"),
        ["route_number", "owned_from", "owned_to"],
        ["route_id_nk"],
    )
