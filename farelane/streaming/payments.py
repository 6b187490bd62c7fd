"""Streaming jobs that load payment exports and match payments to rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.timestamps import HOUR, day_of, descending_time_key, seconds
from farelane.operators.days import expand_days, distinct_days
from farelane.operators.joins import semi_join, anti_join, union_all
from farelane.operators.ordered import OrderedGroups
from farelane.plans.facts.payments import is_successful
from farelane.plans.facts.transactions import PAYMENT_FACT
from farelane.plans.loads.incremental import upsert_payments
from farelane.plans.staging.cleaning import stage_payments
from farelane.plans.warehouse import FACT_PAYMENT, STAGED_PAYMENT_SCHEMA, Warehouse
from farelane.session import run_concurrently
from farelane.sources.scratch import materialize, scratch_scope
from farelane.sources.tables import TableSpec
from farelane.streaming.runner import start_stream

STREAMED_PAYMENTS = TableSpec(
    "streamed_payments",
    f"{STAGED_PAYMENT_SCHEMA}, landed_at timestamp_ntz",
    key=("payment_id",),
)
RIDE_MATCHES = TableSpec(
    "ride_payment_matches",
    "ride_id string, end_time timestamp_ntz, paid_at timestamp_ntz, is_overdue boolean, day date",
    key=("ride_id", "end_time"),
    partition_by="day",
)
# Retained to match rides that are exported after their payment.
SUCCESSFUL_PAYMENTS = TableSpec(
    "successful_payments",
    "ride_id string, created_at timestamp_ntz, day date",
    key=("ride_id", "created_at"),
    partition_by="day",
)

PAYMENT_DUE_SECONDS = HOUR


def start_payment_fact(
    raw_payments: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream each payment's latest export into the payment fact, so pending payments get their final status.

    Each micro-batch appends its latest record per payment without reading stored data. ``read_current_payments``
    merges these with the stored rows on read, and ``fold_payments`` upserts them permanently. The stream can
    therefore take over from a batch load, and replayed or stale batches have no effect.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.batches(STREAMED_PAYMENTS).write(stage_payments(batch_df), batch_id)

    return start_stream(raw_payments, warehouse, FACT_PAYMENT.name, append_batch, every)


def read_current_payments(warehouse: Warehouse) -> DataFrame:
    """Return the payment fact as of the latest micro-batch, including batches not yet compacted."""
    streamed_df = warehouse.batches(STREAMED_PAYMENTS).read()
    stored_df = warehouse.fact_payment.read().drop("load_dt")
    keys_df = streamed_df.selectExpr("payment_id AS payment_id_nk").distinct()
    quarantined_df = warehouse.fact_quarantine.read([FACT_PAYMENT.name]).select(
        "payment.*"
    )
    existing_df = quarantined_df.unionByName(
        PAYMENT_FACT.unlink(semi_join(stored_df, keys_df, FACT_PAYMENT.key))
    )
    latest_df = PAYMENT_FACT.accepted(
        PAYMENT_FACT.link(stage_payments(streamed_df, existing_df), warehouse)
    )
    return anti_join(stored_df, keys_df, FACT_PAYMENT.key).unionByName(
        semi_join(latest_df, keys_df, FACT_PAYMENT.key)
    )


def fold_payments(warehouse: Warehouse) -> None:
    """Upsert streamed payments into the stored fact table, quarantining those with unknown users."""
    streamed_table = warehouse.batches(STREAMED_PAYMENTS)
    with scratch_scope(warehouse.spark):
        streamed_table.fold(
            lambda batches: upsert_payments(
                warehouse, streamed_table.rows_of(batches).drop("batch")
            )
        )


def _with_first_payment(ride_ends_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Add a ``found`` column with the earliest payment time between each ride's end and its payment deadline.

    This is a forward as-of join implemented as a union sorted by descending time, which avoids pairing every
    ride end with every payment. In that order, the match is the last payment preceding the ride end.
    """
    timeline_df = union_all(
        ride_ends_df, payments_df.select("ride_id", "created_at")
    ).withColumns(
        {
            "ago": descending_time_key(coalesce("end_time", "created_at")),
            "is_end": isnotnull("end_time"),
        }
    )
    payment_struct = when(~col("is_end"), struct("ago", "created_at"))
    ordered_groups = OrderedGroups.of(
        timeline_df, ["ride_id"], ["ago", "is_end"]
    ).with_earlier_max("next", payment_struct)
    is_on_time = col("next.created_at") <= col("end_time") + seconds(
        PAYMENT_DUE_SECONDS
    )
    return ordered_groups.rows.filter("is_end").withColumn(
        "found", when(is_on_time, col("next.created_at"))
    )


def start_ride_matching(
    raw_rides: DataFrame,
    raw_payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of completed rides, flagging those without a successful payment within one hour.

    Either side may arrive first, with unbounded delay. A stream-stream join would evict state at the watermark,
    so both sides are stored in tables partitioned by day, and a late-arriving payment clears its ride's flag.
    """

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches_table = warehouse.live(RIDE_MATCHES, batch_id)
        payments_table = warehouse.table(SUCCESSFUL_PAYMENTS)
        incoming_df = materialize(batch_df.distinct())
        days = distinct_days(incoming_df, "day")
        ride_ids_df = incoming_df.select("ride_id").distinct()
        existing_matches_df = semi_join(
            matches_table.read(expand_days(days, before=1)), ride_ids_df, ["ride_id"]
        )
        existing_payments_df = semi_join(
            payments_table.read(expand_days(days, after=1)), ride_ids_df, ["ride_id"]
        )
        new_payments_df = incoming_df.filter("created_at IS NOT NULL").join(
            existing_payments_df, list(SUCCESSFUL_PAYMENTS.key), "left_anti"
        )
        ride_ends_df = (
            union_all(incoming_df.filter("end_time IS NOT NULL"), existing_matches_df)
            .groupBy("ride_id", "end_time", "day")
            .agg(
                F.min("paid_at").alias("known"),
                count("is_overdue").alias("stored_rows"),
            )
        )
        changed_df = (
            _with_first_payment(
                ride_ends_df, union_all(new_payments_df, existing_payments_df)
            )
            .withColumn("paid_at", least("known", "found"))
            .filter("stored_rows = 0 OR NOT paid_at <=> known")
            .withColumn("is_overdue", isnull("paid_at"))
        )
        run_concurrently(
            warehouse.spark,
            lambda: matches_table.merge(changed_df),
            lambda: payments_table.append(new_payments_df),
        )

    events_df = union_all(
        raw_rides.select("ride_id", "end_time").dropna(),
        raw_payments.filter(is_successful()).select("ride_id", "created_at").dropna(),
    ).withColumn("day", day_of(coalesce("end_time", "created_at")))
    return start_stream(events_df, warehouse, RIDE_MATCHES.name, match_batch, every)
