"""Streaming ingestion of position events into staging."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from farelane.plans.loads.events import with_service_date
from farelane.plans.staging.cleaning import EVENT_PRECEDENCE
from farelane.plans.staging.messages import (
    filter_accepted_messages,
    decode_messages,
    rejected_messages,
)
from farelane.plans.warehouse import POSITION_EVENTS, REJECTED_MESSAGES, Warehouse
from farelane.session import run_concurrently
from farelane.sources.scratch import materialize
from farelane.streaming.runner import (
    deduplicate_across_batches,
    start_aggregate,
    start_stream,
    with_history,
)

INGESTED_EVENTS = replace(
    POSITION_EVENTS,
    name="stg_ingested_events",
    columns=f"message_id bigint, {POSITION_EVENTS.columns}",
    key=("message_id",),
)
DEAD_LETTERS = replace(REJECTED_MESSAGES, name="dead_letters")
DISTINCT_EVENTS = replace(POSITION_EVENTS, name="stg_distinct_events")


def start_ingest(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Decode messages into staging, routing invalid ones to the dead-letter table with their payload."""
    events = warehouse.batches(INGESTED_EVENTS)
    dead_letters = warehouse.batches(DEAD_LETTERS)

    def route_messages(batch_df: DataFrame, batch_id: int) -> None:
        decoded = materialize(batch_df)
        run_concurrently(
            warehouse.spark,
            lambda: events.write(
                with_service_date(filter_accepted_messages(decoded)), batch_id
            ),
            lambda: dead_letters.write(rejected_messages(decoded), batch_id),
        )

    return start_stream(
        decode_messages(messages), warehouse, "ingest", route_messages, every
    )


def start_deduplication(
    copies: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each event once, however far apart its duplicates arrive. State holds one count per event ID."""

    def append_new_events(batch_df: DataFrame, batch_id: int) -> None:
        new_events = deduplicate_across_batches(
            batch_df, ["event_id"], EVENT_PRECEDENCE
        )
        warehouse.batches(DISTINCT_EVENTS).write(
            with_service_date(new_events), batch_id
        )

    events_with_counts = with_history(copies, ["event_id"], count("*"))
    return start_aggregate(
        events_with_counts, warehouse, DISTINCT_EVENTS.name, append_new_events, every
    )
