"""Ride and payment facts. Each staged record becomes either one fact row or one quarantine row."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from farelane.operators.joins import union_all
from farelane.plans.facts import payments, rides
from farelane.plans.facts.quarantine import (
    write_fact_draft,
    filter_resolved,
    with_load_timestamp,
    filter_unresolved,
)
from farelane.plans.staging.cleaning import stage_payments, stage_rides
from farelane.plans.warehouse import FACT_PAYMENT, FACT_QUARANTINE, FACT_RIDE, Warehouse
from farelane.sources.raw import PAYMENTS, RIDES, RawTable
from farelane.sources.schemas import create_empty_df
from farelane.sources.tables import Draft, TableSpec


@dataclass(frozen=True)
class TransactionFact:
    """Pipeline from a raw ``source`` to a fact ``table``: ``stage``, ``link``, then accept or quarantine.

    A row missing any ``mandatory`` dimension is quarantined, with its staged record stored in the column
    named by ``record``. The time dimension must cover the timestamp columns listed in ``times``.
    """

    source: RawTable
    table: TableSpec
    stage: Callable[..., DataFrame]
    link: Callable[..., DataFrame]
    mandatory: tuple[str, ...]
    times: tuple[str, ...]
    record: str
    as_staged: tuple[str, ...]
    quarantine_columns: tuple[str, ...]

    def accepted(self, linked_df: DataFrame) -> DataFrame:
        """Return the linked rows that matched every required dimension."""
        return filter_resolved(linked_df, *self.mandatory)

    def quarantined(self, linked_df: DataFrame) -> DataFrame:
        """Convert unresolved rows to quarantine rows, including the staged record needed for a retry."""
        quarantined_df = filter_unresolved(linked_df, *self.mandatory).selectExpr(
            f"'{self.table.name}' AS fact_name",
            f"{self.table.key[0]} AS natural_key",
            "user_id_nk AS user_id",
            *self.quarantine_columns,
            "reason",
            f"struct({', '.join(self.as_staged)}) AS {self.record}",
        )
        return union_all(
            create_empty_df(linked_df.sparkSession, FACT_QUARANTINE.schema),
            quarantined_df,
        ).drop("load_dt")

    def unlink(self, linked_df: DataFrame) -> DataFrame:
        """Reconstruct the staged records from linked or stored fact rows."""
        return linked_df.selectExpr(*self.as_staged)

    def draft(
        self, warehouse: Warehouse, linked_df: DataFrame, run_ts: datetime
    ) -> Draft:
        """Write a draft of the fact table, separating out the rows to quarantine."""
        return write_fact_draft(
            warehouse.table(self.table), linked_df, run_ts, *self.mandatory
        )

    def publish(self, warehouse: Warehouse, draft: Draft, run_ts: datetime) -> None:
        """Overwrite the fact table and its quarantine partition from a draft."""
        quarantined_df = with_load_timestamp(self.quarantined(draft.set_aside), run_ts)
        warehouse.fact_quarantine.replace(quarantined_df, partitions=[self.table.name])
        draft.replace()


RIDE_FACT = TransactionFact(
    RIDES,
    FACT_RIDE,
    stage=stage_rides,
    link=lambda staged_df, warehouse, *passthrough_cols: rides.link_rides(
        staged_df, *warehouse.ride_dimensions(), *passthrough_cols
    ),
    mandatory=("user", "route"),
    times=("start_ts", "end_ts"),
    record="ride",
    as_staged=rides.AS_STAGED,
    quarantine_columns=(
        "route_id_nk AS route_id",
        "as_staged.start_time AS occurred_at",
    ),
)
PAYMENT_FACT = TransactionFact(
    PAYMENTS,
    FACT_PAYMENT,
    stage=stage_payments,
    link=lambda staged_df, warehouse, *passthrough_cols: payments.link_payments(
        staged_df, warehouse.dim_user.read(), *passthrough_cols
    ),
    mandatory=("user",),
    times=("created_ts",),
    record="payment",
    as_staged=payments.STAGED_COLUMN_EXPRS,
    quarantine_columns=("as_staged.created_at AS occurred_at",),
)
TRANSACTION_FACTS = (RIDE_FACT, PAYMENT_FACT)
