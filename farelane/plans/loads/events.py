"""Merge position events into the event table so that each event is counted exactly once.

Windows are recomputed from these events rather than updated incrementally: a rounded mean cannot be
updated exactly, a maximum cannot be retracted, and recomputation is safe to retry after a failure.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct

from farelane.functions.timestamps import day_of
from farelane.operators.joins import semi_join, anti_join
from farelane.operators.survivors import nulls_last
from farelane.plans.staging.cleaning import EVENT_PRECEDENCE
from farelane.sources.basis import lookup_candidate_rows
from farelane.sources.scratch import materialize
from farelane.sources.tables import Draft, StoredTable


def with_service_date(events: DataFrame) -> DataFrame:
    """Add the ``service_date`` partition column."""
    return events.withColumn("service_date", day_of("event_time"))


@dataclass(frozen=True)
class EventMerge:
    """A pending merge of deduplicated events into an event table. Nothing is published until ``commit``.

    ``added`` holds the events to insert, ``displaced`` the stored duplicates they replace, and ``days``
    the partitions of both. Commit only after writing everything derived from the merge, so that a job
    that fails earlier detects the same changes on retry.
    """

    table: StoredTable
    added: DataFrame
    days: set[date]
    displaced: DataFrame | None = None
    draft: Draft | None = None

    @classmethod
    def of_new(cls, table: StoredTable, events: DataFrame) -> "EventMerge":
        """Plan an insert of events known to be new. They are written once, to their final location, and read back."""
        draft = table.draft(with_service_date(events))
        return cls(
            table,
            draft.rows,
            set(map(date.fromisoformat, draft.partitions)),
            draft=draft,
        )

    @classmethod
    def of_unseen(cls, table: StoredTable, events: DataFrame) -> "EventMerge":
        """Plan an insert of events whose ID is not in any partition. Only candidate partitions are read."""
        existing_ids = lookup_candidate_rows(table, events).select("event_id")
        return cls.of_new(table, events.join(existing_ids, "event_id", "left_anti"))

    @classmethod
    def of_earliest(
        cls, table: StoredTable, events: DataFrame, days: set[date]
    ) -> "EventMerge":
        """Plan an upsert that keeps each event's earliest received copy. Stored duplicates must be within ``days``."""
        if not table.folders(days):
            return cls.of_new(table, events)
        events = with_service_date(materialize(events))
        existing = semi_join(table.read(days), events, ["event_id"]).selectExpr(
            "event_id", "struct(*) AS stored"
        )
        has_precedence = struct(*nulls_last(EVENT_PRECEDENCE)) < struct(
            *nulls_last(EVENT_PRECEDENCE, "stored")
        )
        upserts = materialize(
            events.join(existing, "event_id", "left").filter(
                isnull("stored") | has_precedence
            )
        )
        new_days, old_days = upserts.selectExpr(
            "collect_set(service_date)", "collect_set(stored.service_date)"
        ).first()
        replaced = (
            upserts.filter("stored IS NOT NULL").select("stored.*")
            if old_days
            else None
        )
        return cls(table, upserts.drop("stored"), {*new_days, *old_days}, replaced)

    @property
    def changed(self) -> DataFrame:
        """The events whose windows must be recomputed."""
        return (
            self.added
            if self.displaced is None
            else self.added.unionByName(self.displaced)
        )

    def unchanged_on(self, days: Collection[date]) -> DataFrame:
        """Return the stored events for ``days`` that this merge does not replace."""
        existing = self.table.read(days)
        return (
            existing
            if self.displaced is None
            else anti_join(existing, self.displaced, ["event_id"])
        )

    def commit(self) -> None:
        """Append the events. Partitions are rewritten only if an out-of-order duplicate replaces a stored event."""
        if self.draft:
            self.draft.append()
        elif self.displaced is None:
            self.table.append(self.added)
        else:
            self.table.merge(self.added, outdated=self.displaced)
