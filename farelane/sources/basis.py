"""Lineage tracking to detect when a derived table is out of date with its source, as ``make`` does for files."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from farelane.operators.days import distinct_days
from farelane.operators.joins import semi_join
from farelane.sources.scratch import materialize
from farelane.sources.tables import StoredTable, TableSpec, partition_of


class SourceLineage:
    """Track the ``source`` folders that a ``derived`` table was built from (``then``) and the current ones (``now``).

    The lineage file is only an optimization, valid while the derived table is unchanged. After any other
    write or an interrupted run, ``then`` is None and everything is reprocessed.
    """

    def __init__(self, derived: StoredTable, source: StoredTable):
        self._derived, self._source = derived, source
        self._note = derived.root / f"_built_on_{source.spec.name}"
        lineage_lines = self._note.read_lines()
        self.then = lineage_lines[1:] if lineage_lines[:1] == [self._digest()] else None
        self.now = source.folders()

    @property
    def has_changed(self) -> bool:
        return self.then != self.now

    def changed_partitions(self) -> set[str] | None:
        """Return the source partitions written or emptied since the recorded snapshot. None means all partitions."""
        return (
            None
            if self.then is None
            else set(map(partition_of, set(self.then) ^ set(self.now)))
        )

    def earlier_rows(self) -> DataFrame | None:
        """Read the recorded source snapshot, or return None if it is unknown or has expired."""
        if self.then is None or not all(
            (self._source.root / folder).exists() for folder in self.then
        ):
            return None
        return self._source.rows_in(self.then)

    def note(self) -> None:
        """Record that the current derived table is up to date with the source snapshot taken at initialization."""
        self._note.write_lines([self._digest(), *self.now])

    def _digest(self) -> str:
        return hashlib.sha256("\n".join(self._derived.folders()).encode()).hexdigest()


def lookup_candidate_rows(table: StoredTable, ids_df: DataFrame) -> DataFrame:
    """Return stored rows matching these IDs, including hash collisions, reading only the matching date partitions.

    A sidecar index stores an eight-byte ID hash per row. It is first refreshed for any partitions written
    since its last use. The index lookup shuffles only hashes.
    """
    if not table.folders():
        return table.read()
    partition_col = table.spec.partition_by
    id_hash = xxhash64(*table.spec.key).alias("id_hash")
    index_spec = TableSpec(
        f"{table.spec.name}_ids",
        f"id_hash bigint, {partition_col} date",
        ("id_hash",),
        partition_col,
    )
    index = StoredTable(table.spark, table.location, index_spec)
    lineage = SourceLineage(index, table)
    if lineage.has_changed:
        changed_partitions = lineage.changed_partitions()
        index.replace(
            table.read(changed_partitions).select(id_hash, partition_col),
            changed_partitions,
        )
        lineage.note()
    matches_df = materialize(
        index.read().join(ids_df.select(id_hash).distinct(), "id_hash", "left_semi")
    )
    pruned_df = table.read(distinct_days(matches_df, partition_col)).select(
        "*", id_hash
    )
    return semi_join(pruned_df, matches_df, ["id_hash"]).drop("id_hash")
