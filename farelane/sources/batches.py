"""Streaming sinks that write each micro-batch to a plain Parquet folder, ``batch=<number>``.

Write cost depends only on batch size. Writes are idempotent: a replayed batch is skipped if its folder exists.
"""

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from farelane.operators.joins import anti_join, union_all
from farelane.operators.survivors import deduplicate_by_key
from farelane.sources.files import Location
from farelane.sources.tables import StoredTable, TableSpec


class BatchFolders:
    """The micro-batch folders that one stream has written for ``spec`` under ``location``."""

    def __init__(self, location: Location, spec: TableSpec):
        self.spec = spec
        self.root = location / spec.name
        self._bookmark = self.root / "_folded"

    def folder(self, batch_id: int) -> Location:
        return self.root / f"batch={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to a staging folder and rename it into place. Skip batches that already exist."""
        if self.folder(batch_id + 1).exists():
            raise ValueError(f"{self.root.uri} is ahead of the stream's checkpoint")
        if not self.folder(batch_id).exists():
            staging_folder = self.root.new_folder("_draft")
            self.spec.write(df, staging_folder)
            staging_folder.move_to(self.folder(batch_id))

    def read(self) -> DataFrame:
        """Read all batches that haven't been compacted."""
        return self.rows_of(self.unfolded()).drop("batch")

    def unfolded(self) -> list[int]:
        last_compacted_id = max(map(int, self._bookmark.read_lines()), default=-1)
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in self.root.names()
            if name.startswith("batch=")
        )
        return sorted(
            batch_id for batch_id in batch_ids if batch_id > last_compacted_id
        )

    def rows_of(
        self, batch_ids: list[int], partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        batch_spec = replace(self.spec, columns=f"{self.spec.columns}, batch bigint")
        df = batch_spec.scan(
            self.root, [self.folder(batch_id).name for batch_id in batch_ids]
        )
        return (
            df
            if partitions is None
            else df.filter(col(self.spec.partition_by).isin(list(partitions)))
        )

    def fold(self, merge_fn: Callable[[list[int]], object]) -> None:
        """Compact pending batches with ``merge_fn``, which must be idempotent, then advance the bookmark."""
        if batch_ids := self.unfolded():
            merge_fn(batch_ids)
            self._bookmark.write_lines([str(batch_ids[-1])])


class MergeOnReadTable:
    """A stored table merged with streaming upserts at read time, using the latest batch's row for each key.

    Reads and merges behave like those of the stored table. Merging requires the current ``batch_id``.
    """

    def __init__(self, base_table: StoredTable, batch_id: int | None = None):
        self.stored = base_table
        self.spec = base_table.spec
        self.batch = batch_id
        updates_spec = replace(
            self.spec,
            name=f"{self.spec.name}_updates",
            columns=f"{self.spec.columns}, is_live boolean",
        )
        self.updates = BatchFolders(
            Location(base_table.spark, base_table.location), updates_spec
        )

    def merge(self, df: DataFrame, outdated: DataFrame | None = None) -> None:
        """Upsert ``df`` and write tombstones for the ``outdated`` rows that it doesn't replace."""
        changes_df = self.spec.conform(df).withColumn("is_live", lit(True))
        if outdated is not None:
            deleted_df = anti_join(outdated, df, self.spec.address)
            changes_df = union_all(
                changes_df,
                deleted_df.selectExpr(*self.spec.address, "false AS is_live"),
            )
        self.updates.write(changes_df, self.batch)

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        latest_df = self._latest(self.updates.unfolded(), partitions)
        unchanged_df = anti_join(
            self.stored.read(partitions), latest_df, self.spec.address
        )
        return unchanged_df.unionByName(latest_df.filter("is_live").drop("is_live"))

    def fold(self) -> None:
        """Compact pending batches into the stored table so that reads no longer need to scan them."""

        def merge_batches(batch_ids: list[int]) -> None:
            latest_df = self._latest(batch_ids)
            self.stored.merge(
                latest_df.filter("is_live"), outdated=latest_df.filter("NOT is_live")
            )

        self.updates.fold(merge_batches)

    def _latest(
        self, batch_ids: list[int], partitions: Collection[object] | None = None
    ) -> DataFrame:
        df = self.updates.rows_of(batch_ids, partitions)
        if len(batch_ids) > 1:
            df = deduplicate_by_key(df, self.spec.address, first_by="-batch")
        return df.drop("batch")
