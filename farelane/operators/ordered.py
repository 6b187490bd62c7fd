"""Window functions over ordered groups that may be far too large for one task.

A standard window processes each key in a single task. Here rows are first range-partitioned by (key, order)
into blocks of roughly equal size, so a hot key can span multiple blocks. The window runs within each block,
and state from earlier blocks is carried over through a summary with one row per block.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    greatest,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from farelane.sources.scratch import materialize

_BLOCK_COLUMN = "_block"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a non-null ``key`` and totally ordered by ``order`` within each group."""

    blocks: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    is_placed: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition rows into blocks, materialized because range boundaries can change on recomputation."""
        partitioned = df.repartitionByRange(*key, *order)
        return cls(
            materialize(partitioned.withColumn(_BLOCK_COLUMN, spark_partition_id())),
            key,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK_COLUMN)

    def with_previous(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add a struct of the previous row's order columns and ``columns``; null for a group's first row."""
        row = struct(*self.order, *columns)
        previous = coalesce(lag(row).over(self._within_block()), "_carried")
        return self._extended(self._carrying_max(row), name, previous)

    def with_earlier_max(self, name: str, value: Column) -> "OrderedGroups":
        """Add the maximum non-null ``value`` over all preceding rows in the group."""
        running_max = F.max(value).over(
            self._within_block().rowsBetween(*_PRECEDING_ROWS)
        )
        return self._extended(
            self._carrying_max(value), name, greatest(running_max, "_carried")
        )

    def with_position(self, name: str) -> "OrderedGroups":
        """Add a consecutive, 1-based row number within each group."""
        preceding_blocks = (
            Window.partitionBy(*self.key)
            .orderBy(_BLOCK_COLUMN)
            .rowsBetween(*_PRECEDING_ROWS)
        )
        counts = self.blocks.groupBy(_BLOCK_COLUMN, *self.key).count()
        offsets = counts.select(
            _BLOCK_COLUMN,
            *self.key,
            F.sum("count").over(preceding_blocks).alias("_carried")
        )
        row_number = coalesce("_carried", lit(0)) + F.row_number().over(
            self._within_block()
        )
        return self._extended(offsets.filter("_carried IS NOT NULL"), name, row_number)

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(_BLOCK_COLUMN, *self.key).orderBy(*self.order)

    def _carrying_max(self, value: Column) -> DataFrame:
        """For each block, return the one group that can continue from earlier blocks and its running maximum."""
        last_group_max = F.max(struct(*self.key, value.alias("_carried"))).alias("tail")
        block_summaries = self.blocks.groupBy(_BLOCK_COLUMN).agg(last_group_max)
        # This window is unpartitioned, but it processes only one row per shuffle partition.
        preceding_max = F.max("tail").over(
            Window.orderBy(_BLOCK_COLUMN).rowsBetween(*_PRECEDING_ROWS)
        )
        return block_summaries.select(
            _BLOCK_COLUMN, preceding_max.alias("tail")
        ).select(_BLOCK_COLUMN, "tail.*")

    def _extended(
        self, carryover: DataFrame, name: str, value: Column
    ) -> "OrderedGroups":
        """Add a column. At most one group continues into each block, so ``carryover`` is small enough to broadcast."""
        blocks = self.blocks
        if not self.is_placed:
            # Assign one block per task: hash partitioning would give some tasks several blocks of a hot key.
            num_partitions = int(
                blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            blocks = blocks.repartitionById(num_partitions, _BLOCK_COLUMN)
        joined = blocks.join(broadcast(carryover), [_BLOCK_COLUMN, *self.key], "left")
        return replace(
            self, blocks=joined.withColumn(name, value).drop("_carried"), is_placed=True
        )
