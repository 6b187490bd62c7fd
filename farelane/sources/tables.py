"""Parquet tables with atomic commits, using the write-audit-publish pattern.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and a job can't read from the
folder it overwrites. Every write is therefore a plain ``DataFrame.write`` to a new folder, committed by
updating the ``_current`` pointer file, which lists the table's folders. A job that fails before the commit
leaves only an orphaned folder, and a DataFrame read before a write keeps seeing the previous snapshot.
"""

import threading
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelane.functions.uuids import pack_id, unpack_id
from farelane.operators.joins import anti_join, union_all
from farelane.sources.files import Location, OwnFolder
from farelane.sources.schemas import create_empty_df, schema_of
from farelane.sources.scratch import HIGH_COMPRESSION_CODEC

# Partition value that Spark writes when the partition column is null.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """Stored table definition: DDL columns, primary key and partition column.

    ``uuids`` lists string columns that usually contain UUIDs. It is only an optimization hint; any string is valid.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    partition_by: str | None = None
    uuids: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return schema_of(self.columns)

    @property
    def address(self) -> list[str]:
        """The primary key columns plus the partition column, if any."""
        return list(dict.fromkeys(filter(None, (*self.key, self.partition_by))))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
                for f in self.schema
            )
        )

    def write(self, df: DataFrame, folder: Location) -> None:
        """Write ``df`` to a new folder. Small partitions get one file each; large ones are split across tasks."""
        df = self.conform(df)
        partition_col = self.partition_by
        if partition_col:
            packed = df.withColumns({name: pack_id(name) for name in self.uuids})
            df = packed.hint("rebalance", partition_col).withColumns(
                {name: unpack_id(name) for name in self.uuids}
            )
        df.write.parquet(
            folder.uri, partitionBy=partition_col, compression=HIGH_COMPRESSION_CODEC
        )

    def scan(self, root: Location, folders: Sequence[str]) -> DataFrame:
        """Read the given folders under ``root``."""
        if not folders:
            return create_empty_df(root.spark, self.schema)
        reader = root.spark.read.schema(self.schema).option("basePath", root.uri)
        return reader.parquet(*((root / folder).uri for folder in folders)).selectExpr(
            *self.schema.names
        )


def partition_of(folder: str) -> str:
    """Parse the partition value from a folder path; return an empty string for unpartitioned tables."""
    return folder.partition("/")[2].partition("=")[2]


def filter_partition_folders(
    folders: Iterable[str], partitions: Iterable[object] | None
) -> list[str]:
    """Return the folders for the given partitions, or all folders if ``partitions`` is None."""
    partition_values = None if partitions is None else set(map(str, partitions))
    return [
        folder
        for folder in folders
        if partition_values is None or partition_of(folder) in partition_values
    ]


@dataclass(frozen=True)
class Draft:
    """A staged write that can be validated and reused before it is published to the table's readers.

    Rows with a null partition value are quarantined in ``set_aside`` and never published, so a single write
    can separate valid rows from rejected ones.
    """

    table: "StoredTable"
    location: OwnFolder
    folders: list[str]
    aside: list[str]

    @property
    def rows(self) -> DataFrame:
        return self.table.rows_in(self.folders)

    @property
    def set_aside(self) -> DataFrame:
        return self.table.rows_in(self.aside)

    @property
    def partitions(self) -> set[str]:
        return set(map(partition_of, self.folders))

    def whole(self) -> "Draft":
        """Return this draft, or raise if any rows were quarantined."""
        if self.aside:
            raise ValueError(
                f"rows for {self.table.spec.name} lack their {self.table.spec.partition_by}"
            )
        return self

    def replace(self, partitions: Collection[object] | None = None) -> None:
        """Publish the staged rows, overwriting the whole table or only the given partitions."""
        if filter_partition_folders(self.folders, partitions) != self.folders:
            raise ValueError(
                f"rows for {self.table.spec.name} lie outside the partitions to replace"
            )
        self.table.publish(self.folders, removed=self.table.folders(partitions))

    def append(self) -> None:
        """Append the staged rows to the table. An empty draft is discarded, leaving the table unchanged."""
        if not self.folders or (
            not self.table.spec.partition_by and self.rows.isEmpty()
        ):
            return self.discard()
        self.table.publish(self.folders)

    def discard(self) -> None:
        self.location.remove()


class StoredTable:
    """A single-writer table defined by ``spec`` under ``location``. Reads as empty until the first write."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.location = location
        self.spec = spec
        self.root = Location(spark, location) / spec.name
        self._pointer = self.root / "_current"
        self._publishing = threading.Lock()
        # Folders are immutable, so cache scans to avoid listing their files on every read.
        self._scan = lru_cache(maxsize=4)(lambda folders: spec.scan(self.root, folders))

    def exists(self) -> bool:
        return self._pointer.exists()

    def folders(self, partitions: Iterable[object] | None = None) -> list[str]:
        """Return the folders under ``root`` that make up the current snapshot."""
        return filter_partition_folders(self._pointer.read_lines(), partitions)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot. If ``partitions`` is given, all others are pruned before file listing."""
        return self.rows_in(self.folders(partitions))

    def rows_in(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(tuple(folders))

    def draft(self, df: DataFrame) -> Draft:
        """Stage ``df`` with the table's schema, without publishing it."""
        location = self.root.new_folder("rows=write")
        partition_col = self.spec.partition_by
        self.spec.write(df, location)
        if not partition_col:
            return Draft(self, location, [location.name], aside=[])
        folders = [
            f"{location.name}/{name}"
            for name in location.names()
            if name.startswith(f"{partition_col}=")
        ]
        quarantined = filter_partition_folders(folders, [_DEFAULT_PARTITION])
        return Draft(
            self,
            location,
            [folder for folder in folders if folder not in quarantined],
            quarantined,
        )

    def replace(
        self, df: DataFrame, partitions: Collection[object] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        self.draft(df).whole().replace(partitions)

    def append(self, df: DataFrame) -> None:
        """Append rows. The caller must ensure their keys are not already in the table."""
        self.draft(df).whole().append()

    def merge(
        self,
        updates: DataFrame,
        outdated: DataFrame | None = None,
        unseen: DataFrame | None = None,
        partitions: Collection[object] | None = None,
    ) -> None:
        """Upsert by key, rewriting only the affected partitions.

        ``outdated`` contains existing rows to remove: deletes, and rows that move to another partition.
        ``unseen`` contains additional rows whose keys are known to be new, so they skip the key lookup.
        Inputs are read more than once, so they should be stored or materialized. If the affected ``partitions``
        are given, inputs are read only once, and ``outdated`` must then also include the keys of ``updates``.
        """
        inserts = [] if unseen is None else [self.spec.conform(unseen)]
        upserts = union_all(self.spec.conform(updates), *inserts)
        if not self.exists():
            return self.replace(upserts)
        affected = updates
        if outdated is not None:
            affected = union_all(updates, outdated) if partitions is None else outdated
        if partitions is None:
            affected_partitions = (
                union_all(affected, *inserts)
                .selectExpr(self.spec.partition_by or "''")
                .distinct()
            )
            partitions = [partition for (partition,) in affected_partitions.collect()]
        if partitions:
            unchanged = anti_join(self.read(partitions), affected, self.spec.key)
            self.replace(unchanged.unionByName(upserts), partitions)

    def publish(self, added: Sequence[str] = (), removed: Iterable[str] = ()) -> None:
        """Commit the added and removed folders by updating the pointer file."""
        removed_folders = set(removed)
        with self._publishing:
            self._pointer.write_lines(
                [
                    *(
                        folder
                        for folder in self.folders()
                        if folder not in removed_folders
                    ),
                    *added,
                ]
            )
