"""A data lake of raw, uncleaned Parquet files, partitioned as ``<date column>=<date>/delivery=<name>/``."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelane.functions.timestamps import day_of
from farelane.sources.files import Location
from farelane.sources.raw import RawTable
from farelane.sources.schemas import create_empty_df, schema_of


@dataclass(frozen=True)
class LakeTable:
    """A raw table partitioned by ``date_column``, which is derived from ``time_column``."""

    spark: SparkSession
    location: str
    table: RawTable
    time_column: str
    date_column: str

    def land(self, df: DataFrame, delivery: str) -> None:
        """Append a delivery. Landing it again adds only what an interrupted attempt left out."""
        if not re.fullmatch(r"[\w.-]+", delivery, re.ASCII):
            raise ValueError(
                f"a delivery's name must be usable as a folder name: {delivery!r}"
            )
        if self._folders(delivery).has_matches():
            df = df.exceptAll(self.read(delivery).select(*df.columns))
        output_df = df.withColumns(
            {self.date_column: day_of(self.time_column), "delivery": lit(delivery)}
        )
        writer = output_df.hint("rebalance", self.date_column).write.mode("append")
        writer.partitionBy(self.date_column, "delivery").parquet(self.location)

    def read(self, delivery: str = "*") -> DataFrame:
        """Read one delivery, or all by default, including the date and ``delivery`` partition columns."""
        columns = [
            self.table.columns,
            self.table.optional,
            f"{self.date_column} date, delivery string",
        ]
        schema = schema_of(", ".join(filter(None, columns)))
        folders = self._folders(delivery)
        if not folders.has_matches():
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(folders.uri)
        )

    def _folders(self, delivery: str) -> Location:
        return (
            Location(self.spark, self.location)
            / f"{self.date_column}=*"
            / f"delivery={delivery}"
        )
