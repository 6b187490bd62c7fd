"""Batch and streaming readers for position messages in a Kafka topic or a folder.

Both sources return the ``raw.MESSAGES`` schema. Reading a topic requires Spark's Kafka connector.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from farelane.functions.timestamps import to_timestamp_ntz
from farelane.sources.raw import FILES_PER_BATCH, MESSAGES, read_table, stream_table

_OFFSET_BITS = 48


@dataclass(frozen=True)
class MessageFolder:
    """Message source backed by Parquet files."""

    path: str
    files_per_batch: int | None = FILES_PER_BATCH

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, MESSAGES, self.path)

    def stream(self, spark: SparkSession, single_batch: bool = False) -> DataFrame:
        """Stream new messages. ``single_batch`` disables the micro-batch size limit."""
        return stream_table(
            spark, MESSAGES, self.path, None if single_batch else self.files_per_batch
        )


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka message source. Offsets are 'earliest', 'latest' or connector JSON; streams ignore ``ending_offsets``."""

    servers: str
    name: str = "vehicle_positions"
    starting_offsets: str = "earliest"
    ending_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.reader_options())
        return kafka_records_to_messages(
            reader.option("endingOffsets", self.ending_offsets).load()
        )

    def stream(self, spark: SparkSession, single_batch: bool = False) -> DataFrame:
        """Stream new messages. ``single_batch`` disables the micro-batch size limit."""
        options = self.reader_options()
        if single_batch:
            options.pop("maxOffsetsPerTrigger", None)
        return kafka_records_to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )


MessageSource = MessageFolder | KafkaTopic


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving a unique ID from the partition and offset."""
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        to_timestamp_ntz("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )
