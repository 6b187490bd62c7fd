"""Range-partition large numbers of small records, such as corpus suffixes, into buckets of bounded size.

Spark's per-row overhead would exceed the size of such a record, so each task packs its records for a bucket
into one compressed row (a block) before the shuffle. Range boundaries are sampled, so the bucket count grows
with the data while bucket size stays constant. Hot keys that would overflow a bucket are salted across several.

With very many buckets, a task has too few records per bucket to benefit from packing. Records then go through
a two-stage shuffle: first to a group of consecutive buckets, then to the target bucket. The fan-out of each
stage is only the square root of the bucket count.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from farelane.llm.arrays import Strings, sizes_to_offsets, splitmix64
from farelane.llm.batches import arrow_schema, to_record_batch, split_batches
from farelane.sources.scratch import materialize

# Limits the splitters broadcast to every task. Past this limit, buckets grow in size rather than in number.
MAX_BUCKETS = 1 << 22
_SAMPLES_PER_BUCKET = 32
_MAX_BUCKETS_PER_TASK = 16
_SEND_BUFFER_BYTES = 16 << 20
# Up to this bucket count, the overhead of small blocks is lower than the cost of a second shuffle.
_MAX_DIRECT_BUCKETS = 1 << 15
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "destination": pa.int32(),
        "fields": pa.binary(),
        "sizes": pa.binary(),
        "strings": pa.binary(),
    }
)

# Fields common to all records: document row key, start offset, bucket, and whether the key spans several buckets.
ORIGIN_FIELDS = [
    ("owner", "i8"),
    ("version", "i8"),
    ("start", "i4"),
    ("bucket", "i4"),
    ("is_spread", "?"),
]


@dataclass(frozen=True)
class Records:
    """A structured array of records starting with ``ORIGIN_FIELDS``, with an optional byte string per record."""

    fields: np.ndarray
    strings: pa.LargeBinaryArray | None = None

    @classmethod
    def of(
        cls, dtype: np.dtype, strings: Strings | None = None, **columns: np.ndarray
    ) -> "Records":
        fields = np.zeros(len(columns["start"]), dtype)
        for name, values in columns.items():
            fields[name] = values
        return cls(fields, strings and strings.to_arrow())

    @classmethod
    def joined(cls, chunks: Sequence["Records"]) -> "Records":
        dtype = chunks[0].fields.dtype
        fields = np.concatenate([chunk.fields.view(np.uint8) for chunk in chunks]).view(
            dtype
        )
        if chunks[0].strings is None:
            return cls(fields)
        return cls(fields, pa.concat_arrays([chunk.strings for chunk in chunks]))

    @classmethod
    def unpacked(
        cls, dtype: np.dtype, fields: bytes, sizes: bytes, strings: bytes
    ) -> "Records":
        planes = np.frombuffer(fields, np.uint8).reshape(dtype.itemsize, -1)
        records = np.ascontiguousarray(planes.T).ravel().view(dtype)
        if not sizes:
            return cls(records)
        offsets = sizes_to_offsets(np.frombuffer(sizes, "<i4"))
        return cls(
            records, Strings(np.frombuffer(strings, np.uint8), offsets).to_arrow()
        )

    def packed(self) -> tuple[bytes, bytes, bytes]:
        """Serialize to (fields, string sizes, string data). Fields are split into byte planes to compress better."""
        planes = self.fields.view(np.uint8).reshape(len(self), -1).T.tobytes()
        if self.strings is None:
            return planes, b"", b""
        strings = Strings.of(self.strings)
        return planes, strings.sizes.astype("<i4").tobytes(), strings.data.tobytes()

    def __len__(self) -> int:
        return len(self.fields)

    def __getitem__(self, name: str) -> np.ndarray:
        return np.ascontiguousarray(self.fields[name])

    @property
    def nbytes(self) -> int:
        return self.fields.nbytes + (0 if self.strings is None else self.strings.nbytes)

    def take(self, indices: np.ndarray) -> "Records":
        return Records(
            self.fields.take(indices),
            None if self.strings is None else self.strings.take(indices),
        )


RecordExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, Records]]


def sample_splitters(
    docs: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    key_type: str,
    records_per_bucket: int,
) -> np.ndarray:
    """Sample sorted range boundaries about ``records_per_bucket`` records apart. Hot keys appear more than once.

    Sampling only affects bucket balance: results are the same for any splitters.
    """
    stride = min(_SAMPLES_PER_BUCKET, records_per_bucket)
    fraction = math.sqrt(stride / records_per_bucket)
    sortable_dtype = np.dtype(key_type).newbyteorder(">")
    schema = arrow_schema("key binary, draw double")

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            keys = extract_keys(batch)
            draws = np.random.default_rng(abs(batch["owner"][0].as_py())).random(
                len(keys)
            )
            sampled_keys = keys[draws < fraction].astype(sortable_dtype)
            strings = Strings(
                sampled_keys.view(np.uint8),
                np.arange(len(sampled_keys) + 1) * sortable_dtype.itemsize,
            )
            yield to_record_batch([strings.to_arrow(), draws[draws < fraction]], schema)

    sample = materialize(
        docs.sample(fraction, seed=1).mapInArrow(sample_keys, "key binary, draw double")
    )
    stride = max(stride, math.ceil(sample.count() / MAX_BUCKETS))
    indexed_keys = sample.orderBy("key", "draw").select(
        "key", monotonically_increasing_id().alias("place")
    )
    splitters = (
        indexed_keys.where(col("place") % stride == 0).toArrow()["key"].combine_chunks()
    )
    return np.sort(
        np.frombuffer(Strings.of(splitters).data.tobytes(), sortable_dtype).astype(
            key_type
        )
    )


def _assign_buckets(
    keys: np.ndarray, records: Records, splitters: np.ndarray
) -> Records:
    """Assign buckets in place. Hot-key records are flagged and salted by origin, so retries are deterministic."""
    buckets = np.searchsorted(splitters, keys, "right")
    hot_rows = np.flatnonzero(buckets >= 2)
    hot_rows = hot_rows[splitters[buckets[hot_rows] - 2] == keys[hot_rows]]
    bucket_counts = (
        buckets[hot_rows] - np.searchsorted(splitters, keys[hot_rows], "left")
    ).astype(np.uint64)
    origins = records.fields[hot_rows]
    salt = splitmix64(
        splitmix64(origins["owner"] ^ origins["version"])
        + origins["start"].astype(np.uint64)
    )
    buckets[hot_rows] -= (salt % bucket_counts).astype(np.int64)
    records.fields["bucket"] = buckets
    records.fields["is_spread"][hot_rows] = True
    return records


def _buffer_records(chunks: Iterable[Records]) -> Iterator[Records]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= _SEND_BUFFER_BYTES:
            combined = Records.joined(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if any(map(len, buffer)):
        yield Records.joined(buffer)


def _serialize_blocks(
    chunks: Iterable[Records], group_size: int
) -> Iterator[pa.RecordBatch]:
    """Serialize each record buffer to one compressed row per destination (a range of ``group_size`` buckets)."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for records in _buffer_records(chunks):
        destinations = records["bucket"] // group_size
        order = np.argsort(destinations, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(destinations[order])) + 1)
        rows = [
            (destinations[indices[0]], *map(compress, records.take(indices).packed()))
            for indices in groups
        ]
        yield to_record_batch(list(zip(*rows)), _SHUFFLE_BLOCK_SCHEMA)


def _deserialize_blocks(
    blocks: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> Iterator[Records]:
    decompress = zstandard.ZstdDecompressor().decompress
    for payloads in zip(blocks["fields"], blocks["sizes"], blocks["strings"]):
        yield Records.unpacked(
            dtype, *(decompress(payload.as_py()) for payload in payloads)
        )


def _reshuffle_blocks(
    blocks: DataFrame, dtype: np.dtype, num_groups: int, group_size: int
) -> DataFrame:
    """Shuffle blocks that each cover ``group_size`` buckets and repack them into single-bucket blocks.

    Each bucket group has several partitions, and an upstream task always writes to the same one. Routing is
    therefore independent of how records were packed, and deterministic across task retries.
    """

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_blocks(
            (chunk for batch in batches for chunk in _deserialize_blocks(batch, dtype)),
            1,
        )

    group_tasks = math.ceil(group_size / _MAX_BUCKETS_PER_TASK)
    routed = blocks.withColumn(
        "lane", col("destination") * group_tasks + spark_partition_id() % group_tasks
    )
    return routed.repartitionById(num_groups * group_tasks, "lane").mapInArrow(
        repack, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)
    )


def apply_in_buckets(
    df: DataFrame,
    extract: RecordExtractor,
    dtype: np.dtype,
    splitters: np.ndarray,
    reducer: Callable[[Records], Iterable[Sequence]],
    output_schema: str,
) -> DataFrame:
    """Bucket the keyed records from ``extract`` and apply ``reducer`` per bucket to get ``output_schema`` columns."""
    splitters_bc = df.sparkSession.sparkContext.broadcast(splitters)
    schema = arrow_schema(output_schema)
    num_buckets = len(splitters) + 1
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_size = 1 if num_buckets <= _MAX_DIRECT_BUCKETS else math.isqrt(num_buckets)

    def map_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_blocks(
            (
                _assign_buckets(*extract(batch), splitters_bc.value)
                for batch in split_batches(batches)
            ),
            group_size,
        )

    def reduce_bucket(blocks: pa.Table) -> pa.Table:
        records = Records.joined(list(_deserialize_blocks(blocks, dtype)))
        return pa.Table.from_batches(
            [to_record_batch(columns, schema) for columns in reducer(records)], schema
        )

    blocks = df.mapInArrow(map_to_blocks, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA))
    if group_size > 1:
        blocks = _reshuffle_blocks(
            blocks, dtype, math.ceil(num_buckets / group_size), group_size
        )
    num_tasks = max(
        min(num_buckets, shuffle_partitions),
        math.ceil(num_buckets / _MAX_BUCKETS_PER_TASK),
    )
    # Assign buckets round-robin; hash partitioning would give some tasks several times the average load.
    return (
        blocks.repartitionById(num_tasks, "destination")
        .groupBy("destination")
        .applyInArrow(reduce_bucket, output_schema)
    )
