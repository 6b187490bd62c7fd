"""Apply vectorized functions to DataFrame text columns, in batches sized independently of the Spark config."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema

from farelane.sources.schemas import schema_of

# Intermediate arrays use tens of bytes per byte of text; at this size they fit in the CPU cache.
SLICE_BYTES = 1 << 17
_ROW_OVERHEAD_BYTES = 64


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield contiguous slices whose sizes total roughly ``target_size``. Oversized items are never split."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if start < end
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so the first column holds roughly ``target_size`` bytes (strings) or elements (lists)."""
    for batch in batches:
        column = batch.column(0)
        sizes = (
            pc.list_value_length(column)
            if pa.types.is_list(column.type)
            else pc.binary_length(column)
        )
        for row_slice in slice_by_size(
            sizes.fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, target_size
        ):
            yield batch[row_slice]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(schema_of(ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a RecordBatch from lists, NumPy arrays or Arrow arrays, cast to ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_arrow_columns(
    df: DataFrame,
    compute_fn: Callable[..., Sequence],
    input_cols: Sequence[Column | str],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns defined by ``output_ddl`` by applying ``compute_fn`` to ``input_cols`` as Arrow arrays.

    Only the input columns are sent to Python. Existing columns are preserved unless an output has the same name.
    """
    schema = arrow_schema(output_ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield to_record_batch(compute_fn(*batch.columns), schema).to_struct_array()
        # Python workers are reused and would otherwise retain the memory allocated for their largest batch.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for every filter on its result.
    udf = arrow_udf(process_batches, schema_of(output_ddl)).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    result_df = df.withColumn(result_col, udf(struct(*input_cols)))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def valid_utf8_text() -> Column:
    """Sanitize the ``text`` column for decoding: nulls become empty strings and malformed UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")
