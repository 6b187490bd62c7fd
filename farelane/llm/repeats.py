"""Minimiser and span helpers shared by the two substring deduplication operators.

Positions are measured in units: words in ``substring_dedup`` and bytes in ``suffix_dedup``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, shiftleft

from farelane.llm.arrays import Strings, sizes_to_offsets, concat_ranges, window_hashes
from farelane.llm.batches import slice_by_size
from farelane.llm.buckets import Records
from farelane.llm.documents import ROW_KEY_COLUMNS
from farelane.operators.joins import lookup_join

# A null ``window`` marks a span for removal. Other spans must still be compared across buckets.
MATCHES_SCHEMA = "owner bigint, version bigint, start int, end int, window binary"
REMOVED_SPANS_SCHEMA = "removed array<struct<start bigint, end bigint>>"

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class MinimiserRuns:
    """Runs of consecutive windows that share a minimiser: the leftmost n-gram with the smallest hash.

    Identical windows have the same minimiser at the same relative offset, wherever they occur. For each
    run, ``text`` is the text index, ``first`` and ``minimiser`` are the positions of the first window and
    the minimiser in the concatenated units, and ``windows`` is the window count.
    """

    text: np.ndarray
    first: np.ndarray
    minimiser: np.ndarray
    windows: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, units: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
    ) -> "MinimiserRuns":
        """Compute the runs covering every window of the texts delimited by ``offsets`` in ``units``."""
        hashes = window_hashes(units, ngram_size)
        min_keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        ngrams_per_window = window - ngram_size + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step

        is_run_start = np.ones(len(min_keys), bool)
        is_run_start[1:] = min_keys[1:] != min_keys[:-1]
        is_run_start[offsets[offsets < len(min_keys)]] = True
        run_starts = np.flatnonzero(is_run_start)
        text_ids = np.searchsorted(offsets, run_starts, "right") - 1
        run_lengths = np.minimum(
            np.diff(run_starts, append=len(min_keys)),
            offsets[text_ids + 1] - window + 1 - run_starts,
        )
        text_ids, run_starts, run_lengths = (
            values[run_lengths > 0] for values in (text_ids, run_starts, run_lengths)
        )
        minimiser_positions = (min_keys[run_starts] & _LOW_32_BITS_MASK).astype(
            np.int64
        )
        return cls(
            text_ids,
            run_starts,
            minimiser_positions,
            run_lengths,
            hashes[minimiser_positions],
        )


def origins(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, np.ndarray]:
    """Return the row key columns for the given rows of a batch."""
    return {name: batch[name].to_numpy()[rows] for name in ROW_KEY_COLUMNS}


def batch_by_group(
    groups: np.ndarray, mask: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield the indices selected by ``mask`` in group order, about ``batch_size`` at a time, keeping groups intact."""
    indices = np.flatnonzero(mask)
    indices = indices[np.argsort(groups[indices], kind="stable")]
    sizes = np.unique_counts(groups[indices]).counts
    offsets = sizes_to_offsets(sizes)
    return (
        indices[offsets[batch.start] : offsets[batch.stop]]
        for batch in slice_by_size(sizes, batch_size)
    )


def build_match_columns(
    records: Records,
    rows: np.ndarray,
    relative_starts: np.ndarray | int,
    length: np.ndarray | int,
    windows: Strings | None = None,
) -> list:
    """Build the ``MATCHES_SCHEMA`` columns for spans that begin ``relative_starts`` units into the given records."""
    fields = records.fields.take(rows)
    starts = fields["start"] + relative_starts
    pending_windows = pa.nulls(len(rows)) if windows is None else windows.to_arrow()
    return [
        fields["owner"].copy(),
        fields["version"].copy(),
        starts,
        starts + length,
        pending_windows,
    ]


def merge_removed_windows(
    records: Records, rows: np.ndarray, relative_starts: np.ndarray, length: int
) -> list:
    """Build match columns for the windows to remove, which must be sorted.

    Consecutive windows in the same record are merged into one span.
    """
    run_starts = np.flatnonzero(
        (np.diff(rows, prepend=-1) != 0) | (np.diff(relative_starts, prepend=0) != 1)
    )
    return build_match_columns(
        records,
        rows[run_starts],
        relative_starts[run_starts],
        np.diff(run_starts, append=len(rows)) + length - 1,
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Join ``spans`` onto documents by row key, packing each span into one bigint.

    A text never has more spans than units, which bounds the size of the collected array.
    """
    packed = spans.select(
        *ROW_KEY_COLUMNS,
        (shiftleft(col("start").cast("bigint"), 32) + col("end")).alias("span")
    )
    # A document's spans come from different buckets, so partial aggregation before the shuffle wouldn't help.
    spans_by_doc = (
        packed.repartition(*ROW_KEY_COLUMNS)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(collect_set("span").alias("spans"))
    )
    return lookup_join(docs, spans_by_doc, ROW_KEY_COLUMNS)


def compute_span_coverage(
    offsets: np.ndarray, spans: pa.ListArray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return a mask of the units not covered by any span, and each text's merged covered intervals."""
    packed = spans.flatten().to_numpy()
    text_ids = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    # Leave a one-unit gap between texts so that their intervals are never merged.
    base = offsets[text_ids] + text_ids
    starts = np.sort(base + (packed >> 32))
    ends = np.sort(base + (packed & 0xFFFFFFFF))
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    text_ids = text_ids[is_run_start]
    starts = (starts - base)[is_run_start]
    ends = (ends - base)[np.roll(is_run_start, -1)]

    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[concat_ranges(offsets[text_ids] + starts, ends - starts)] = False
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return keep_mask, pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_ids, minlength=len(spans))), merged_spans
    )
