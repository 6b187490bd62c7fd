"""Remove byte substrings that also occur in an earlier document, using a distributed sparse suffix array.

A corpus has one suffix per byte, far too many to shuffle, so only anchors are shuffled: the suffixes that
start at a minimiser. Identical substrings have the same anchor at the same offset, and each anchor stores the
bytes of all substrings it represents. Three passes, each materialized to shared storage, find every match:

1. Hash the anchor prefixes and discard anchors that occur in only one document, since they cannot match.
2. Range-partition the remaining anchors by prefix using sampled splitters. In each bucket, use multikey
   quicksort to sort the anchors and then the suffixes around equal anchors.
3. For prefixes that span multiple buckets, compare the earliest documents across those buckets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from farelane.llm.arrays import (
    Strings,
    uint64_windows,
    min_by_group,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    factorize_strings,
    segment_sums,
)
from farelane.llm.batches import with_arrow_columns
from farelane.llm.buckets import (
    ORIGIN_FIELDS,
    Records,
    apply_in_buckets,
    sample_splitters,
)
from farelane.llm.documents import (
    ROW_KEY_COLUMNS,
    with_compact_row_key,
    cap_duplicate_rows,
)
from farelane.llm.repeats import (
    MATCHES_SCHEMA,
    REMOVED_SPANS_SCHEMA,
    MinimiserRuns,
    compute_span_coverage,
    build_match_columns,
    origins,
    merge_removed_windows,
    batch_by_group,
    with_spans,
)
from farelane.sources.scratch import materialize_and_clean_shuffle

_SORT_BATCH_SIZE = 4096
# ``windows`` is the number of windows an anchor represents; the first starts ``lead`` bytes before the anchor.
_ANCHOR_DTYPE = np.dtype([*ORIGIN_FIELDS, ("lead", "i2"), ("windows", "i2")])
_HASHED_ANCHOR_DTYPE = np.dtype([*_ANCHOR_DTYPE.descr, ("hash", "u8")])
# Approximate number of hashed anchors that fit in the bucket memory needed for one sorted anchor.
_HASHES_PER_ANCHOR = 8


def remove_earlier_strings(
    docs: DataFrame, length: int = 50, bucket_records: int = 1 << 17
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Matching uses the original UTF-8 bytes of each text. Matches never cross document boundaries, and repeats
    within one document are ignored. Each bucket holds up to about ``bucket_records`` anchors.

    For each input row, returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` spans and
    ``kept_bytes``, which is binary because a span may split a multi-byte character. A null text is treated as
    empty. Rows with the same id, including duplicate rows, never match each other, and null ids sort last.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not 1 <= length < 2**15:
        raise ValueError("the length must be between 1 and 32,767 bytes")
    docs = with_compact_row_key(docs)
    texts = cap_duplicate_rows(docs, 1)
    shared_anchors = _find_shared_anchors(
        texts, length, bucket_records * _HASHES_PER_ANCHOR
    )
    candidate_docs = cap_duplicate_rows(docs.join(shared_anchors, ROW_KEY_COLUMNS), 1)
    extract_keys = partial(_extract_anchor_prefixes, length=length)
    splitters = sample_splitters(
        texts, extract_keys, f"S{_key_size(length)}", bucket_records
    )
    extract = partial(_extract_anchors, length=length)
    find_duplicates = partial(_find_bucket_duplicates, length=length)
    matches = apply_in_buckets(
        candidate_docs.select("text", *ROW_KEY_COLUMNS, "marks"),
        extract,
        _ANCHOR_DTYPE,
        splitters,
        find_duplicates,
        MATCHES_SCHEMA,
    )
    matches = materialize_and_clean_shuffle(matches)

    # Each bucket emits a substring for only one document, so these partitions stay small even for frequent ones.
    earliest = F.min("owner").over(Window.partitionBy("window"))
    cross_bucket_matches = (
        matches.filter("window IS NOT NULL")
        .withColumn("earliest", earliest)
        .filter("owner > earliest")
    )
    spans = matches.filter("window IS NULL").unionByName(
        cross_bucket_matches.drop("earliest")
    )
    output_schema = (
        f"n_bytes bigint, n_removed bigint, {REMOVED_SPANS_SCHEMA}, kept_bytes binary"
    )
    result = with_arrow_columns(
        with_spans(docs, spans), _drop_bytes, ["text", "spans"], output_schema
    )
    return result.select("doc_id", "n_bytes", "n_removed", "removed", "kept_bytes")


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray
) -> np.ndarray:
    """Rank suffixes by group, then by their first ``length`` bytes. Ties get the same rank.

    This is the three-way radix quicksort of Bentley and Sedgewick (1997) with eight-byte tokens: each partition
    is split on a random pivot token, and only suffixes equal to the pivot advance to the next token. All
    partitions are split at once, so the loop runs once per recursion level.
    """
    tokens = uint64_windows(data)
    ranks = np.zeros(len(starts), np.int64)
    unsorted = np.random.default_rng(0).permutation(len(starts))
    _, partition_ids, sizes = np.unique(
        groups[unsorted], return_inverse=True, return_counts=True
    )
    offsets = sizes_to_offsets(sizes)[:-1]
    depth = np.zeros(len(sizes), np.int64)
    while len(unsorted):
        excess_bits = (8 * np.maximum(depth + 8 - length, 0)).astype(np.uint64)
        token = (
            tokens[starts[unsorted] + depth[partition_ids]]
            >> excess_bits[partition_ids]
        )
        pivots = np.empty(len(offsets), np.uint64)
        pivots[partition_ids] = token
        pivot = pivots[partition_ids]
        partition_ids = 3 * partition_ids + (token >= pivot) + (token > pivot)
        sizes = np.bincount(partition_ids, minlength=3 * len(offsets))
        offsets = np.stack(
            [offsets, offsets + sizes[0::3], offsets + sizes[0::3] + sizes[1::3]],
            axis=1,
        ).ravel()
        depth = np.stack([depth, depth + 8, depth], axis=1).ravel()
        ranks[unsorted] = offsets[partition_ids]

        is_active = (sizes > 1) & (depth < length)
        active_idx = np.flatnonzero(is_active[partition_ids])
        unsorted = unsorted[active_idx]
        partition_ids = (np.cumsum(is_active) - 1)[partition_ids[active_idx]]
        offsets = offsets[is_active]
        depth = depth[is_active]
    return ranks


def _key_size(length: int) -> int:
    """Return the anchor prefix size in bytes. Longer prefixes make anchors denser; shorter ones match by chance."""
    return (length + 1) // 2


def _find_minimiser_runs(texts: Strings, length: int) -> MinimiserRuns:
    return MinimiserRuns.of(texts.data, texts.offsets, length, _key_size(length))


def _extract_prefixes(texts: Strings, starts: np.ndarray, length: int) -> np.ndarray:
    size = _key_size(length)
    if not len(starts):
        return np.empty(0, f"S{size}")
    return sliding_window_view(texts.data, size)[starts].ravel().view(f"S{size}")


def _extract_anchor_prefixes(batch: pa.RecordBatch, length: int) -> np.ndarray:
    texts = Strings.of(batch["text"])
    return _extract_prefixes(
        texts, _find_minimiser_runs(texts, length).minimiser, length
    )


def _is_in_multiple_documents(groups: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    has_multiple_docs = np.zeros(len(groups), bool)
    has_multiple_docs[groups[doc_ids > min_by_group(groups, doc_ids)]] = True
    return has_multiple_docs[groups]


def _find_shared_anchors(
    docs: DataFrame, length: int, bucket_records: int
) -> DataFrame:
    """Find anchors that may occur in another document. Per row key, ``marks`` packs their start, lead and windows."""

    def hash_anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, Records]:
        texts = Strings.of(batch["text"])
        runs = _find_minimiser_runs(texts, length)
        return runs.hashes, Records.of(
            _HASHED_ANCHOR_DTYPE,
            start=runs.first - texts.offsets[runs.text],
            lead=runs.minimiser - runs.first,
            windows=runs.windows,
            hash=runs.hashes,
            **origins(batch, runs.text),
        )

    def filter_shared_anchors(records: Records) -> Iterator[list]:
        groups = np.unique(records["hash"], return_inverse=True)[1]
        is_shared = (
            _is_in_multiple_documents(groups, records["owner"]) | records["is_spread"]
        )
        candidates = records.take(np.flatnonzero(is_shared))
        start, lead, windows = (
            candidates[name].astype(np.int64) for name in ("start", "lead", "windows")
        )
        yield [
            candidates["owner"],
            candidates["version"],
            start << 32 | lead << 16 | windows,
        ]

    splitters = sample_splitters(
        docs, lambda batch: hash_anchors(batch)[0], "u8", bucket_records
    )
    packed_anchors = apply_in_buckets(
        docs,
        hash_anchors,
        _HASHED_ANCHOR_DTYPE,
        splitters,
        filter_shared_anchors,
        "owner bigint, version bigint, mark bigint",
    )
    anchors_by_doc = (
        packed_anchors.repartition(*ROW_KEY_COLUMNS)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(collect_set("mark").alias("marks"))
    )
    return materialize_and_clean_shuffle(anchors_by_doc)


def _extract_anchors(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, Records]:
    texts = Strings.of(batch["text"])
    text_idx = sizes_to_segment_ids(batch["marks"].value_lengths().to_numpy())
    packed_anchors = batch["marks"].flatten().to_numpy()
    start = packed_anchors >> 32
    lead = packed_anchors >> 16 & 0xFFFF
    windows = packed_anchors & 0xFFFF
    context_starts = texts.offsets[text_idx] + start
    contexts = texts.pieces(context_starts, context_starts + windows + length - 1)
    records = Records.of(
        _ANCHOR_DTYPE,
        contexts,
        start=start,
        lead=lead,
        windows=windows,
        **origins(batch, text_idx),
    )
    return _extract_prefixes(texts, context_starts + lead, length), records


def _find_bucket_duplicates(records: Records, length: int) -> Iterator[list]:
    """Yield a bucket's matches. Anchors whose full context occurs in an earlier document match without sorting."""
    is_duplicate = records["owner"] > min_by_group(
        factorize_strings(records.strings), records["owner"]
    )
    yield build_match_columns(
        records,
        np.flatnonzero(is_duplicate),
        0,
        records["windows"][is_duplicate].astype(np.int64) + length - 1,
    )

    records = records.take(np.flatnonzero(~is_duplicate))
    contexts = Strings.of(records.strings)
    anchor_starts = contexts.offsets[:-1] + records["lead"]
    ranks = multikey_quicksort(
        contexts.data,
        anchor_starts,
        _key_size(length),
        np.zeros(len(records), np.int64),
    )
    is_shared = (
        _is_in_multiple_documents(ranks, records["owner"]) | records["is_spread"]
    )
    for rows in batch_by_group(ranks, is_shared, _SORT_BATCH_SIZE):
        yield from _compare_anchor_suffixes(records.take(rows), ranks[rows], length)


def _compare_anchor_suffixes(
    records: Records, anchor_ranks: np.ndarray, length: int
) -> Iterator[list]:
    """Sort suffixes that start at the same offset before equal anchors, and find the earliest document for each."""
    contexts = Strings.of(records.strings)
    rows = sizes_to_segment_ids(records["windows"])
    window_offsets = concat_ranges(0, records["windows"])
    starts = contexts.offsets[rows] + window_offsets
    doc_ids = records["owner"][rows]
    groups = anchor_ranks[rows] * length + records["lead"][rows] - window_offsets
    is_duplicate = doc_ids > min_by_group(
        multikey_quicksort(contexts.data, starts, length, groups), doc_ids
    )
    yield merge_removed_windows(
        records, rows[is_duplicate], window_offsets[is_duplicate], length
    )

    cross_bucket_candidates = np.flatnonzero(~is_duplicate & records["is_spread"][rows])
    for chunk in np.array_split(
        cross_bucket_candidates, len(cross_bucket_candidates) // _SORT_BATCH_SIZE + 1
    ):
        substrings = contexts.pieces(starts[chunk], starts[chunk] + length)
        yield build_match_columns(
            records, rows[chunk], window_offsets[chunk], length, substrings
        )


def _drop_bytes(texts: pa.Array, spans: pa.ListArray) -> list:
    strings = Strings.of(texts)
    keep_mask, removed_spans = compute_span_coverage(strings.offsets, spans)
    kept_sizes = segment_sums(keep_mask, strings.offsets)
    kept_bytes = Strings(strings.data[keep_mask], sizes_to_offsets(kept_sizes))
    return [
        strings.sizes,
        strings.sizes - kept_sizes,
        removed_spans,
        kept_bytes.to_arrow(),
    ]
