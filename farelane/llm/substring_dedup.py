"""Exact substring deduplication using super-k-mer partitioning.

Shuffling every k-word window would shuffle k times the corpus size. Consecutive windows usually share a
minimiser, so they are shuffled as one string, a super-k-mer, which cuts this to about three times the corpus
size before compression. Identical windows go to their minimiser's bucket, where they are sorted and counted.
Hashes are used only for bucketing; windows are compared by their words. The approach comes from k-mer
counting (Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting", 2015).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count

from farelane.llm.arrays import (
    Strings,
    Words,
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
from farelane.llm.documents import with_compact_row_key, cap_duplicate_rows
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

_MINIMISER_WORDS = 5
_SORT_BATCH_SIZE = 2048
_SUPER_KMER_DTYPE = np.dtype([*ORIGIN_FIELDS, ("minimiser", "u8")])


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, bucket_records: int = 1 << 15
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within one document. Words are split on ASCII
    whitespace and compared without normalisation. Each bucket holds about ``bucket_records`` super-k-mers.

    For each input row, returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans of word positions
    and ``kept_text``, the remaining words joined by spaces. A null text has no words, and a text shorter than
    the window keeps all of its words. Each row is a separate document regardless of its id: duplicate rows
    match each other, and null or duplicate ids are returned unchanged. Other columns are ignored, and empty
    input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    docs = with_compact_row_key(docs)
    # Two copies of a row are enough to mark its windows as duplicates; more would not change the result.
    texts = cap_duplicate_rows(docs, 2)
    extract = partial(_extract_super_kmers, window=window)
    splitters = sample_splitters(
        texts, lambda batch: extract(batch)[0], "u8", bucket_records
    )
    find_duplicates = partial(_find_bucket_duplicates, window=window)
    matches = materialize_and_clean_shuffle(
        apply_in_buckets(
            texts,
            extract,
            _SUPER_KMER_DTYPE,
            splitters,
            find_duplicates,
            MATCHES_SCHEMA,
        )
    )

    # Each bucket emits a window only once, so these partitions stay small even for very frequent windows.
    bucket_count = count("*").over(Window.partitionBy("window"))
    cross_bucket_matches = (
        matches.filter("window IS NOT NULL")
        .withColumn("reports", bucket_count)
        .filter("reports > 1")
    )
    spans = matches.filter("window IS NULL").unionByName(
        cross_bucket_matches.drop("reports")
    )
    output_schema = (
        f"n_words bigint, n_removed bigint, {REMOVED_SPANS_SCHEMA}, kept_text string"
    )
    result = with_arrow_columns(
        with_spans(docs, spans), _drop_words, ["text", "spans"], output_schema
    )
    return result.select("doc_id", "n_words", "n_removed", "removed", "kept_text")


def _extract_super_kmers(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, Records]:
    words = Words.of(batch["text"])
    runs = MinimiserRuns.of(
        words.hashes(), words.offsets, window, min(window, _MINIMISER_WORDS)
    )
    return runs.hashes, Records.of(
        _SUPER_KMER_DTYPE,
        words.phrases(runs.first, runs.first + runs.windows + window - 1),
        start=runs.first - words.offsets[runs.text],
        minimiser=runs.hashes,
        **origins(batch, runs.text),
    )


def _find_bucket_duplicates(records: Records, window: int) -> Iterator[list]:
    """Yield a bucket's matches. A super-k-mer with a unique minimiser has no duplicate windows and is skipped."""
    _, groups, sizes = np.unique(
        records["minimiser"], return_inverse=True, return_counts=True
    )
    for rows in batch_by_group(
        groups, (sizes[groups] > 1) | records["is_spread"], _SORT_BATCH_SIZE
    ):
        yield from _find_duplicate_windows(records.take(rows), window)


def _find_duplicate_windows(records: Records, window: int) -> Iterator[list]:
    """Match duplicate super-k-mers in full, then find duplicate windows across the distinct super-k-mers."""
    kmer_ids = factorize_strings(records.strings)
    _, distinct_rows, kmer_counts = np.unique(
        kmer_ids, return_index=True, return_counts=True
    )
    words = Words.of(records.strings.take(distinct_rows))
    duplicate_rows = np.flatnonzero(kmer_counts[kmer_ids] > 1)
    yield build_match_columns(
        records, duplicate_rows, 0, words.counts[kmer_ids[duplicate_rows]]
    )

    window_kmer_ids = sizes_to_segment_ids(words.counts - window + 1)
    window_offsets = concat_ranges(0, words.counts - window + 1)
    rows = distinct_rows[window_kmer_ids]
    starts = words.offsets[window_kmer_ids] + window_offsets
    ranks = window_ranks(factorize_strings(words.spelled.to_arrow()), window)[starts]
    _, first_idx, ranks, counts = np.unique(
        ranks, return_index=True, return_inverse=True, return_counts=True
    )
    is_duplicate = (counts[ranks] > 1) & (kmer_counts[window_kmer_ids] == 1)
    yield merge_removed_windows(
        records, rows[is_duplicate], window_offsets[is_duplicate], window
    )

    cross_bucket_candidates = first_idx[records["is_spread"][rows[first_idx]]]
    for chunk in np.array_split(
        cross_bucket_candidates, len(cross_bucket_candidates) // _SORT_BATCH_SIZE + 1
    ):
        phrases = words.phrases(starts[chunk], starts[chunk] + window)
        yield build_match_columns(
            records, rows[chunk], window_offsets[chunk], window, phrases
        )


def window_ranks(ids: np.ndarray, width: int) -> np.ndarray:
    """Return the exact rank of each window of ``width`` ids, computed by prefix doubling."""
    ranks, prefix_length = ids, 1
    while prefix_length < width:
        step = min(prefix_length, width - prefix_length)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        prefix_length += step
    return ranks


def _drop_words(texts: pa.Array, spans: pa.ListArray) -> list:
    words = Words.of(texts)
    keep_mask, removed_spans = compute_span_coverage(words.offsets, spans)
    sizes = words.spelled.sizes
    kept_text = Strings(
        words.spelled.data[np.repeat(keep_mask, sizes)],
        sizes_to_offsets(sizes * keep_mask)[words.offsets],
    )
    return [
        words.counts,
        segment_sums(~keep_mask, words.offsets),
        removed_spans,
        kept_text.without_last_byte().to_arrow(),
    ]
