"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints differ in at most r bits if and only if some variant lies within r/2 bits of both. Each
distinct fingerprint emits all such variants, and variants that collide after the shuffle give candidate pairs.

A variant's bucket is a set of parity bits. Parity is linear, so the variants that a fingerprint sends to a
bucket can be derived from the fingerprint and the bucket alone. Only that pair is shuffled, and the variants
are expanded afterwards: at distance 4, a few dozen rows represent 2,081 variants.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, min_by, struct, to_json

from farelane.llm.arrays import (
    Words,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from farelane.llm.batches import slice_by_size, with_arrow_columns
from farelane.llm.components import spanning_forest, with_component_id
from farelane.llm.documents import (
    ROW_KEY_COLUMNS,
    address,
    with_row_key,
    filter_by_row_keys,
)
from farelane.operators.joins import lookup_join
from farelane.sources.scratch import materialize

_BITS = 64
_SEED = 42
_MAX_DISTANCE = 6
_ROWS_PER_BATCH = 1 << 18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def with_simhash(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Add ``simhash``, a bigint whose bits are those set in more than half of the text's XXH64 shingle hashes.

    Shingles are space-joined, ASCII-lowercased word n-grams, including duplicates. A text with fewer than
    ``shingle`` words is a single shingle. A text that is null or has no words gets fingerprint zero.
    """
    return with_arrow_columns(
        docs, partial(_compute_simhashes, shingle=shingle), ["text"], "simhash bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, distance: int = 4, bucket_variants: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id``, ``simhash`` and ``component_id`` for each input row.

    Fingerprints within Hamming ``distance`` share an edge, and the component id is the minimum ``doc_id`` in
    the connected component. Fingerprints are deduplicated first, so exact copies add no matching cost.

    Null, empty and blank texts all have fingerprint zero and form one group. Duplicate rows are preserved.
    The component id is null only if every id in the group is null. Other columns are ignored, and empty input
    returns an empty result.
    """
    components = _assign_components(
        docs, col("doc_id"), shingle, distance, bucket_variants
    )
    return components.select("doc_id", "simhash", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, bucket_variants: int = 1 << 20
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest id, nulls last.

    Ties on the id are broken by a hash of the text, then by the values of the other columns.
    """
    components = _assign_components(
        docs, struct(*ROW_KEY_COLUMNS), shingle, distance, bucket_variants
    )
    is_first = struct(*ROW_KEY_COLUMNS) == col("component_id")
    key_stats = components.groupBy(*ROW_KEY_COLUMNS).agg(
        bool_or(is_first).alias("is_first"), count("*").alias("rows")
    )
    # Most rows have a unique row key and are retained, so materialize only the keys of the others.
    duplicate_keys = materialize(key_stats.filter("NOT is_first OR rows > 1"))
    unique_docs = filter_by_row_keys(docs, duplicate_keys, "left_anti")
    if duplicate_keys.filter("is_first").isEmpty():
        return unique_docs
    tied_docs = filter_by_row_keys(docs, duplicate_keys.filter("is_first"))
    deduplicated = tied_docs.groupBy(*address(tied_docs)).agg(
        min_by(struct("*"), to_json(struct("*"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, bucket_variants: int
) -> DataFrame:
    """Return ``source``/``target`` edges with the same connected components as all pairs within ``distance``.

    ``node`` must hold distinct bigint fingerprints. Each bucket holds about ``bucket_variants`` variants and
    returns a spanning forest of its verified pairs, so it emits fewer edges than it has fingerprints, even for
    a dense cluster.
    """
    if not 0 <= distance <= _MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {_MAX_DISTANCE} bits")
    masks = _hamming_ball_masks(math.ceil(distance / 2))
    bucket_bits = max(
        1, (fingerprints.count() * len(masks) // bucket_variants).bit_length()
    )
    masks = masks[np.argsort(_xor_fold(masks, bucket_bits), kind="stable")]
    parities, counts = np.unique(_xor_fold(masks, bucket_bits), return_counts=True)
    offsets = sizes_to_offsets(counts)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                np.full(len(batch), len(parities)), _ROWS_PER_BATCH
            ):
                nodes = batch["node"][rows].to_numpy()
                buckets = (
                    _xor_fold(nodes.view(np.uint64), bucket_bits)[:, None] ^ parities
                )
                yield pa.record_batch(
                    {"bucket": buckets.ravel(), "node": np.repeat(nodes, len(parities))}
                )

    def find_bucket_edges(bucket_rows: pa.Table) -> pa.Table:
        nodes = bucket_rows["node"].to_numpy().view(np.uint64)
        parity_idx = np.searchsorted(
            parities, _xor_fold(nodes, bucket_bits) ^ bucket_rows["bucket"].to_numpy()
        )
        variant_nodes = np.repeat(nodes, counts[parity_idx])
        variants = (
            variant_nodes
            ^ masks[concat_ranges(offsets[parity_idx], counts[parity_idx])]
        )
        sources, targets = _verify_collisions(variants, variant_nodes, distance)
        return pa.table(
            {"source": sources.view(np.int64), "target": targets.view(np.int64)}
        )

    buckets = (
        fingerprints.select("node")
        .mapInArrow(assign_buckets, "bucket bigint, node bigint")
        .groupBy("bucket")
    )
    return buckets.applyInArrow(
        find_bucket_edges, "source bigint, target bigint"
    ).distinct()


def _assign_components(
    docs: DataFrame,
    id_column: Column,
    shingle: int,
    distance: int,
    bucket_variants: int,
) -> DataFrame:
    """Return each row's id, row key and fingerprint, with its group's minimum ``id_column`` as ``component_id``."""
    hashed_docs = materialize(with_simhash(with_row_key(docs), shingle).drop("text"))
    nodes = hashed_docs.groupBy(col("simhash").alias("node")).agg(
        F.min(id_column).alias("first_id")
    )
    nodes = materialize(nodes)
    components = with_component_id(
        nodes, find_hamming_edges(nodes, distance, bucket_variants)
    )
    return lookup_join(
        hashed_docs,
        components.select(col("node").alias("simhash"), "component_id"),
        ["simhash"],
        "inner",
    )


def _compute_simhashes(texts: pa.Array, shingle: int) -> list:
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx = sizes_to_segment_ids(shingle_counts)
    first_word = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = words.spelled.offsets[first_word]
    ends = words.spelled.offsets[first_word + widths[text_idx]] - 1
    data = words.spelled.data.tobytes()
    shingles = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
    )

    # Per-byte histograms take 8 passes over the hashes, whereas counting each bit would take 64.
    bin_offsets = 256 * text_idx
    histograms = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view("8u1").T
    ]
    bit_counts = (
        np.stack(histograms).reshape(-1, 256).astype(np.float64) @ _BYTE_TO_BITS
    )
    majority = 2 * bit_counts.reshape(8, len(texts), 8) > shingle_counts[:, None]
    return [np.packbits(majority.transpose(1, 0, 2), bitorder="little").view("<i8")]


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most ``radius`` bits set."""
    masks = (
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(_BITS), size)
    )
    return np.fromiter(masks, np.uint64)


def _xor_fold(values: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold 64-bit values down to ``width`` bits."""
    folded = values.copy()
    for shift in range(width, _BITS, width):
        folded ^= values >> np.uint64(shift)
    return (folded & np.uint64((1 << width) - 1)).astype(np.int64)


def _verify_collisions(
    variants: np.ndarray, nodes: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the node pairs that share a variant and are within ``distance``.

    Only the node nearest to a variant is compared with that variant's other nodes. For an even distance, all of
    them match each other. For an odd distance, every matching pair has a variant whose nearest node matches both.
    """
    sorted_variants = np.sort(variants)
    collisions = sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    rows = np.flatnonzero(pc.is_in(variants, pa.array(collisions)))
    rows = rows[
        np.lexsort((np.bitwise_count(variants[rows] ^ nodes[rows]), variants[rows]))
    ]
    _, first_idx, sizes = np.unique(
        variants[rows], return_index=True, return_counts=True
    )
    sources = np.repeat(nodes[rows[first_idx]], sizes)
    targets = nodes[rows]
    is_match = (sources != targets) & (np.bitwise_count(sources ^ targets) <= distance)
    return spanning_forest(sources[is_match], targets[is_match])
