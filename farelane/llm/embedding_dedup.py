"""Near-duplicate detection for embeddings: a self-join on spherical-cap filters, verified by exact cosine similarity.

Each vector passes tens of filters but has a match in few of them. To reduce shuffle volume, only its sketch is
sent to every filter, and the full vector is sent only to filters that contain another similar sketch.

Pairs are never materialized as rows. Vectors in a filter are compared by matrix multiplication, each pair is
counted only in its first shared filter, and the output is a link count per vector and a spanning forest. Three
optimizations handle skew:

- Identical vectors are deduplicated into one weighted node.
- Vectors within half the threshold angle of a centre form a *clique*, whose links are counted without comparisons.
- An oversized filter is split into parts, and each pair of parts is compared independently.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from farelane.llm.arrays import sizes_to_offsets, sizes_to_segment_ids
from farelane.llm.batches import with_arrow_columns
from farelane.llm.cap_filters import CapFilters, normalize_rows
from farelane.llm.components import find_component_roots, with_component_id
from farelane.llm.documents import bounded_sample
from farelane.llm.sign_sketches import SignSketches
from farelane.operators.joins import lookup_join, anti_join
from farelane.sources.scratch import materialize, materialize_and_clean_shuffle

_TARGET_FILTER_SIZE = 192
_SKETCHES_PER_BUCKET = 1 << 15
# Fraction of the false-negative budget allocated to the sketches. The filters get the rest.
_SKETCH_MISS_RATE = 0.05
# Number of distinct vectors sampled to detect cliques. A missed clique affects runtime, never recall.
_CLIQUE_SAMPLE_SIZE = 2048
_MIN_SAMPLES_PER_CLIQUE = 4
_NO_CLIQUE = -1
_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.9,
    miss_rate: float = 1e-4,
    part_size: int = 1024,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each row of ``vec_id`` and ``embedding``.

    Rows are linked if their double-precision cosine similarity is at least ``cosine``. There are no false
    positives, and a pair exactly at the threshold is missed with probability ``miss_rate``. The component id is
    the minimum id in the connected component, and rows with that id are kept. A task holds at most a small
    multiple of ``part_size`` vectors at once.

    Vectors that are null, empty, zero, or contain a null or non-finite element are never linked, nor are
    vectors of different lengths. Duplicate rows link to each other. A null id is ignored when choosing the
    component id and is kept only if its component has no other id. Other columns are ignored, and empty input
    returns an empty result.
    """
    if not (0 < cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("the cosine and the miss rate must lie between 0 and 1")
    rows = vectors.select(
        "vec_id", "embedding", when(_is_valid_embedding(), _digest()).alias("digest")
    )
    by_digest = rows.filter("digest IS NOT NULL").groupBy("digest")
    nodes = by_digest.agg(
        any_value("embedding").alias("embedding"),
        F.min("vec_id").alias("first_id"),
        count("*").alias("weight"),
    )
    nodes = materialize_and_clean_shuffle(
        nodes.withColumn("node", monotonically_increasing_id())
    )
    num_nodes, num_dims = nodes.agg(count("*"), F.max(size("embedding"))).first()
    filters = CapFilters.design(
        num_nodes,
        num_dims or 1,
        cosine,
        miss_rate * (1 - _SKETCH_MISS_RATE),
        _TARGET_FILTER_SIZE,
    )
    sketches = SignSketches.design(num_dims or 1, cosine, miss_rate * _SKETCH_MISS_RATE)
    members = materialize(
        _with_lsh_features(nodes, num_nodes, cosine, filters, sketches).drop(
            "digest", "first_id"
        )
    )

    oversized = materialize_and_clean_shuffle(
        _find_oversized_filters(members, part_size)
    )
    candidates = materialize_and_clean_shuffle(
        _find_candidate_filters(members, oversized, sketches)
    )
    tiles = _assign_tiles(members, oversized, candidates, part_size).groupBy(
        "tile", "low", "high"
    )
    matches = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, cosine),
        "node bigint, partner bigint, links bigint",
    )
    matches = materialize_and_clean_shuffle(
        matches.unionByName(_aggregate_cliques(members))
    )

    edges = matches.filter("node != partner").selectExpr(
        "node AS source", "partner AS target"
    )
    link_counts = nodes.drop("embedding").join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    components = with_component_id(link_counts, edges).selectExpr(
        "digest", "component_id", "weight - 1 + nvl(links, 0) AS n_links"
    )
    # Fall back to the id so that null digests don't skew the join into a single task.
    join_key = coalesce("digest", col("vec_id").cast("string").cast("binary"))
    result = lookup_join(
        rows.select("vec_id", join_key.alias("digest")), components, ["digest"]
    )
    component_id = coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return is_finite & exists("embedding", lambda value: value != 0)


def _digest() -> Column:
    """Return a 128-bit hash of the embedding, a much cheaper grouping and join key than the vector itself."""
    halves = (lpad(F.hex(xxhash64(lit(seed), "embedding")), 16, "0") for seed in (1, 2))
    return unhex(concat(*halves))


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert vectors to zero-padded rows of doubles, each scaled by a power of two so squares don't overflow."""
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_clique_centres(
    sample: pa.ListArray, clique_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized centre and dimensionality of each tight cluster with several vectors in the sample."""
    unit_vectors = normalize_rows(_to_matrix(sample))
    sizes = sample.value_lengths().to_numpy()
    adjacency = (unit_vectors @ unit_vectors.T >= clique_threshold) & (
        sizes[:, None] == sizes
    )
    is_unassigned = np.ones(len(unit_vectors), bool)
    seeds = []
    for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        if (
            is_unassigned[row]
            and np.sum(adjacency[row] & is_unassigned) >= _MIN_SAMPLES_PER_CLIQUE
        ):
            seeds.append(row)
            is_unassigned &= ~adjacency[row]
    return normalize_rows(adjacency[seeds] @ unit_vectors), sizes[seeds]


def _with_lsh_features(
    nodes: DataFrame,
    num_nodes: int,
    cosine: float,
    filters: CapFilters,
    sketches: SignSketches,
) -> DataFrame:
    """Add the sorted ``filters`` that each vector passes, its ``sketch``, and its ``clique`` id."""
    clique_threshold = math.sqrt((1 + cosine) / 2) + _ROUNDING_MARGIN
    sample = (
        bounded_sample(nodes, _CLIQUE_SAMPLE_SIZE, "digest", num_nodes)
        .select("embedding")
        .toArrow()
    )
    centres, centre_sizes = _find_clique_centres(
        sample["embedding"].combine_chunks(), clique_threshold
    )

    def compute_features(embeddings: pa.ListArray) -> list:
        unit_vectors = normalize_rows(_to_matrix(embeddings))
        row_indices, filter_ids = filters.passed(unit_vectors)
        common_dims = min(unit_vectors.shape[1], centres.shape[1])
        in_clique = (
            unit_vectors[:, :common_dims] @ centres[:, :common_dims].T
            >= clique_threshold
        )
        in_clique &= embeddings.value_lengths().to_numpy()[:, None] == centre_sizes
        cliques = np.max(
            np.where(in_clique, np.arange(len(centres)), _NO_CLIQUE),
            axis=1,
            initial=_NO_CLIQUE,
        )
        filter_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(row_indices, minlength=len(unit_vectors))),
            filter_ids,
        )
        return [filter_lists, sketches.of(unit_vectors), cliques]

    return with_arrow_columns(
        nodes,
        compute_features,
        ["embedding"],
        "filters array<bigint>, sketch binary, clique int",
    )


def _aggregate_cliques(members: DataFrame) -> DataFrame:
    """For each clique member, return the clique's minimum node id and the total weight of the other members."""
    clique_members = members.filter(col("clique") != _NO_CLIQUE).select(
        "node", "weight", "clique"
    )
    cliques = clique_members.groupBy("clique").agg(
        F.min("node").alias("partner"), F.sum("weight").alias("total")
    )
    return lookup_join(clique_members, cliques, ["clique"], "inner").selectExpr(
        "node", "partner", "total - weight AS links"
    )


def _find_oversized_filters(members: DataFrame, part_size: int) -> DataFrame:
    """Return the filters that must be split. The last parts of each are reserved for its largest clique, ``main``."""
    memberships = members.select("clique", explode("filters").alias("filter"))
    clique_size = when(col("clique") != _NO_CLIQUE, struct("count", "clique"))
    sizes = memberships.groupBy("filter", "clique").count().groupBy("filter")
    sizes = sizes.agg(
        F.sum("count").alias("total"), F.max(clique_size).alias("largest")
    )
    return sizes.filter(col("total") > part_size).selectExpr(
        "filter",
        "largest.clique AS main",
        f"int(ceil((total - nvl(largest.count, 0)) / {part_size})) AS other_parts",
        f"int(ceil(nvl(largest.count, 0) / {part_size})) AS main_parts",
    )


def _filter_bucket(df: DataFrame, array_col: str, bucket_size: float) -> Column:
    """Hash ``filter`` into buckets that each hold about ``bucket_size`` of the elements in ``array_col``."""
    num_elements = df.agg(F.sum(size(array_col))).first()[0] or 1
    return pmod(xxhash64("filter"), math.ceil(num_elements / bucket_size))


def _find_candidate_filters(
    members: DataFrame, oversized: DataFrame, sketches: SignSketches
) -> DataFrame:
    """Collect as ``promising`` each node's filters that are not oversized and contain another similar sketch."""

    def select_candidates(bucket: pa.Table) -> pa.Table:
        has_match = sketches.have_partner(
            bucket["sketch"].combine_chunks(), bucket["filter"].to_numpy()
        )
        return bucket.select(["node", "filter"]).filter(has_match)

    memberships = anti_join(
        members.select("node", "sketch", explode("filters").alias("filter")),
        oversized,
        ["filter"],
    )
    buckets = memberships.withColumn(
        "bucket", _filter_bucket(members, "filters", _SKETCHES_PER_BUCKET)
    )
    candidates = buckets.groupBy("bucket").applyInArrow(
        select_candidates, "node bigint, filter bigint"
    )
    return candidates.groupBy("node").agg(collect_list("filter").alias("promising"))


def _assign_tiles(
    members: DataFrame, oversized: DataFrame, candidates: DataFrame, part_size: int
) -> DataFrame:
    """Return one row per node and filter in each ``tile``, with the ``low`` and ``high`` parts to compare.

    Candidate filters have few members left, so several are packed into one tile with a negative id. An oversized
    filter gets one tile per pair of parts, except for pairs within its main clique, which need no comparison.
    """
    memberships = members.join(candidates, "node", "left").select(
        "*", posexplode("filters").alias("place", "filter")
    )
    memberships = memberships.withColumn(
        "is_promising", array_contains("promising", col("filter"))
    )
    is_oversized = col("other_parts").isNotNull()
    tile_id = when(is_oversized, col("filter")).otherwise(
        -1 - _filter_bucket(candidates, "promising", part_size / 4)
    )
    assigned = lookup_join(memberships, oversized, ["filter"]).filter(
        is_oversized | col("is_promising")
    )
    assigned = assigned.withColumn("tile", tile_id).fillna(
        {"other_parts": 1, "main_parts": 0}
    )

    other_parts = col("other_parts")
    main_parts = col("main_parts")
    is_main = col("clique") == col("main")
    part = when(is_main, other_parts + pmod(F.hash("node"), main_parts)).otherwise(
        pmod(F.hash("node"), other_parts)
    )
    last_paired_part = (
        when(is_main, other_parts).otherwise(other_parts + main_parts) - 1
    )
    replicated = assigned.filter(other_parts > 0).withColumn("part", part)
    replicated = replicated.withColumn(
        "facing", explode(sequence(lit(0), last_paired_part))
    )
    return replicated.selectExpr(
        "tile",
        "filter",
        "least(part, facing) AS low",
        "greatest(part, facing) AS high",
        "part",
        "node",
        "weight",
        "clique",
        "embedding",
        "slice(filters, 1, place) AS earlier",
    )


def _compare_tile(tile: pa.Table, cosine: float) -> pa.Table:
    """For each linked node in a tile, return its local component root and the total weight of its matches."""
    parts, nodes, weights, cliques = (
        tile[name].to_numpy() for name in ("part", "node", "weight", "clique")
    )
    filters = tile["filter"].to_numpy()
    embeddings = tile["embedding"].combine_chunks()
    matrix = _to_matrix(embeddings)
    sizes = embeddings.value_lengths().to_numpy()
    norms = np.linalg.norm(matrix, axis=1)
    low_rows, high_rows = (
        np.flatnonzero(parts == tile[side][0].as_py()) for side in ("low", "high")
    )

    left, right = np.nonzero(
        matrix[low_rows]
        @ matrix[high_rows].T
        / np.outer(norms[low_rows], norms[high_rows])
        >= cosine
    )
    left, right = low_rows[left], high_rows[right]
    is_valid_pair = (filters[left] == filters[right]) & (sizes[left] == sizes[right])
    is_valid_pair &= (left < right) | (parts[left] != parts[right])
    is_valid_pair &= (cliques[left] != cliques[right]) | (cliques[left] == _NO_CLIQUE)
    left = left[is_valid_pair]
    right = right[is_valid_pair]
    if len(left):
        for bitsets in _to_filter_bitsets(tile["earlier"].combine_chunks()):
            is_first_shared = bitsets[left] & bitsets[right] == 0
            left = left[is_first_shared]
            right = right[is_first_shared]

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, weights[right])
    np.add.at(link_counts, right, weights[left])
    linked, roots = find_component_roots(left, right)
    return pa.table(
        {
            "node": nodes[linked],
            "partner": nodes[linked[roots]],
            "links": link_counts[linked],
        }
    )


def _to_filter_bitsets(filters: pa.ListArray) -> np.ndarray:
    """Encode each row's filters as a bitset, split into 64-bit words."""
    row_indices = sizes_to_segment_ids(filters.value_lengths().to_numpy())
    unique_filters, bit_indices = np.unique(
        filters.flatten().to_numpy(), return_inverse=True
    )
    bitsets = np.zeros((math.ceil(len(unique_filters) / 64), len(filters)), np.int64)
    np.bitwise_or.at(bitsets, (bit_indices // 64, row_indices), 1 << bit_indices % 64)
    return bitsets
