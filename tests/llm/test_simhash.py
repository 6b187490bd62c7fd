"""Test SimHash grouping and connected components against brute-force reference implementations."""

import random
from collections import Counter

import pytest
import xxhash

from farelane.llm.components import component_labels
from farelane.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from tests.helpers import create_df
from tests.llm.corpora import (
    corpus,
    collect_row_counts,
    find_connected_components,
    make_edge_case_rows,
    prose,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return to_signed_int64(bits)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def find_pairs_within_distance(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def grouped_rows() -> list[tuple]:
    """Return near-duplicate and edge-case rows as (doc_id, text, fingerprint, group fingerprints)."""
    rng, texts = random.Random(3), [
        "ÉCOLE Primaire",
        "École primaire",
        "école primaire",
    ]
    for _ in range(6):
        words = prose(rng, 300).split()
        for _ in range(10):
            words[rng.randrange(len(words))] = "Changed"
            texts += [" ".join(words)] * rng.randint(1, 2)
    rows = [
        (doc_id, text, reference_simhash(text))
        for doc_id, text in [*enumerate(texts), *make_edge_case_rows()]
    ]
    groups = find_connected_components(
        find_pairs_within_distance({row[2] for row in rows}, 4)
    )
    return [(*row, next(group for group in groups if row[2] in group)) for row in rows]


def get_min_id(rows: list[tuple], group: frozenset) -> int | None:
    return min(
        (row[0] for row in rows if row[3] == group and row[0] is not None), default=None
    )


def test_fingerprints_and_groups_match_brute_force(spark, grouped_rows):
    assert any(len(row[3]) > 3 for row in grouped_rows)
    result_df = find_near_duplicate_groups(
        corpus(spark, [row[:2] for row in grouped_rows]), bucket_variants=5_000
    )
    expected = Counter(
        (row[0], row[2], get_min_id(grouped_rows, row[3])) for row in grouped_rows
    )
    assert (
        collect_row_counts(result_df, "doc_id", "simhash", "component_id") == expected
    )


def test_drop_near_duplicates_keeps_one_complete_row_per_group(spark, grouped_rows):
    docs = corpus(spark, [row[:2] for row in grouped_rows] * 2)
    deduplicated_df = drop_near_duplicates(docs)
    group_by_doc = {row[:2]: row[3] for row in grouped_rows}
    actual = Counter(
        (row.doc_id, group_by_doc[row[:2]]) for row in deduplicated_df.collect()
    )
    assert actual == Counter(
        (get_min_id(grouped_rows, group), group) for group in set(group_by_doc.values())
    )
    assert deduplicated_df.dtypes == docs.dtypes


@pytest.mark.parametrize("distance", [3, 4])
def test_hamming_edge_components_match_brute_force(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(to_signed_int64(fingerprint))
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
    nodes_df = create_df(
        spark, "node bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = find_hamming_edges(nodes_df, distance, 10_000).collect()
    assert find_connected_components(edges) == {
        group
        for group in find_connected_components(
            find_pairs_within_distance(fingerprints, distance)
        )
        if len(group) > 1
    }


def test_component_labels_connect_chains_and_hubs_across_blocks(spark):
    rng = random.Random(1)
    node_ids = rng.sample(range(-5_000, 5_000), 1_000)
    edges = [
        *zip(node_ids[:300], node_ids[1:301]),
        *((node_ids[400], node) for node in node_ids[401:800]),
    ]
    edges += [tuple(rng.sample(node_ids[800:], 2)) for _ in range(90)]
    labels = component_labels(
        create_df(spark, "source bigint, target bigint", edges), block_links=100
    ).collect()
    assert len(labels) == len({node for edge in edges for node in edge})
    actual = {
        frozenset(node for node, node_label in labels if node_label == label)
        for label in {row.label for row in labels}
    }
    assert actual == find_connected_components(edges)
