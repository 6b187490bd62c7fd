"""Tests that compare spherical-cap filters and the similarity join built on them with brute-force results."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from farelane.llm.cap_filters import CapFilters, normalize_rows
from farelane.llm.embedding_dedup import find_near_duplicate_vectors
from farelane.llm.sign_sketches import SignSketches
from tests.helpers import create_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    find_connected_components,
)

DIMENSIONS = 48


def generate_vector_cluster(
    rng: np.random.Generator, size: int, noise: float
) -> list[list[float]]:
    center = normalize_rows(rng.normal(size=DIMENSIONS))
    offsets = (
        noise
        * rng.uniform(0.2, 1.8, (size, 1))
        * normalize_rows(rng.normal(size=(size, DIMENSIONS)))
    )
    return ((center + offsets) * rng.uniform(0.5, 2, (size, 1))).tolist()


def reference_dedup(rows: list[tuple]) -> Counter:
    def normalize(vector):
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    valid_vectors = [
        (i, vector)
        for i, row in enumerate(rows)
        if (vector := normalize(row[1])) is not None
    ]
    edges = [
        (a, b)
        for (a, u), (b, v) in product(valid_vectors, repeat=2)
        if a != b and len(u) == len(v) and u @ v >= 0.9
    ]
    degrees = Counter(a for a, _ in edges)
    result = Counter()
    for component in find_connected_components(
        [*edges, *((i,) for i in range(len(rows)))]
    ):
        min_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        result.update(
            (rows[i][0], degrees[i], min_id, rows[i][0] == min_id) for i in component
        )
    return result


@pytest.mark.parametrize("part_size", [1024, 30])
def test_link_counts_and_components_match_brute_force(spark, part_size):
    rng = np.random.default_rng(5)
    vectors = [
        *generate_vector_cluster(rng, 90, 0.2),
        *generate_vector_cluster(rng, 40, 0.01),
        *generate_vector_cluster(rng, 30, 10),
    ]
    vectors += [
        vector for _ in range(10) for vector in generate_vector_cluster(rng, 3, 0.35)
    ]
    vectors += (
        [vectors[0]] * 20
        + [vectors[-1]] * 2
        + [[value * 1e200 for value in vectors[-2]]]
    )
    vectors += [
        None,
        [],
        [0.0] * DIMENSIONS,
        [0.0] * DIMENSIONS,
        vectors[0][:-1],
        [1.0, 2.0],
        [2.0, 4.1],
    ]
    vectors += [
        [invalid_value, *vectors[0][1:]]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    rows = [
        *enumerate(vectors),
        (3, vectors[3]),
        (None, vectors[4]),
        (None, None),
        (-7, vectors[100]),
    ]
    df = create_df(spark, "vec_id bigint, embedding array<double>", rows)
    result = find_near_duplicate_vectors(
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(1))), 0.9, 1e-6, part_size
    )
    assert collect_row_counts(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == reference_dedup(rows)


def test_list_decoding_matches_brute_force_filter_search():
    filters = CapFilters.design(1_000, DIMENSIONS, 0.9, 0.1, 100)
    unit_vectors = normalize_rows(
        np.random.default_rng(1).normal(size=(50, DIMENSIONS))
    )
    rotated = unit_vectors @ filters.rotation[:DIMENSIONS]
    expected = set()
    for code_index, (coordinates, (left_codebook, right_codebook)) in enumerate(
        zip(filters.coordinates, filters.words)
    ):
        directions = np.array(
            [
                np.concatenate(codewords)
                for codewords in product(left_codebook, right_codebook)
            ]
        )
        row_indices, filter_indices = np.nonzero(
            rotated[:, coordinates.ravel()] @ directions.T >= filters.threshold
        )
        expected |= set(zip(row_indices, filter_indices + code_index * len(directions)))
    assert expected and list(zip(*filters.passed(unit_vectors))) == sorted(expected)


@pytest.mark.parametrize("corpus_size", [10**3, 10**6, 10**9])
def test_recall_at_similarity_threshold_across_corpus_sizes(corpus_size):
    filters = CapFilters.design(corpus_size, 64, 0.9, 1e-4, 200)
    orthonormal_pairs = np.linalg.qr(
        np.random.default_rng(2).normal(size=(500, 64, 2))
    ).Q
    left = orthonormal_pairs[:, :, 0]
    right = orthonormal_pairs @ [0.9, math.sqrt(1 - 0.81)]
    left_matches = set(zip(*filters.passed(left)))
    assert (
        len({row for row, _ in left_matches & set(zip(*filters.passed(right)))}) >= 498
    )
    assert len(left_matches) / 500 < 15 * corpus_size**0.15


@pytest.mark.parametrize("dimensions", [2, 64, 768])
def test_sketches_match_pairs_at_threshold_only_within_same_group(dimensions):
    sketcher = SignSketches.design(dimensions, 0.9, 5e-6)
    orthonormal_pairs = np.linalg.qr(
        np.random.default_rng(3).normal(size=(2000, dimensions, 2))
    ).Q
    sketches = sketcher.of(
        np.concatenate(
            [orthonormal_pairs[:, :, 0], orthonormal_pairs @ [0.9, math.sqrt(1 - 0.81)]]
        )
    )
    assert sketcher.have_partner(sketches, np.tile(np.arange(2000), 2)).all()
    assert not sketcher.have_partner(sketches, np.arange(4000)).any()


def test_sketches_have_low_false_positive_rate():
    sketcher = SignSketches.design(64, 0.9, 5e-6)
    unrelated_sketches = sketcher.of(np.random.default_rng(4).normal(size=(4000, 64)))
    assert sketcher.have_partner(unrelated_sketches, np.arange(4000) % 20).mean() < 0.01
