"""Tests comparing generic operators with brute-force results, using the query plans chosen for large inputs."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from farelane.operators import constraints, graph
from farelane.operators.changes import compare_states
from farelane.operators.joins import lookup_join, semi_join, anti_join
from farelane.operators.medians import summarize_with_median
from farelane.operators.ordered import OrderedGroups
from farelane.operators.proximity import count_points_with_neighbours
from farelane.operators.spans import join_span_summaries
from farelane.operators.survivors import deduplicate_by_key
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    at,
    get_executed_plan,
    create_df,
    rows_of,
    session_settings,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def test_deduplicate_keeps_entire_first_row_sorted_ascending_nulls_last(spark):
    rows = [
        (1, None, "a", 0),
        (1, 2, None, 1),
        (1, 2, "z", 2),
        (1, 3, "a", 3),
        (2, None, None, 4),
    ]
    deduplicated_df = deduplicate_by_key(
        create_df(spark, "k int, a int, b string, c int", rows * 2), ["k"], ["a", "b"]
    )
    assert rows_of(deduplicated_df) == [(1, 2, "z", 2), (2, None, None, 4)]


def test_joins_are_null_safe_and_preserve_duplicates(spark):
    df = create_df(spark, "k int", [(1,), (1,), (2,), (None,)])
    lookup_df = create_df(spark, "k int, v string", [(1, "one"), (None, "none")])
    assert rows_of(lookup_join(df, lookup_df, ["k"])) == [
        (1, "one"),
        (1, "one"),
        (2, None),
        (None, "none"),
    ]
    assert rows_of(semi_join(df, lookup_df, ["k"])) == [(1,), (1,), (None,)]
    assert rows_of(anti_join(df, lookup_df, ["k"])) == [(2,)]


def test_change_detection_uses_only_compared_columns(spark):
    old_df = create_df(
        spark, "k int, v int, note int", [(1, None, 0), (2, None, 0), (3, 3, 0)]
    )
    new_df = create_df(
        spark, "k int, v int, note int", [(1, None, 1), (2, 2, 0), (4, None, None)]
    )
    actions = rows_of(compare_states(old_df, new_df, ["k"], ["v"]), "k", "merge_action")
    assert actions == [(1, "kept"), (2, "updated"), (3, "deleted"), (4, "inserted")]


def test_integrity_error_lists_all_violated_constraints(spark):
    df = create_df(spark, "id int, parent int", [(1, 10), (1, 11), (2, None)])
    parent_df = create_df(spark, "key int", [(10,)])
    checks = {
        "unique": constraints.repeated_keys(df, ["id"]),
        "filled": constraints.incomplete_rows(df, ["id"]),
        "foreign": constraints.find_orphan_keys(df, ["parent"], parent_df, "key"),
    }
    with pytest.raises(
        constraints.IntegrityError, match=r"^foreign: 1 \S+; unique: 1 \S+$"
    ):
        constraints.enforce_constraints(checks)


def test_ordered_groups_split_hot_key_and_preserve_window_semantics(spark, dice):
    keys = [5] * 900 + [dice.randrange(12) for _ in range(300)]
    rows = [
        (key, step, dice.choice([None, None, dice.randrange(10**6)]))
        for step, key in enumerate(keys)
    ]
    groups = OrderedGroups.of(
        create_df(spark, "k int, step int, v int", rows), ["k"], ["step"]
    )
    actual_df = (
        groups.with_previous("before", ["v"])
        .with_earlier_max("top", col("v"))
        .with_position("n")
        .rows
    )

    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        preceding = []
        for key, step, value in group:
            preceding_max = max(
                (v for _, v in preceding if v is not None), default=None
            )
            expected.append(
                (
                    key,
                    step,
                    preceding[-1][0] if preceding else None,
                    preceding_max,
                    len(preceding) + 1,
                )
            )
            preceding.append((step, value))
    assert_same_rows(
        rows_of(actual_df, "k", "step", "before.step", "top", "n"), expected
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in actual_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < len(rows) / 6


def test_medians_are_exact(spark, dice):
    rows = [
        (key, dice.choice([None, *range(-3, 9)]))
        for key in range(40)
        for _ in range(key)
    ]
    actual_df = summarize_with_median(
        create_df(spark, "k int, v int", rows), ["k"], "v"
    )
    groups = {
        key: [v for k, v in rows if k == key and v is not None] for key in range(40)
    }
    expected = [
        (
            key,
            len(values),
            statistics.fmean(values),
            min(values),
            max(values),
            statistics.median(values) / 1,
        )
        for key, values in groups.items()
        if values
    ]
    assert_same_rows(rows_of(actual_df), expected)


@pytest.mark.parametrize(
    "lengths, longest", [((-5, 0, 1, 70, 9_000, 3 * 10**6, 10**9), None), ((120,), 120)]
)
def test_range_join_counts_each_point_in_span_exactly_once(
    spark, dice, lengths, longest
):
    def random_timestamp():
        max_offset_sec = dice.choice([100, 10_000, 10**7])
        return at("1970-01-01") + timedelta(
            seconds=dice.randint(-max_offset_sec, max_offset_sec)
        )

    points = [
        (dice.randrange(2), random_timestamp() + timedelta(0, dice.choice([0, 0.5])), n)
        for n in range(900)
    ]
    starts = [random_timestamp() for _ in range(300)]
    spans = [
        (n, n % 3, start, start + timedelta(0, dice.choice(lengths)))
        for n, start in enumerate(starts)
    ]
    partial_aggregates_df = join_span_summaries(
        create_df(
            spark,
            "id int, k int, span_start timestamp_ntz, span_end timestamp_ntz",
            spans,
        ),
        create_df(spark, "k int, at timestamp_ntz, n int", points),
        "k",
        [count("*").alias("points"), F.sum("n").alias("total")],
        longest,
    )
    expected = []
    for span_id, key, start, end in spans:
        matches = [
            n for k, timestamp, n in points if k == key and start <= timestamp <= end
        ]
        expected.append(
            (span_id, len(matches), sum(matches)) if matches else (span_id, None, None)
        )
    assert_same_rows(
        rows_of(partial_aggregates_df.groupBy("id").sum("points", "total")), expected
    )


def test_finds_neighbours_in_dense_clusters_at_pole_and_across_antimeridian(
    spark, dice
):
    def haversine_km(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
        )

    points_by_group = {
        "crowd": [(55.75, 37.6)] * 80 + [(55.7526, 37.6), (55.76, 37.6)],
        "city": [
            (55.75 + dice.uniform(0, 0.04), 37.6 + dice.uniform(0, 0.07))
            for _ in range(80)
        ],
        "pole": [
            (90 - dice.uniform(0, 0.03), dice.uniform(-180, 180)) for _ in range(80)
        ],
        "line": [
            (dice.uniform(0, 0.2), dice.choice([-1, 1]) * dice.uniform(179.99, 180))
            for _ in range(80)
        ],
    }
    rows = [
        (group, *point) for group, points in points_by_group.items() for point in points
    ]
    counts_df = count_points_with_neighbours(
        create_df(spark, "g string, latitude double, longitude double", rows),
        ["g"],
        0.3,
    )
    expected = [
        (
            group,
            len(points),
            sum(sum(haversine_km(a, b) <= 0.3 for b in points) > 1 for a in points),
        )
        for group, points in points_by_group.items()
    ]
    assert_same_rows(
        rows_of(counts_df.groupBy("g").sum("points", "neighboured")), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, dice):
    chain = list(pairwise(dice.sample(range(1_000, 1_400), 400)))
    star = [(-1, -spoke) for spoke in range(2, 200)]
    edges = (
        chain
        + star
        + [(dice.randrange(150), dice.randrange(150)) for _ in range(90)]
        + [(999, 999)]
    )

    components = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    actual_df = graph.connected_components(
        create_df(spark, "source bigint, target bigint", edges)
    )
    assert_same_rows(
        rows_of(actual_df),
        [(node, min(component)) for node, component in components.items()],
    )


def test_page_rank_matches_power_iteration_reference(spark, dice):
    weights = {
        (dice.randrange(12), dice.randrange(3, 20)): dice.randint(1, 9)
        for _ in range(40)
    }
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight

    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_weights[n]) / len(nodes)
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }

    rows = [(*edge, weight) for edge, weight in weights.items()]
    actual_df = graph.page_rank(
        create_df(spark, "source bigint, target bigint, weight bigint", rows),
        iterations=7,
    )
    assert_same_rows(rows_of(actual_df, "node", "score"), list(scores.items()))


def test_not_null_and_foreign_key_constraints_are_checked_in_one_scan(spark, tmp_path):
    rows = [
        (1, 10, 20, None),
        (2, 20, 20, 21),
        (3, 20, 10, 22),
        (None, 10, 20, 20),
        (5, None, 20, 20),
    ]
    create_df(
        spark, "id bigint, user bigint, starts bigint, ends bigint", rows
    ).write.parquet(f"{tmp_path}/rides")
    references = {
        "users": (["user"], spark.range(10, 11)),
        "times": (["starts", "ends"], spark.range(20, 22)),
    }
    violations_df = constraints.find_constraint_violations(
        spark.read.parquet(f"{tmp_path}/rides"), ["id", "user"], references
    )
    assert get_executed_plan(violations_df).count("FileScan") == 1
    with pytest.raises(constraints.IntegrityError) as exc_info:
        constraints.enforce_constraints({"rides": violations_df})
    assert str(exc_info.value).split("; ") == [
        "rides foreign key to times: 2 violation(s)",
        "rides foreign key to users: 1 violation(s)",
        "rides not null: 2 violation(s)",
    ]
