"""Test substring and suffix deduplication against brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr, spark_partition_id

from farelane.llm.arrays import Strings, Words
from farelane.llm.buckets import (
    ORIGIN_FIELDS,
    Records,
    apply_in_buckets,
    sample_splitters,
)
from farelane.llm.documents import (
    with_row_key,
    with_compact_row_key,
    cap_duplicate_rows,
)
from farelane.llm.repeats import MinimiserRuns
from farelane.llm.substring_dedup import remove_repeated_windows
from farelane.llm.suffix_dedup import multikey_quicksort, remove_earlier_strings
from tests.helpers import LARGE_DATA_CONF, get_executed_plan, session_settings
from tests.llm.corpora import (
    Row,
    find_hash_collision,
    corpus,
    collect_row_counts,
    make_edge_case_rows,
    prose,
)


def generate_repetitive_rows(seed: int) -> list[Row]:
    """Generate exact duplicates, near duplicates, periodic texts, and documents sharing a passage or line."""
    rng = random.Random(seed)
    passage = prose(rng, 45)
    line = prose(rng, 9)
    original = prose(rng, 90)
    texts = [original] * 25 + [
        "ab " * 80,
        "ab " * 36,
        "x y z " * 30,
        "q" * 300,
        "q" * 60,
    ]
    for _ in range(40):
        words = original.split()
        words[rng.randrange(len(words))] = prose(rng, 1)
        shared = rng.choice([passage, line])
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
        texts.append(
            f"{prose(rng, rng.randrange(50))} {shared} {prose(rng, rng.randrange(50))}"
        )
        texts.append(prose(rng, rng.randrange(80), "ab", 1))
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(long_words=3_000 if seed else 40_000),
    ]


def find_contiguous_spans(mask: list[bool]) -> tuple:
    runs = [
        list(indices)
        for is_set, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return tuple((indices[0], indices[-1] + 1) for indices in runs)


def outcome(tokens, width: int, is_repeated) -> tuple:
    """Return the token count, removed token count, removed spans and remaining tokens."""
    mask = [False] * len(tokens)
    for start in range(len(tokens) - width + 1):
        if is_repeated(tokens[start : start + width]):
            mask[start : start + width] = [True] * width
    return (
        len(tokens),
        sum(mask),
        find_contiguous_spans(mask),
        [token for token, is_removed in zip(tokens, mask) if not is_removed],
    )


def collected(result_df) -> Counter:
    return Counter(
        (*row[:3], tuple(map(tuple, row.removed)), row[4])
        for row in result_df.collect()
    )


@pytest.mark.parametrize(
    ("seed", "window", "bucket_records"), [(0, 35, 1 << 15), (1, 35, 12), (2, 8, 40)]
)
def test_remove_repeated_windows_matches_brute_force(
    spark, seed, window, bucket_records
):
    rows = generate_repetitive_rows(seed)
    words = [tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text in rows]
    counts = Counter(
        text[i : i + window] for text in words for i in range(len(text) - window + 1)
    )
    expected = Counter()
    for (doc_id, _), text in zip(rows, words):
        *stats, remaining = outcome(text, window, lambda phrase: counts[phrase] > 1)
        expected[doc_id, *stats, " ".join(remaining)] += 1
    with session_settings(spark, LARGE_DATA_CONF if seed == 1 else {}):
        assert (
            collected(
                remove_repeated_windows(corpus(spark, rows), window, bucket_records)
            )
            == expected
        )


@pytest.mark.parametrize(
    ("seed", "length", "bucket_records"), [(0, 50, 1 << 17), (1, 50, 12), (2, 13, 60)]
)
def test_remove_earlier_strings_matches_brute_force(
    spark, seed, length, bucket_records
):
    rows = generate_repetitive_rows(seed)
    ranked = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    earliest_rank = {}
    for rank, data in sorted(ranked):
        for i in range(len(data) - length + 1):
            earliest_rank.setdefault(data[i : i + length], rank)
    expected = Counter()
    for (doc_id, _), (rank, data) in zip(rows, ranked):
        *stats, remaining = outcome(
            data, length, lambda substring: earliest_rank[substring] < rank
        )
        expected[doc_id, *stats, bytes(remaining)] += 1
    with session_settings(spark, LARGE_DATA_CONF if seed == 1 else {}):
        assert (
            collected(
                remove_earlier_strings(corpus(spark, rows), length, bucket_records)
            )
            == expected
        )


def test_texts_shorter_than_window_are_unchanged(spark):
    docs = corpus(spark, [(1, "same text"), (2, "same text"), (3, None)])
    assert sorted(row.kept_text for row in remove_repeated_windows(docs).collect()) == [
        "",
        *["same text"] * 2,
    ]
    assert sorted(row.kept_bytes for row in remove_earlier_strings(docs).collect()) == [
        b"",
        *[b"same text"] * 2,
    ]


@pytest.mark.parametrize("other_shared_ids", [0, 1_100])
def test_removed_spans_do_not_leak_between_texts_with_same_id(spark, other_shared_ids):
    passage = prose(random.Random(3), 40)
    duplicate, clean = find_hash_collision(spark, passage)
    other_rows = [(doc_id, None) for doc_id in range(2, 2 + other_shared_ids)] * 2
    docs = corpus(spark, [(1, passage), (None, duplicate), (None, clean), *other_rows])
    words_df, bytes_df = (
        remove(docs).filter("doc_id IS NULL")
        for remove in (remove_repeated_windows, remove_earlier_strings)
    )
    assert {row.kept_text for row in words_df.collect()} == {
        duplicate.split()[-1],
        clean,
    }
    assert {row.kept_bytes.decode() for row in bytes_df.collect()} == {
        duplicate.removeprefix(passage),
        clean,
    }


@pytest.mark.parametrize(
    ("remove", "first_goes"),
    [(remove_repeated_windows, True), (remove_earlier_strings, False)],
)
def test_heavily_duplicated_row_triggers_skew_join(spark, remove, first_goes):
    ids_df = spark.range(-1, 9_000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    words = expr("transform(sequence(1, 40), n -> hex(hash(greatest(doc_id, 0), n)))")
    docs = ids_df.withColumn("text", array_join(words, " "))
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, LARGE_DATA_CONF | skew_join_conf):
        result_df = remove(docs).selectExpr("sign(doc_id)", "n_removed > 0")
        assert "Join(skew=true)" in get_executed_plan(result_df)
        assert Counter(map(tuple, result_df.collect())) == {
            (-1, first_goes): 1,
            (0, True): 3_000,
            (1, False): 6_000,
        }


def test_cap_duplicate_rows_limits_copies_and_skips_shuffle_for_unique_rows(spark):
    unique_rows = [(1, "one"), (2, "one"), (3, None)]
    capped_df = cap_duplicate_rows(
        with_compact_row_key(
            corpus(spark, [*unique_rows, (4, "other"), *[(4, "many")] * 50])
        ),
        2,
    )
    assert collect_row_counts(capped_df, "owner", "text") == Counter(
        [*unique_rows, (4, "other"), *[(4, "many")] * 2]
    )
    assert "Exchange" not in get_executed_plan(
        cap_duplicate_rows(with_compact_row_key(corpus(spark, unique_rows)), 2)
    )


def test_hot_key_does_not_create_oversized_bucket(spark):
    record_dtype = np.dtype(ORIGIN_FIELDS)

    def extract_records(batch):
        owners = batch["owner"].to_numpy()
        return np.where(owners % 3, owners, 0).astype("u8"), Records.of(
            record_dtype, owner=owners, start=owners
        )

    docs = with_row_key(
        spark.range(0, 30_000, 1, 3).selectExpr("id AS doc_id", "'' AS text")
    )
    splitters = sample_splitters(
        docs, lambda batch: extract_records(batch)[0], "u8", 1_000
    )
    sizes_df = apply_in_buckets(
        docs,
        extract_records,
        record_dtype,
        splitters,
        lambda records: [[[len(records)]]],
        "size bigint",
    )
    total_size, max_size = sizes_df.agg(F.sum("size"), F.max("size")).first()
    assert total_size == 30_000 and max_size < 2_500


def test_partition_count_scales_with_bucket_count(spark):
    record_dtype = np.dtype(ORIGIN_FIELDS)

    def extract_records(batch):
        owners = batch["owner"].to_numpy()
        return owners, Records.of(record_dtype, owner=owners, start=owners)

    docs = with_row_key(
        spark.range(0, 320, 1, 1).selectExpr("id AS doc_id", "'' AS text")
    )
    buckets_df = apply_in_buckets(
        docs,
        extract_records,
        record_dtype,
        np.arange(1, 320),
        lambda records: [[[len(records)]]],
        "size bigint",
    )
    assert {
        row["count"]
        for row in buckets_df.groupBy(spark_partition_id()).count().collect()
    } == {16}


def test_high_bucket_count_uses_two_stage_shuffle_without_losing_records(
    spark, monkeypatch
):
    monkeypatch.setattr("farelane.llm.buckets._MAX_DIRECT_BUCKETS", 100)
    record_dtype = np.dtype(ORIGIN_FIELDS)

    def extract_records(batch):
        owners = batch["owner"].to_numpy()
        return owners % 300, Records.of(record_dtype, owner=owners, start=owners)

    def list_owners(records):
        return [[[sorted(records["owner"].tolist())]]]

    docs = with_row_key(
        spark.range(0, 3_000, 1, 3).selectExpr("id AS doc_id", "'' AS text")
    )
    buckets_df = apply_in_buckets(
        docs,
        extract_records,
        record_dtype,
        np.arange(1, 300),
        list_owners,
        "owners array<bigint>",
    )
    assert sorted(row.owners for row in buckets_df.collect()) == [
        list(range(key, 3_000, 300)) for key in range(300)
    ]
    assert get_executed_plan(buckets_df).count("Exchange") == 2


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_earlier_strings])
def test_two_stage_shuffle_matches_direct_shuffle(spark, monkeypatch, remove):
    docs = corpus(spark, generate_repetitive_rows(1))
    direct_result = collected(remove(docs))
    monkeypatch.setattr("farelane.llm.buckets._MAX_DIRECT_BUCKETS", 3)
    assert collected(remove(docs, bucket_records=40)) == direct_result


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\x00\x00a\xff"), min_size=20, max_size=200).map(bytes),
    st.integers(1, 20),
)
def test_multikey_quicksort_ranks_match_builtin_sort(data, length):
    starts = np.arange(len(data) - length + 1)
    keys = [(start % 2, data[start : start + length]) for start in starts]
    ranks = multikey_quicksort(
        np.frombuffer(data, np.uint8), starts, length, starts % 2
    )
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1), st.integers(3, 12))
def test_runs_cover_each_window_once_and_equal_windows_share_minimiser(texts, window):
    strings = Strings.of(pa.array(texts))
    runs = MinimiserRuns.of(strings.data, strings.offsets, window, 3)
    seen, minimiser_offsets = [], {}
    for text_index, first, minimiser, window_count in zip(
        runs.text, runs.first, runs.minimiser, runs.windows
    ):
        for start in range(first, first + window_count):
            seen.append((text_index, start - strings.offsets[text_index]))
            content = strings.data[start : start + window].tobytes()
            assert (
                minimiser_offsets.setdefault(content, minimiser - start)
                == minimiser - start
            )
    assert seen == [
        (text_index, i)
        for text_index, text in enumerate(texts)
        for i in range(len(text) - window + 1)
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.none() | st.text("a é\t\n\x0b\r\x08\x0e "), min_size=1))
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words.of(pa.array(texts, pa.string()))
    actual = words.phrases(words.offsets[:-1], words.offsets[1:]).to_arrow().to_pylist()
    assert actual == [
        b"".join(word + b" " for word in (text or "").encode().split())
        for text in texts
    ]
