"""Tests that Order MinHash matches a reference implementation and is sensitive to edits, order and repetition."""

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, xxhash64

from farelane.llm.fingerprints import fingerprint_similarity, order_minhash
from tests.helpers import get_executed_plan, create_df
from tests.llm.corpora import corpus, make_edge_case_rows, prose


def compute_similarities(spark, text: str, other_texts: list[str]) -> list[float]:
    pairs = create_df(
        spark, "first string, second string", [(text, other) for other in other_texts]
    )
    return [
        row[0]
        for row in pairs.select(
            fingerprint_similarity(order_minhash("first"), order_minhash("second"))
        ).collect()
    ]


def test_signature_matches_sort_based_reference(spark):
    words = prose(random.Random(1), 400, "ab", 2).split()
    num_entries = 8
    kmers = create_df(
        spark, "at int, a string, b string", list(zip(range(400), words, words[1:]))
    )
    kmers = kmers.withColumn("kmer", F.hash("a", "b"))
    occurrence = row_number().over(Window.partitionBy("kmer").orderBy("at")) - 1
    hashed_kmers = kmers.select(
        F.hash(col("kmer").cast("bigint"), occurrence), "at", "kmer"
    ).collect()
    selected_kmers = []
    for entry in range(num_entries):
        bottom_k = sorted(
            hashed_kmers,
            key=lambda row: (row[0] + 2**31 - entry * 2**32 // num_entries) % 2**32,
        )[:3]
        selected_kmers.append(
            ([row.kmer for row in sorted(bottom_k, key=lambda row: row.at)],)
        )
    hashes = (
        create_df(spark, "kmers array<int>", selected_kmers)
        .select(xxhash64("kmers"))
        .collect()
    )

    signature = order_minhash(lit(" ".join(words)), selected=3, entries=num_entries)
    assert spark.range(1).select(signature).first()[0] == "".join(
        f"{row[0] % 2**64 >> 32:08x}" for row in hashes
    )


def test_similarity_decreases_with_edit_rate(spark):
    rng = random.Random(2)
    words = prose(rng, 2_000).split()
    edited_texts = [
        " ".join("new" if rng.random() < rate else word for word in words)
        for rate in (0, 0.02, 0.15, 1)
    ]
    identical, lightly_edited, heavily_edited, unrelated = compute_similarities(
        spark, " ".join(words), edited_texts
    )
    assert (
        identical == 1 > lightly_edited > heavily_edited > unrelated == 0
        and lightly_edited > 0.7
    )


def test_reordering_and_repetition_reduce_similarity_despite_similar_kmer_sets(spark):
    passages = [prose(random.Random(seed), 200) for seed in range(10)]
    text = " ".join(passages)
    reversed_passages, tripled = compute_similarities(
        spark, text, [" ".join(passages[::-1]), " ".join([text] * 3)]
    )
    assert reversed_passages < 0.35 and tripled < 0.35


def test_similarity_reflects_truncation_of_long_cjk_text(spark):
    text = "".join(
        chr(0x4E00 + offset)
        for offset in random.Random(3).choices(range(2_000), k=30_000)
    )
    (similarity,) = compute_similarities(spark, text, [text[:24_000]])
    assert 0.4 < similarity < 0.85


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(spark):
    rows = make_edge_case_rows()
    result = corpus(spark, rows).select(
        "doc_id", "text", order_minhash("text").alias("fingerprint")
    )
    actual = result.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows) and {
        len(row[2]) for row in actual
    } == {512}
    text_fingerprints = {
        (tuple((row.text or "").encode().split()), row.fingerprint) for row in actual
    }
    assert (
        len(text_fingerprints)
        == len(dict(text_fingerprints))
        == len({row.fingerprint for row in actual})
    )
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )
