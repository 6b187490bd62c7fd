"""Tests for language identification and quality scoring: held-out accuracy, numerical correctness and edge cases."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from farelane.llm import language_id, quality, queries
from farelane.llm.attention import Activations, AttentionModel, init_weights
from tests.helpers import create_df
from tests.llm.corpora import corpus, make_edge_case_rows, prose


def test_language_id_accuracy_on_held_out_documents(spark, sample_source, documents):
    rows = (
        queries.predicted_languages(spark, sample_source)
        .join(documents, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
    assert len(rows) == documents.count()


def test_posterior_matches_reference_naive_bayes(spark):
    examples = [
        ("abab", "x"),
        ("AAB", "x"),
        ("bbc", "y"),
        ("ccc", None),
        (None, "z"),
        ("123", "z"),
    ]
    model = language_id.train(
        create_df(spark, "text string, lang string", examples), longest=2, smoothing=0.5
    )

    def extract_ngrams(text: str) -> list[str]:
        return [
            (text.lower() + " ")[start : start + size]
            for size in (1, 2)
            for start in range(len(text))
        ]

    def compute_unnormalized_posterior(language: str) -> float:
        texts = [text for text, label in examples if label == language]
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        return len(texts) * math.prod(
            counts[ngram] / counts.total() / 2 + 2.0**-19
            for ngram in extract_ngrams("bb")
        )

    expected = {language: compute_unnormalized_posterior(language) for language in "xy"}
    actual = language_id.identify_language(corpus(spark, [(1, "bb")]), model).first()
    assert model.languages == ["x", "y"] and actual.lang_pred == max(
        expected, key=expected.get
    )
    assert actual.score == pytest.approx(
        max(expected.values()) / sum(expected.values()), rel=1e-4
    )


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark,
):
    model = language_id.train(
        create_df(spark, "text string, lang string", [("same", "fr"), ("same", "de")])
    )
    rows = [*make_edge_case_rows(), (1, "12 + 3 = 15 🙂")]
    actual = (
        language_id.identify_language(corpus(spark, rows), model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert actual == [
        (id_, *(("de", 0.5) if any(map(str.isalpha, text or "")) else ("und", 0)))
        for id_, text in rows
    ]


def test_models_trained_without_labels_return_neutral_predictions(spark):
    docs = corpus(spark, [(1, "Some words")])
    language_id_model = language_id.train(docs.withColumn("lang", lit(None)))
    assert (
        language_id.identify_language(docs, language_id_model).first().lang_pred
        == "und"
    )
    quality_model = quality.train(
        docs, create_df(spark, "doc_id bigint, label int", [(1, None), (2, 1)])
    )
    assert quality.score(docs, quality_model).first().score == 0.5


def test_quality_accuracy_on_held_out_documents(spark, sample_source):
    labels = queries.read_table(spark, sample_source, "labels")
    rows = queries.quality_scores(spark, sample_source).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.95
        )


def test_attention_identifies_single_low_quality_passage(spark):
    rng = random.Random(2)

    def make_document(is_good: bool, words_before: int, words_after: int) -> str:
        return " ".join(
            [
                prose(rng, words_before),
                "" if is_good else "$$$ ### " * 120,
                prose(rng, words_after),
            ]
        )

    examples = [
        (doc_id, make_document(doc_id % 2, *rng.choices(range(800), k=2)))
        for doc_id in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (1000, 0),
        (1000, 1),
    ]
    docs = corpus(spark, [*examples, *make_edge_case_rows()])
    model = quality.train(docs, create_df(spark, "doc_id bigint, label int", labels))

    test_rows = [
        (1, make_document(True, 2_000, 0)),
        (2, make_document(False, 2_000, 0)),
        *make_edge_case_rows(),
    ]
    high_quality, low_quality, *edge_cases = quality.score(
        corpus(spark, test_rows), model, attention=True
    ).collect()
    assert high_quality.score > 0.9 and low_quality.score < 0.1
    assert sum(low_quality.attention[-2:]) > 0.5
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1)
        for row in edge_cases
    )
    assert len({(row.text or "", row.score) for row in edge_cases}) == len(
        {row.text or "" for row in edge_cases}
    )


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    monkeypatch.setattr(
        AttentionModel,
        "fit",
        lambda instances, offsets, labels: (len(labels), len(instances)),
    )
    docs = corpus(spark, [(doc_id, "word " * 300) for doc_id in range(50)])
    labels = docs.selectExpr("doc_id", "1 AS label")
    assert quality.train(docs, labels, max_documents=10) == (10, 30)
    assert quality.train(docs, labels, max_passages=20) == (6, 18)


def test_passage_features_are_independent_of_batching():
    texts = [text for _, text in make_edge_case_rows(long_words=500)]
    unbatched_features = [
        quality.passage_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(
        quality.passage_features(pa.array(texts))[0], np.concatenate(unbatched_features)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in init_weights(5, rng).items()
    }
    instances = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(name: str, step: np.ndarray) -> float:
        scores = Activations(
            {**weights, name: weights[name] + step}, instances, offsets
        ).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, grad in Activations(weights, instances, offsets).gradient(labels).items():
        step = rng.normal(0, 1e-6, grad.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * np.sum(grad * step), rel=1e-4
        )
