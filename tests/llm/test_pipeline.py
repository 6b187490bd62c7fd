"""Tests that the corpus pipeline applies its stages in order and that every query handles empty tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

import corpus_pipeline
from farelane.llm import queries
from farelane.llm.pii.patterns import find_standard_spans
from farelane.llm.simhash import with_simhash
from tests.helpers import collect_to_pandas
from tests.llm.corpora import corpus, make_edge_case_rows

QUERIES = [
    queries.token_digests,
    queries.predicted_languages,
    queries.repeated_passages,
    queries.embedding_duplicates,
    queries.quality_scores,
    queries.simhash_duplicates,
    queries.personal_data,
    queries.tempered_mix,
    queries.repeated_bytes,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def stages(spark, sample_source, documents, tmp_path_factory) -> dict:
    """Return the input and each stage's output for the sample documents plus edge-case rows and extra columns."""
    data_dir = tmp_path_factory.mktemp("pipeline")
    labels = queries.read_table(spark, sample_source, "labels")
    high_quality = (
        documents.join(labels.where("quality = 1"), "doc_id", "left_semi")
        .orderBy("doc_id")
        .take(3)
    )
    edge_cases = [
        *make_edge_case_rows(),
        *(row[:2] for row in high_quality),
        (None, " ".join(reversed(high_quality[0].text.split(" ")))),
    ]
    documents.unionByName(
        corpus(spark, edge_cases), allowMissingColumns=True
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")
    outputs = {
        name: spark.read.parquet(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    return {
        "input": queries.read_table(spark, str(data_dir), "documents"),
        "labels": labels,
        **outputs,
    }


def test_all_stages_except_last_preserve_schema(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["input"].dtypes


def test_quality_filter_drops_low_quality_and_retains_high_quality_documents(stages):
    retained_ids = {row.doc_id for row in stages["quality"].select("doc_id").collect()}
    labels = collect_to_pandas(stages["labels"])
    retention_rate = labels.doc_id.isin(retained_ids).groupby(labels.quality).mean()
    assert retention_rate[0] <= 0.02 and retention_rate[1] >= 0.99


def test_removes_near_duplicates_and_retains_unique_documents(stages):
    before, after = (
        [row.simhash for row in with_simhash(stages[n]).collect()]
        for n in ("quality", "near_duplicates")
    )

    def find_singletons(hashes: list[int]) -> set[int]:
        return {
            a
            for a in hashes
            if sum(((a ^ b) % 2**64).bit_count() <= 4 for b in hashes) == 1
        }

    assert find_singletons(before) < find_singletons(after) == set(after)


def test_redacts_pii_and_leaves_other_texts_unchanged(stages):
    before = {
        row.doc_id: row.text
        for row in stages["near_duplicates"].where("doc_id < 1000").collect()
    }
    after = stages["personal_data"].where("doc_id < 1000").collect()
    changed = [row for row in after if row.text != before[row.doc_id]]
    assert len(after) == len(before) and not any(
        find_standard_spans(row.text) for row in after
    )
    assert changed and all(
        re.search(r"\d", before[row.doc_id]) and row.n_chars == len(row.text)
        for row in changed
    )


def test_mixing_downsamples_dominant_language(stages):
    english_share = F.sum(when(col("lang") == "en", col("n_chars"))) / F.sum("n_chars")
    before, after = (
        stages[name].agg(english_share, count("*")).first()
        for name in ("personal_data", "mixing")
    )
    assert after[0] < before[0] - 0.1 and 0.35 < after[1] / before[1] < 0.65
    assert stages["mixing"].exceptAll(stages["personal_data"]).isEmpty()


def test_every_sampled_document_is_tokenized(stages):
    assert stages["tokens"].count() == stages["mixing"].count()
    assert (
        stages["tokens"]
        .where("n_tokens != size(token_ids) OR n_tokens = 0 AND text RLIKE '[a-z]'")
        .isEmpty()
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_source, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "embeddings"):
        queries.read_table(spark, sample_source, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
