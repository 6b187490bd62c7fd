"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the source table directory. All stages except
the last preserve the input columns, regardless of their names. Empty input produces empty output.

    python corpus_pipeline.py SOURCE_FOLDER TARGET_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from farelane.llm import bpe, mixing, quality, simhash
from farelane.llm.batches import unique_column_name
from farelane.llm.pii.planting import generate_synthetic_examples
from farelane.llm.pii.redaction import Detector, find_personal_data
from farelane.llm.queries import MIX_SHARE, open_codec, quality_model, read_table
from farelane.session import build_session
from farelane.sources.scratch import scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents with a quality classifier score below 0.5. Null text is scored as an empty string."""
    score_col = unique_column_name(docs, "score")
    return (
        quality.score(docs, quality_model(spark, sf_dir), score_col)
        .filter(col(score_col) >= 0.5)
        .drop(score_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash cluster. Documents with no words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows with null text or no PII are unchanged."""
    spans_col = unique_column_name(docs, "spans")
    redacted_df = find_personal_data(
        docs, Detector.fit(generate_synthetic_examples(docs)), names=(spans_col, "text")
    )
    n_chars = when(size(spans_col) > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(spans_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance sources, languages and topics. Null is treated as its own category."""
    return mixing.sample(docs, MIX_SHARE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token IDs, the token count, and a SHA-256 hash of the decoded text. Null text produces no tokens."""
    encoded_df = bpe.encode(docs, open_codec(), decoded=True)
    return encoded_df.withColumn("decoded_sha256", sha2("decoded_text", 256)).drop(
        "decoded_text"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output to a new directory under ``target``.

    ``target`` defaults to a scratch directory. Each stage reads its input from Parquet, so losing an executor
    does not trigger recomputation of earlier stages.
    """
    target = target or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet(f"{target}/{stage_name}")
        docs = spark.read.parquet(f"{target}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="folder that gets a table for each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.source, arguments.target)
