"""Named queries for the corpus operators. Each takes a Spark session and a folder of Parquet tables.

When an operator returns full texts or token lists, its query returns their SHA-256 digests instead, which is
enough to audit a run or compare two runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from farelane.llm import bpe, language_id, mixing, quality
from farelane.llm.attention import AttentionModel
from farelane.llm.embedding_dedup import find_near_duplicate_vectors
from farelane.llm.pii.patterns import STANDARD_KINDS
from farelane.llm.pii.planting import generate_synthetic_examples
from farelane.llm.pii.redaction import Detector, find_personal_data
from farelane.llm.simhash import find_near_duplicate_groups
from farelane.llm.substring_dedup import remove_repeated_windows
from farelane.llm.suffix_dedup import remove_earlier_strings

TOKENIZER = "word_bpe_49k.json"
# Fraction of all tokens kept in a mix. Balancing sources without duplicating documents requires downsampling.
MIX_SHARE = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def open_codec(tokenizer: str | None = None) -> bpe.Codec:
    """Load a tokenizer file, defaulting to ``TOKENIZER`` in the ``$TOKENIZER_DIR`` directory."""
    return bpe.Codec(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def quality_model(spark: SparkSession, folder: str) -> AttentionModel:
    """Train a classifier on ``labels.quality``, excluding the held-out third of the documents."""
    labels = read_table(spark, folder, "labels").filter(~_is_in_fold(3, 1))
    return quality.train(
        read_table(spark, folder, "documents"),
        labels.selectExpr("doc_id", "quality AS label"),
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode(docs, open_codec(tokenizer), packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_in_fold(5, 0)
    )
    model = language_id.train(docs.filter("NOT held_out"))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word windows that occur more than once, and return counts and a digest per document."""
    result = remove_repeated_windows(read_table(spark, folder, "documents"), window=35)
    return result.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links at cosine similarity 0.9, its group, and whether to keep it."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), cosine=0.9
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, and its predicted label at a 0.5 threshold."""
    scored = quality.score(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_in_fold(3, 1).alias("held_out"), "score", predicted
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its near-duplicate group at Hamming distance 4."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle=4, distance=4
    )
    fingerprint = lower(lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those in standard formats."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, folder, "documents")
    return find_personal_data(
        docs, Detector.fit(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STANDARD_KINDS
        ),
        sha2(serialize_spans(filter_spans(*STANDARD_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def tempered_mix(
    spark: SparkSession, folder: str, keep: float = MIX_SHARE
) -> DataFrame:
    """Rebalance sources, languages and topics, returning each document's sampling probability and outcome."""
    return mixing.mix(read_table(spark, folder, "documents"), keep)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, and return counts and a digest per document."""
    return remove_earlier_strings(
        read_table(spark, folder, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _is_in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a document is in ``fold``, based on the CRC32 of its id. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
