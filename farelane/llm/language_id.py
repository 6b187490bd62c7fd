"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelane.llm.arrays import SPACE, Strings, sizes_to_offsets, segment_sums
from farelane.llm.batches import (
    arrow_schema,
    to_record_batch,
    valid_utf8_text,
    split_batches,
    with_arrow_columns,
)

UNDETERMINED = "und"
# Size limit for the collected and broadcast weight matrix: 256 MB, or 256 languages at the default bucket count.
MAX_WEIGHTS = 1 << 26
_COUNTS_SCHEMA = "language int, bucket int, count bigint"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and hash bucket log probabilities for n-grams of up to ``longest`` characters."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest: int
    bits: int


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _hash_ngrams(
    texts: pa.Array, longest: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse text-by-bucket matrix as one row of bucket ids per n-gram length, plus each text's offset.

    Texts are lowercased and padded with spaces, so each character starts one n-gram of each length.
    """
    lowercased = pc.utf8_lower(texts)
    offsets = sizes_to_offsets(pc.utf8_length(lowercased).to_numpy())
    code_points = np.frombuffer(
        Strings.of(lowercased).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    last_char_indices = offsets[1:][np.diff(offsets) > 0] - 1
    hashes = np.zeros(len(code_points), np.uint32)
    buckets = np.empty((longest, len(code_points)), np.intp)
    for row in buckets:
        hashes = ((hashes ^ hashes >> np.uint32(15)) + code_points) * np.uint32(
            0x9E3779B1
        )
        row[:] = hashes >> np.uint32(32 - bits)
        code_points = np.roll(code_points, -1)
        code_points[last_char_indices] = SPACE
    return buckets, offsets


def train(
    labelled_docs: DataFrame, longest: int = 4, bits: int = 18, smoothing: float = 0.01
) -> LanguageModel:
    """Train a model on n-gram counts of the full ``text`` per ``lang``, skipping rows with no language or no letters.

    Each task pre-aggregates its counts, so a dominant language doesn't skew the shuffle. ``smoothing`` is the
    fraction of probability mass spread uniformly, which treats high- and low-resource languages alike.
    """
    rows = labelled_docs.filter(col("lang").isNotNull()).select(
        valid_utf8_text(), col("lang").cast("string")
    )
    num_buckets = 1 << bits
    max_languages = MAX_WEIGHTS >> bits
    languages = sorted(
        row.lang for row in rows.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {bits} bits"
        )
    schema = arrow_schema(_COUNTS_SCHEMA)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An extra trailing bucket holds the document count.
        totals = defaultdict(lambda: np.zeros(num_buckets + 1, np.int64))
        for batch in split_batches(batches):
            batch = batch.filter(_has_letter(batch["text"]))
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                np.add.at(
                    totals[language.as_py()],
                    _hash_ngrams(texts, longest, bits)[0].ravel(),
                    1,
                )
                totals[language.as_py()][num_buckets] += len(texts)
        for language, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield to_record_batch(
                [
                    np.full(len(nonzero), languages.index(language)),
                    nonzero,
                    counts[nonzero],
                ],
                schema,
            )

    aggregated = (
        rows.mapInArrow(count_ngrams, _COUNTS_SCHEMA)
        .groupBy("language", "bucket")
        .sum("count")
        .toArrow()
    )
    language, bucket, total = (column.to_numpy() for column in aggregated.columns)
    counts = np.zeros((len(languages), num_buckets + 1), np.float32)
    counts[language, bucket] = total
    trained_indices = np.flatnonzero(counts[:, num_buckets])
    doc_counts = counts[trained_indices, num_buckets]
    ngram_counts = counts[trained_indices, :num_buckets]
    probabilities = (1 - smoothing) * ngram_counts / ngram_counts.sum(
        axis=1, keepdims=True
    ) + smoothing / num_buckets
    trained_languages = [languages[index] for index in trained_indices]
    return LanguageModel(
        trained_languages,
        np.log(doc_counts / doc_counts.sum()),
        np.log(probabilities),
        longest,
        bits,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Only the text is read, so duplicate rows and null ids have no effect.
    Existing columns are preserved unless they share a name with an output column.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = model.languages
    log_priors = model.log_priors
    longest = model.longest
    bits = model.bits

    def predict(texts: pa.Array) -> list:
        if not languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        buckets, offsets = _hash_ngrams(texts, longest, bits)
        log_likelihoods = [
            segment_sums(row.take(buckets).sum(axis=0), offsets, np.float64)
            for row in broadcast_weights.value
        ]
        scores = np.stack(log_likelihoods, axis=1) + log_priors
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = _has_letter(texts)
        predicted_indices = np.where(has_letter, scores.argmax(axis=1), len(languages))
        return [
            pa.array([*languages, UNDETERMINED]).take(predicted_indices),
            posterior * has_letter,
        ]

    return with_arrow_columns(
        docs, predict, [valid_utf8_text()], "lang_pred string, score double"
    )
