"""Document quality scoring with attention-based multiple-instance learning.

A document is a bag of passages. Labels exist only at document level, so the model learns which passages
matter: a clean header doesn't raise the score of a low-quality page, and a licence line doesn't lower the
score of good text.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit

from farelane.llm.arrays import (
    Strings,
    Words,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    splitmix64,
    segment_sums,
    window_hashes,
)
from farelane.llm.attention import AttentionModel
from farelane.llm.batches import with_arrow_columns
from farelane.llm.documents import bounded_sample
from farelane.sources.scratch import materialize

PASSAGE_BYTES = 512

# Character classes. Two more are implicit: the remaining ASCII characters, and all non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"-()",
    "!?",
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (k for k, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES) + byte // 128,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTHS, _WORD_BUCKETS = 16, 64
_REPEATED_NGRAM_SIZES = (1, 3)
_FEATURE_COUNT = (
    _CHAR_CLASS_COUNT**2
    + _WORD_LENGTHS
    + _WORD_BUCKETS
    + len(_REPEATED_NGRAM_SIZES)
    + 3
)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offset in that matrix.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``; an empty text yields one empty
    passage. Features are the relative frequencies of character-class bigrams, word lengths, hashed words
    and repeated words.
    """
    strings = Strings.of(texts)
    passage_counts = np.maximum(-(-strings.sizes // PASSAGE_BYTES), 1)
    text_ids = sizes_to_segment_ids(passage_counts)
    starts = (
        strings.offsets[text_ids]
        + strings.sizes[text_ids]
        * concat_ranges(0, passage_counts)
        // passage_counts[text_ids]
    )
    passages = Strings(strings.data, np.append(starts, len(strings.data)))

    char_classes = _BYTE_TO_CHAR_CLASS.take(strings.data)
    prev_classes = np.roll(char_classes, 1)
    prev_classes[strings.offsets[:-1][strings.sizes > 0]] = _BYTE_TO_CHAR_CLASS[
        ord("\n")
    ]
    words = Words.of(passages.to_arrow())
    hashes = words.hashes()
    feature_blocks = [
        _normalized_histograms(
            prev_classes * np.uint8(_CHAR_CLASS_COUNT) + char_classes,
            passages.sizes,
            _CHAR_CLASS_COUNT**2,
        ),
        _normalized_histograms(
            np.minimum(words.spelled.sizes - 2, _WORD_LENGTHS - 1),
            words.counts,
            _WORD_LENGTHS,
        ),
        _normalized_histograms(
            hashes.view(np.int64) & _WORD_BUCKETS - 1, words.counts, _WORD_BUCKETS
        ),
        _repetition_features(hashes, words, text_ids),
        passages.sizes[:, None] / PASSAGE_BYTES,
    ]
    # The square root stabilizes variance across rare and common events.
    return np.sqrt(np.hstack(feature_blocks, dtype=np.float32)), sizes_to_offsets(
        passage_counts
    )


def _normalized_histograms(
    values: np.ndarray, sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return a normalized histogram over ``[0, num_bins)`` for each consecutive segment of the given sizes."""
    bin_indices = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + values
    return (
        np.bincount(bin_indices, minlength=len(sizes) * num_bins).reshape(-1, num_bins)
        / np.maximum(sizes, 1)[:, None]
    )


def _repetition_features(
    hashes: np.ndarray, words: Words, passage_text_ids: np.ndarray
) -> np.ndarray:
    """Return the repetition rates of each passage.

    These are the fractions of words that repeat the previous word, words seen earlier in the passage, and
    n-grams seen earlier in the same text.
    """
    passage_ids = sizes_to_segment_ids(words.counts)
    text_ids = passage_text_ids[passage_ids]
    salted_hashes = hashes ^ splitmix64(passage_ids)
    repeat_masks = [
        np.diff(salted_hashes, prepend=np.uint64(0)) == 0,
        _seen_before(salted_hashes),
    ]
    for ngram_size in _REPEATED_NGRAM_SIZES:
        ngram_hashes = window_hashes(hashes ^ splitmix64(text_ids), ngram_size)
        repeat_masks.append(
            np.append(
                _seen_before(ngram_hashes),
                np.zeros(len(hashes) - len(ngram_hashes), bool),
            )
        )
    return np.stack(
        [
            segment_sums(mask, words.offsets) / np.maximum(words.counts, 1)
            for mask in repeat_masks
        ],
        axis=1,
    )


def _seen_before(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes that occur earlier in the array. Each index replaces the low bits, so a plain sort suffices."""
    index_bits = np.uint64(len(hashes).bit_length())
    sorted_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    seen = np.zeros(len(hashes), bool)
    seen[
        sorted_keys[1:][np.diff(sorted_keys >> index_bits) == 0]
        & ((np.uint64(1) << index_bits) - np.uint64(1))
    ] = True
    return seen


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_passages: int = 80_000,
) -> AttentionModel:
    """Fit the model on documents that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Training runs on the driver, on whole documents sampled by a hash of the id. The sample is capped at
    both ``max_documents`` and ``max_passages``. Null labels and ids are skipped, and conflicting labels are
    averaged. With no labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(
        matched_labels, max_documents, "doc_id", matched_labels.count()
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )

    def featurize_batch(texts: pa.Array) -> list:
        features, offsets = passage_features(texts)
        return [
            pa.ListArray.from_arrays(offsets * _FEATURE_COUNT, features.ravel()),
            np.diff(offsets),
        ]

    bags = with_arrow_columns(
        sampled_docs,
        featurize_batch,
        ["text"],
        "features array<float>, passages bigint",
    )
    bags = materialize(
        bags.selectExpr(
            "xxhash64(doc_id, text) AS draw", "label", "features", "passages"
        )
    )
    # This window is unpartitioned, but it only processes the passage counts of the sampled documents.
    running_total = F.sum("passages").over(Window.orderBy("draw"))
    eligible_bags = bags.filter(col("passages") <= max_passages)
    cutoff = (
        eligible_bags.select("draw", running_total.alias("so_far"))
        .filter(col("so_far") <= max_passages)
        .agg(F.max("draw"))
    )
    table = (
        eligible_bags.filter(col("draw") <= lit(cutoff.first()[0]))
        .toArrow()
        .sort_by("draw")
    )
    instances = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _FEATURE_COUNT)
    )
    targets = table["label"].to_numpy().astype(np.float32)
    return AttentionModel.fit(
        instances, sizes_to_offsets(table["passages"].to_numpy()), targets
    )


def score(
    docs: DataFrame,
    model: AttentionModel,
    output_col: str = "score",
    attention: bool = False,
) -> DataFrame:
    """Add each full text's probability of label 1, and optionally its per-passage ``attention`` weights.

    Null and empty texts are scored as one empty passage. Only the text is read, so duplicate rows and null
    ids have no effect. Existing columns are preserved unless an output column has the same name.
    """

    def score_batch(texts: pa.Array) -> list:
        features, offsets = passage_features(texts)
        predictions = model.apply(features.astype(np.float64), offsets)
        # Round away floating-point differences that depend on the batch size.
        scores = np.round(predictions.scores, 9)
        return (
            [scores, pa.ListArray.from_arrays(offsets, predictions.attention)]
            if attention
            else [scores]
        )

    output_schema = (
        f"`{output_col}` double, attention array<double>"
        if attention
        else f"`{output_col}` double"
    )
    return with_arrow_columns(
        docs, score_batch, [col("text").cast("string")], output_schema
    )
