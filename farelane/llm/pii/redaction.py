"""PII span detection and redaction."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from farelane.llm.attention import sigmoid
from farelane.llm.batches import valid_utf8_text, unique_column_name, with_arrow_columns
from farelane.llm.pii.boosting import BoostedTrees, platt_scaling
from farelane.llm.pii.candidates import (
    PII_PREFILTER_PATTERN,
    LEARNED_KINDS,
    find_candidate_spans,
    features,
)
from farelane.llm.pii.patterns import STANDARD_KINDS, Span, find_standard_spans

KINDS = (*STANDARD_KINDS, *LEARNED_KINDS)
_SPANS_TYPE = "array<struct<kind string, start bigint, end bigint, probability double>>"
_CALIBRATION_STRIDE = 4
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Detector:
    """Boosted-tree classifier for candidate spans, with Platt scaling and a probability threshold per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], precision: float = 0.99
    ) -> "Detector":
        """Train on texts with labeled spans. A candidate is positive if it exactly matches a labeled span.

        A quarter of the examples is held out for calibration. Each kind gets the lowest threshold of at least
        0.5 that reaches ``precision`` on that set. A kind that never reaches it is never predicted.
        """
        batches = []
        for index, (text, true_spans) in enumerate(examples):
            if candidates := _find_uncovered_candidates(
                text, _build_coverage_mask(text, find_standard_spans(text))
            ):
                positives = {span[:3] for span in true_spans}
                held_out = [index % _CALIBRATION_STRIDE == 0] * len(candidates)
                batches.append(
                    (
                        features(text, candidates),
                        [s[:3] in positives for s in candidates],
                        [s.kind for s in candidates],
                        held_out,
                    )
                )
        if len({batch[-1][0] for batch in batches}) < 2:
            raise ValueError("too few of the examples hold a candidate")
        feature_rows, labels, kinds, held_out = map(np.concatenate, zip(*batches))

        trees = BoostedTrees.fit(feature_rows[~held_out], labels[~held_out])
        margins, labels, kinds = (
            trees.margins(feature_rows[held_out]),
            labels[held_out],
            kinds[held_out],
        )
        slope, intercept = platt_scaling(margins, labels.astype(np.float64))
        probabilities = sigmoid(slope * margins + intercept)
        thresholds = {
            k: _threshold_for_precision(
                probabilities[kinds == k], labels[kinds == k], precision
            )
            for k in LEARNED_KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def find(self, text: str) -> list[Span]:
        """Return the standard spans and selected candidates of a text, sorted by kind and then by start.

        Candidates that meet their threshold are selected greedily by descending probability, skipping any
        that overlap an already selected span.
        """
        spans = find_standard_spans(text)
        covered = _build_coverage_mask(text, spans)
        candidates = _find_uncovered_candidates(text, covered)
        eligible = []
        for offset in range(0, len(candidates), _SCORING_BATCH_SIZE):
            batch = candidates[offset : offset + _SCORING_BATCH_SIZE]
            probabilities = sigmoid(
                self.slope * self.trees.margins(features(text, batch)) + self.intercept
            ).tolist()
            eligible += [
                Span(*span[:3], p)
                for span, p in zip(batch, probabilities)
                if p >= self.thresholds[span.kind]
            ]
        for span in sorted(
            eligible, key=lambda span: (-span.probability, span.start, -span.end)
        ):
            if not any(covered[span.start : span.end]):
                _mark_covered(covered, span)
                spans.append(span)
        return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def find_personal_data(
    docs: DataFrame, detector: Detector, names: tuple[str, str] = ("spans", "redacted")
) -> DataFrame:
    """Add columns for the PII spans of each full text, and the text with those spans replaced by ``[KIND]``.

    Null, empty and PII-free texts have no spans and are left unchanged. Standard spans of different kinds
    may overlap, in which case they share one placeholder. Only the text is read, so duplicate rows and null
    ids have no effect. Existing columns are preserved unless an output column has the same name.
    """

    def redact_batch(texts: pa.Array) -> list:
        spans = [[]] * len(texts)
        redacted_texts = [None] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
        ):
            text = texts[row].as_py()
            if detected := detector.find(text):
                spans[row], redacted_texts[row] = list(
                    map(tuple, detected)
                ), redact_spans(text, detected)
        return [spans, redacted_texts]

    spans_col, redacted_col = names
    temp_col = unique_column_name(docs, "changed_text")
    annotated = with_arrow_columns(
        docs,
        redact_batch,
        [valid_utf8_text()],
        f"`{spans_col}` {_SPANS_TYPE}, {temp_col} string",
        1 << 20,
    )
    return annotated.withColumn(redacted_col, coalesce(temp_col, "text")).drop(temp_col)


def redact_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans share the first span's placeholder."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _mark_covered(covered: bytearray, span: Span) -> None:
    covered[span.start : span.end] = b"\x01" * (span.end - span.start)


def _build_coverage_mask(text: str, spans: Sequence[Span]) -> bytearray:
    covered = bytearray(len(text))
    for span in spans:
        _mark_covered(covered, span)
    return covered


def _find_uncovered_candidates(text: str, covered: bytearray) -> list[Span]:
    return [
        span
        for span in find_candidate_spans(text)
        if not any(covered[span.start : span.end])
    ]


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return float(threshold)
    return np.inf
