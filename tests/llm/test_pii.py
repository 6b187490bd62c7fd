"""Tests for PII detection and redaction. All addresses and numbers are synthetic test data."""

import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm import queries
from farelane.llm.attention import sigmoid
from farelane.llm.pii.boosting import BoostedTrees, platt_scaling
from farelane.llm.pii.candidates import PII_PREFILTER_PATTERN, find_candidate_spans
from farelane.llm.pii.patterns import STANDARD_KINDS, find_standard_spans
from farelane.llm.pii.planting import generate_synthetic_examples
from farelane.llm.pii.redaction import Detector, find_personal_data, redact_spans
from tests.llm.corpora import corpus, make_edge_case_rows

FRAGMENTS = [
    *"a@.+-_ ()٣é:",
    "b.c",
    "1",
    "0255",
    "256",
    ".7.7",
    "4111111111111111",
    "+1 (555) 555",
    " at ",
    " dot ",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def examples(documents) -> list:
    return generate_synthetic_examples(documents, count=7_500)


@pytest.fixture(scope="module")
def detector(examples) -> Detector:
    return Detector.fit(examples[:6_000])


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS)
def test_standard_spans_match_reference_patterns(text):
    assert [span[:3] for span in find_standard_spans(text)] == reference_spans(text)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["a", " ", ".", ":", "@", " at ", "(AT)", " dot ", "[dot]", "7"]
        )
    ).map("".join)
)
def test_prefilter_matches_every_text_with_candidate_spans(text):
    assert pc.match_substring_regex(pa.array([text]), PII_PREFILTER_PATTERN)[
        0
    ].as_py() or not find_candidate_spans(text)


def test_precision_and_recall_on_held_out_spans(examples, detector):
    detected = {
        (i, *span[:3])
        for i, (text, _) in enumerate(examples[6_000:])
        for span in detector.find(text)
    }
    standard = {span for span in detected if span[1] in STANDARD_KINDS}
    expected = {
        (i, *span[:3])
        for i, (_, spans) in enumerate(examples[6_000:])
        for span in spans
    }
    expected = {
        span for span in expected if span[0] not in {other[0] for other in standard}
    }
    predicted = {
        span
        for span in detected - standard
        if span[0] not in {other[0] for other in standard}
    }
    assert len(predicted & expected) >= 0.97 * len(predicted) and len(
        predicted & expected
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        (
            "Write to jane dot roe at example dot org today.",
            "Write to [SPELLED_EMAIL] today.",
        ),
        ("Reach us: info [at] example [dot] com.", "Reach us: [SPELLED_EMAIL]."),
        ("Ring (415) 555-0134 after six.", "Ring [LOCAL_PHONE] after six."),
        (
            "Phone: 4155550134, order 4155550134",
            "Phone: [LOCAL_PHONE], order 4155550134",
        ),
        ("SSN 123-45-6789 on file", "SSN [SOCIAL_SECURITY] on file"),
        ("Pay DE89 3704 0044 0532 0130 00 soon", "Pay [BANK_ACCOUNT] soon"),
        ("from 2001:db8::8a2e:370:7334 again", "from [LONG_IP] again"),
        (
            "both 4539578763621486 5425233430109903 work",
            "both [CROWDED_CARD] [CROWDED_CARD] work",
        ),
        ("card 4539 5787 6362 1486 09/27 is new", "card [CROWDED_CARD] 09/27 is new"),
        ("use 4539578763621486 1234 there", "use [CROWDED_CARD] 1234 there"),
        (
            "so +1 (415) 555-0134 4539578763621486 went",
            "so [CROWDED_PHONE] [CROWDED_CARD] went",
        ),
        ("so +1 (415) 555-0134 198.51.100.27 went", "so [CROWDED_PHONE] [IP] went"),
        (
            "so +1 (415) 555-0134 4539578763621486 203.0.113.9 it",
            "so [CROWDED_PHONE] [CROWDED_CARD] [IP] it",
        ),
        (
            "rang +44 20 7946 0958 2024-03-15 twice",
            "rang [CROWDED_PHONE] 2024-03-15 twice",
        ),
        ("It lies at +48.85837009 12.29448130 on the map.", None),
        ("é x@10.0.0.1 and +1 (555) 555-0100", "é [EMAIL] and [PHONE]"),
        ("On 2024-03-15 at 10:30:45 we sold 1 250 000 units, up on 1998-2004.", None),
        (
            "Look at the dot on the map, or at example.com, for build 10.0.19045.2965.",
            None,
        ),
    ],
)
def test_redacts_pii_without_false_positives(detector, text, wanted):
    assert redact_spans(text, detector.find(text)) == (wanted or text)


def test_adversarial_inputs_run_in_linear_time(detector):
    start_time = time.process_time()
    for text in (
        "a" * 200_000 + "@",
        "1" * 200_000 + ".1.1.1",
        "+1" + " " * 200_000,
        "a." * 100_000 + "@",
    ):
        detector.find(text)
    assert time.process_time() - start_time < 5


def test_edge_case_rows_are_unchanged(spark, detector):
    rows = [(1, "🙂 a@b.co"), *make_edge_case_rows()]
    pii_row, *edge_cases = find_personal_data(corpus(spark, rows), detector).collect()
    assert (pii_row.redacted, [tuple(span) for span in pii_row.spans]) == (
        "🙂 [EMAIL]",
        [("email", 2, 8, 1.0)],
    )
    assert [
        (row.doc_id, row.redacted, row.spans, row.changed_text) for row in edge_cases
    ] == [(*row, [], "mine") for row in rows[1:]]


def test_query_counts_standard_spans_and_does_not_flag_clean_documents(
    spark, sample_source, documents
):
    rows = (
        queries.personal_data(spark, sample_source).join(documents, "doc_id").collect()
    )
    assert any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in STANDARD_KINDS] == [
            sum(s[0] == k for s in spans) for k in STANDARD_KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert spans or not row.spans or re.search(r"\d{16} \d{16}", row.text)


def test_boosted_trees_learn_xor_and_platt_scaling_calibrates_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (4_000, 4)).astype(np.float32)
    true_labels = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    noisy_labels = true_labels ^ (rng.random(4_000) < 0.1)
    margins = BoostedTrees.fit(
        features[:3_000], noisy_labels[:3_000], trees=10, depth=2
    ).margins(features[3_000:])
    assert np.mean((margins > 0) == true_labels[3_000:]) > 0.99
    slope, intercept = platt_scaling(margins, noisy_labels[3_000:].astype(float))
    assert sigmoid(slope * margins + intercept)[
        true_labels[3_000:]
    ].mean() == pytest.approx(0.9, abs=0.04)
