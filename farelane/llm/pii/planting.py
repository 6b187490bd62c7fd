"""Synthetic training examples for an unlabeled corpus, built by injecting fake PII into samples of its text.

All values are randomly generated, not taken from real people. Hard negatives are also injected, without a span.
"""

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, substring

from farelane.llm.batches import valid_utf8_text
from farelane.llm.documents import bounded_sample
from farelane.llm.pii.candidates import CONTEXT_KEYWORDS, LEARNED_KINDS, iban_mod97
from farelane.llm.pii.patterns import Span, extract_digits, passes_luhn

Example = tuple[str, list[Span]]

# Template placeholders: # is any digit, N a digit from 2 to 9, X a hex digit, and W a word.
_PII_TEMPLATES = {
    "spelled_email": (
        "W at W dot com",
        "W dot W at W dot org",
        "W AT W DOT net",
        "W [at] W [dot] de",
        "W.W(at)W.fr",
        "W##[at]W[dot]co[dot]uk",
        "W.W @ W.es",
        "W {at} W.W.info",
    ),
    "long_ip": (
        "2XXX:XXX:XXXX:XXXX:XXXX:XXXX:XXX:XXXX",
        "2XXX:XXX::XXXX:XXX:XXXX",
        "2XXX:XXX::X",
        "fe80::XXXX:XXXX",
    ),
    "crowded_card": (
        "N###############",
        "N### #### #### ####",
        "N###-####-####-####",
        "3### ###### #####",
    ),
    "crowded_phone": (
        "+1 (N##) N##-####",
        "+1-N##-N##-####",
        "+1 N## N## ####",
        "+N# N# #### ####",
        "+N# N ## ## ## ##",
        "+N# N## ### ###",
        "+N# N# ########",
        "+N##########",
    ),
    "local_phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N ## ## ## ##",
        "0N.##.##.##.##",
        "0N# #### ####",
        "0N## / #######",
        "(0N#) ########",
    ),
    "social_security": ("1##-N#-N###", "4##-#N-#N##", "7##-N#-N###", "0N#-#N-N###"),
    "bank_account": (
        "DE00 #### #### #### #### ##",
        "ES00####################",
        "GB00 ABCD #### #### #### ##",
    ),
}
# Formats that count as PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "local_phone": (
        "N##-####",
        "N#########",
        "N## ### ###",
        "N## ### ####",
        "0N#########",
    ),
    "social_security": ("1##N#N###", "4## N# N###"),
}
_HARD_NEGATIVE_TEMPLATES = (
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/1#/20## 1#:3#:4#",
    "19##-19##",
    "19## 20## 20##",
    "N ### ###",
    "N#.###.###",
    "+N## ### ### ### ### ###",
    "+N#.######## N#.########",
    "N#####.##",
    "#.########",
    "978-#-###-#####-#",
    "#.##.####.###",
    "1##.1#.1##.N#",
    "## ## # ### ## ## #",
    "#####-####",
    "N######",
    "N########",
    "1############",
    "N###############",
    "N### #### #### ####",
    "XXXXXXXX#########XXXXXXXXXXXXX",
    "XXXXXXXX-####-####-XXXX-XXXXXXXXXXXX",
    "XX:XX:XX:XX:XX:XX",
    "AB##############",
    "W at the dot on W",
    "W at W dot W",
)
# Non-card values that can follow a "crowded" value: expiry dates, codes, other numbers and dates.
_ADJACENT_NUMBER_TEMPLATES = {
    "crowded_card": ("0N/N#", "###", "1# N# ###", "N###########", "1##.1#.1##.N#"),
    "crowded_phone": (
        "N#####",
        "N###########",
        "1##.1#.1##.N#",
        "20##-0N-1#",
        "1#.0N.19##",
    ),
}
_KEYWORD_SUFFIXES = (" ", ": ", " no. ", " is ", " me at ", " #")
_SEPARATORS = (" ", " ", " ", ". ", ", ", "\n", " | ", '" ')
_BACKGROUND_TEXT_CHARS = 120


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6_000, max_documents: int = 1_000
) -> list[Example]:
    """Generate ``count`` short texts with labeled spans, sampling up to ``max_documents`` for background text."""
    text = valid_utf8_text()
    excerpt = substring(
        text, (length(text) / 2).cast("int"), _BACKGROUND_TEXT_CHARS
    ).alias("prose")
    sampled_rows = (
        bounded_sample(
            docs.select("doc_id", excerpt), max_documents, "doc_id", docs.count()
        )
        .select("prose")
        .collect()
    )
    # The background text is unlabeled, so strip anything that could be real PII.
    background_texts = [
        re.sub(r"\S*[0-9@:]\S*", "", row.prose) for row in sorted(sampled_rows)
    ] or [""]
    rng = random.Random(0)
    return [_generate_example(rng, background_texts) for _ in range(count)]


def _generate_example(rng: random.Random, background_texts: Sequence[str]) -> Example:
    kind = rng.choice(LEARNED_KINDS)
    is_pii = rng.random() < 0.5
    is_ambiguous = kind in _AMBIGUOUS_TEMPLATES and rng.random() < 0.4
    primary_templates = (
        _AMBIGUOUS_TEMPLATES[kind]
        if is_ambiguous
        else _PII_TEMPLATES[kind] if is_pii else _HARD_NEGATIVE_TEMPLATES
    )

    text = rng.choice(background_texts)[
        : rng.randrange(_BACKGROUND_TEXT_CHARS)
    ] + rng.choice(_SEPARATORS)
    if (is_pii and is_ambiguous) or rng.random() < 0.4:
        text += rng.choice(CONTEXT_KEYWORDS[kind if is_pii else "other"]) + rng.choice(
            _KEYWORD_SUFFIXES
        )
    value_specs = [(kind if is_pii else None, primary_templates)]
    while (last_kind := value_specs[-1][0]) in _ADJACENT_NUMBER_TEMPLATES and (
        len(value_specs) == 1 or rng.random() < 0.5
    ):
        value_specs.append(
            rng.choice(
                [
                    ("crowded_card", _PII_TEMPLATES["crowded_card"]),
                    (None, _ADJACENT_NUMBER_TEMPLATES[last_kind]),
                ]
            )
        )
    spans = []
    for true_kind, templates in value_specs:
        value = _with_checksum(_fill_template(rng, rng.choice(templates)), true_kind)
        if true_kind:
            spans.append(Span(true_kind, len(text), len(text) + len(value)))
        text += f"{value} "
    return text[:-1] + rng.choice(_SEPARATORS) + rng.choice(background_texts), spans


def _fill_template(rng: random.Random, template: str) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))
        return rng.choice(
            {"#": string.digits, "N": string.digits[2:], "X": "0123456789abcdef"}[
                match[0]
            ]
        )

    return re.sub(r"[#NXW]", fill_placeholder, template)


def _with_checksum(value: str, kind: str | None) -> str:
    if kind == "crowded_card":
        return next(
            card
            for digit in string.digits
            if passes_luhn(extract_digits(card := value[:-1] + digit))
        )
    if kind == "bank_account":
        return f"{value[:2]}{98 - iban_mod97(value.replace(' ', '')):02d}{value[4:]}"
    return value
