"""Candidate span generation and feature extraction for PII detection.

The generators optimize for recall only. Their spans overlap, and most are false positives such as dates,
prices, order numbers or plain text.
"""

import ipaddress
from collections.abc import Iterator

import numpy as np
import regex

from farelane.llm.pii.patterns import Span, extract_digits, passes_luhn

# A "crowded" value is adjacent to another number, so the standard pattern matches both and fails validation.
LEARNED_KINDS = (
    "spelled_email",
    "long_ip",
    "crowded_card",
    "crowded_phone",
    "local_phone",
    "social_security",
    "bank_account",
)

# Texts that don't match this prefilter cannot contain a standard or candidate span. Uses RE2 syntax.
PII_PREFILTER_PATTERN = r"(?i)[0-9@]|:[a-f]*:|[\[({]\s?at\s?[\])}]|[ \[({]dot[ \])}]"

# Minimum and maximum digit count for each kind that is written as digit groups.
_DIGIT_COUNT_BOUNDS = {
    "crowded_card": (13, 19),
    "local_phone": (7, 13),
    "social_security": (9, 9),
}
_INTERNATIONAL_PHONE_LENGTHS = range(9, 16)
_MAX_DIGIT_GROUPS = 6
_DIGIT_GROUP = regex.compile(r"\([0-9]{1,5}\)|[0-9]+")
_GROUP_SEPARATORS = ("", " ", "-", ".", "/", " - ", " / ")

_AT = regex.compile(r"(?i) ?[\[({] ?at ?[\])}] ?| at | ?@ ?")
_DOT = r"(?: ?[\[({] ?dot ?[\])}] ?| dot |\.)"
_MAILBOX = regex.compile(rf"(?ir)(?:[\w%+-]{{1,40}}{_DOT}){{0,2}}[\w%+-]{{1,40}}")
_DOMAIN = regex.compile(rf"(?i)[\w-]{{1,40}}({_DOT}[\w-]{{1,40}}){{1,4}}")
_SPELLED_OUT = regex.compile(r"(?i)[\[({]| dot | @ ")
_IPV6_CANDIDATE = regex.compile(
    r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])"
)
_IBAN_CANDIDATE = regex.compile(
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2}( ?[A-Z0-9]{1,4}){1,6}"
)

# English, German, French and Spanish keywords that often precede each kind; "other" signals non-PII values.
_PHONE_KEYWORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
    "móvil",
)
CONTEXT_KEYWORDS = {
    "spelled_email": (
        "mail",
        "email",
        "contact",
        "write",
        "kontakt",
        "courriel",
        "correo",
    ),
    "long_ip": ("ip", "host", "client", "address", "adresse", "dirección"),
    "crowded_card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "crowded_phone": _PHONE_KEYWORDS,
    "local_phone": _PHONE_KEYWORDS,
    "social_security": ("ssn", "social", "security", "taxpayer"),
    "bank_account": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "other": (
        "order",
        "invoice",
        "isbn",
        "serial",
        "version",
        "build",
        "part",
        "ref",
        "tracking",
        "total",
    ),
}
# The most common top-level domains for those languages.
_TOP_LEVEL_DOMAIN = regex.compile(
    r"(?i)\b(?:com|org|net|edu|gov|info|io|eu|uk|ca|de|ch|fr|es|mx)$"
)
_CONTEXT_CHARS = 32
_WORD = regex.compile(r"\p{L}+")
_NEXT_NUMBER = regex.compile(r"(?: [0-9][0-9./-]*)?")
_DATE = regex.compile(
    r"(?:19|20)\d\d([./-])\d\d?\1\d\d?\b|\b\d\d?([./-])\d\d?\2(?:19|20)\d\d"
)
_YEARS = regex.compile(r"(?:(?:1[6-9]|20)\d\d\D*)+")


def find_candidate_spans(text: str) -> list[Span]:
    """Return all candidate PII spans. The number of candidates is linear in the text length."""
    candidates = [*_find_numeric_spans(text), *_find_obfuscated_emails(text)]
    if ":" in text:
        candidates += [
            Span("long_ip", *match.span()) for match in _IPV6_CANDIDATE.finditer(text)
        ]
    for match in _IBAN_CANDIDATE.finditer(text):
        candidates += [
            Span("bank_account", match.start(), end) for end in match.ends(1)
        ]
    return candidates


def _find_numeric_spans(text: str) -> Iterator[Span]:
    """Yield each sequence of adjacent digit groups once for every kind that allows its digit count."""
    recent_groups: list[tuple[int, int]] = []
    end = 0
    for group in _DIGIT_GROUP.finditer(text):
        if (
            group.start() - end > 3
            or text[end : group.start()] not in _GROUP_SEPARATORS
        ):
            recent_groups = []
        recent_groups = [
            (group.start(), len(group[0].strip("()"))),
            *recent_groups[: _MAX_DIGIT_GROUPS - 1],
        ]
        end, num_digits = group.end(), 0
        for start, size in recent_groups:
            num_digits += size
            yield from (
                Span(kind, start, end)
                for kind, (low, high) in _DIGIT_COUNT_BOUNDS.items()
                if low <= num_digits <= high
            )
            if (
                num_digits in _INTERNATIONAL_PHONE_LENGTHS
                and text[start - 1 : start] == "+"
            ):
                yield Span("crowded_phone", start - 1, end)


def _find_obfuscated_emails(text: str) -> Iterator[Span]:
    """Yield email addresses with "at" or "dot" spelled out, one span per possible end of the domain."""
    for at_match in _AT.finditer(text):
        if (domain := _DOMAIN.match(text, at_match.end())) and (
            mailbox := _MAILBOX.match(text, 0, at_match.start())
        ):
            ends = (
                end
                for end in domain.ends(1)
                if _SPELLED_OUT.search(text, mailbox.start(), end)
            )
            yield from (Span("spelled_email", mailbox.start(), end) for end in ends)


def features(text: str, spans: list[Span]) -> np.ndarray:
    """Build one feature row per candidate: its one-hot kind, format features and context features."""
    rows = [
        [
            *(span.kind == kind for kind in LEARNED_KINDS),
            *_format_features(text[span.start : span.end], span.kind),
        ]
        + _context_features(text, span)
        for span in spans
    ]
    return np.array(rows, np.float32)


def iban_mod97(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_well_formed(value: str, kind: str) -> bool:
    """Validate a value against its kind's checksum or syntax rule. Kinds without one return False."""
    if kind == "bank_account":
        return iban_mod97(value.replace(" ", "")) == 1
    if kind == "long_ip":
        try:
            return ipaddress.IPv6Address(value) is not None
        except ValueError:
            return False
    digits = extract_digits(value)
    if kind == "social_security":
        return (
            "001" <= digits[:3] < "900"
            and digits[:3] != "666"
            and digits[3:5] != "00" != digits[5:7]
        )
    return kind == "crowded_card" and passes_luhn(digits)


def _format_features(value: str, kind: str) -> list[float]:
    digits = extract_digits(value)
    token_lengths = [len(token) for token in regex.findall(r"\w+", value)] or [0]
    return [
        _is_well_formed(value, kind),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or -1),
        len(token_lengths),
        token_lengths[0],
        token_lengths[len(token_lengths) // 2],
        token_lengths[-1],
        min(token_lengths),
        max(token_lengths),
        *(value.count(separator) for separator in " -./:(["),
        value.startswith("("),
        bool(_TOP_LEVEL_DOMAIN.search(value)),
        bool(_DATE.search(value)),
        bool(_YEARS.fullmatch(value)),
    ]


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    # A keyword applies to the next number, so ignore keywords that precede an earlier number.
    preceding_words = _WORD.findall(regex.split(r"[0-9]{3}", before.lower())[-1])[::-1]

    def keyword_distance(keywords: tuple[str, ...]) -> int:
        return next(
            (index for index, word in enumerate(preceding_words) if word in keywords),
            _CONTEXT_CHARS,
        )

    def boundary_features(context: str) -> list[float]:
        """Flag whether the value appears to extend past the span, directly or after a separator."""
        next_is_digit = context.lstrip(" -./()")[:1].isdigit()
        return [
            context[:1].isalnum(),
            next_is_digit,
            next_is_digit and not context.startswith(" "),
            context[:1] in ("+", "#", "$"),
        ]

    continues_after_dot = bool(regex.match(rf"(?i){_DOT}\w", after))
    boundaries = [
        *boundary_features(before[::-1]),
        *boundary_features(after),
        continues_after_dot,
        len(_NEXT_NUMBER.match(after)[0]),
    ]
    return [
        keyword_distance(CONTEXT_KEYWORDS[span.kind]),
        keyword_distance(CONTEXT_KEYWORDS["other"]),
        *boundaries,
    ]
