"""Regex detection of PII in standard formats, which is always redacted. Every pattern runs in linear time."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """The code point range ``[start, end)`` of a text, with the probability that it is PII of this kind."""

    kind: str
    start: int
    end: int
    probability: float = 1.0


_NOT_DIGIT = regex.compile(r"[^0-9]+")


def extract_digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    return all(
        len(value := octet.lstrip("0")) <= 3 and int(value or 0) <= 255
        for octet in text.split(".")
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


# Maps each kind to (required character, pattern, validator). The lookbehinds don't change what matches;
# they only stop the search from restarting inside a run of characters where it has just failed.
_STANDARD_RULES = {
    "email": (
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        bool,
    ),
    "ip": (".", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": ("", regex.compile(r"[0-9](?:[ -]?[0-9]++)+"), is_card),
    "phone": ("+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
STANDARD_KINDS = tuple(_STANDARD_RULES)


def find_standard_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each kind, dropping those that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _STANDARD_RULES.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
