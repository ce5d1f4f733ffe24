"""Detect personal identifiers in a single text. Every scan runs in linear time."""

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Matches grouped digits, or a single token containing a digit or an at sign.
_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w.%+@-])(?:[+(]?\d++(?:[ ().-]{1,2}\d++)++|[\w.%+-]*?[\d@](?:[\w.:%+@-]*\w)?)"
)
_MIN_CANDIDATE_LENGTH = 7
_CONTEXT_CHARACTERS = 60
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_DIGIT_PATTERN = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str | None
    start: int
    end: int


def find_well_formed_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers, sorted by start and type.

    Matches of each PII type are leftmost and non-overlapping. A match that fails validation is dropped, not shortened.
    """
    rules: list[tuple[str, re.Pattern, Callable[[str], bool]]] = [
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        (
            "phone",
            _PHONE_PATTERN,
            lambda found: 10 <= len(_DIGIT_PATTERN.findall(found)) <= 15,
        ),
    ]
    spans = list(_find_emails(text))
    for pii_type, pattern, is_valid in rules:
        spans += [
            Span(pii_type, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def find_candidate_spans(text: str, known_spans: list[Span]) -> Iterator[Span]:
    """Yield untyped candidate identifiers that do not overlap `known_spans`, which must be sorted by start."""
    starts = [span.start for span in known_spans]
    running_max_ends = [0, *accumulate((span.end for span in known_spans), max)]
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span()
        if (
            end - start >= _MIN_CANDIDATE_LENGTH
            and running_max_ends[bisect_left(starts, end)] <= start
        ):
            yield Span(None, start, end)


def get_failed_validation_type(found: str) -> str | None:
    """Return the PII type whose format the string matches but whose validation (e.g. Luhn) it fails, if any."""
    if _IP_PATTERN.fullmatch(found) and not _is_ip(found):
        return "ip"
    return "card" if _CARD_PATTERN.fullmatch(found) and not _is_card(found) else None


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return a span's context patterns: previous word plus span shape, previous two words, and one word on each side."""
    words_before = _LETTERS_PATTERN.findall(
        text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].lower()
    )
    words_after = _LETTERS_PATTERN.findall(
        text[span.end : span.end + _CONTEXT_CHARACTERS].lower()
    )
    if not words_before:
        return []
    shape = _DIGIT_PATTERN.sub(
        "9", _LETTERS_PATTERN.sub("a", text[span.start : span.end])
    )
    return [
        f"{words_before[-1]} <{shape}>",
        *(f"{word} {words_before[-1]} _" for word in words_before[-2:-1]),
        *(f"{words_before[-1]} _ {word}" for word in words_after[:1]),
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching the domain first because trying every start offset is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    """Return whether the string has 14 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(found))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
