"""Regex patterns for detecting PII, and validators for the additional candidates that the tagger predicts."""

from __future__ import annotations

import ipaddress
import re
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "secret")


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _extract_digits(value: str) -> str:
    return regex.sub(r"[^0-9]+", "", value)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _has_valid_octets(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


# Each entry is (kind, required character, pattern, validator). A match that fails at the start of a run
# also fails inside it, so (*SKIP) keeps matching linear on long runs without changing the results.
_BASE_PATTERNS = (
    (
        "email",
        "@",
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    ("ip", ".", regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _has_valid_octets),
    ("card", "", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    (
        "phone",
        "+",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
)
_OBFUSCATED_EMAIL = regex.compile(
    r"(?i)[\w.%+-]++ ?(@|[\[({]at[\])}]) ?[\w-]++(( ?[\[({]dot[\])}] ?|\.)[\w-]++)++"
)
# A substring check per character is several times faster than a single regex for all of them.
_DIGITS_AND_AT = "0123456789@"

# Prefilter that matches within every plausible value. All branches share a leading character class for fast scanning.
TRIGGER_PATTERN = re.compile(
    r"""[0-9@:\[({]
    (?: (?: (?<=@) | (?<=[\[({]) [Aa][Tt][\])}] ) [ ]? [^\s@.\[({]++ [ ]? [.\[({]  # email
      | (?<=[0-9]) (?:\.[0-9]{1,3}){3}                                             # IPv4
      | (?<=:) (?: : | (?:[0-9A-Fa-f]{1,4}:){6} )                                  # IPv6, shortened or in full
      | (?<=[0-9]) [A-Za-z0-9_+/=-]*+ (?<=[A-Za-z0-9_+/=-]{20})                    # secret
      | (?<=[0-9]) (?:[ ()./-]*+[0-9]){8}                                          # card or phone
    ) .{0,64}                                                                      # clues close together count as one
    """,
    re.VERBOSE | re.DOTALL,
)


def base_spans(text: str) -> list[Span]:
    """Return each pattern's valid leftmost matches, ordered by kind and start. Different kinds may overlap."""
    if not any(character in text for character in _DIGITS_AND_AT):
        return []
    return [
        Span(kind, *match.span())
        for kind, required_char, pattern, is_valid in _BASE_PATTERNS
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Validate what the tagger cannot, such as checksums and lengths. Accepts more formats than the base patterns.

    Every accepted value must contain a ``TRIGGER_PATTERN`` match, because the tagger only searches around those.
    """
    match kind:
        case "email":
            return bool(_OBFUSCATED_EMAIL.fullmatch(value))
        case "ip":
            return _is_ip_address(value)
        case "card":
            return bool(regex.fullmatch(r"[0-9 .-]+", value)) and _is_card(value)
        case "phone":
            return (
                bool(regex.fullmatch(r"\+?[0-9 ()./-]+", value))
                and 9 <= len(_extract_digits(value)) <= 15
            )
        case "secret":
            return bool(
                regex.fullmatch(
                    r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+/=-]{20,}", value
                )
            )
    raise ValueError(f"unknown kind of personal data: {kind}")


def _is_ip_address(value: str) -> bool:
    try:
        return not ipaddress.ip_address(value).is_unspecified
    except ValueError:
        return False
