"""Regex-based detection of email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matching only from the start of a run of local-part characters gives the same matches in
# linear time.
_EMAIL_FROM_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A span of personal data. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost regex matches that pass validation, sorted by kind and start.

    Matches of the same kind never overlap, and substrings of a rejected match are not retried.
    """
    matches = {
        "email": _find_emails(text) if "@" in text else (),
        "ip": (match for match in _IP.finditer(text) if _is_ipv4_address(match[0])),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        Span(kind, *match.span()) for kind in PATTERN_KINDS for match in matches[kind]
    ]


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while match := _EMAIL.match(text, position) or _EMAIL_FROM_START.search(
        text, position
    ):
        yield match
        position = match.end()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ipv4_address(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(digits: list[int]) -> bool:
    """Return whether the number has 13 to 19 digits and a valid Luhn checksum."""
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0
