"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers.

Each kind is matched independently, leftmost first and without overlaps; a match that fails
validation is discarded entirely. Every search runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# A text without any of these characters cannot contain an identifier.
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying a failed match at each later digit of the same number.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return all identifier spans, ordered by kind as in ``IDENTIFIER_KINDS``, then by start."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        matches = pattern.finditer(text)
        spans += [Span(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching domains first to avoid a quadratic search for the local part."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
        else:
            search_start = domain.start()


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15
