"""Regex detection of fixed-format PII: email and IP addresses, card numbers and international phone numbers.

Each kind uses leftmost non-overlapping matches, and a match that fails validation is discarded entirely. Every
search runs in linear time, even on long sequences of letters or digits.
"""

import re
import string
from collections.abc import Iterator

from wardlink.llm.span_tagger import Span

PATTERN_KINDS = ("email", "ip", "card", "phone")
# A text can only match if it contains at least one of these bytes.
TRIGGER_BYTES = b"@0123456789"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return matches of all four kinds, sorted by start offset and then by `PATTERN_KINDS` order."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for its local part without overlapping the previous address."""
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, cursor)


def _is_ip(match: str) -> bool:
    return all(
        (len(octet), octet) <= (3, "255")
        for octet in (octet.lstrip("0") for octet in match.split("."))
    )


def _is_card(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = match.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
