"""Context-independent PII detection using regex patterns and validity checks."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret", "iban", "ssn", "name", "address")

# Email matching is anchored at the @ and IP matching at the first digit of a number, so that a long
# run of letters or digits is scanned once rather than from every position.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each kind and return the valid ones."""
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in rules:
        matches = pattern.finditer(text)
        spans += [Span(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def luhn_remainder(digits: list[int]) -> int:
    """Return the Luhn sum modulo 10, which is 0 if the last digit is a valid check digit."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int | None:
    """Return the mod-97 checksum (1 for a valid IBAN), or None if the format does not match."""
    iban = iban.replace(" ", "")
    if not _IBAN.fullmatch(iban):
        return None
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15
