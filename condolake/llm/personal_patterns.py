"""Regex detection of PII in standard formats: e-mail and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect the matches. It avoids retrying at every digit of a long number.
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]++)+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGITS = re.compile(r"[0-9]+")
_AT_SIGN = re.compile(r"\w\s?(@|[\[(]at[\])])\s?[\w-]+\W+\w", re.IGNORECASE)
_COUNTRY_CODE = re.compile(r"^\+[0-9]{1,3}[ .-]+")


class Span(NamedTuple):
    """A range of code points, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass :func:`is_plausible`."""
    numeric_spans = (
        Span(kind, *match.span())
        for kind, pattern in _NUMBER_PATTERNS.items()
        for match in pattern.finditer(text)
        if is_plausible(kind, match[0])
    )
    has_digit = any(digit in text for digit in string.digits)
    return [*_find_email_spans(text), *(numeric_spans if has_digit else ())]


def is_plausible(kind: str, value: str) -> bool:
    """Check whether a value in any format could be of this kind. Kinds outside ``KINDS`` pass."""
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    match kind:
        case "email":
            return _AT_SIGN.search(value) is not None
        case "ip":
            return len(groups) == 4 and all(
                int(octet.lstrip("0")[:4] or 0) < 256 for octet in groups
            )
        case "card":
            return 13 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
    return True


def generate_format_variants(kind: str, value: str) -> list[str]:
    """Return common alternative formats of a value, most of which the regexes do not match."""
    digits = "".join(_DIGITS.findall(value))
    match kind:
        case "email":
            return [
                value.replace("@", at_sign) for at_sign in ("[at]", "(at)", " [at] ")
            ]
        case "ip":
            return [value.replace(".", "[.]")]
        case "card":
            return [sep.join(re.findall(".{1,4}", digits)) for sep in " -."]
        case "phone":
            national_number = _COUNTRY_CODE.sub("", value)
            return [
                national_number,
                *(sep.join(_DIGITS.findall(national_number)) for sep in "-."),
            ]
    return []


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match addresses outwards from the ``@``, since trying every start offset is quadratic."""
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


def _passes_luhn(digits: str) -> bool:
    undoubled = map(int, digits[::-2])
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (sum(undoubled) + sum(sum(divmod(value, 10)) for value in doubled)) % 10 == 0
