"""High-confidence PII detection using regular expressions and validators."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(text: str) -> bool:
    """Check that the text has 14 to 19 digits and a valid Luhn checksum."""
    if len(text) < 14 or not 14 <= len(digits := _extract_digits(text)) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


# PII kind -> (required character, regex, validator). The email and IP patterns also consume the
# prefix of a failed match, so that a long run of letters or digits is scanned only once.
_PATTERNS = {
    "email": ("@", r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?", bool),
    "ip": (".", r"[0-9][0-9]*+(\.[0-9]++\.[0-9]++\.[0-9]++)?", _is_ip),
    "card": ("", r"[0-9]([ -]?[0-9])++", _is_card),
    "phone": ("+", r"\+[0-9]([ ().0-9-]+[0-9])", _is_phone),
}
_COMPILED_PATTERNS = {
    kind: re.compile(pattern) for kind, (_, pattern, _) in _PATTERNS.items()
}
_PREFILTER_RE = re.compile("[0-9@]")
PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, ordered by start, then kind."""
    spans, end = [], 0
    # Matches never span lines and always contain a digit or "@", so other lines can be skipped.
    while prefilter_match := _PREFILTER_RE.search(text, end):
        start = text.rfind("\n", 0, prefilter_match.start()) + 1
        end = text.find("\n", start) + 1 or len(text)
        line = text[start:end]
        for kind, (required_char, _, is_valid) in _PATTERNS.items():
            for match in (
                _COMPILED_PATTERNS[kind].finditer(line) if required_char in line else ()
            ):
                if match[1] and is_valid(match[0]):
                    spans.append(Span(kind, start + match.start(), start + match.end()))
    return sorted(spans, key=lambda span: span.start)
