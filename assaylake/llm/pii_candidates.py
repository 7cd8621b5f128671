"""Strict pattern matching, candidate generation and feature extraction for PII detection.

Every pattern runs in linear time, even on long runs of letters or digits.
"""

import ipaddress
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import regex

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "ssn", "iban", "secret")

# Text that does not match this pattern has no strict matches or candidates.
PREFILTER_PATTERN = r"[0-9@]|AKIA|[\[(]at[\])]| dot "

_STRICT_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_DOMAIN_PATTERN = rf"(?:[\w-]++{_DOT}){{1,4}}[a-z]{{2,6}}\b"
_CANDIDATE_PATTERNS = (
    (
        "email",
        regex.compile(rf"(?a)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}{_DOMAIN_PATTERN}"),
    ),
    (
        "ip",
        regex.compile(r"(?<![0-9.])(?:[0-9]{1,3}(?:\[\.\]|\.)){3}[0-9]{1,3}(?![0-9])"),
    ),
    (
        "ip",
        regex.compile(r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}(?![\w:])"),
    ),
    (
        "iban",
        regex.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ),
    ("secret", regex.compile(r"(?a)(?<![\w-])(?=AKIA|[A-Za-z_-]*+[0-9])[\w-]{20,}+")),
)

# A run of one to six adjacent digit groups is a candidate for every kind with that digit count.
_DIGIT_GROUP_PATTERN = regex.compile(r"\+?\([0-9]{1,4}\)|\+?[0-9]++")
_MAX_DIGIT_GROUPS = 6
_DIGIT_COUNTS_BY_KIND = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "ssn": range(9, 10),
}

# Keywords that typically precede each PII kind, and those that precede non-PII numbers and codes.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "write", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer", "apikey"),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "serial",
        "isbn",
        "ticket",
        "tracking",
        "sku",
        "total",
        "population",
    ),
    *(
        "version",
        "build",
        "commit",
        "checksum",
        "sha",
        "digest",
        "uuid",
        "timestamp",
        "date",
    ),
)

_CONTEXT_CHARS, _CONTEXT_WORDS = 40, 3
_WORD = regex.compile(r"\p{L}+")
_DIGITS = regex.compile(r"[0-9]+")
_CHARACTER_RUN_PATTERN = regex.compile(r"[0-9]+|[a-z]+|[A-Z]+|.")
_DATE_PATTERN = regex.compile(
    r"(?:19|20)\d\d[-.]?[01]\d[-.]?[0-3]\d\b|[0-3]?\d[-.][0-3]?\d[-.](?:19|20)\d\d\b"
)


class Span(NamedTuple):
    """A text span from `start` to `end` in code points, end exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each strict pattern that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _STRICT_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _is_valid_strict_match(kind, match[0])
    ]


def candidates(text: str) -> Iterator[Span]:
    """Yield every span that loosely matches a PII format. Candidates may overlap."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    adjacent_groups: deque[tuple[int, int]] = deque(maxlen=_MAX_DIGIT_GROUPS)
    cursor = 0
    for group in _DIGIT_GROUP_PATTERN.finditer(text):
        if group.start() > cursor + 1 or text[cursor : group.start()] not in " .-":
            adjacent_groups.clear()
        adjacent_groups.appendleft((group.start(), len(group[0].strip("+()"))))
        cursor, digit_count = group.end(), 0
        for start, group_length in adjacent_groups:
            digit_count += group_length
            for kind, valid_counts in _DIGIT_COUNTS_BY_KIND.items():
                if digit_count in valid_counts:
                    yield Span(kind, start, cursor)


def extract_features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    group_lengths = [len(group) for group in _DIGITS.findall(value)] or [0]
    nearest_words = _WORD.findall(before.lower())[: -_CONTEXT_WORDS - 1 : -1]
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(value.count(char) for char in " .-([+"),
        value[0] == "+",
        value[0] == "0",
        value.isupper(),
        value.islower(),
        len(_CHARACTER_RUN_PATTERN.findall(value)) / len(value),
        bool(_DATE_PATTERN.match(value)),
        _passes_validation(span.kind, value),
        _keyword_proximity(nearest_words, CONTEXT_KEYWORDS[span.kind]),
        _keyword_proximity(nearest_words, NON_PII_KEYWORDS),
        _adjacency_score(before[::-1]),
        _adjacency_score(after),
    ]


def _is_valid_strict_match(kind: str, value: str) -> bool:
    digit_count = sum(map(len, _DIGITS.findall(value)))
    if kind == "card":
        return 16 <= digit_count <= 19 and _passes_validation(kind, value)
    if kind == "phone":
        return 8 <= digit_count <= 15
    return kind == "email" or _passes_validation(kind, value)


def _passes_validation(kind: str, value: str) -> bool:
    groups = _DIGITS.findall(value)
    if kind == "card":
        return passes_luhn("".join(groups))
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "ssn":
        return list(map(len, groups)) == [3, 2, 4]
    if kind == "ip" and ":" in value:
        try:
            return bool(ipaddress.IPv6Address(value)) and bool(groups)
        except ValueError:
            return False
    if kind == "ip":
        octets = (group.lstrip("0") or "0" for group in groups)
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    return False


def _keyword_proximity(nearest_words: list[str], keywords: tuple[str, ...]) -> int:
    """Return 3 if the nearest word is a keyword, decreasing with distance to 0 if none match."""
    return next(
        (
            _CONTEXT_WORDS - n
            for n, word in enumerate(nearest_words)
            if word in keywords
        ),
        0,
    )


def _adjacency_score(context: str) -> int:
    """Score how tightly a span is attached to its `context`, read outward from the span.

    Returns 4 for a directly adjacent letter or digit, 3 for one after a separator, 2 for a short
    number after a space, 1 for a long number after a space, and 0 otherwise.
    """
    if context[:1].isalnum():
        return 4
    if context[1:2].isalnum() and context[0] in ".-_/:,":
        return 3
    adjacent_token = (
        context[1:].partition(" ")[0].strip("+(),.") if context[:1] == " " else ""
    )
    if adjacent_token[:1].isdigit():
        return 2 if len(adjacent_token) <= 6 else 1
    return 0
