"""Pattern matching for strict and candidate PII spans, and feature extraction for classifying the candidates.

All patterns run in time linear in the length of the text.
"""

from __future__ import annotations

import ipaddress
import re
from collections import deque
from collections.abc import Iterator

from coppice.llm.kernels.boosting import N_VALUES

KINDS = ("email", "ip", "card", "phone", "national_id", "iban")
EMAIL, IP, CARD, PHONE, NATIONAL_ID, IBAN = range(len(KINDS))

# (start, end, kind)
Span = tuple[int, int, int]

# Cue words that typically precede each PII kind, and those that precede non-PII numbers.
CUES = {
    EMAIL: "email e-mail mail write contact".split(),
    IP: "ip address host server client login".split(),
    CARD: "card visa mastercard amex credit debit".split(),
    PHONE: "phone tel telephone call mobile cell fax".split(),
    NATIONAL_ID: "ssn social taxpayer passport".split(),
    IBAN: "iban account bank transfer".split(),
}
NON_PII_CUES = "version release build section order invoice isbn serial ticket total price date page part".split()

# Texts that do not match this pattern contain no spans of any kind and can be skipped.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[( ]dot[\]) ]|[\[(]at[\])]|:[a-f]*:"

_EMAIL_TEXT = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL = re.compile(_EMAIL_TEXT)
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_TEXT)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?(?:@|\[at\]|\(at\)) ?)"
_DOT = r"(?: ?(?:\[dot\]|\(dot\)|\[\.\]) ?| dot )"
_LOOSE_PATTERNS = (
    (
        EMAIL,
        re.compile(
            rf"(?i)(?<![\w.%+-])([\w.%+-]{{1,64}}+(?:{_AT}[\w-]{{1,63}}+(?:(?:\.|{_DOT})[\w-]{{1,63}}+){{1,5}}"
            rf"| at [\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}}))"
        ),
    ),
    (
        IP,
        re.compile(
            r"(?<![0-9])(?=([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9]))"
        ),
    ),
    (
        IP,
        re.compile(r"(?i)(?<![\w:])([0-9a-f]{0,4}+(?::[0-9a-f]{0,4}+){2,7}+)(?![\w:])"),
    ),
    (
        IBAN,
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    ),
)
_DIGIT_GROUP = re.compile(r"\+?\([0-9]{1,5}\)|\+?[0-9]+")
_DIGIT_COUNTS = {CARD: range(12, 20), PHONE: range(7, 16), NATIONAL_ID: range(9, 10)}
_MAX_DIGIT_GROUPS = 7
_DIGITS = re.compile(r"[0-9]+")
_WORDS = re.compile(r"[a-z][a-z-]*")
_YEAR = r"(?:19|20)\d\d"
_DATE = re.compile(
    rf"(?:{_YEAR}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2{_YEAR}|{_YEAR}[ -]{_YEAR})\b"
)
_SSN = re.compile(r"(?!000|666|9)\d{3}[ -]?(?!00)\d\d[ -]?(?!0000)\d{4}")
_JOINED = re.compile(r"[\w+]|[ ./:,-][(+]?[0-9)]")
_CONTEXT_CHARS = 40


def passes_luhn(digits: str) -> bool:
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield spans of well-formed email and IPv4 addresses, card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is not retried.
    """
    end = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, end) or _NEXT_EMAIL.search(text, end):
        end = match.end()
        yield *match.span(), EMAIL
    for match in _IP.finditer(text):
        if all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match[0].split(".")
        ):
            yield *match.span(), IP
    for match in _CARD.finditer(text):
        if 12 <= len(
            digits := "".join(_DIGITS.findall(match[0]))
        ) <= 19 and passes_luhn(digits):
            yield *match.span(), CARD
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(len, _DIGITS.findall(match[0]))) <= 15:
            yield *match.span(), PHONE


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield possibly overlapping PII candidates from the loose patterns and from short runs of digit groups."""
    for kind, pattern in _LOOSE_PATTERNS:
        for match in pattern.finditer(text):
            yield *match.span(1), kind
    window, end = deque(maxlen=_MAX_DIGIT_GROUPS), 0
    for group in _DIGIT_GROUP.finditer(text):
        if group.start() - end > 1 or text[end : group.start()] not in " ./-":
            window.clear()
        window.appendleft((group.start(), len(group[0].strip("+()"))))
        end, n_digits = group.end(), 0
        for start, size in window:
            n_digits += size
            yield from (
                (start, end, kind)
                for kind, counts in _DIGIT_COUNTS.items()
                if n_digits in counts
            )


def _is_valid(kind: int, value: str, digits: str) -> bool:
    if kind == IP:
        try:
            return bool(ipaddress.ip_address(value.replace("[.]", ".")))
        except ValueError:
            return False
    if kind == EMAIL:
        return value[-2:].isalpha()
    if kind == IBAN:
        return iban_remainder(value.replace(" ", "")) == 1
    return (
        passes_luhn(digits)
        if kind == CARD
        else kind == NATIONAL_ID and bool(_SSN.fullmatch(value))
    )


def span_features(text: str, span: Span) -> list[int]:
    """Extract a candidate's features: format, whether it is part of a longer value, and distance to preceding cues."""
    start, end, kind = span
    value = text[start:end]
    prefix = text[max(start - _CONTEXT_CHARS, 0) : start]
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    sizes = [len(group) for group in groups]
    words = _WORDS.findall(prefix.lower())[::-1]
    features = [
        kind,
        len(value),
        len(digits),
        len(groups),
        sizes[0],
        sizes[-1],
        min(sizes),
        max(sizes),
        int(digits[:1] or 10),
        *map(value.count, " .-/:(+"),
        _is_valid(kind, value, digits),
        bool(_DATE.match(value)),
        bool(_JOINED.match(prefix[::-1])),
        bool(_JOINED.match(text, end)),
        prefix.endswith(tuple("$€£#")),
        *(
            next((n for n, word in enumerate(words) if word in cues), N_VALUES)
            for cues in (CUES[kind], NON_PII_CUES)
        ),
    ]
    return [min(int(feature), N_VALUES - 1) for feature in features]


N_FEATURES = len(span_features("0", (0, 1, PHONE)))
