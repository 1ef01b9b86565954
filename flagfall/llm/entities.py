"""Detect personally identifiable information (PII) in a single text."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

from flagfall.llm.person_names import (
    GENDER_BY_NAME,
    GENDER_BY_TITLE,
    UNKNOWN,
    detect_script,
)


class Mention(NamedTuple):
    """A character span containing PII. `value` is the normalized form of the entity."""

    start: int
    end: int
    kind: str
    value: str
    gender: str = UNKNOWN


def digits_of(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return re.sub(r"[^0-9]", "", text)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(number // 10 + number % 10 for number in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _normalize_card(text: str) -> str | None:
    # Treat any 16-digit number as PII, since a failed Luhn check may just be a typo.
    digits = digits_of(text)
    is_card = len(digits) == 16 or (digits[0] in "3456" and luhn_remainder(digits) == 0)
    return digits if is_card else None


def _normalize_iban(text: str) -> str | None:
    compact = text.replace(" ", "")
    return (
        compact if 15 <= len(compact) <= 34 and iban_remainder(compact) == 1 else None
    )


def _extract_leading_iban(text: str) -> str:
    """Strip trailing groups, such as a currency or year, until a valid IBAN or nothing remains."""
    while text and not _normalize_iban(text):
        text = text.rpartition(" ")[0]
    return text


def _normalize_phone(text: str) -> str | None:
    digits = digits_of(text) if text.startswith("+") else f"1{digits_of(text)[-10:]}"
    return digits if 8 <= len(digits) <= 15 else None


def _normalize_ip_address(text: str) -> str | None:
    try:
        return str(ipaddress.ip_address(text))
    except ValueError:
        return None


def _normalize_secret(text: str) -> str | None:
    return text if len(text) >= 32 or digits_of(text) else None


_SECRET_LABELS = ("key", "passw", "secret", "token")
_SECRET_PREFIXES = ("AKIA", "ghp_", "gho_", "sk-", "sk_live_", "xoxb-", "xoxp-")
SECRET_PREFIX = re.compile("|".join(_SECRET_PREFIXES))
_DIGITS = tuple("0123456789")
# Each detector is (kind, hints, pattern, normalizer). It runs only if the lowercased text contains
# a hint. The normalizer returns None to reject a match. Earlier detectors win when matches overlap.
_DETECTORS = [
    (kind, hints, re.compile(pattern), normalize)
    for kind, hints, pattern, normalize in [
        (
            "email",
            ("@",),
            r"(?<![\w+-])(\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
            str.lower,
        ),
        (
            "secret",
            _SECRET_LABELS,
            r"""(?ai)(?:(?:api|access|secret|private)[ _-]?key|passw(?:or)?d|secret|token)"""
            r"""["']? ?[=:] ?["']?([\w+/-]{8,}(?:\.[\w+/-]{8,})*)""",
            _normalize_secret,
        ),
        (
            "secret",
            tuple(map(str.lower, _SECRET_PREFIXES)),
            rf"(?a)(?<![\w-])((?:{SECRET_PREFIX.pattern})[\w-]{{16,}})",
            str,
        ),
        (
            "iban",
            _DIGITS,
            r"(?a)\b(?=([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b)",
            _normalize_iban,
        ),
        (
            "ipv4",
            _DIGITS,
            r"(?a)(?<!\w)(?<!\d\.)(\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)",
            _normalize_ip_address,
        ),
        (
            "ipv6",
            (":",),
            r"(?ai)(?<![\w:])([\da-f]{4}(?::[\da-f]{0,4}){1,6}:[\da-f]{1,4})(?![\w:])",
            _normalize_ip_address,
        ),
        ("ssn", _DIGITS, r"(?a)(?<![\w-])(\d{3}-\d\d-\d{4})(?![\w-])", digits_of),
        (
            "phone",
            _DIGITS,
            r"(?a)(?<![\w+])((?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4})(?!\d)",
            _normalize_phone,
        ),
        (
            "card",
            _DIGITS,
            r"(?a)(?<![\w+])(?<!\d[.,])"
            r"(\d{13,19}|\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5}))\b",
            _normalize_card,
        ),
        (
            "phone",
            ("+",),
            r"(?a)(?<![\w+])(\+[1-9](?:[ .()-]{0,2}\d){7,14})(?!\d)",
            _normalize_phone,
        ),
    ]
]

_NAME_PATTERN = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?\b"
_CAPITALISED_NAME_RE = regex.compile(rf"\b{_NAME_PATTERN}")
_UPPERCASE_NAME_PATTERN = r"(?:O')?\p{Lu}{2,34}(?:-\p{Lu}{2,31})?\b"
_NAME_CANDIDATE_RE = regex.compile(rf"\b(?:{_NAME_PATTERN}|{_UPPERCASE_NAME_PATTERN})")
_FOLLOWING_NAME_RE = regex.compile(
    rf"(?: \p{{Lu}}\.)? ({_NAME_PATTERN})(?: ({_NAME_PATTERN}))?"
)
_NAME_STARTS = {name.capitalize() for name in GENDER_BY_NAME} | GENDER_BY_TITLE.keys()
_INITIALS = "".join(sorted({word[0] for word in _NAME_STARTS}))
_NAME_START_RE = re.compile(rf"[{_INITIALS}]\w+")


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping PII mentions in the text, sorted by position."""
    mentions, covered = [], bytearray(len(text))
    for mention in (*_find_pattern_mentions(text), *_find_name_mentions(text)):
        if covered.find(1, mention.start, mention.end) < 0:
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    lower_text = text.lower()
    for kind, hints, pattern, normalize in _DETECTORS:
        if any(hint in lower_text for hint in hints):
            for match in pattern.finditer(text):
                raw_value = (
                    _extract_leading_iban(match[1]) if kind == "iban" else match[1]
                )
                if value := normalize(raw_value):
                    yield Mention(
                        match.start(1), match.start(1) + len(raw_value), kind, value
                    )


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield all mentions, including uppercase ones, of names seen in full or after a title."""
    if _NAME_STARTS.isdisjoint(_NAME_START_RE.findall(text)):
        return
    entities_by_name = {}
    for match in _CAPITALISED_NAME_RE.finditer(text):
        if match[0] in _NAME_STARTS:
            for name, (kind, gender) in _parse_name_parts(text, match):
                entities_by_name.setdefault(name.upper(), (kind, name.lower(), gender))
    for match in _NAME_CANDIDATE_RE.finditer(text):
        if (entity := entities_by_name.get(match[0].upper())) and detect_script(
            match[0][0]
        ):
            yield Mention(*match.span(), *entity)


def _parse_name_parts(
    text: str, first: regex.Match
) -> Iterator[tuple[str, tuple[str, str]]]:
    """Yield `(part, (kind, gender))` for a name that starts with a title or known given name."""
    has_title = first[0] in GENDER_BY_TITLE
    rest = _FOLLOWING_NAME_RE.match(
        text, first.end() + (has_title and text.startswith(".", first.end()))
    )
    if not rest or rest[1] in GENDER_BY_TITLE or rest[1] == first[0]:
        return
    allow_third_word = has_title or rest[1].lower() in GENDER_BY_NAME
    parts = [
        *([] if has_title else [first[0]]),
        rest[1],
        *filter(None, [allow_third_word and rest[2]]),
    ]
    gender = GENDER_BY_TITLE.get(first[0], UNKNOWN)
    if gender == UNKNOWN and len(parts) > 1:
        gender = GENDER_BY_NAME.get(parts[0].lower(), UNKNOWN)
    for part in parts[:-1]:
        yield part, ("given_name", GENDER_BY_NAME.get(part.lower(), gender))
    yield parts[-1], ("family_name", gender)
