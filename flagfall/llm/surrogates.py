"""Keyed, format-preserving surrogates for individual PII entities."""

import hmac
import ipaddress
import string
from collections.abc import Iterator, Sequence
from itertools import count

from flagfall.llm.entities import SECRET_PREFIX, iban_remainder, luhn_remainder
from flagfall.llm.person_names import detect_script

# Later attempts relax the format, since the small pool of closest matches may be exhausted.
_LISTED_NAME_ATTEMPTS = 2
_SAME_LENGTH_ATTEMPTS = 4
_OCTETS_BY_DIGITS = {
    1: range(1, 10),
    2: range(10, 100),
    3: range(100, 255),
    None: range(1, 255),
}


class _KeyedRandom:
    """HMAC-based PRNG that is deterministic per key and label and unpredictable without the key."""

    def __init__(self, key: bytes, *label: object):
        self._numbers = self._stream(key, "\0".join(map(str, label)).encode())

    @staticmethod
    def _stream(key: bytes, label: bytes) -> Iterator[int]:
        for counter in count():
            digest = hmac.digest(key, counter.to_bytes(4, "big") + label, "sha256")
            yield from (
                int.from_bytes(digest[i : i + 4], "big") for i in range(0, 32, 4)
            )

    def pick(self, choices: Sequence):
        return choices[next(self._numbers) % len(choices)]

    def digits(self, length: int) -> str:
        return "".join(self.pick(string.digits) for _ in range(length))

    def like(self, text: str, *charsets: str) -> str:
        """Randomize each character within the first charset containing it; keep the rest as is."""
        return "".join(
            self.pick(next((c for c in charsets if char in c), char)) for char in text
        )

    def word_like(self, text: str) -> str:
        """Randomize digits and letters, preserving the script and vowel/consonant pattern."""
        return "".join(self.pick(_alphabet_for_char(char)) for char in text)


def _alphabet_for_char(char: str) -> Sequence[str]:
    if char.isdigit():
        return string.digits
    if not char.isalpha():
        return char
    if script := detect_script(char):
        return script.vowels if char in script.vowels else script.consonants
    block_start = ord(char) & ~0x1F
    return [
        letter
        for letter in map(chr, range(block_start, block_start + 0x20))
        if letter.isalpha()
    ]


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str, attempt: int
) -> str:
    """Generate a surrogate in the same format as `value`. Each attempt is an independent sample."""
    rng = _KeyedRandom(key, kind, value, attempt)
    match kind:
        case "given_name" | "family_name":
            parts = value.split("-")
            return "-".join(
                _generate_name(rng, kind, value, gender, attempt) for _ in parts
            )
        case "email":
            # Seed the domain separately so addresses that share a domain still share one.
            local, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            suffix = rng.digits(attempt // _SAME_LENGTH_ATTEMPTS)
            return f"{rng.word_like(local)}{suffix}@{_KeyedRandom(key, domain).word_like(host)}.{tld}"
        case "phone" if value.startswith("1") and len(value) == 11:
            return f"1{rng.pick(range(200, 1000))}{rng.pick(range(200, 1000))}{rng.digits(4)}"
        case "phone":
            return value[:2] + rng.digits(len(value) - 2)
        case "card":
            payload = value[0] + rng.digits(len(value) - 2)
            return f"{payload}{-luhn_remainder(payload + '0') % 10}"
        case "ssn":
            area, group, serial = (rng.pick(range(1, end)) for end in (666, 100, 10000))
            return f"{area:03}{group:02}{serial:04}"
        case "iban":
            account = rng.like(value[4:], string.digits, string.ascii_uppercase)
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        case "ipv4":
            widths = (
                map(len, value.split("."))
                if attempt < _SAME_LENGTH_ATTEMPTS
                else [None] * 4
            )
            return ".".join(str(rng.pick(_OCTETS_BY_DIGITS[width])) for width in widths)
        case "ipv6":
            network, *groups = ipaddress.IPv6Address(value).exploded.split(":")
            randomized = (
                f"{rng.pick(range(1, 1 << 16)) if int(g, 16) else 0:x}"
                for g in groups[:-1]
            )
            last_group = f"{rng.pick(range(1, 1 << 16)):x}"
            return str(
                ipaddress.IPv6Address(":".join([network, *randomized, last_group]))
            )
        case "secret":
            prefix_len = prefix.end() if (prefix := SECRET_PREFIX.match(value)) else 0
            is_hex = set(value[prefix_len:]) <= set(string.hexdigits)
            letters = "abcdef" if is_hex else string.ascii_lowercase
            randomized = rng.like(
                value[prefix_len:], string.digits, letters, letters.upper()
            )
            return (
                value[:prefix_len]
                + randomized
                + rng.digits(attempt // _SAME_LENGTH_ATTEMPTS)
            )
    raise ValueError(f"there are no surrogates for {kind}")


def _generate_name(
    rng: _KeyedRandom, kind: str, value: str, gender: str, attempt: int
) -> str:
    script = detect_script(value[0])
    is_given = kind == "given_name"
    if attempt < _LISTED_NAME_ATTEMPTS:
        return rng.pick((script.given if is_given else script.family)[gender])
    charsets = [script.consonants, script.vowels] * (attempt // 2) + [script.consonants]
    endings = (script.given_endings if is_given else script.family_endings)[gender]
    return "".join(map(rng.pick, [*charsets, endings]))


def match_original_format(kind: str, surrogate: str, original: str) -> str:
    """Apply the original mention's capitalization and separators to the surrogate."""
    match kind:
        case "given_name" | "family_name" | "email" if original.isupper():
            return surrogate.upper()
        case "given_name" | "family_name":
            return "-".join(part.capitalize() for part in surrogate.split("-"))
        case "email" if len(original) == len(surrogate):
            pairs = zip(surrogate, original)
            return "".join(new.upper() if old.isupper() else new for new, old in pairs)
        case "phone" | "card" | "ssn" | "iban":
            # Fill from the right, since the mention may omit the country code.
            chars = reversed(surrogate)
            return "".join(
                next(chars) if old.isalnum() else old for old in original[::-1]
            )[::-1]
    return surrogate
