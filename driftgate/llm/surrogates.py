"""Format-preserving surrogate values derived from a secret key.

A formatted value is encoded as a mixed-radix integer, with each character a digit in its own
character class. The key defines a single-cycle permutation of all values in that format, and a
value's surrogate is its successor in the cycle. As a result, no value maps to itself, no two values
share a successor, and no lookup table has to be stored or joined.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import count

from driftgate.llm.entities import (
    GROUPED_KINDS,
    NAME_KINDS,
    iban_remainder,
    luhn_remainder,
    detect_script,
)

# Consonants and vowels used to generate synthetic names, by script.
LETTERS_BY_SCRIPT = {
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδζκλμνπρτφ", "αειου"),
    "LATIN": ("bdfghklmnprstvz", "aeiou"),
}
# Surname suffixes that indicate gender and are therefore preserved.
GENDERED_ENDING = re.compile(
    r"(?<=..)(?:ova?|eva?|sk[aiy]|dóttir|ова?|ева?|ина?|ская|ский|ος|ου|ης|ας)$"
)
# IPv4 octets grouped by digit count, followed by zero-padded octets grouped by width.
OCTETS = [
    *([str(n) for n in span] for span in (range(10), range(10, 100), range(100, 256))),
    *([f"{n:0{width}}" for n in range(10 ** (width - 1))] for width in (2, 3)),
]

_FEISTEL_ROUNDS = range(8)
# Longer values are replaced in chunks of this many characters to keep the running time linear.
_PART_LENGTH = 128


def canonicalize(kind: str, value: str) -> str:
    """Normalize a value so that its formatting variants resolve to the same entity."""
    if kind in GROUPED_KINDS:
        return "".join(filter(str.isalnum, value))
    return value if kind == "secret" else "".join(_fold_case(char) for char in value)


def match_formatting(kind: str, surrogate: str, original: str) -> str:
    """Apply the separators and capitalization of ``original`` to a canonical surrogate."""
    if kind in NAME_KINDS:
        return surrogate.upper() if original.isupper() else surrogate.upper().title()
    if kind in GROUPED_KINDS:
        chars = iter(surrogate)
        return "".join(next(chars) if old.isalnum() else old for old in original)
    return "".join(
        new.upper() if old.isupper() else new for new, old in zip(surrogate, original)
    )


class SurrogateGenerator:
    """Generates deterministic surrogates from a secret key."""

    def __init__(self, key: bytes, given_names: Mapping[str, Sequence[str]]) -> None:
        self._key = hashlib.sha256(key).digest()
        pools = defaultdict(set)
        for gender, names in given_names.items():
            for name in names:
                for pool_key in (
                    (detect_script(name), gender),
                    (detect_script(name), None),
                ):
                    pools[pool_key].add(canonicalize("given_name", name))
        self._pools = {
            pool_key: sorted(names, key=self.tag) for pool_key, names in pools.items()
        }

    def tag(self, value: str) -> int:
        """Return a keyed 63-bit digest of ``value``."""
        return self._random(f"tag {value}", 63)

    def candidates(
        self, kind: str, value: str, gender: str | None = None
    ) -> Iterator[str]:
        """Yield canonical surrogates for a canonical value, preferred candidate first."""
        if kind == "given_name":
            return self._given_names(value, gender)
        if kind == "surname":
            return self._invented_names(value)
        if kind == "email":
            return self._emails(value)
        if kind == "ipv4":
            octets = value.split(".")
            alphabets = [
                next(alphabet for alphabet in OCTETS if octet in alphabet)
                for octet in octets
            ]
            return map(".".join, self._cycle(kind, octets, alphabets))
        if kind == "card":
            return (
                _with_check_digit(value, body)
                for body in self._alike(kind, value[1:-1])
            )
        if kind == "iban":
            return (
                _with_check_number(value[:2], bban)
                for bban in self._alike(kind, value[4:])
            )
        return self._alike(kind, value)

    def _emails(self, address: str) -> Iterator[str]:
        """Yield surrogate emails, mapping hosts consistently and keeping the top-level domain."""
        user, _, domain = address.rpartition("@")
        host, _, tld = domain.rpartition(".")
        new_host = next(self._alike("host", host))
        return (
            f"{new_user}@{new_host}.{tld}" for new_user in self._alike(domain, user)
        )

    def _given_names(self, name: str, gender: str | None) -> Iterator[str]:
        pool = self._pools.get((detect_script(name), gender), [])
        start = pool.index(name) + 1 if name in pool else self.tag(name)
        yield from (pool[(start + offset) % len(pool)] for offset in range(len(pool)))
        yield from self._invented_names(name)

    def _invented_names(self, name: str) -> Iterator[str]:
        """Yield consonant-vowel names as long as ``name``, adding a letter every 32 attempts."""
        stem = GENDERED_ENDING.sub("", name.upper().lower()[: len(name)])
        alphabets = LETTERS_BY_SCRIPT.get(
            detect_script(name), (_class_of(name[0]),) * 2
        )
        for attempt in count():
            template = stem + "a" * (attempt // 32)
            random_bytes = self._digest(f"name {attempt} {stem}", len(template))
            letters = (
                (
                    alphabets[i % 2][byte % len(alphabets[i % 2])]
                    if char.isalpha()
                    else char
                )
                for i, (char, byte) in enumerate(zip(template, random_bytes))
            )
            yield "".join(letters) + name[len(stem) :]

    def _alike(self, tweak: str, value: str) -> Iterator[str]:
        """Yield strings that match the character class of ``value`` at every position."""
        is_hex = tweak in ("ipv6", "secret") and not value.strip(
            string.hexdigits + ":-"
        )
        chunks = [
            value[i : i + _PART_LENGTH] for i in range(0, len(value), _PART_LENGTH)
        ]
        cycles = (
            self._cycle(tweak, chunk, [_class_of(char, is_hex) for char in chunk])
            for chunk in chunks
        )
        return ("".join(map("".join, new_chunks)) for new_chunks in zip(*cycles))

    def _cycle(
        self, tweak: str, symbols: Sequence[str], alphabets: Sequence[Sequence[str]]
    ) -> Iterator[list[str]]:
        """Yield every value of the same format in keyed cycle order, ending with the input."""
        domain_size = math.prod(map(len, alphabets))
        number = 0
        for symbol, alphabet in zip(symbols, alphabets):
            number = number * len(alphabet) + alphabet.index(symbol)
        position = self._permute(tweak, number, domain_size, _FEISTEL_ROUNDS)
        for offset in range(1, domain_size + 1):
            number = self._permute(
                tweak,
                (position + offset) % domain_size,
                domain_size,
                _FEISTEL_ROUNDS[::-1],
            )
            new_symbols = []
            for alphabet in reversed(alphabets):
                number, digit = divmod(number, len(alphabet))
                new_symbols.append(alphabet[digit])
            yield new_symbols[::-1]

    def _permute(self, tweak: str, number: int, domain_size: int, rounds: range) -> int:
        """Apply a Feistel network, cycle-walking until the result is below ``domain_size``.

        Reversing ``rounds`` inverts the permutation.
        """
        half_bits = (domain_size.bit_length() + 1) // 2
        while True:
            halves = list(divmod(number, 1 << half_bits))
            for round_index in rounds:
                seed = f"{tweak} {domain_size:x} {round_index} {halves[1 - round_index % 2]:x}"
                halves[round_index % 2] ^= self._random(seed, half_bits)
            if (number := halves[0] << half_bits | halves[1]) < domain_size:
                return number

    def _random(self, seed: str, num_bits: int) -> int:
        return int.from_bytes(self._digest(seed, num_bits // 8 + 1)) % (1 << num_bits)

    def _digest(self, seed: str, num_bytes: int) -> bytes:
        return hashlib.shake_256(self._key + seed.encode()).digest(num_bytes)


def _fold_case(char: str) -> str:
    """Case-fold a character, unless it would expand to multiple characters."""
    folded = char.casefold()
    return folded if len(folded) == 1 else char


@cache
def _class_of(sign: str, is_hex: bool = False) -> str:
    """Return the valid replacements for ``sign``: same Unicode category, script and block."""
    if not sign.isalnum():
        return sign

    def get_properties(char: str) -> tuple:
        has_simple_case = len(char.upper()) == 1 and _fold_case(char) == char.lower()
        is_hex_digit = is_hex and char in string.hexdigits
        return (
            unicodedata.category(char),
            detect_script(char),
            has_simple_case,
            is_hex_digit,
        )

    block = map(chr, range(ord(sign) & ~0x7F, (ord(sign) | 0x7F) + 1))
    return "".join(
        char for char in block if get_properties(char) == get_properties(sign)
    )


def _with_check_digit(card: str, body: str) -> str:
    """Build a card number that keeps the original's first (network) digit and Luhn remainder."""
    return f"{card[0]}{body}{(luhn_remainder(card) - luhn_remainder(f'{card[0]}{body}0')) % 10}"


def _with_check_number(country: str, bban: str) -> str:
    return f"{country}{98 - iban_remainder(f'{country}00{bban}'):02}{bban}"
