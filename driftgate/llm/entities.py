"""Detect PII and secrets in text."""

from __future__ import annotations

import ipaddress
import re
import unicodedata
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import regex

FEMALE, MALE = "female", "male"
NAME_KINDS = ("given_name", "surname")
# Entity kinds that may appear with or without separators.
GROUPED_KINDS = ("card", "iban", "phone", "ssn")

# Common given names in Latin, Cyrillic and Greek script. Callers can pass a custom lookup table.
GIVEN_NAMES = {
    FEMALE: """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lisa Lucia Margaret Maria Marie Mary
        Monika Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия
        Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία
    """.split(),
    MALE: """
        Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego George Henry Jacques James Javier
        John Joseph José Juan Jürgen Klaus Louis Lukas Luis Matthew Michael Miguel Paul Peter Pierre
        Rahul Richard Robert Stefan Thomas William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
        Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος
    """.split(),
}

# Honorifics that precede a name, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        ("Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Señora", "Sra"), FEMALE
    ),
    **dict.fromkeys(("Herr", "Monsieur", "Mr", "Señor", "Sr"), MALE),
    **dict.fromkeys(("Dr", "Prof"), None),
}
ABBREVIATED_TITLES = ("Dr", "Mme", "Mr", "Mrs", "Ms", "Prof", "Sr", "Sra")

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_LEFT_BOUNDARY = r"(?<![\w+])"

# Regexes by entity kind; group 1 captures the sensitive value. Earlier patterns win on overlap.
ENTITY_PATTERNS = (
    ("email", r"(?<![\w.%+-])([\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})"),
    (
        "secret",
        r"(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)[\"']? ?[=:] ?[\"']?"
        r"(?=[\w+/-]{0,64}[0-9])([\w+/-]{8,})",
    ),
    ("secret", r"\b(?:AKIA|ASIA)([A-Z0-9]{16})\b"),
    ("secret", r"\b(?:gh[opsu]_|sk-|sk_live_|xox[abp]-)([A-Za-z0-9-]{20,})"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ("ipv4", rf"(?<!\w)(?<![0-9]\.)((?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.[0-9])"),
    ("ipv6", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
    (
        "card",
        rf"{_LEFT_BOUNDARY}([0-9]{{4}}([ -])[0-9]{{4}}\2[0-9]{{4}}\2[0-9]{{4}}|[0-9]{{13,19}})\b",
    ),
    ("ssn", rf"{_LEFT_BOUNDARY}([0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})\b"),
    (
        "phone",
        r"(?:(?<=\+1)|(?<![\w+]))((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4})\b",
    ),
    (
        "phone",
        rf"{_LEFT_BOUNDARY}\+(?:[17]|[2-9][0-9])[ .-]?(\(?[0-9](?:[ .()-]{{0,2}}[0-9]){{6,11}})\b",
    ),
)

_COMPILED_ENTITY_PATTERNS = [
    (kind, re.compile(pattern)) for kind, pattern in ENTITY_PATTERNS
]
_ENTITY_PREFILTER = re.compile(r"[0-9@=:_-]|A[KS]IA")
_NAME = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+"
_CAPITALISED = regex.compile(rf"\b{_NAME}\b")
_CAPITALISED_RUN = regex.compile(
    rf"\b{_NAME}(?:(?:(?<=\b(?i:{'|'.join(ABBREVIATED_TITLES)}|\p{{L}}))\.)? {_NAME})+"
)


class Entity(NamedTuple):
    """A detected entity with character span ``[start, end)``. Only names have a gender."""

    start: int
    end: int
    kind: str
    gender: str | None = None


def detect_script(word: str) -> str:
    """Return the Unicode script of a word's first letter, such as ``LATIN``."""
    return unicodedata.name(word[0], "").partition(" ")[0]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum of a card number modulo 10; 0 means valid."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces; 1 means valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_entities(text: str, gender_by_name: Mapping[str, str]) -> list[Entity]:
    """Return the non-overlapping entities in ``text``, sorted by position.

    ``gender_by_name`` maps each lowercase given name to its gender.
    """
    candidates = [
        *_find_pattern_entities(text),
        *_find_person_names(text, gender_by_name),
    ]
    if len(candidates) < 2:
        return candidates
    covered_mask, entities = bytearray(len(text)), []
    for entity in candidates:
        if covered_mask.find(1, entity.start, entity.end) < 0:
            covered_mask[entity.start : entity.end] = b"\1" * (
                entity.end - entity.start
            )
            entities.append(entity)
    return sorted(entities)


def _find_pattern_entities(text: str) -> Iterator[Entity]:
    if _ENTITY_PREFILTER.search(text):
        for kind, pattern in _COMPILED_ENTITY_PATTERNS:
            for match in pattern.finditer(text):
                if _is_plausible(kind, match[1]):
                    yield Entity(*match.span(1), kind)


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "card":
        # Treat any 16-digit number as PII, since it may be a mistyped card number. Other lengths
        # are often just timestamps, so they must pass the Luhn check.
        digits = re.sub("[ -]", "", value)
        return len(digits) == 16 or luhn_remainder(digits) == 0
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "ipv6":
        try:
            return int(ipaddress.IPv6Address(value)) >= 1 << 124
        except ValueError:
            return False
    return True


def _find_person_names(
    text: str, gender_by_name: Mapping[str, str]
) -> Iterator[Entity]:
    """Detect people from a title or given name followed by another name, and yield all mentions."""
    name_labels: dict[str, tuple[str, str | None]] = {}
    for phrase in _CAPITALISED_RUN.findall(text):
        words = [word.lower() for word in _CAPITALISED.findall(phrase) if len(word) > 1]
        for i, (word, next_word) in enumerate(zip(words, words[1:])):
            if next_word == word or next_word.title() in TITLES:
                continue
            if word in gender_by_name:
                name_labels[word] = ("given_name", gender_by_name[word])
                name_labels.setdefault(next_word, ("surname", gender_by_name[word]))
            # In all-caps text every word looks like a name, so a title alone is not enough.
            elif word.title() in TITLES and not phrase.isupper():
                gender = TITLES[word.title()]
                lookahead = words[i + 2 : i + 3]
                name_labels.setdefault(
                    next_word, ("given_name" if lookahead else "surname", gender)
                )
                if lookahead:
                    name_labels.setdefault(lookahead[0], ("surname", gender))
    for match in _CAPITALISED.finditer(text) if name_labels else ():
        if (word := match[0].lower()) in name_labels:
            label = (
                ("given_name", gender_by_name[word])
                if word in gender_by_name
                else name_labels[word]
            )
            yield Entity(*match.span(), *label)
