"""All names, numbers, addresses and credentials in this file are synthetic test data."""

from __future__ import annotations

import ipaddress
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftgate.llm.entities import (
    GIVEN_NAMES,
    find_entities,
    iban_remainder,
    luhn_remainder,
    detect_script,
)
from driftgate.llm.pii import (
    replace_personal_data,
    replace_entities,
    find_surrogate_collisions,
)
from driftgate.llm.queries import read_table, surrogate_texts
from driftgate.llm.surrogates import SurrogateGenerator
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import get_physical_plan, collect_sorted_rows

GENDER_BY_NAME = {
    name.lower(): gender for gender, names in GIVEN_NAMES.items() for name in names
}
FORMATTED_PII_CASES = [
    ("email", "Jo.Doe+7@mail.example.org"),
    ("email", "größe.12@почта.example"),
    ("phone", "+1 (017) 555-0113"),
    ("phone", "017-555-0113"),
    ("phone", "+44 20 7946 0000"),
    ("ipv4", "192.0.2.41"),
    ("ipv6", "2001:db8::8a2e:7334"),
    ("card", "4111 1111 1111 1111"),
    ("card", "1234567812345678"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "000-12-3456"),
    ("secret", 'token = "0123456789abcdef0123456789abcdef"'),
    ("secret", "PASSWORD=Made1Up2For3Tests"),
    ("secret", "AKIA" + "EXAMPLE0" * 2),
]


def pseudonymise(text: str, key: bytes = b"test") -> str:
    return replace_entities(
        text, find_entities(text, GENDER_BY_NAME), SurrogateGenerator(key, GIVEN_NAMES)
    )[0]


def shape(text: str) -> list:
    return [
        (char.isupper(), detect_script(char)) if char.isalnum() else char
        for char in text
    ]


@pytest.mark.parametrize(("kind", "value"), FORMATTED_PII_CASES)
def test_surrogate_preserves_entity_type_and_format(kind, value):
    text = f"write to {value}, please"
    result = pseudonymise(text)
    assert (
        result != text
        and shape(result) == shape(text)
        and result != pseudonymise(text, b"another key")
    )
    assert result.startswith("write to ") and result.endswith(", please")
    assert [entity.kind for entity in find_entities(result, GENDER_BY_NAME)] == [kind]


def test_surrogates_have_valid_checksums_and_ranges():
    assert luhn_remainder(pseudonymise("4111111111111111")) == 0
    assert iban_remainder(pseudonymise("DE89370400440532013000")) == 1
    assert ipaddress.IPv4Address(pseudonymise("203.0.113.255"))


@pytest.mark.parametrize(
    "name", ["Anna Quill", "JOHN QUILL", "Ольга Петрова", "Νίκος Δοκιμάκης"]
)
def test_surrogate_name_preserves_gender_script_and_case(name):
    (given_name, surname), (new_given, new_surname) = (
        name.split(),
        pseudonymise(name).split(),
    )
    assert (
        new_given != given_name
        and GENDER_BY_NAME[new_given.lower()] == GENDER_BY_NAME[given_name.lower()]
    )
    assert new_surname != surname and shape(new_surname) == shape(surname)
    assert shape(new_given)[:2] == shape(given_name)[:2]
    assert new_surname.endswith("ова") == surname.endswith("ова")


def test_surrogates_are_consistent_per_entity_and_distinct_across_entities():
    words = pseudonymise(
        "Anna Quill met Mr. Brack , then Quill and ANNA left Brack"
    ).split()
    assert words[1] == words[7] != words[4] == words[11] != "Brack"
    assert words[0].upper() == words[9] != "ANNA" and words[3] == "Mr."
    email, upper_email, other_email = pseudonymise(
        "a.b@example.org A.B@EXAMPLE.ORG a.c@example.org"
    ).split()
    assert email == upper_email.lower() != other_email and email[3:] == other_email[3:]
    spaced_card, unspaced_card = pseudonymise(
        "4111 1111 1111 1111, 4111111111111111"
    ).split(", ")
    assert spaced_card.replace(" ", "") == unspaced_card


def test_skips_surrogate_that_collides_with_an_original_value():
    default_surrogate = pseudonymise("192.0.2.1")
    surrogates = pseudonymise(f"192.0.2.1 {default_surrogate}").split()
    assert len({*surrogates, "192.0.2.1", default_surrogate}) == 4


def test_entities_stay_distinct_when_surrogate_pool_is_exhausted():
    full_names = ", ".join(f"{name} Quill" for name in GIVEN_NAMES["female"])
    new_given_names = {
        full_name.split()[0] for full_name in pseudonymise(full_names).split(", ")
    }
    assert len(new_given_names) == len(
        GIVEN_NAMES["female"]
    ) and new_given_names.isdisjoint(GIVEN_NAMES["female"])
    addresses = [".".join(f"{number:04}") for number in range(10_000)]
    new_addresses = pseudonymise(" ".join(addresses)).split()
    assert sorted(new_addresses) == addresses and all(
        map(str.__ne__, addresses, new_addresses)
    )


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 2.0.",
        "On 2024-01-30 at 12:30:45 we paid 1,234.56 for release 1.2.3.4.5 (std::vector).",
        "The secret: patience. Never Say Never.",
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert pseudonymise(text) == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(max_size=5) | st.sampled_from(["@", ".org", "Dr. ", "Anna ", "token=1"])
    )
)
def test_pseudonymisation_handles_arbitrary_text(parts):
    text = "".join(parts)
    assert pseudonymise(text) == text or find_entities(text, GENDER_BY_NAME)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, "1" * 500_000, "A" * 500_000]], ids=len
)
def test_rows_without_entities_are_unchanged(spark, texts):
    docs = create_documents_df(
        spark, [(None, text) for text in texts] * 2, "entities", "note"
    )
    result_df = replace_personal_data(docs, "test")
    assert collect_sorted_rows(result_df, "text", "note") == collect_sorted_rows(
        docs, "text", "note"
    )
    assert result_df.filter("size(entities) > 0").isEmpty()


def test_surrogate_is_consistent_across_documents_and_offsets(spark):
    rows = [(1, "é 192.0.2.7"), (2, generate_text(1, 500_000) + " 192.0.2.7")]
    result_df = replace_personal_data(create_documents_df(spark, rows), "test")
    surrogates_df = result_df.selectExpr(
        "substring(text, entities[0].start + 1)", "entities[0].entity_id"
    )
    first_row, second_row = collect_sorted_rows(surrogates_df)
    assert first_row == second_row and first_row[0] == pseudonymise("192.0.2.7")


def test_surrogate_texts_replaces_all_injected_pii_without_shuffle(spark, sample_dir):
    result_df = surrogate_texts(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("in_slices(") == 1
    )
    pii_pattern = re.compile(
        r"(?i)\S+@\S+\.com|\d+\.\d+\.\d+\.\d+|\(\d+\) 555-\d+|[0-9a-f]{16,}"
    )
    original_rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    for (_, old_text), (_, new_text) in zip(
        original_rows, collect_sorted_rows(result_df, "doc_id", "text"), strict=True
    ):
        pii_values = pii_pattern.findall(old_text)
        assert not any(value in new_text for value in pii_values) and (
            new_text != old_text
        ) == bool(pii_values)
    assert find_surrogate_collisions(result_df).isEmpty()


def test_detects_surrogate_name_collisions_across_documents(spark):
    rows = [(0, f"Dr. {a}{b}") for a in "ABCDEFGHIJ" for b in "abcdefghij"]
    collisions_df = find_surrogate_collisions(
        replace_personal_data(create_documents_df(spark, rows), "test")
    )
    assert set(collect_sorted_rows(collisions_df, "kind")) == {("surname",)}
