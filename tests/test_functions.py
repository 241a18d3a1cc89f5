from __future__ import annotations

import json
from datetime import date
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import expr

from driftgate.functions.dates import lenient_date
from driftgate.functions.keys import key_hash
from driftgate.functions.labels import (
    duplicate_column_table,
    freshness_bucket,
    freshness_side,
)
from driftgate.functions.manifests import (
    first_suffix,
    has_suffix,
    parse_table_info,
    table_suffix,
)
from driftgate.functions.numbers import lenient_number, safe_pct, two_decimals
from driftgate.functions.text import normalize_profile, quote_text, trimmed
from driftgate.operators.frames import create_local_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function and maps each input string to its result."""

    def apply(column_fn, inputs):
        df = create_local_df(spark, [(text,) for text in inputs], "text string")
        return dict(map(tuple, df.select("text", column_fn("text")).collect()))

    return apply


def test_parses_names_in_document_order_for_all_manifest_formats(evaluate):
    expected = {
        '{"z": "T_2", "a": "T_1", "z": "T_3"}': ["T_2", "T_1", "T_3"],
        "{'z': 'T_1', \"y\": 'it\\'s'}": ["T_1", "it's"],
        "('T_1', 'T_2')": ["T_1", "T_2"],
        " ( 'T_1' , ) ": ["T_1"],
        '[{"k": "T_1"}, "T_2", ["inner"]]': ["T_1", "T_2"],
        '{"g": {"a": "T_1", "deep": {"b": "T_2"}}}': ["T_1"],
        '"T_1"': ["T_1"],
        '[7, "7", true, "true", null, ""]': ["7", "true", ""],
        '["{\\"a\\": \\"b\\"}", "R\\u00c9", "#x"]': ['{"a": "b"}', "RÉ", "#x"],
    }
    assert evaluate(parse_table_info, expected) == expected


def test_malformed_manifests_parse_to_empty_list(evaluate):
    # Synthetic manifests, deliberately malformed for this test.
    malformed = [
        None,
        "",
        "T_1",
        '{"a": "T_1"',
        '["a"] x',
        '["a"]]',
        '["a",]',
        "(,)",
        '"a", "b"',
    ]
    malformed += [
        '["a"], ["end"]]',
        '{"a": "b"}, {"": "end"}]',
        '[NaN, "a"]',
        "[('a')]",
        '["a\\q"]',
    ]
    assert evaluate(parse_table_info, malformed) == dict.fromkeys(malformed, [])


def test_manifest_parsing_matches_json_library(evaluate):
    rng = Random(5)

    def generate_document(depth):
        node_type = rng.choice("ssnlo" if depth else "sn")
        if node_type == "s":
            return "".join(rng.choices("ab_\"'\\{[,:#é\n ", k=rng.randint(0, 6)))
        if node_type == "n":
            return rng.choice([None, True, 12, -0.5])
        items = [generate_document(depth - 1) for _ in range(rng.randint(0, 4))]
        return (
            items
            if node_type == "l"
            else {f"k'{index}": item for index, item in enumerate(items)}
        )

    def get_values(value):
        return list(value.values()) if isinstance(value, dict) else [value]

    def extract_names(value):
        members = value if isinstance(value, list) else get_values(value)
        return [
            leaf
            for member in members
            for leaf in get_values(member)
            if isinstance(leaf, str)
        ]

    expected = {
        json.dumps(value): extract_names(value)
        for value in (generate_document(3) for _ in range(2000))
    }
    assert evaluate(parse_table_info, expected) == expected


def test_parses_large_manifest_without_truncation(evaluate):
    names = [f"T{index}_1" for index in range(20_000)] + ['\\"' * 50_000]
    assert evaluate(parse_table_info, [json.dumps(names)]) == {json.dumps(names): names}


def test_suffix_uses_first_suffixed_name_and_falls_back_to_raw_text(evaluate):
    expected = {
        '{"z": "T_20240202", "a": "T_20240101"}': "20240202",
        '["PLANS", "STAGE_", "T_V2"]': "V2",
        '["MEDICAL_EVENTS"]': "EVENTS",
        '["T\\u005f3"]': "3",
        "T_7": "7",
        '{"a":"T_1"': '1"',
        '["PLANS"]': None,
        "T_": None,
        None: None,
    }
    assert evaluate(first_suffix, expected) == expected
    assert evaluate(has_suffix, expected) == {
        text: bool(suffix) for text, suffix in expected.items()
    }
    assert evaluate(table_suffix, ["A_B_C", "_1", "A"]) == {
        "A_B_C": "C",
        "_1": "1",
        "A": None,
    }


def test_percentages_round_half_away_from_zero(spark):
    ratios = [
        (numerator, denominator)
        for denominator in (160, 800, 20_000, 3 * 10**14)
        for numerator in range(-99, 100)
    ]
    df = create_local_df(spark, ratios, "part bigint, whole bigint")
    for numerator, denominator, pct in df.select(
        "*", safe_pct("part", "whole")
    ).collect():
        basis_points = int(
            Fraction(10_000 * abs(numerator), denominator) + Fraction(1, 2)
        )
        assert pct == (basis_points if numerator > 0 else -basis_points) / 100


def test_percentage_is_null_for_zero_denominator_or_null_input(spark):
    df = create_local_df(
        spark, [(5, 0), (None, 5), (5, None)], "part bigint, whole bigint"
    )
    assert df.select(safe_pct("part", "whole")).dropna().isEmpty()


def test_parses_only_valid_finite_numbers(evaluate):
    expected = {" +1.50\t": 1.5, "1e1": 10.0, ".5": 0.5, "7.": 7.0}
    expected |= dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "3,5", "4.1%", "3d", "0x1"]
    )
    assert evaluate(lenient_number, expected) == expected


def test_two_decimals_rounds_without_floating_point_error(evaluate):
    expected = {
        "2.005": "2.01",
        "-2.675": "-2.68",
        "+1e1": "10.00",
        "1234567": "1234567.00",
    }
    expected |= {"2.00499999999999999999": "2.00", "1e40": f"{10**40}.00", "n/a": None}
    assert evaluate(two_decimals, expected) == expected


def test_parses_only_three_supported_date_formats(evaluate):
    valid_dates = [
        "2024-02-29",
        " 2024-02-29 08:15 ",
        "2024-02-29Tx",
        "20240229",
        "02/29/2024",
    ]
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "2024-2-9",
        "2024",
        "29/02/2024",
        "2024-02-291",
        "0000-01-01",
    ]
    expected = dict.fromkeys(valid_dates, date(2024, 2, 29)) | dict.fromkeys(
        invalid_dates
    )
    assert evaluate(lenient_date, expected) == expected


def test_trims_unicode_whitespace(evaluate):
    padded = "\N{NO-BREAK SPACE}\t a  b\N{IDEOGRAPHIC SPACE}\n"
    zero_width_text = "\N{ZERO WIDTH SPACE}a"
    assert evaluate(trimmed, [padded, zero_width_text]) == {
        padded: "a  b",
        zero_width_text: zero_width_text,
    }


def test_profile_names_are_normalized(evaluate):
    expected = {
        " KRD ": "krd",
        "Encounters+": "ht",
        "HOUNDSTOOTH": "ht",
        "Köper": "köper",
    }
    expected |= {" ": None, None: None}
    assert evaluate(normalize_profile, expected) == expected


def test_label_matching_distinguishes_non_inpatient_from_inpatient(evaluate):
    buckets = {
        "MAX NON_INPATIENT SERVICE_DATE LATEST": "NON_INPATIENT SERVICE DATE",
        "max inpatient date previous": "INPATIENT DATE",
        "service line date": "SERVICE LINE DATE",
        "referral day": None,
    }
    assert evaluate(freshness_bucket, buckets) == buckets
    tables = {
        "non_inpatient_x": "NON_INPATIENT_EVENTS",
        "medical_rx": "PHARMACY_EVENTS",
        "x": None,
    }
    assert evaluate(duplicate_column_table, tables) == tables
    sides = {"latest vs previous": "latest", "(PREVIOUS)": "previous", "current": None}
    assert evaluate(freshness_side, sides) == sides


def test_key_hash_distinguishes_null_positions(spark):
    keys = [("x", None), (None, "x"), (None, None), ("", "x")]
    keys_df = create_local_df(spark, keys, "a string, b string")
    assert keys_df.select(key_hash(["a", "b"])).distinct().count() == 4


def test_quoted_text_round_trips_through_sql_parser(spark):
    text = "it's \\ a ${spark.master} \" -- é\n"
    assert spark.range(1).select(expr(quote_text(text))).first()[0] == text
