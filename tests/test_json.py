"""Tests for strict JSON parsing and canonicalization."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull, lit

from shipseal import schemas
from shipseal.functions import deep_json, strict_json
from shipseal.functions.canonical import canonicalize_json_text, canonical_object
from shipseal.operators import requests
from shipseal.plans import deliveries, gateway, ledgers, steps
from tests import brute_force
from tests.support import Dataset, assert_same_rows, body, make_df

TEXT_SCHEMA = schemas.columns(text=schemas.STRING)
STRINGS = st.text(st.characters(exclude_categories=()), max_size=6)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | STRINGS,
    lambda values: st.lists(values, max_size=4)
    | st.dictionaries(STRINGS, values, max_size=4),
)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            '{"b": 1.0, "a": {"9": 1e3, "10": [2, 1], "z": null}}',
            '{"a":{"10":[2,1],"9":1000,"z":null},"b":1}',
        ),
        (
            "[-0.0, 1e999, 1E21, 1e20, 1e-6, 1e-7]",
            "[0,null,1e+21,100000000000000000000,0.000001,1e-7]",
        ),
        (
            "[9007199254740993, 295147905179352825856, 5e-324]",
            "[9007199254740992,295147905179352830000,5e-324]",
        ),
        (
            '{"\\uff5e":1,"\\ud83d\\udef0":2,"a":0,"a":[]}',
            '{"a":[],"\U0001f6f0":2,"\uff5e":1}',
        ),
        ('"\\u00e9\\/\\u001F\\u000a\\uD800\\u007f"', '"é/\\u001f\\n\\ud800\x7f"'),
        ("[" * 990 + " " + "]" * 990, "[" * 990 + "]" * 990),
    ],
    ids=["layout", "notation", "precision", "names", "escapes", "depth"],
)
def test_canonical_form(text, expected):
    assert canonicalize_json_text(text) == expected


@settings(database=None, deadline=None, max_examples=300)
@given(JSON_VALUES)
def test_canonicalization_matches_reference_and_is_idempotent(value):
    text = json.dumps(value, indent=1)
    canonical_text = canonicalize_json_text(text)
    assert canonical_text == brute_force.canonical(brute_force.parse_json(text))
    assert canonicalize_json_text(canonical_text) == canonical_text


def test_objects_built_in_the_jvm_are_canonical(spark):
    texts = [chr(code) for code in range(0xA1)] + [
        "\\u001B",
        "\\\x1b",
        "\\\\u001F\x1f",
        "\u2028\ufffe\U0001f6f0",
        "",
    ]
    texts += ["\\u005c", "\\\\u005C"]
    canonical_df = make_df(spark, [(text,) for text in texts], TEXT_SCHEMA).select(
        canonical_object(z=lit(1), a=col("text"))
    )
    assert_same_rows(
        canonical_df,
        [(brute_force.canonical({"z": 1.0, "a": text}),) for text in texts],
    )


def test_strict_parser_matches_reference_on_fuzzed_input(spark):
    # The mutations are synthetic, generated for this test.
    rng, texts = random.Random(2), set()
    for _ in range(8000):
        chars = list(
            '{"a":[1,-2.5e3,true,null],"b":{"c":"x\\u00e9\\\\"},"a":"\\ud83d\\udef0"} '
        )
        for _ in range(rng.randrange(1, 3)):
            chars[rng.randrange(len(chars))] = rng.choice(
                ["", *"{}[],:\"\\'/ \t\n\x0c\0\xa0-+.0eEuN#"]
            )
        texts.add("".join(chars))
    parsed_df = strict_json.with_parsed_json(
        make_df(spark, [(text,) for text in texts], TEXT_SCHEMA), "json", col("text")
    )
    expected = [
        (text, brute_force.parse_json(text) is not brute_force.INVALID_JSON)
        for text in texts
    ]
    assert_same_rows(parsed_df.select("text", isnotnull("json")), expected)


def test_large_and_deep_descriptors_are_canonicalized_without_truncation(spark):
    wide_array = json.dumps(
        [{f"k{n}": n} for n in range(40_000)], separators=(",", ":")
    )
    descriptors = [wide_array, "[" * 990 + "]" * 990]
    rows = [
        (seq, None, None, body("?", "s", "t").replace('"?"', text))
        for seq, text in enumerate(descriptors)
    ]
    valid_df = requests.get_valid_requests(make_df(spark, rows, schemas.SUBMISSIONS))
    assert_same_rows(valid_df.select("seq", "payload"), enumerate(descriptors))


def test_detects_syntax_errors_in_deeply_nested_json():
    def is_valid_when_nested(text):
        try:
            return (
                deep_json.loads('{"a":[' * 10_000 + text + "]}" * 10_000, float)
                is not None
            )
        except ValueError:
            return False

    assert all(map(is_valid_when_nested, ["", '"]\\"["', "[],{}", ' {"a" : [1e5] } ']))
    assert not any(
        map(
            is_valid_when_nested,
            [
                "[",
                "]",
                "[}",
                "[][]",
                "[],",
                "NaN",
                "[],NaN",
                "-[]",
                "{[]:1}",
                '"',
                "[1]2",
            ],
        )
    )


def test_handles_json_exceeding_spark_parser_limits(spark, keyring, tmp_path):
    deep_array = "[" * 2000 + "]" * 2000
    deep_object = '{"a":' * 100_000 + "1" + "}" * 100_000
    long_key_object = f'{{"{"n" * 50_001}":1}}'
    canonical_forms = {
        deep_array: deep_array,
        deep_object: deep_object,
        long_key_object: long_key_object,
        "1" * 5000: "null",
        "0.5" + "0" * 1001: "0.5",
    }
    receipt = (
        '{"publication_id":"p","request_token":"t","status":"PUBLISHED","more":%s}'
    )
    descriptor = '{"artifact_count":1,"bundle_id":"B","total_bytes":2,"more":%s}'
    bodies = [
        body("?", keyring.sign(canonical_forms[text]), f"t{seq}").replace('"?"', text)
        for seq, text in enumerate(canonical_forms)
    ]
    dataset = Dataset.of(
        spark,
        tmp_path,
        signing_keys=[keyring.key_row("current", "current")],
        submissions=[
            (seq, None, None, text)
            for seq, text in enumerate([*bodies, bodies[0][:-1]])
        ],
        delivery_log=[
            (i, None, "B", "t", "k", "d", 200, receipt % text)
            for i, text in enumerate(canonical_forms)
        ],
        ledger_files=[
            (str(i), f'{{"publications":{{"p":{receipt % text}}}}}')
            for i, text in enumerate(canonical_forms)
        ],
        gateway_ledger=[
            (f"old{i}", f"p{i}", "PUBLISHED", descriptor % text)
            for i, text in enumerate(canonical_forms)
        ],
    )
    assert [
        row.payload for row in sorted(dataset.run(gateway.canonical_payloads))
    ] == list(canonical_forms.values())
    assert [row.outcome for row in sorted(dataset.run(gateway.admit_submissions))] == [
        "ACCEPTED"
    ] * 5 + ["MALFORMED_JSON"]
    assert [row.verdict for row in dataset.run(deliveries.validate_responses)] == [
        "OK"
    ] * 5
    assert [row.request_token for row in dataset.run(ledgers.ledger_import)] == [
        "t"
    ] * 5
    assert [row.verdict for row in dataset.run(ledgers.ledger_descriptor_audit)] == [
        "NOT_PUBLISHABLE"
    ] * 5


def test_invalid_utf8_body_does_not_fail_job(spark):
    invalid_utf8_body = body(["?"], "s", "t").encode().replace(b"?", b"\xff")
    valid_df = requests.get_valid_requests(
        spark.range(1).select(lit(invalid_utf8_body).cast("string").alias("body"))
    )
    assert valid_df.first().payload == '["\N{REPLACEMENT CHARACTER}"]'


def test_canonical_descriptors(awkward):
    rows = awkward.run(steps.canonical_descriptors)
    assert len(rows) == len(awkward.rows("gateway_ledger"))
    for row in rows:
        value = brute_force.parse_json(row.descriptor)
        assert row.canonical == (
            None if value is brute_force.INVALID_JSON else brute_force.canonical(value)
        )
