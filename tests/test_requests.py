"""Tests for request validation against Python's JSON parser. The malformed payloads are synthetic."""

import json
import math
import random
import re

from tallyrisk.operators.requests import EXPECTED_FIELDS, rejected, validate_payloads
from tallyrisk.schemas import MODEL_FLAG_INPUTS, MODEL_INPUTS, REQUESTS
from tests import odd_tables
from tests.support import make_df

NUMERIC_FIELDS_JSON = (
    '"txn_count": 3, "total_debit": -65.98, "total_credit": 2500, "avg_amount": 811.34'
)


def reference_parse_number(value) -> float | None:
    if isinstance(value, str):
        parseable = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
        )
    else:
        parseable = isinstance(value, (bool, float))
    return float(value) if parseable and math.isfinite(float(value)) else None


def reference_validate(payload: str | None) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        fields = json.loads(payload, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        fields = None
    if not isinstance(fields, dict):
        return (["payload"], *[None] * len(EXPECTED_FIELDS))
    values = {
        "customer_id": (
            fields["customer_id"]
            if isinstance(fields.get("customer_id"), str)
            else None
        )
    }
    for name in MODEL_INPUTS:
        number = reference_parse_number(
            fields.get(name, 0.0 if name in MODEL_FLAG_INPUTS else None)
        )
        values[name] = (
            None
            if name in MODEL_FLAG_INPUTS
            and number is not None
            and not number.is_integer()
            else number
        )
    return (
        sorted(name for name, value in values.items() if value is None),
        *values.values(),
    )


def validated(spark, payloads):
    return validate_payloads(
        make_df(
            spark,
            REQUESTS,
            [(index, None, None, payload) for index, payload in enumerate(payloads)],
        )
    )


def assert_matches_reference(spark, payloads):
    rows = (
        validated(spark, payloads)
        .select("payload", "bad_fields", *EXPECTED_FIELDS)
        .collect()
    )
    assert len(rows) == len(payloads)
    for payload, *actual in rows:
        assert tuple(actual) == reference_validate(payload), payload


def test_payload_must_be_a_single_valid_json_object(spark):
    valid = f'{{"customer_id": "C", {NUMERIC_FIELDS_JSON}}}'
    suffixes = [
        "",
        " \n",
        "x",
        ",",
        "}",
        "]",
        "]}",
        valid,
        "," + valid,
        ',{"end":0}',
        ',{"end":0}]}',
        '],"x":[1',
        '"',
        "//",
    ]
    prefixes = ["\n ", "\ufeff", "[", "null,", "/**/", "\xa0"]
    payloads = [
        *odd_tables.EDGE_CASE_PAYLOADS,
        *(valid + s for s in suffixes),
        *(p + valid for p in prefixes),
    ]
    assert_matches_reference(spark, payloads)


def test_valid_json_edge_cases_match_reference(spark):
    extras = [
        '"txn_count": 1e999',
        '"txn_count": -1e999',
        '"txn_count": 1e-999',
        '"txn_count": 1' + "0" * 400,
        '"kw_rent": 123456789012345678901234567890',
        '"avg_amount": 0.1234567890123456789012345678901234567890',
        r'"\u0074xn_count": 9',
        r'"customer_id": "a\\"',
        r'"customer_id": "\ud83d\ude00\"~"',
        '"customer_id": 1e999',
        '"note": "' + r"\"" * 50_000 + '"',
        '"note": ' + "[" * 200 + "]" * 200,
        '"corrupt": 1',
        '"items": 1',
    ]
    assert_matches_reference(
        spark,
        [f'{{"customer_id": "C", {NUMERIC_FIELDS_JSON}, {extra}}}' for extra in extras],
    )


def test_fuzzed_payloads_match_reference(spark):
    rng = random.Random(0)

    def mutate(payload: str) -> str:
        for _ in range(rng.choice([0, 1, 1, 2])):
            index = rng.randrange(len(payload) + 1)
            noise = rng.choice(["", *'""\\,:{}[]\' \n\t0.e-+\x00é'])
            payload = payload[:index] + noise + payload[index + rng.randint(0, 1) :]
        return payload

    assert_matches_reference(
        spark, [mutate(odd_tables.payload(rng)) for _ in range(8000)]
    )


def test_keyed_and_unkeyed_schemas_validate_only_their_own_fields(spark):
    requests_df = validated(
        spark,
        [f"{{{NUMERIC_FIELDS_JSON}}}", f'{{{NUMERIC_FIELDS_JSON}, "kw_rent": null}}'],
    )

    def get_bad_fields(keyed):
        return dict(
            rejected(requests_df, keyed).select("request_id", "bad_fields").collect()
        )

    assert get_bad_fields(keyed=True) == {
        0: ["customer_id"],
        1: ["customer_id", "kw_rent"],
    }
    assert get_bad_fields(keyed=False) == {1: ["kw_rent"]}


def test_unknown_fields_exceeding_parser_limits_are_ignored(spark):
    # These synthetic payloads exceed JSON parser limits on nesting depth, number length and field name length.
    known = '"customer_id": "null", "txn_count": 1, "total_debit": "-2", "total_credit": 3, "avg_amount": 1'
    oversized = [
        '"x": ' + '[{"y":' * 600 + "null" + "}]" * 600,
        '"x": ' + "7" * 1200,
        '"' + "n" * 60_000 + '": 1',
    ]
    suffixes = {
        "}": [],
        ', "kw_rent": null}': ["kw_rent"],
        ', "txn_count": []}': ["txn_count"],
        "} {}": ["payload"],
    }
    expected = {
        f"{{{field}, {known}{suffix}": errors
        for field in oversized
        for suffix, errors in suffixes.items()
    }
    expected[f"{{{oversized[0].replace('null', 'nul')}, {known}}}"] = ["payload"]
    results = validate_payloads(
        make_df(spark, "payload string", zip(expected))
    ).collect()
    assert [row.bad_fields for row in results] == list(expected.values())
    assert {
        (row.customer_id, row.total_debit, row.kw_rent)
        for row in results
        if row.valid_keyed
    } == {("null", -2, 0)}
