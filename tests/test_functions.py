"""Tests comparing column expressions with Python reference implementations on random, nearly valid input."""

import random
import re
import sys
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from tallyrisk.functions import amounts, ids, numbers, probabilities, text, timestamps
from tests import odd_tables
from tests.support import make_df


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, f"place int, x {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("place", column_fn(F.col("x"))).collect())
    ]


def random_texts(fragments, count=5000, max_fragments=8) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def python_amount(amount: str | None) -> Decimal | None:
    if amount is None or not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", amount
    ):
        return None
    value = Decimal(amount)
    return (
        value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if value.copy_abs() < 10**13
        else None
    )


def test_amount_parsing_matches_python_decimal(spark):
    boundary_cases = [
        "9999999999999.99",
        "9999999999999.995",
        "-9999999999999.99999999",
        "10000000000000.00",
        "0.99999999999999999e13",
        "10000000000000.0000001",
        "0e99",
        "1e-999999999",
        "1e999999999",
        "0" * 60 + "1.5",
        "0.004" + "9" * 60,
        "1" + "0" * 60 + "e-58",
    ]
    texts = [
        *odd_tables.EDGE_CASE_AMOUNTS,
        *boundary_cases,
        *random_texts("0011559..-+eE "),
    ]
    assert evaluate(spark, amounts.amount_value, texts) == list(
        map(python_amount, texts)
    )


def test_pence_sums_are_exact_beyond_int64_range(spark):
    max_pence = 999_999_999_999_999
    pence = F.when(F.col("id") % 2 == 0, max_pence).otherwise(-max_pence)
    totals_df = spark.range(40_001).agg(
        amounts.sum_credits(pence), amounts.sum_debits(pence), amounts.sum_pence(pence)
    )
    assert tuple(totals_df.first()) == (
        20_001 * max_pence,
        -20_000 * max_pence,
        max_pence,
    )


def test_label_must_be_exactly_zero_or_one(spark):
    cases = {
        "1.0": 1,
        " 0 ": 0,
        "-0": 0,
        "10e-1": 1,
        "0.001e3": 1,
        "0e7": 0,
        "-1": None,
        "10": None,
        "1e-400": None,
        "1.00000000000000000001": None,
        "0.99999999999999999999": None,
        "true": None,
        "": None,
    }
    assert evaluate(spark, numbers.zero_or_one, cases) == list(cases.values())


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(text.WHITESPACE) == {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }


def test_text_cleaning_functions_match_python(spark):
    characters = "aZ9-éİK᠎​\U0001f600" * 3 + text.WHITESPACE
    texts = [*odd_tables.DESCRIPTIONS[1:], *random_texts(characters)]
    expected_deleted = [
        re.sub(r"[^a-z\s]", "", raw_text.lower()).strip() for raw_text in texts
    ]
    expected_spaced = [
        " ".join(re.findall("[a-z]+", raw_text.lower())) for raw_text in texts
    ]
    assert evaluate(spark, text.clean_deleted, [None, *texts]) == [
        None,
        *expected_deleted,
    ]
    assert evaluate(spark, text.clean_spaced, [None, *texts]) == ["", *expected_spaced]


def test_extracts_number_from_prefixed_id(spark):
    cases = {
        "T2": 2,
        "T002": 2,
        "T2x3": 2,
        "T000": 0,
        "T" + "0" * 30 + "7": 7,
        "T" + "9" * 18: 10**18 - 1,
        "T1" + "0" * 18: None,
        "t3": None,
        " T3": None,
        "T": None,
        "T-3": None,
        "T٣": None,
        "x\nT3": None,
    }
    assert evaluate(spark, lambda x: ids.id_number(x, "T"), cases) == list(
        cases.values()
    )


def test_parses_only_valid_iso_timestamps(spark):
    parsed = dict(
        zip(
            odd_tables.EDGE_CASE_TIMESTAMP_STRINGS,
            evaluate(
                spark, timestamps.iso_timestamp, odd_tables.EDGE_CASE_TIMESTAMP_STRINGS
            ),
        )
    )
    assert {
        raw_text: timestamp for raw_text, timestamp in parsed.items() if timestamp
    } == {
        "2024-05-03": datetime(2024, 5, 3),
        "2024-05-03 07:22:49": datetime(2024, 5, 3, 7, 22, 49),
        "2024-03-31T01:30:00.123456": datetime(2024, 3, 31, 1, 30, 0, 123456),
    }


def test_calendar_arithmetic_ignores_session_time_zone_dst_gap(spark):
    def evaluate_in_dst_gap(column_fn):
        return evaluate(
            spark, column_fn, [datetime(2024, 3, 31, 1, 30, 0, 1)], "timestamp_ntz"
        )[0]

    assert evaluate_in_dst_gap(timestamps.hour_start) == datetime(2024, 3, 31, 1)
    assert evaluate_in_dst_gap(timestamps.week_start) == date(2024, 3, 25)
    assert evaluate_in_dst_gap(timestamps.epoch_micros) == 1_711_848_600_000_001


def test_probability_rounding_matches_numpy(spark):
    values = [
        0.03125,
        0.00015,
        0.49996,
        0.00025,
        *np.random.default_rng(0).random(500).round(5).tolist(),
    ]
    assert (
        evaluate(spark, probabilities.rounded_probability, values, "double")
        == np.round(values, 4).tolist()
    )


def test_probability_bands_include_lower_bound(spark):
    assert evaluate(
        spark, probabilities.band_of, [0.0, 0.0999, 0.1, 0.95, 1.0], "double"
    ) == [1, 1, 2, 10, 10]
