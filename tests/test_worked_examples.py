"""Tests on small worked examples with known expected results."""

import math

import pytest

from tallyrisk.operators import distributions
from tallyrisk.operators.amounts import find_outliers
from tallyrisk.operators.feature_analysis import compute_correlations
from tallyrisk.operators.features import numeric_features, scoring_records
from tallyrisk.operators.flags import SUBSTRING_FLAGS, WHOLE_WORD_FLAGS
from tallyrisk.operators.training_sets import basic_training_set, training_set
from tallyrisk.schemas import LABELS, LEDGER
from tests.support import assert_same_rows, make_df, ledger_rows

# Five synthetic customers: customer ID -> (label, [(amount, description) for each transaction]).
STATEMENTS = {
    "CUST_0001": (
        0,
        [
            ("2500.00", "ACME LTD PAYROLL FEB"),
            ("-45.99", "TESCO 1234 LONDON"),
            ("-19.99", "NETFLIX.COM"),
        ],
    ),
    "CUST_0002": (1, [("1800.00", "ACME LTD PAYROLL FEB"), ("-650.00", "RENT FEB")]),
    "CUST_0003": (0, [("1200.00", "UPWORK PAYOUT"), ("-300.00", "AIRBNB HOST FEE")]),
    "CUST_0004": (1, [("900.00", "ACME LTD PAYROLL FEB"), ("-400.00", "RENT FEB")]),
    "CUST_0005": (0, [("6500.00", "BONUS PAYMENT")]),
}


@pytest.fixture(scope="module")
def sample(spark):
    transactions = [
        {"customer_id": customer, "amount": amount, "description": description}
        for customer, (_, lines) in STATEMENTS.items()
        for amount, description in lines
    ]
    labels = [
        (index, customer, label)
        for index, (customer, (label, _)) in enumerate(STATEMENTS.items())
    ]
    return make_df(spark, LEDGER, ledger_rows(*transactions)), make_df(
        spark, LABELS, labels
    )


def make_ledger_from_amounts(spark, amounts):
    return make_df(
        spark, LEDGER, ledger_rows(*({"amount": amount} for amount in amounts))
    )


def test_training_set_from_sample_data(sample):
    assert_same_rows(
        training_set(*sample),
        [
            (
                "CUST_0001",
                3,
                811.34,
                -65.98,
                2500.0,
                2434.02,
                0.0263814474210,
                1462.48023805,
                0,
                1,
                1,
                1,
                0,
                0,
            ),
            (
                "CUST_0002",
                2,
                575.0,
                -650.0,
                1800.0,
                1150.0,
                0.360910605219,
                1732.41161391,
                1,
                1,
                0,
                0,
                0,
                1,
            ),
            (
                "CUST_0003",
                2,
                450.0,
                -300.0,
                1200.0,
                900.0,
                0.249791840133,
                1060.66017178,
                0,
                1,
                0,
                0,
                0,
                0,
            ),
            (
                "CUST_0004",
                2,
                250.0,
                -400.0,
                900.0,
                500.0,
                0.443951165372,
                919.238815543,
                1,
                1,
                0,
                0,
                0,
                1,
            ),
            ("CUST_0005", 1, 6500.0, 0.0, 6500.0, 6500.0, 0.0, 0.0, 0, 0, 0, 0, 1, 0),
        ],
    )


def test_scoring_records_map_substring_flags_by_name(sample):
    records = {
        row.customer_id: tuple(row[1:])
        for row in scoring_records(training_set(*sample)).collect()
    }
    assert records["CUST_0001"] == (3.0, -65.98, 2500.0, 811.34, 0, 1, 1, 1, 0)
    assert records["CUST_0003"] == (2.0, -300.0, 1200.0, 450.0, 0, 0, 0, 1, 0)


def test_basic_training_set_from_sample_data(sample):
    rows = {row.customer_id: row for row in basic_training_set(*sample).collect()}
    assert rows["CUST_0001"].all_desc == "acme ltd payroll feb tesco london netflix com"
    assert rows["CUST_0003"].kw_payroll == 0


def test_histograms_from_sample_data(sample):
    training_df = training_set(*sample)
    assert_same_rows(
        distributions.count_histogram(training_df, "num_transactions"),
        [(1, 1.0, 5 / 3, 1), (2, 5 / 3, 7 / 3, 3), (3, 7 / 3, 3.0, 1)],
    )
    assert_same_rows(
        distributions.histogram(training_df, "avg_transaction_amount").filter(
            "customers > 0"
        ),
        [(1, 250.0, 562.5, 2), (2, 562.5, 875.0, 2), (20, 6187.5, 6500.0, 1)],
    )


def test_substring_and_whole_word_flags_on_edge_cases(spark):
    cases = {
        "CURRENT ACCOUNT": {"has_rent"},
        "PAY-ROLL": {"has_payroll"},
        "PAY ROLL": set(),
        "INSURER PAYOUT": {"has_payroll"},
        "rent4flat": {"has_rent", "kw_rent"},
        "\tCafé Bonus\n": {"has_bonus", "kw_bonus"},
        None: set(),
    }
    flagged_df = WHOLE_WORD_FLAGS.mark(
        SUBSTRING_FLAGS.mark(make_df(spark, "description string", zip(cases)))
    )
    assert {
        row[0]: {name for name in flagged_df.columns[1:] if row[name]}
        for row in flagged_df.collect()
    } == cases


@pytest.mark.parametrize(
    "amounts, expected",
    [
        (["-10", "-30"], (2, -20.0, -40.0, 0.0, -40.0, 40.0, math.sqrt(200))),
        (["0", "10"], (2, 5.0, 0.0, 10.0, 10.0, 0.0, math.sqrt(50))),
        (["oops", "10"], (2, 10.0, 0.0, 10.0, 10.0, 0.0, 0.0)),
        ([None, None], (2, None, 0.0, 0.0, 0.0, 0.0, 0.0)),
    ],
)
def test_numeric_features(spark, amounts, expected):
    assert_same_rows(
        numeric_features(make_ledger_from_amounts(spark, amounts)),
        [("CUST_1", *expected)],
    )


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    features = numeric_features(
        make_ledger_from_amounts(spark, ["0.10", "0.20", "-0.30"])
    ).first()
    assert (features.balance_change, features.avg_transaction_amount) == (0.0, 0.0)


@pytest.mark.parametrize(
    "amounts, outliers",
    [
        (["1"] * 10 + ["1000"], [1000.0]),
        (["-1"] * 10 + ["-1000"], [-1000.0]),
        (["1"] * 9 + ["1000"], []),
        (["1000"] * 10 + ["1"], []),
        (["0.10"] * 30 + ["-5"], []),
        (["10.10"] * 17 + ["7.10", "13.10"], []),
    ],
    ids=[
        "credit",
        "debit",
        "too few rows",
        "only outwards",
        "no spread",
        "exactly on the bound",
    ],
)
def test_outliers(spark, amounts, outliers):
    assert [
        row.amount_value
        for row in find_outliers(make_ledger_from_amounts(spark, amounts)).collect()
    ] == outliers


def test_constant_column_has_widened_histogram_range_and_empty_density(spark):
    df = make_df(spark, "x long", [(4,)] * 3)
    assert_same_rows(distributions.count_histogram(df, "x"), [(3, 4.0, 4.25, 3)])
    assert_same_rows(
        distributions.histogram(df, "x", bins=2), [(1, 3.5, 4.0, 0), (2, 4.0, 4.5, 3)]
    )
    assert distributions.density(df, "x").isEmpty()


def test_values_on_bin_edge_fall_in_upper_bin(spark):
    bins = distributions.histogram(
        make_df(spark, "x double", [(step / 20,) for step in range(21)]), "x"
    )
    assert [row.customers for row in bins.orderBy("bin_no").collect()] == [1] * 19 + [2]


def test_correlation_is_null_when_feature_is_constant_over_pairwise_complete_rows(
    spark,
):
    df = make_df(
        spark,
        "a double, b double, defaulted_within_90d int",
        [(1.0, 0.1, 0), (2.0, 0.1, 1), (None, 5.0, 1)],
    )
    assert_same_rows(
        compute_correlations(df, ["a", "b"]),
        [
            ("a", "b", 2, None),
            ("a", "defaulted_within_90d", 2, 1.0),
            ("b", "defaulted_within_90d", 3, 0.5),
        ],
    )
