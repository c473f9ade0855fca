"""Tests for each report on small synthetic edge cases, against hand-computed expected values."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from tallyrisk.plans.catalog import named_queries
from tallyrisk.schemas import MODEL_NUMERIC_INPUTS, SERVICE_LOG
from tests.support import assert_same_rows, ledger_rows, write_data_folder

MONDAY = date(2024, 1, 1)
NEXT_MONDAY = date(2024, 1, 8)
RULES = [
    (1, "home", "RENT", True),
    (2, "home", "flat!", False),
    (3, "bets", "bet", False),
    (4, "none", "?", False),
]


def at(**offset) -> datetime:
    return datetime(2024, 1, 1) + timedelta(**offset)


def ledger(*rows: tuple) -> list[tuple]:
    """Build ledger rows from (customer_id, amount, description, txn_timestamp) tuples; trailing fields are optional."""
    return ledger_rows(
        *(
            dict(zip(("customer_id", "amount", "description", "txn_timestamp"), row))
            for row in rows
        )
    )


def calls(*rows: dict) -> list[tuple]:
    """Build service log rows from field overrides, duplicating every call."""
    defaults = dict.fromkeys(SERVICE_LOG.names) | {
        "called_at": at(),
        "replica_name": "r",
        "route": "/predict",
    }
    return [
        tuple((defaults | {"call_id": n, "model_name": "m"} | row).values())
        for n, row in enumerate(rows, 1)
    ] * 2


def labels(**labels_by_customer: int) -> list[tuple]:
    return [(index, *pair) for index, pair in enumerate(labels_by_customer.items())]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: named_queries()[name](
        spark, write_data_folder(tmp_path / name, **tables)
    )


@pytest.mark.parametrize("tested_directly", [400, 0])
def test_category_spend_and_unmatched_spend(report, monkeypatch, tested_directly):
    monkeypatch.setattr(
        "tallyrisk.operators.categories.RULES_TESTED_DIRECTLY", tested_directly
    )
    rows = [
        ("A", "-5", "Rent/flat"),
        ("A", "2", "ALPHABET inflated"),
        ("A", "?", "rent"),
        ("A", "-3", "CURRENT"),
    ]
    rows += [
        ("B", "-1", "current!"),
        (None, "-4", None),
        ("B", "9", "gift"),
        ("B", "-2", "x bet " * 5000),
    ]
    tables = {"bank_transactions": ledger(*rows), "keyword_rules": RULES}
    expected_spend = [
        ("A", "home", 3, -5.0, 2.0),
        ("A", "bets", 1, 0.0, 2.0),
        ("B", "bets", 1, -2.0, 0.0),
    ]
    assert_same_rows(report("category_spend", **tables), expected_spend)
    assert_same_rows(
        report("unmatched_spend_top", **tables),
        [(1, "", -4.0, 1, 0), (2, "current", -4.0, 2, 2)],
    )


def test_keyword_trigger_words(report):
    rows = ledger(
        ("A", None, "RENT rent current"),
        ("A", None, "re-nt"),
        ("B", None, "Current"),
        (None, None, "rent"),
    )
    expected = [("has_rent", "rent", 2, 1, 0), ("has_rent", "current", 2, 2, 1)]
    assert_same_rows(report("keyword_trigger_words", bank_transactions=rows), expected)


def test_word_default_rates(report):
    rows = ledger(
        ("A", None, "bet BET-tea"),
        ("B", None, "tea"),
        ("C",),
        ("D",),
        ("E", None, "bet"),
    )
    result = report(
        "word_default_rates",
        bank_transactions=rows,
        default_labels=labels(A=1, B=0, C=0, D=0, E=-1),
    )
    assert_same_rows(result, [("bet", 1, 1, 1.0, 4.0), ("tea", 2, 1, 0.5, 2.0)])


def test_monthly_features_split_at_month_boundary(report):
    rows = ledger(
        ("A", "-4", None, at(days=31)),
        ("A", "10", None, at(days=31, microseconds=-1)),
        ("A", "7"),
    )
    assert_same_rows(
        report("monthly_customer_features", bank_transactions=rows),
        [
            ("A", MONDAY, 1, 0.0, 10.0, 10.0, 10.0, 10.0),
            ("A", date(2024, 2, 1), 1, -4.0, 0.0, -4.0, -4.0, 6.0),
        ],
    )


def test_rolling_window_includes_day_30_and_excludes_day_31(report):
    rows = ledger(
        ("A", "1", "rent", at()),
        ("A", "10", None, at(days=29, hours=23)),
        ("A", "100", None, at(days=30)),
    )
    result = report("rolling_customer_features", bank_transactions=rows).select(
        "as_of_date", "total_credit", "kw_rent"
    )
    assert_same_rows(
        result,
        [(MONDAY, 1.0, 1), (date(2024, 1, 30), 11.0, 1), (date(2024, 1, 31), 110.0, 0)],
    )


def test_point_in_time_features_exclude_transaction_at_call_timestamp(report):
    log = calls(
        {"customer_id": "A"}, {"customer_id": "A", "called_at": at(microseconds=1)}
    )
    result = report(
        "features_at_scoring_time",
        bank_transactions=ledger(("A", "-2", "rent", at())),
        service_log=log,
    )
    assert_same_rows(
        result.select("call_id", "txn_count", "avg_amount", "kw_rent"),
        [(1, 0, None, 0), (2, 1, -2.0, 1)],
    )


def test_lateness_is_rounded_up_to_hours(report):
    times = [at(hours=5), at(hours=4), None, at(hours=4, microseconds=-1), at(hours=5)]
    result = report(
        "late_arrival_profile",
        bank_transactions=ledger(*(("A", None, None, time) for time in times)),
    )
    assert_same_rows(result, [(0, 2, 0.5), (1, 1, 0.75), (2, 1, 1.0)])


def test_daily_quality_trend(report):
    wrong_sign = {
        "transaction_id": "T",
        "txn_timestamp": at(),
        "amount": "1",
        "txn_type": "DEBIT",
        "description": "",
    }
    rows = ledger_rows(
        wrong_sign,
        wrong_sign,
        wrong_sign | {"txn_type": "debit "},
        {"customer_id": None},
    )
    expected = [(MONDAY, 3, 0, 0, 0, 0, 2, 1), (None, 1, 0, 1, 1, 1, 0, 0)]
    assert_same_rows(report("daily_quality_trend", bank_transactions=rows), expected)


def test_recurring_payments_require_stable_amounts_in_consecutive_months(report):
    payments = {
        "rent": {0: "-100", 31: "-110", 60: "-105"},
        "gym": {0: "-9", 31: "-9", 91: "-9"},
    }
    payments["power"] = {0: "-100", 31: "-110.01", 60: "-100"}
    rows = ledger(
        *(
            ("A", amount, desc, at(days=day))
            for desc, txns in payments.items()
            for day, amount in txns.items()
        )
    )
    assert_same_rows(
        report("recurring_payments", bank_transactions=rows),
        [("A", "rent", "debit", MONDAY, 3, -105.0)],
    )


def test_tied_customers_share_a_decile(report):
    tables = {
        "bank_transactions": ledger(*zip("ABCD", "1119")),
        "default_labels": labels(A=1, B=0, C=0, D=1),
    }
    result = (
        report("default_rate_by_decile", **tables)
        .filter("feature = 'total_credit'")
        .drop("feature")
    )
    assert_same_rows(result, [(1, 1.0, 1.0, 3, 1, 1 / 3), (8, 9.0, 9.0, 1, 1, 1.0)])


def test_feature_drift_with_identical_bin_edges_uses_only_outer_bins(report):
    payloads = (
        json.dumps(dict.fromkeys(MODEL_NUMERIC_INPUTS, value)) for value in (5, 6)
    )
    requests = [
        (week, at(weeks=week), "app", payload) for week, payload in enumerate(payloads)
    ]
    tables = {
        "bank_transactions": ledger(("A", "5")),
        "default_labels": labels(A=0),
        "scoring_requests": requests,
    }
    result = (
        report("feature_drift", **tables)
        .filter("feature = 'total_credit'")
        .drop("feature")
    )
    assert_same_rows(result, [(MONDAY, 1, 0.0), (NEXT_MONDAY, 1, 2 / 11 * math.log(2))])


def test_score_drift_across_bin_edge(report):
    log = calls(
        {"probability": 0.0999},
        {"probability": 0.1, "called_at": at(weeks=1)},
        {"probability": math.nan},
    )
    expected = [
        ("m", MONDAY, 1, 0.0999, 0.0),
        ("m", NEXT_MONDAY, 1, 0.1, 2 / 11 * math.log(2)),
    ]
    assert_same_rows(report("score_drift", service_log=log), expected)


def test_served_prediction_metrics(report):
    responses = [
        ("A", 0.57, 1),
        ("A", 1.0, 0),
        ("B", 0.5, 1),
        ("B", 0.1, 0),
        ("B", 1.5, 0),
        ("unlabelled", 0.2, 7),
    ]
    log = calls(
        *(
            dict(zip(("customer_id", "probability", "prediction"), response))
            for response in responses
        )
    )
    tables = {"service_log": log, "default_labels": [*labels(A=1, B=0), (9, "A", 0)]}
    assert_same_rows(
        report("prediction_accuracy", **tables),
        [("m", MONDAY, 1, 1, 1, 2, 0.6, 0.5, 0.5)],
    )
    assert_same_rows(
        report("served_answer_faults", **tables), [("m", MONDAY, 6, 1, 1, 1)]
    )
    expected_bins = [
        ("m", 2, 1, 0, 0.1, 0.0),
        ("m", 6, 2, 1, 0.535, 0.5),
        ("m", 10, 1, 1, 1.0, 1.0),
    ]
    assert_same_rows(report("calibration_table", **tables), expected_bins)
    sweep_df = (
        report("threshold_sweep", **tables)
        .filter("threshold_pct IN (0, 57, 58, 100)")
        .drop("model_name")
    )
    assert_same_rows(
        sweep_df,
        [(0, 2, 2, 0, 0), (57, 2, 0, 0, 2), (58, 1, 0, 1, 2), (100, 1, 0, 1, 2)],
    )


def test_score_reasons(report):
    model = (1, 0.0, 0.5, -0.1, 0.0, 0.0, 3.0, 0.0, 0.0, 0.0, 0.0)
    rows = ledger(("A", "-20", "rent"), ("B", "0"), ("B", "0"), ("B", "0"))
    expected = [
        ("A", 1, "kw_rent", 1.5),
        ("A", 2, "total_debit", 1.0),
        ("B", 1, "txn_count", 0.5),
    ]
    assert_same_rows(
        report("score_reasons", bank_transactions=rows, risk_models=[model]), expected
    )


def test_hourly_latency(report):
    responses = [(200, 0), (422, 100), (500, -1), (None, None)]
    log = calls(
        *({"status_code": status, "latency_ms": ms} for status, ms in responses),
        {"route": "/health"}
    )
    assert_same_rows(
        report("service_latency_throughput", service_log=log),
        [(at(), 4, 1, 1, 1, 50.0, 95.0, 99.0, 100)],
    )


def test_resolved_and_ongoing_outages(report):
    responses = [
        (503, "/predict"),
        (200, "/health"),
        (None, "/predict"),
        (500, "/predict"),
        (422, "/predict"),
    ]
    timeline = enumerate([*responses, (500, "/predict")])
    log = calls(
        *(
            {"status_code": status, "route": route, "called_at": at(days=n)}
            for n, (status, route) in timeline
        )
    )
    expected = [
        (1, "r", at(), at(days=3), at(days=4), 2),
        (6, "r", at(days=5), at(days=5), None, 1),
    ]
    assert_same_rows(report("service_outages", service_log=log), expected)


def test_back_to_back_calls_are_not_concurrent(report):
    later = {"called_at": at(milliseconds=100)}
    log = calls(
        {"latency_ms": 100},
        later | {"latency_ms": 10},
        later | {"latency_ms": 30},
        later | {"latency_ms": 0},
    )
    assert_same_rows(
        report("service_concurrency", service_log=log),
        [("r", 1, 1, 100.0, 1), ("r", 2, 2, 20.0, 0)],
    )
