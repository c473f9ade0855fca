"""Tests for batch job side outputs and failure handling."""

import csv
import json
import logging
from pathlib import Path

import pytest

from tallyrisk.cli import COMMANDS, main
from tallyrisk.jobs import cleansing, maintenance, scoring, training_sets
from tallyrisk.models.logistic import ModelUnavailableError
from tallyrisk.plans import (
    amounts_sql,
    audit_sql,
    exploration_sql,
    steps_sql,
    training_sets_sql,
)
from tallyrisk.plans.data_folder import (
    LABEL_LINES,
    LABELS,
    LEDGER,
    LEDGER_LINES,
    MODELS,
    REQUESTS,
)
from tallyrisk.schemas import FEATURES
from tallyrisk.sources.filesystem import MissingInputError
from tallyrisk.streaming import customers, service
from tests import odd_tables
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb


def read_csv_records(directory: Path) -> list[dict]:
    records = []
    for part in sorted(directory.glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_json_records(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in directory.glob("part-*.json")
        for line in part.read_bytes().splitlines()
    ]


def test_build_training_set_writes_sorted_csv_audit_and_plot_data(
    spark, odd_dir, tmp_path, caplog, many_partitions
):
    with caplog.at_level(logging.INFO, logger="tallyrisk"):
        result = training_sets.build_training_set(
            spark, LEDGER.path(odd_dir), LABELS.path(odd_dir), str(tmp_path)
        )

    records = read_csv_records(tmp_path / "training_set")
    assert list(records[0]) == ["customer_id", *FEATURES, "defaulted_within_90d"]
    assert [record["customer_id"] for record in records] == sorted(
        row.customer_id for row in result.collect()
    )
    outputs = {
        "quality_report": audit_sql.QUALITY_REPORT,
        "outlier_preview": amounts_sql.OUTLIER_PREVIEW,
        "plots/txn_count_histogram": exploration_sql.TXN_COUNT_HISTOGRAM,
        "plots/avg_amount_histogram": exploration_sql.AVG_AMOUNT_HISTOGRAM,
        "plots/avg_amount_density": exploration_sql.AVG_AMOUNT_DENSITY,
        "plots/credit_debit_by_label": exploration_sql.CREDIT_DEBIT_BY_LABEL,
    }
    for name, sql in outputs.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), sql, odd_dir)
    for message in (
        "repeat a key",
        "numbers are missing",
        "unusually large",
        "First outliers",
        "Start of the",
    ):
        assert message in caplog.text


@pytest.mark.parametrize(
    "job",
    [
        training_sets.build_training_set,
        training_sets.build_training_set_from_deliveries,
        training_sets.build_basic_training_set,
        maintenance.refresh_feature_store,
    ],
)
def test_missing_input_fails_before_writing_output(spark, odd_dir, tmp_path, job):
    with pytest.raises(MissingInputError):
        job(
            spark,
            LEDGER.path(odd_dir),
            str(tmp_path / "absent"),
            str(tmp_path / "output"),
        )
    assert not any(tmp_path.iterdir())


def test_missing_model_logs_in_keyed_services_and_raises_in_others(
    spark, odd_dir, tmp_path, caplog
):
    requests = REQUESTS.path(odd_dir)
    ledger = LEDGER.path(odd_dir)
    model, output, checkpoint = (
        str(tmp_path / name) for name in ("absent", "output", "progress")
    )
    assert scoring.score_keyed_requests(spark, requests, model, output).isEmpty()
    assert service.stream_answers(spark, requests, model, output, checkpoint) is None
    assert caplog.text.count("no saved model") == 2
    for run_job in (
        lambda: scoring.score_unkeyed_requests(spark, requests, model, output),
        lambda: scoring.score_customers(spark, ledger, model, output),
        lambda: customers.stream_customer_scores(
            spark, ledger, model, output, checkpoint
        ),
    ):
        with pytest.raises(ModelUnavailableError):
            run_job()
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_keyed_requests,
        scoring.score_unkeyed_requests,
        scoring.score_with_estimator,
    ],
)
def test_every_request_is_scored_or_rejected_exactly_once(
    spark, odd_dir, tmp_path, job
):
    job(spark, REQUESTS.path(odd_dir), MODELS.path(odd_dir), str(tmp_path))
    responses = read_json_records(tmp_path / "answers")
    rejects = read_json_records(tmp_path / "rejects")
    request_ids = {
        row[0] for row in odd_tables.generate_all_tables()["scoring_requests"]
    }
    assert sorted(record["request_id"] for record in responses + rejects) == sorted(
        request_ids
    )
    assert all(record["bad_fields"] for record in rejects)


def test_customers_without_parseable_amount_are_rejected(spark, odd_dir, tmp_path):
    scoring.score_customers(
        spark, LEDGER.path(odd_dir), MODELS.path(odd_dir), str(tmp_path)
    )
    rejects_df = spark.read.parquet(str(tmp_path / "rejects")).select("customer_id")
    unscorable_sql = f"SELECT customer_id FROM ({steps_sql.AVG_AMOUNT}) WHERE avg_transaction_amount IS NULL"
    assert_matches_sql(rejects_df, unscorable_sql, odd_dir)


def test_ingestion_line_counts_reconcile_per_file(spark, odd_dir, tmp_path):
    cleansing.ingest_ledger(spark, LEDGER_LINES.path(odd_dir), str(tmp_path))
    reconciliation_df = spark.read.parquet(str(tmp_path / "account"))
    assert_same_rows(
        reconciliation_df.selectExpr(
            "file_name", "skipped_lines + quarantined_lines + accepted_lines"
        ),
        LEDGER_LINES.read(spark, odd_dir).groupBy("file_name").count(),
    )


def test_every_label_row_is_used_or_quarantined(spark, odd_dir, tmp_path):
    cleansed = cleansing.cleanse_labels(
        spark, LABELS.path(odd_dir), str(tmp_path)
    ).collect()
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert (
        sum(row.label_rows for row in cleansed) + len(quarantined)
        == LABELS.read(spark, odd_dir).count()
    )
    expected_reasons = {
        "no_customer_id",
        "no_label",
        "label_not_0_or_1",
        "contradicting_labels",
    }
    assert {row.reason for row in quarantined} == expected_reasons


def test_deduplication_is_idempotent(spark, odd_dir, tmp_path):
    first_df = cleansing.dedupe_ledger(
        spark, LEDGER.path(odd_dir), str(tmp_path / "once")
    )
    second_df = cleansing.dedupe_ledger(
        spark, str(tmp_path / "once" / "cleansed_ledger"), str(tmp_path / "twice")
    )
    assert_same_rows(second_df.drop("copies"), first_df.drop("copies"))


def test_retention_is_lossless_and_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        maintenance.retain_recent_ledger(
            spark, LEDGER.path(odd_dir), str(tmp_path)
        ).collect()
        for _ in range(2)
    )
    assert_same_rows(second, first)
    orphan_count = spark.read.parquet(str(tmp_path / "rows_without_customer")).count()
    assert (
        sum(row.kept_rows + row.archived_rows for row in first) + orphan_count
        == LEDGER.read(spark, odd_dir).count()
    )


def test_incremental_retention_matches_single_run(spark, small_dir, tmp_path):
    def run_retention(ledger_path, name, **options):
        return maintenance.retain_recent_ledger(
            spark, str(ledger_path), str(tmp_path / name), **options
        )

    run_retention(LEDGER.path(small_dir), "first", days=60)
    totals_path = str(tmp_path / "first" / "archived_totals")
    second_df = run_retention(
        tmp_path / "first" / "kept_transactions",
        "second",
        days=20,
        earlier_totals=totals_path,
    )
    assert_same_rows(
        second_df, run_retention(LEDGER.path(small_dir), "direct", days=20)
    )


def test_training_set_builds_from_ingested_tables(spark, odd_dir, tmp_path):
    cleansing.ingest_ledger(spark, LEDGER_LINES.path(odd_dir), str(tmp_path / "ledger"))
    cleansing.ingest_labels(spark, LABEL_LINES.path(odd_dir), str(tmp_path / "labels"))
    ingested_paths = str(tmp_path / "ledger" / "transactions"), str(
        tmp_path / "labels" / "labels"
    )
    training_df = training_sets.build_training_set(
        spark, *ingested_paths, str(tmp_path / "output")
    )
    assert_matches_sql(training_df, training_sets_sql.TRAINING_SET_FROM_CSV, odd_dir)


def test_description_parts_concatenate_to_full_text(spark, odd_dir, tmp_path):
    inputs = LEDGER.path(odd_dir), LABELS.path(odd_dir)
    assert (
        "all_desc"
        not in training_sets.build_basic_training_set(
            spark, *inputs, str(tmp_path), True
        ).columns
    )
    with connect_duckdb(odd_dir) as conn:
        concatenated = conn.sql(
            f"""SELECT customer_id, string_agg(text, ' ' ORDER BY row_ord)
            FROM '{tmp_path}/description_parts/*.parquet' GROUP BY customer_id"""
        ).fetchall()
        assert_same_rows(
            concatenated, conn.sql(steps_sql.CONCAT_DESCRIPTIONS).fetchall()
        )


def test_cli_end_to_end_from_csv_to_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyrisk.cli.build_session", lambda: spark)
    ledger = tmp_path / "transactions.csv"
    labels = tmp_path / "labels.csv"
    output = tmp_path / "output"
    ledger.write_text(
        f'{odd_tables.LEDGER_HEADER}\nT1,A,2025-02-01T10:05:00,9.5,credit,"BONUS"\nT2,B,,-3,debit,RENT\n'
    )
    labels.write_text(f"{odd_tables.LABEL_HEADER}\nB,1\nA,0\nB,0\n")
    input_args = [f"--ledger={ledger}", f"--labels={labels}"]
    model_arg = f"--model={tmp_path / 'models'}"

    assert main(["build-training-set", *input_args, f"--output={output}"]) == 0
    assert main(["export-scoring-records", *input_args, f"--output={output}"]) == 0
    score_args = [
        "score-unkeyed-requests",
        f"--requests={output / 'scoring_records'}",
        model_arg,
        f"--output={output}",
    ]
    assert main(score_args) == 1
    assert main(["score-keyed-requests", *score_args[1:]]) == 1
    assert (
        main(["stream-answers", *score_args[1:], f"--progress={tmp_path / 'progress'}"])
        == 1
    )
    with monkeypatch.context() as patch:
        patch.setattr("tallyrisk.models.fitting.MAX_PASSES", 1)
        assert main(["publish-logistic-weights", *input_args, model_arg]) == 1
    assert main(["publish-logistic-weights", *input_args, model_arg]) == 0
    assert main(score_args) == 0

    training_records = read_csv_records(output / "training_set")
    assert [
        (r["customer_id"], r["has_rent"], r["defaulted_within_90d"])
        for r in training_records
    ] == [
        ("A", "0", "0"),
        ("B", "1", "1"),
    ]
    assert sorted(
        response["prediction"] for response in read_json_records(output / "answers")
    ) == [0, 1]


@pytest.mark.parametrize(
    "command", ["query", *(command.__name__.replace("_", "-") for command in COMMANDS)]
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert command in capsys.readouterr().out
