"""Tests that streaming results match batch results across micro-batches, restarts and batch replay."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyrisk.plans import streams_sql
from tallyrisk.plans.data_folder import (
    LABELS,
    LEDGER,
    LEDGER_LINES,
    MODELS,
    REQUESTS,
    SERVICE_LOG,
)
from tallyrisk.sources.csv_files import MULTI_LINE_SETTING
from tallyrisk.sources.stored_table import BatchDirectories
from tallyrisk.streaming import customers, service, transactions
from tallyrisk.streaming.runner import Pace
from tests import odd_tables
from tests.support import assert_matches_sql, assert_same_rows, settings, write_parquet


def make_table_reader(table_factory):
    return lambda spark, output_dir: table_factory(spark, output_dir).read()


# Reference SQL name -> (stream function, source table, other input tables, output reader).
STREAMS = {
    "SCORE_STREAM": (service.stream_answers, REQUESTS, [MODELS], service.read_answers),
    "STREAM_INGEST_LEDGER_CSV": (
        transactions.stream_ingest,
        LEDGER_LINES,
        [],
        transactions.read_ingest_account,
    ),
    "STREAM_DEDUPE_TRANSACTIONS": (
        transactions.stream_dedupe,
        LEDGER,
        [],
        transactions.read_distinct_transactions,
    ),
    "STREAM_OUTLIER_ALERTS": (
        transactions.stream_outlier_alerts,
        LEDGER_LINES,
        [LEDGER],
        transactions.read_alerts,
    ),
    "STREAM_CUSTOMER_FEATURES": (
        customers.stream_customer_features,
        LEDGER,
        [],
        make_table_reader(customers.feature_table),
    ),
    "STREAM_ROLLING_FEATURES": (
        customers.stream_rolling_totals,
        LEDGER,
        [],
        make_table_reader(customers.rolling_table),
    ),
    "STREAM_RESCORE_CUSTOMERS": (
        customers.stream_customer_scores,
        LEDGER,
        [MODELS],
        make_table_reader(customers.score_table),
    ),
    "STREAM_SERVICE_HEALTH": (
        service.stream_service_health,
        SERVICE_LOG,
        [],
        service.read_service_health,
    ),
    "STREAM_PREDICTION_OUTCOMES": (
        service.stream_prediction_outcomes,
        SERVICE_LOG,
        [LABELS],
        make_table_reader(service.outcome_table),
    ),
}


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def run_with_interruptions(spark, name: str, data_dir: str, folder: Path) -> None:
    start_stream, source, other_tables, read_output = STREAMS[name]
    rows = odd_tables.generate_all_tables()[source.name]
    output_dir = str(folder / "output")
    checkpoint_dir = folder / "progress"
    inputs = [str(folder / "source"), *(table.path(data_dir) for table in other_tables)]

    def deliver_and_process(*parts: int) -> None:
        for part in parts:
            write_parquet(
                folder / "source" / f"{part}.parquet", source.schema, rows[part::3]
            )
        start_stream(
            spark, *inputs, output_dir, str(checkpoint_dir), Pace(max_files=1)
        ).awaitTermination()

    deliver_and_process(0, 1)
    remove_last_commit(checkpoint_dir)
    deliver_and_process(2)
    deliver_and_process()
    assert_matches_sql(
        read_output(spark, output_dir), getattr(streams_sql, name), data_dir
    )


@pytest.fixture(scope="module")
def interrupted_runs(spark, odd_dir, tmp_path_factory):
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                run_with_interruptions,
                spark,
                name,
                odd_dir,
                tmp_path_factory.mktemp("stream"),
            )
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_interrupted_stream_matches_reference(interrupted_runs, name):
    interrupted_runs[name].result()


def test_every_delivered_request_is_scored_or_rejected(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    inputs = REQUESTS.path(odd_dir), MODELS.path(odd_dir)
    service.stream_answers(
        spark, *inputs, output_dir, str(tmp_path / "progress")
    ).awaitTermination()
    rejected_df = spark.read.json(f"{output_dir}/rejects").filter(
        "size(bad_fields) > 0"
    )
    processed_df = (
        service.read_answers(spark, output_dir)
        .select("request_id")
        .union(rejected_df.select("request_id"))
    )
    assert_same_rows(processed_df, REQUESTS.read(spark, odd_dir).select("request_id"))


def test_running_stream_ingests_new_csv_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    trigger = Pace(every="100 milliseconds")
    query = transactions.stream_ingest(
        spark, f"{landing_dir}/*.csv", output_dir, str(tmp_path / "progress"), trigger
    )
    try:
        for name, lines in {
            "a.csv": 'T1,A,2024-05-01,1.10\nT2,"A\n',
            "b.csv": "T3,B,,x\n\nT4,B,,2\n",
        }.items():
            (tmp_path / name).write_text(f"{odd_tables.LEDGER_HEADER}\n{lines}")
            (tmp_path / name).rename(landing_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()

    ingest_summary = transactions.read_ingest_account(spark, output_dir)
    assert_same_rows(
        ingest_summary, [("a.csv", 1, 1, 1, 0, 0, 1.1), ("b.csv", 2, 0, 2, 2, 1, 2.0)]
    )
    parsed_df = (
        BatchDirectories(spark, f"{output_dir}/transactions").read().orderBy("line_id")
    )
    assert [row.transaction_id for row in parsed_df.collect()] == ["T1", "T3", "T4"]


def test_streams_accept_csv_ledgers_and_json_requests(spark, odd_dir, tmp_path):
    ledger_path = tmp_path / "ledger.csv"
    requests_path = tmp_path / "requests.jsonl"
    output_dir = str(tmp_path / "output")
    ledger_path.write_text(
        f'{odd_tables.LEDGER_HEADER}\nT1,A,,-4,,"two\nlines of RENT"\n'
    )
    numeric_fields = (
        '"txn_count": 1, "total_debit": 0, "total_credit": 0, "avg_amount": 0'
    )
    requests_path.write_text(f'{{}}\n{{"customer_id": "A", {numeric_fields}}}\n')

    with settings(spark, {MULTI_LINE_SETTING: "true"}):
        customers.stream_customer_features(
            spark, str(ledger_path), output_dir, str(tmp_path / "one")
        ).awaitTermination()
    service.stream_answers(
        spark,
        str(requests_path),
        MODELS.path(odd_dir),
        output_dir,
        str(tmp_path / "two"),
    ).awaitTermination()
    assert_same_rows(
        customers.feature_table(spark, output_dir)
        .read()
        .select("total_debit", "has_rent"),
        [(-4.0, 1)],
    )
    assert_same_rows(
        service.read_answers(spark, output_dir).select("request_id", "customer_id"),
        [(2, "A")],
    )


def test_checkpoint_loss_does_not_overwrite_existing_batches(spark, tmp_path):
    sink = BatchDirectories(spark, str(tmp_path))
    for batch_id in (0, 1):
        sink.write(batch_id, spark.range(2))
    with pytest.raises(ValueError, match="later batches"):
        sink.write(0, spark.range(0))
    assert sink.read().count() == 4


def test_starting_stream_leaves_session_conf_unchanged(spark, odd_dir, tmp_path):
    original_conf = spark.conf.getAll
    stream_dirs = str(tmp_path / "output"), str(tmp_path / "progress")
    transactions.stream_dedupe(
        spark, LEDGER.path(odd_dir), *stream_dirs
    ).awaitTermination()
    assert spark.conf.getAll == original_conf
