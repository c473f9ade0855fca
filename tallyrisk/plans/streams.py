"""Plans that run each streaming query over all available input and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyrisk.plans.data_folder import (
    LABELS,
    LEDGER,
    LEDGER_LINES,
    MODELS,
    REQUESTS,
    SERVICE_LOG,
)
from tallyrisk.runtime import new_scratch_path
from tallyrisk.sources.filesystem import join_path
from tallyrisk.streaming import customers, service, transactions


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of keyed requests, appending one response per valid input row."""
    output_path = _run_until_drained(
        service.stream_answers, spark, REQUESTS.path(data_dir), MODELS.path(data_dir)
    )
    return service.read_answers(spark, output_path)


def stream_ingest_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ledger CSV lines as a stream and return ingestion statistics per file."""
    output_path = _run_until_drained(
        transactions.stream_ingest, spark, LEDGER_LINES.path(data_dir)
    )
    return transactions.read_ingest_account(spark, output_path)


def stream_dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the transaction stream."""
    output_path = _run_until_drained(
        transactions.stream_dedupe, spark, LEDGER.path(data_dir)
    )
    return transactions.read_distinct_transactions(spark, output_path)


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming transactions outside the stored ledger's three-sigma bounds."""
    input_paths = LEDGER_LINES.path(data_dir), LEDGER.path(data_dir)
    return transactions.read_alerts(
        spark,
        _run_until_drained(transactions.stream_outlier_alerts, spark, *input_paths),
    )


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's twelve features, as kept current from the transaction stream."""
    output_path = _run_until_drained(
        customers.stream_customer_features, spark, LEDGER.path(data_dir)
    )
    return customers.feature_table(spark, output_path).read()


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling four-week cash flow totals per customer, updated incrementally from the transaction stream."""
    output_path = _run_until_drained(
        customers.stream_rolling_totals, spark, LEDGER.path(data_dir)
    )
    return customers.rolling_table(spark, output_path).read()


def stream_rescore_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest risk score per customer, recomputed as their transactions arrive."""
    output_path = _run_until_drained(
        customers.stream_customer_scores,
        spark,
        LEDGER.path(data_dir),
        MODELS.path(data_dir),
    )
    return customers.score_table(spark, output_path).read()


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly health, throughput and latency metrics per replica from the service log stream."""
    output_path = _run_until_drained(
        service.stream_service_health, spark, SERVICE_LOG.path(data_dir)
    )
    return service.read_service_health(spark, output_path)


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest served prediction and whether it matches their label."""
    input_paths = SERVICE_LOG.path(data_dir), LABELS.path(data_dir)
    return service.outcome_table(
        spark,
        _run_until_drained(service.stream_prediction_outcomes, spark, *input_paths),
    ).read()


def _run_until_drained(
    stream: Callable[..., StreamingQuery | None], spark: SparkSession, *inputs: str
) -> str:
    """Run a streaming query until all available input is processed and return its output path."""
    output_path = new_scratch_path(spark)
    if query := stream(
        spark, *inputs, output=output_path, progress=join_path(output_path, "progress")
    ):
        query.awaitTermination()
    return output_path
