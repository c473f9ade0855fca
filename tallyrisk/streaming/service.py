"""Streaming queries over the scoring service's requests and call log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyrisk.models.estimators import load_estimator
from tallyrisk.models.logistic import ModelUnavailableError
from tallyrisk.models.scoring import with_keyed_answer
from tallyrisk.operators.evaluation import get_latest_predictions, mark_correct
from tallyrisk.operators.labels import get_first_labels
from tallyrisk.operators.requests import accepted, rejected, validate_payloads
from tallyrisk.operators.rows import sum_by_key
from tallyrisk.operators.service import (
    HEALTH_COLUMNS,
    REPLICA_HOUR_KEYS,
    compute_health_metrics,
    aggregate_health_counts,
)
from tallyrisk.operators.skew import prefilter_by_keys
from tallyrisk.runtime import cached, checkpoint, run_concurrently
from tallyrisk.schemas import CUSTOMER_ID, REQUESTS, SERVICE_LOG
from tallyrisk.sources.filesystem import join_path
from tallyrisk.sources.readers import read_labels, request_lines
from tallyrisk.sources.stored_table import BatchDirectories, StoredTable
from tallyrisk.sources.writers import read_json, write_json
from tallyrisk.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    read_stream,
    start,
    start_line_stream,
)

RESPONSE_SCHEMA = "request_id bigint, received_at timestamp_ntz, customer_id string, probability double, prediction int"

_LOG = logging.getLogger(__name__)


def stream_answers(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery | None:
    """Validate and score keyed requests as they arrive, appending JSON to ``answers`` and ``rejects``.

    The query is stateless, so duplicate requests produce duplicate responses. If no usable model exists, log
    an error and return None without starting a query, which leaves the requests for a later run.
    """
    try:
        estimator = load_estimator(spark, model)
    except ModelUnavailableError as error:
        _LOG.error("No request will be scored. %s", error)
        return None
    responses, rejects = (
        BatchDirectories(spark, join_path(output, name))
        for name in ("answers", "rejects")
    )

    def score_batch(batch_id: int, batch_df: DataFrame) -> None:
        with cached(validate_payloads(batch_df)) as validated:
            scored = with_keyed_answer(
                accepted(validated, keyed=True), estimator
            ).select(
                "request_id", "received_at", CUSTOMER_ID, "probability", "prediction"
            )
            run_concurrently(
                spark,
                lambda: responses.write(batch_id, scored, write_json),
                lambda: rejects.write(
                    batch_id, rejected(validated, keyed=True), write_json
                ),
            )

    return start_line_stream(
        spark, requests, REQUESTS, request_lines, score_batch, progress, pace
    )


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """Read all responses written by ``stream_answers``."""
    responses = BatchDirectories(spark, join_path(output, "answers"))
    return (
        read_json(spark, responses.paths(), RESPONSE_SCHEMA)
        if responses.numbers()
        else spark.createDataFrame([], RESPONSE_SCHEMA)
    )


def stream_service_health(
    spark: SparkSession,
    log: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain hourly health, throughput and latency per replica, counting each call once however late it is logged.

    Calls are deduplicated in streaming state. Each micro-batch adds its new calls to the hourly totals
    committed before that batch, so a replay does not double-count.
    """
    table = _health_table(spark, output)

    def upsert_health_counts(batch_id: int, batch_df: DataFrame) -> None:
        with cached(aggregate_health_counts(batch_df)) as new_counts:
            combined_counts = (
                new_counts.unionByName(
                    table.read(
                        at_least=new_counts.select(REPLICA_HOUR_KEYS), before=batch_id
                    )
                )
                if batch_id
                else new_counts
            )
            table.commit(batch_id, sum_by_key(combined_counts, REPLICA_HOUR_KEYS))

    calls = read_stream(spark, log, SERVICE_LOG, pace).select(HEALTH_COLUMNS)
    return start(deduplicate_stream(calls), upsert_health_counts, progress, pace)


def read_service_health(spark: SparkSession, output: str) -> DataFrame:
    """Return health metrics computed from the counts written by ``stream_service_health``."""
    return compute_health_metrics(_health_table(spark, output).read())


def stream_prediction_outcomes(
    spark: SparkSession,
    log: str,
    labels: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each customer's latest served prediction and whether it matches their label."""
    latest_predictions = get_latest_predictions(
        read_stream(spark, log, SERVICE_LOG, pace)
    )
    first_labels = checkpoint(get_first_labels(read_labels(spark, labels)))
    table = outcome_table(spark, output)

    def evaluate_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_df = checkpoint(batch_df)
        table.commit(
            batch_id,
            mark_correct(
                batch_df, prefilter_by_keys(first_labels, batch_df.select(CUSTOMER_ID))
            ),
        )

    return start(latest_predictions, evaluate_batch, progress, pace)


def outcome_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the output table of ``stream_prediction_outcomes``."""
    return StoredTable(spark, join_path(output, "prediction_outcomes"), [CUSTOMER_ID])


def _health_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, join_path(output, "service_health"), REPLICA_HOUR_KEYS, small=True
    )
