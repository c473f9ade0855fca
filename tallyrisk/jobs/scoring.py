"""Batch validation and scoring jobs for requests and customers.

``model`` is any saved classifier supported by ``load_estimator``: logistic weights, Spark ML, ONNX, pickle or joblib.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.models.estimators import load_estimator
from tallyrisk.models.logistic import LogisticModel, ModelUnavailableError
from tallyrisk.models.scoring import (
    Scorer,
    is_scorable,
    reconcile,
    with_keyed_answer,
    with_unkeyed_answer,
)
from tallyrisk.operators.features import customer_features, scoring_records
from tallyrisk.operators.requests import (
    accepted,
    deduplicate_requests,
    rejected,
    validate_payloads,
)
from tallyrisk.operators.rows import union_all
from tallyrisk.runtime import checkpoint, run_concurrently
from tallyrisk.schemas import CUSTOMER_ID
from tallyrisk.sources.filesystem import join_path
from tallyrisk.sources.readers import read_ledger, read_requests
from tallyrisk.sources.writers import write_json, write_table

KEYED_PREDICTION_SCHEMA = (
    "request_id bigint, customer_id string, probability double, prediction int"
)

_LOG = logging.getLogger(__name__)


def validate_requests(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Validate requests before scoring and write the ``verdicts``, ``accepted`` and ``quarantine`` tables.

    A request is accepted if it is valid for at least one of the keyed and unkeyed services.
    """
    validated = checkpoint(
        validate_payloads(deduplicate_requests(read_requests(spark, requests)))
    )
    validation_results = validated.select(
        "request_id", "valid_keyed", "valid_unkeyed", "bad_fields"
    )
    written, _, _ = run_concurrently(
        spark,
        lambda: write_table(validation_results, join_path(output, "verdicts")),
        lambda: write_table(
            accepted(validated, keyed=False), join_path(output, "accepted")
        ),
        lambda: write_table(
            rejected(validated, keyed=False), join_path(output, "quarantine")
        ),
    )
    return written


def score_keyed_requests(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Score requests that have a customer ID, returning a rounded probability and the model's predicted class.

    Writes ``answers`` and ``rejects`` as JSON. If the model is unavailable, logs an error and returns no rows.
    """
    try:
        estimator = load_estimator(spark, model)
    except ModelUnavailableError as error:
        _LOG.error("No request was scored. %s", error)
        return spark.createDataFrame([], KEYED_PREDICTION_SCHEMA)
    return _score_and_write(
        _load_validated_requests(spark, requests), estimator, output, keyed=True
    )


def score_unkeyed_requests(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Score requests regardless of customer ID, returning the unrounded probability and its class at threshold 0.5.

    Writes ``answers`` and ``rejects`` as JSON. Fails fast if the model is unavailable.
    """
    estimator = load_estimator(spark, model)
    return _score_and_write(
        _load_validated_requests(spark, requests), estimator, output, keyed=False
    )


def serve_requests(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Write both services' predictions under ``keyed`` and ``unkeyed``, loading the requests and model once.

    If the model is unavailable, the keyed service logs an error and the unkeyed service fails the job.
    """
    try:
        estimator = load_estimator(spark, model)
    except ModelUnavailableError:
        _LOG.error("No keyed request was scored.")
        raise
    validated = _load_validated_requests(spark, requests)
    keyed, unkeyed = run_concurrently(
        spark,
        lambda: _score_and_write(
            validated, estimator, join_path(output, "keyed"), keyed=True
        ),
        lambda: _score_and_write(
            validated, estimator, join_path(output, "unkeyed"), keyed=False
        ),
    )
    combined = union_all(
        [
            keyed.withColumn("service", F.lit("keyed")),
            unkeyed.withColumn("service", F.lit("unkeyed")),
        ]
    )
    return combined.select(
        "request_id", "service", CUSTOMER_ID, "probability", "prediction"
    )


def score_with_estimator(
    spark: SparkSession, requests: str, model: str, output: str, keyed: bool = False
) -> DataFrame:
    """Score requests using the classifier's probability and predicted class. Only keyed probabilities are rounded."""
    estimator = load_estimator(spark, model)
    validated = _load_validated_requests(spark, requests)
    if keyed:
        return _score_and_write(validated, estimator, output, keyed=True)
    return _write_predictions(
        validated, estimator(accepted(validated, keyed=False)), output, keyed=False
    )


def reconcile_requests(
    spark: SparkSession, requests: str, ledger: str, model: str, output: str
) -> DataFrame:
    """Write feature and prediction mismatches between the requests and the ledger to ``reconciliation``."""
    estimator = load_estimator(spark, model)
    valid_requests = accepted(
        validate_payloads(deduplicate_requests(read_requests(spark, requests))),
        keyed=True,
    )
    records = scoring_records(customer_features(read_ledger(spark, ledger))).filter(
        is_scorable()
    )
    return write_table(
        reconcile(valid_requests, records, estimator),
        join_path(output, "reconciliation"),
    )


def score_customers(
    spark: SparkSession, ledger: str, model: str, output: str
) -> DataFrame:
    """Score all ledger customers and write ``predictions``. Customers with no parsable amount go to ``rejects``."""
    estimator = load_estimator(spark, model)
    model_id = estimator.model_id if isinstance(estimator, LogisticModel) else None
    records = checkpoint(scoring_records(customer_features(read_ledger(spark, ledger))))
    predictions = with_keyed_answer(records.filter(is_scorable()), estimator).select(
        CUSTOMER_ID,
        F.lit(model_id).cast("long").alias("model_id"),
        "probability",
        "prediction",
    )
    rejects = records.filter(~is_scorable()).withColumn(
        "reason", F.lit("no_readable_amount")
    )
    written, _ = run_concurrently(
        spark,
        lambda: write_table(predictions, join_path(output, "predictions")),
        lambda: write_table(rejects, join_path(output, "rejects")),
    )
    return written


def _load_validated_requests(spark: SparkSession, requests: str) -> DataFrame:
    """Load, deduplicate and validate requests, keeping the payload only for those a service may reject."""
    validated = validate_payloads(deduplicate_requests(read_requests(spark, requests)))
    return checkpoint(
        validated.withColumn("payload", F.when(~F.col("valid_keyed"), F.col("payload")))
    )


def _score_and_write(
    validated: DataFrame, model: Scorer, output: str, keyed: bool
) -> DataFrame:
    score_fn = with_keyed_answer if keyed else with_unkeyed_answer
    return _write_predictions(
        validated, score_fn(accepted(validated, keyed), model), output, keyed
    )


def _write_predictions(
    validated: DataFrame, scored: DataFrame, output: str, keyed: bool
) -> DataFrame:
    spark = validated.sparkSession
    id_columns = ["request_id", CUSTOMER_ID] if keyed else ["request_id"]
    predictions = scored.select(*id_columns, "probability", "prediction")
    written, _ = run_concurrently(
        spark,
        lambda: write_json(predictions, join_path(output, "answers")),
        lambda: write_json(rejected(validated, keyed), join_path(output, "rejects")),
    )
    return written
