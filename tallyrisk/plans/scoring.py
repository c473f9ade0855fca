"""Plans for request validation and for scoring requests and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.jobs import scoring as jobs
from tallyrisk.models.logistic import load_current_model
from tallyrisk.models.scoring import (
    backtest,
    compare_with_current,
    is_scorable,
    get_top_risk_factors,
)
from tallyrisk.operators import requests
from tallyrisk.operators.features import customer_features, scoring_records
from tallyrisk.operators.training_sets import filter_trainable_rows
from tallyrisk.plans.data_folder import LEDGER, MODELS, REQUESTS, load_training_set
from tallyrisk.runtime import new_scratch_path
from tallyrisk.schemas import LABEL, MODEL_INPUTS


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the keyed and unkeyed schemas and list its invalid fields."""
    return jobs.validate_requests(
        spark, REQUESTS.path(data_dir), new_scratch_path(spark)
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine-element feature vector for each valid request, in model input order."""
    valid_df = requests.get_valid_inputs(REQUESTS.read(spark, data_dir))
    return valid_df.select("request_id", F.array(*MODEL_INPUTS).alias("features"))


def score_requests_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's rounded probability and predicted class for valid requests with a customer ID."""
    input_paths = REQUESTS.path(data_dir), MODELS.path(data_dir)
    return jobs.score_keyed_requests(spark, *input_paths, new_scratch_path(spark))


def score_requests_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's unrounded probability and class at a 0.5 threshold for each valid request."""
    input_paths = REQUESTS.path(data_dir), MODELS.path(data_dir)
    return jobs.score_unkeyed_requests(spark, *input_paths, new_scratch_path(spark))


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from the raw ledger with the current model."""
    return jobs.score_customers(
        spark, LEDGER.path(data_dir), MODELS.path(data_dir), new_scratch_path(spark)
    )


def reconcile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each keyed request's features and prediction with those derived from the ledger."""
    input_paths = (table.path(data_dir) for table in (REQUESTS, LEDGER, MODELS))
    return jobs.reconcile_requests(spark, *input_paths, new_scratch_path(spark))


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three features per customer that most increase their risk relative to the average."""
    scorable_df = scoring_records(
        customer_features(LEDGER.read(spark, data_dir))
    ).filter(is_scorable())
    return get_top_risk_factors(
        scorable_df, load_current_model(spark, MODELS.path(data_dir))
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's predictions on valid requests with the current model's."""
    valid_df = requests.get_valid_inputs(REQUESTS.read(spark, data_dir))
    return compare_with_current(valid_df, MODELS.read(spark, data_dir))


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each saved model against the outcomes of labelled customers."""
    labelled_df = scoring_records(
        filter_trainable_rows(load_training_set(spark, data_dir)), keep=[LABEL]
    )
    return backtest(labelled_df, MODELS.read(spark, data_dir))


def request_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types each caller sends, with first-seen times and rejection counts."""
    return requests.compute_schema_drift(REQUESTS.read(spark, data_dir))


def request_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per caller that pass validation but contain implausible values."""
    return requests.count_implausible_requests(REQUESTS.read(spark, data_dir))
