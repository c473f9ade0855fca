"""Customer features, overall and over time."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.jobs.maintenance import store_monthly_features
from tallyrisk.operators import features, history
from tallyrisk.operators.service import get_scoring_calls
from tallyrisk.plans.data_folder import LEDGER, SERVICE_LOG
from tallyrisk.runtime import new_scratch_path


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, totals, net flow, debit ratio and volatility for every customer, labelled or not."""
    return features.numeric_features(LEDGER.read(spark, data_dir))


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five substring flags for every customer, labelled or not."""
    return features.text_features(LEDGER.read(spark, data_dir))


def monthly_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return cash-flow totals per customer and month, with the cumulative net flow."""
    return store_monthly_features(spark, LEDGER.path(data_dir), new_scratch_path(spark))


def rolling_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine model inputs over a trailing 30-day window for each day a customer was active."""
    return history.compute_rolling_inputs(LEDGER.read(spark, data_dir))


def features_at_scoring_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine point-in-time model inputs for each logged scoring call, without leaking future data."""
    calls = get_scoring_calls(SERVICE_LOG.read(spark, data_dir))
    return history.compute_point_in_time_inputs(
        LEDGER.read(spark, data_dir), calls, key="call_id", time="called_at"
    )
