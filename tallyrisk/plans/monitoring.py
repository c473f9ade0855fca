"""Production monitoring reports for the models and the scoring service."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators import drift, evaluation, service
from tallyrisk.operators.features import scoring_records
from tallyrisk.plans.data_folder import LABELS, REQUESTS, SERVICE_LOG, load_training_set


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift (PSI) of each input in incoming requests against the training baseline."""
    baseline = drift.compute_input_baseline(
        scoring_records(load_training_set(spark, data_dir))
    )
    return drift.compute_input_drift(REQUESTS.read(spark, data_dir), baseline)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift (PSI) of each model's scores against its first week."""
    return drift.score_drift(SERVICE_LOG.read(spark, data_dir))


def served_answer_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged predictions that are invalid for the accuracy reports, or whose class and probability disagree."""
    return evaluation.count_invalid_predictions(SERVICE_LOG.read(spark, data_dir))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of served predictions per model and week."""
    return evaluation.compute_weekly_accuracy(
        SERVICE_LOG.read(spark, data_dir), LABELS.read(spark, data_dir)
    )


def prediction_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each served model's probabilities separate defaulters from non-defaulters."""
    return evaluation.compute_served_ranking_metrics(
        SERVICE_LOG.read(spark, data_dir), LABELS.read(spark, data_dir)
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare served probabilities with observed default rates in ten bins per model."""
    return evaluation.compute_calibration(
        SERVICE_LOG.read(spark, data_dir), LABELS.read(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's confusion matrix across decision thresholds."""
    return evaluation.threshold_sweep(
        SERVICE_LOG.read(spark, data_dir), LABELS.read(spark, data_dir)
    )


def service_latency_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scoring service's hourly throughput, failures and latency against the 100 ms target."""
    return service.compute_hourly_latency(SERVICE_LOG.read(spark, data_dir))


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each replica's runs of consecutive failed scoring calls and when it recovered."""
    return service.find_outages(SERVICE_LOG.read(spark, data_dir))


def service_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency by the number of concurrent calls on each replica."""
    return service.compute_latency_by_concurrency(SERVICE_LOG.read(spark, data_dir))
