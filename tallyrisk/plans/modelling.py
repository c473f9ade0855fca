"""Training and cross-validating default-risk models."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.jobs import training as jobs
from tallyrisk.models import validation
from tallyrisk.plans.data_folder import LABEL_LINES, LABELS, LEDGER, MODELS
from tallyrisk.runtime import new_scratch_path


def train_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the nine inputs, save and reload it, and score every example."""
    return jobs.train_default_model(
        spark, LEDGER.path(data_dir), LABELS.path(data_dir), new_scratch_path(spark)
    )


def train_rich_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every example's score from a saved and reloaded model on all twelve features."""
    return jobs.train_rich_model(
        spark, LEDGER.path(data_dir), LABELS.path(data_dir), new_scratch_path(spark)
    )


def train_description_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on description tokens, save and reload it, and score every example."""
    input_paths = LEDGER.path(data_dir), LABELS.path(data_dir)
    return jobs.train_description_model(spark, *input_paths, new_scratch_path(spark))


def fit_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return converged logistic regression weights for the nine inputs over all labelled customers."""
    input_paths = LEDGER.path(data_dir), LABELS.path(data_dir)
    return jobs.publish_logistic_weights(spark, *input_paths, new_scratch_path(spark))


def cross_validate_flag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare substring and whole-word flags by five-fold cross-validated AUC and Brier score."""
    return validation.cross_validate_flag_variants(
        LEDGER.read(spark, data_dir), LABELS.read(spark, data_dir)
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the delivered labels, compare against the current model, and report which is selected."""
    input_paths = (
        table.path(data_dir) for table in (LEDGER, LABELS, LABEL_LINES, MODELS)
    )
    return jobs.retrain_and_promote(spark, *input_paths, new_scratch_path(spark))
