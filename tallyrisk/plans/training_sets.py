"""Plans that run each training set job and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.jobs import training_sets as jobs
from tallyrisk.plans.data_folder import LABEL_LINES, LABELS, LEDGER, LEDGER_LINES
from tallyrisk.runtime import new_scratch_path


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cash-flow and keyword features per labelled customer, and write them with the audit and plot data."""
    return jobs.build_training_set(
        spark, LEDGER.path(data_dir), LABELS.path(data_dir), new_scratch_path(spark)
    )


def training_set_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set from raw CSV deliveries, quarantining malformed lines."""
    delivery_paths = LEDGER_LINES.path(data_dir), LABEL_LINES.path(data_dir)
    return jobs.build_training_set_from_deliveries(
        spark, *delivery_paths, new_scratch_path(spark)
    )


def training_set_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build totals, concatenated descriptions and whole-word flags for every customer, with labels where known."""
    input_paths = LEDGER.path(data_dir), LABELS.path(data_dir)
    return jobs.build_basic_training_set(spark, *input_paths, new_scratch_path(spark))


def training_set_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set with transactions deduplicated and conflicting labels excluded."""
    input_paths = LEDGER.path(data_dir), LABELS.path(data_dir)
    return jobs.build_cleansed_training_set(
        spark, *input_paths, new_scratch_path(spark)
    )


def export_scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customers in the training set as JSON scoring records."""
    input_paths = LEDGER.path(data_dir), LABELS.path(data_dir)
    return jobs.export_scoring_records(spark, *input_paths, new_scratch_path(spark))
