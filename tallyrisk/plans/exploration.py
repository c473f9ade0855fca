"""Plot data and feature analysis of the training set."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators import distributions, feature_analysis
from tallyrisk.plans.data_folder import load_training_set


def txn_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of transaction counts per customer in the training set."""
    return distributions.count_histogram(
        load_training_set(spark, data_dir), "num_transactions"
    )


def avg_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of mean transaction amounts per customer in the training set."""
    return distributions.histogram(
        load_training_set(spark, data_dir), "avg_transaction_amount"
    )


def avg_amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate to overlay on the histogram of mean amounts."""
    return distributions.density(
        load_training_set(spark, data_dir), "avg_transaction_amount"
    )


def credit_debit_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training customer's total credit, total debit and label as scatter plot points."""
    return distributions.scatter_points(load_training_set(spark, data_dir))


def credit_debit_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the scatter plot points into a grid of counts and default rates, for datasets too large to plot."""
    return distributions.scatter_grid(load_training_set(spark, data_dir))


def credit_debit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points for a deterministic stratified sample of 1,000 customers per label."""
    return distributions.scatter_sample(load_training_set(spark, data_dir))


def feature_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's distribution for defaulters and non-defaulters."""
    return feature_analysis.summarize_by_label(load_training_set(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label to find redundant and predictive features."""
    return feature_analysis.compute_correlations(load_training_set(spark, data_dir))


def default_rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by decile for each feature."""
    return feature_analysis.default_rate_by_decile(load_training_set(spark, data_dir))
