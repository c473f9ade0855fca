"""Data-quality reports on the ledger and the labels."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.jobs.audit import audit_inputs
from tallyrisk.operators import duplicates, feed_health, id_sequences, labels, quality
from tallyrisk.plans.data_folder import LABELS, LEDGER, load_audited_tables
from tallyrisk.runtime import new_scratch_path


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full audit: table shape, nulls, duplicates, ID gaps, amount statistics and outliers."""
    return audit_inputs(
        spark, LEDGER.path(data_dir), LABELS.path(data_dir), new_scratch_path(spark)
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's position, data type, and non-null and null counts."""
    return quality.profile_tables(load_audited_tables(spark, data_dir))


def duplicate_txn_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs, whether from exact duplicate rows or conflicting versions."""
    return duplicates.find_duplicate_keys(
        LEDGER.read(spark, data_dir), "transaction_id"
    )


def duplicate_label_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with multiple label rows, flag conflicts and report the label used for training."""
    return labels.find_duplicate_label_keys(LABELS.read(spark, data_dir))


def id_contiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the transaction and customer ID sequences are contiguous."""
    return id_sequences.check_contiguity(
        quality.get_id_sequences(load_audited_tables(spark, data_dir))
    )


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing transaction and customer IDs."""
    return id_sequences.find_missing_ranges(
        quality.get_id_sequences(load_audited_tables(spark, data_dir))
    )


def sorted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the distinct numeric IDs and count the distinct string representations of each."""
    return id_sequences.rank_id_numbers(
        quality.get_id_sequences(load_audited_tables(spark, data_dir))
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customers match in the label join and which are unmatched on either side."""
    return labels.compute_label_coverage(
        LEDGER.read(spark, data_dir), LABELS.read(spark, data_dir)
    )


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's data-quality issues per day to identify when a feed degraded."""
    return feed_health.count_daily_quality_issues(LEDGER.read(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transaction lateness to determine how long rolling aggregates must accept late data."""
    return feed_health.compute_lateness_profile(LEDGER.read(spark, data_dir))


def distinct_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of customer and transaction IDs per day, per month and overall."""
    return feed_health.estimate_distinct_ids(LEDGER.read(spark, data_dir))
