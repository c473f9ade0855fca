"""Jobs that ingest raw deliveries and fix the data quality issues reported by the audit."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators.deliveries import (
    LABEL_FEED,
    LEDGER_FEED,
    CsvFeed,
    summarize_ingestion_by_file,
)
from tallyrisk.operators.duplicates import deduplicate_records
from tallyrisk.operators.labels import get_consistent_labels, get_rejected_labels
from tallyrisk.runtime import run_concurrently
from tallyrisk.sources.filesystem import join_path
from tallyrisk.sources.readers import read_delivery_lines, read_labels, read_ledger
from tallyrisk.sources.writers import write_table


def ingest_ledger(spark: SparkSession, deliveries: str, output: str) -> DataFrame:
    """Load transaction CSV files into ``transactions``, with a ``quarantine`` and a per-file summary in ``account``."""
    return _ingest(
        read_delivery_lines(spark, deliveries), LEDGER_FEED, output, "transactions"
    )


def ingest_labels(spark: SparkSession, deliveries: str, output: str) -> DataFrame:
    """Load label CSV files into ``labels``, with a ``quarantine`` and a per-file summary in ``account``."""
    return _ingest(read_delivery_lines(spark, deliveries), LABEL_FEED, output, "labels")


def dedupe_ledger(spark: SparkSession, ledger: str, output: str) -> DataFrame:
    """Deduplicate the ledger into ``cleansed_ledger``, keeping each record's first occurrence and its copy count."""
    return write_table(
        deduplicate_records(read_ledger(spark, ledger)),
        join_path(output, "cleansed_ledger"),
    )


def cleanse_labels(spark: SparkSession, labels: str, output: str) -> DataFrame:
    """Write one consistent label per customer to ``cleansed_labels`` and rejected rows to ``quarantine``."""
    raw_labels = read_labels(spark, labels)
    cleansed_labels, _ = run_concurrently(
        spark,
        lambda: write_table(
            get_consistent_labels(raw_labels), join_path(output, "cleansed_labels")
        ),
        lambda: write_table(
            get_rejected_labels(raw_labels), join_path(output, "quarantine")
        ),
    )
    return cleansed_labels


def _ingest(lines: DataFrame, feed: CsvFeed, output: str, table_name: str) -> DataFrame:
    accepted, quarantined = run_concurrently(
        lines.sparkSession,
        lambda: write_table(feed.accepted(lines), join_path(output, table_name)),
        lambda: write_table(feed.malformed(lines), join_path(output, "quarantine")),
    )
    write_table(
        summarize_ingestion_by_file(feed.skipped(lines), quarantined, accepted),
        join_path(output, "account"),
    )
    return accepted
