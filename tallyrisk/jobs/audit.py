"""Data quality audit of the ledger and labels."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators.amounts import (
    PREVIEW_ROWS,
    count_by_amount,
    bounds_from_counts,
    preview_outliers,
)
from tallyrisk.operators.quality import (
    compute_amount_metrics,
    build_audited_tables,
    compute_outlier_metrics,
    compute_quality_metrics,
)
from tallyrisk.operators.rows import union_all
from tallyrisk.runtime import checkpoint, log_rows, run_concurrently
from tallyrisk.sources.filesystem import join_path
from tallyrisk.sources.readers import read_ledger_and_labels
from tallyrisk.sources.writers import write_table

_LOG = logging.getLogger(__name__)

_MAX_REPORT_ROWS = 100
_WARNINGS = {
    "duplicate_keys": "rows repeat a key that should be unique",
    "missing_ids": "numbers are missing from the sequence",
    "credit_outliers": "credits are unusually large",
    "debit_outliers": "debits are unusually large",
}


def audit_inputs(
    spark: SparkSession, ledger: str, labels: str, output: str
) -> DataFrame:
    """Audit the ledger and labels, writing ``quality_report`` and ``outlier_preview``."""
    return write_audit(
        *read_ledger_and_labels(spark, ledger, labels, many_passes=True), output
    )


def write_audit(ledger: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Run the ``audit_inputs`` checks on DataFrames. Findings are logged as warnings and never fail the job.

    The ledger is scanned four times: all columns for duplicates and nulls, IDs only, amounts only, and all
    columns for outliers.
    """
    spark = ledger.sparkSession
    tables = build_audited_tables(ledger, labels)

    def write_outlier_preview(counts: DataFrame) -> DataFrame:
        preview = write_table(
            preview_outliers(ledger, bounds_from_counts(counts)),
            join_path(output, "outlier_preview"),
        )
        log_rows(
            _LOG,
            "First outliers of each side",
            preview.orderBy("side", "example_no"),
            2 * PREVIEW_ROWS,
        )
        return preview

    def audit_amounts() -> list[DataFrame]:
        counts = checkpoint(count_by_amount(ledger))
        return run_concurrently(
            spark,
            lambda: checkpoint(compute_amount_metrics(tables[0].name, counts)),
            lambda: write_outlier_preview(counts),
        )

    (amount_metrics, outlier_preview), quality_metrics = run_concurrently(
        spark,
        audit_amounts,
        lambda: checkpoint(compute_quality_metrics(tables).coalesce(1)),
    )
    report = union_all(
        [
            quality_metrics,
            amount_metrics,
            compute_outlier_metrics(tables[0].name, outlier_preview),
        ]
    )
    report = write_table(report.coalesce(1), join_path(output, "quality_report"))
    sorted_report = report.orderBy("table_name", "column_name", "metric")
    for table, column, metric, count, _ in log_rows(
        _LOG, "Quality report", sorted_report, _MAX_REPORT_ROWS
    ):
        if count and metric in _WARNINGS:
            _LOG.warning("%s.%s: %d %s", table, column, count, _WARNINGS[metric])
    return report
