"""Jobs that build and write training sets."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.jobs.audit import write_audit
from tallyrisk.operators import distributions
from tallyrisk.operators.amounts import PREVIEW_ROWS
from tallyrisk.operators.deliveries import LABEL_FEED, LEDGER_FEED
from tallyrisk.operators.features import scoring_records
from tallyrisk.operators.labels import get_rejected_labels
from tallyrisk.operators.training_sets import (
    basic_training_set,
    cleansed_training_set,
    description_parts,
    training_set,
)
from tallyrisk.runtime import checkpoint, log_rows, run_concurrently
from tallyrisk.schemas import CUSTOMER_ID, SCORING_RECORD
from tallyrisk.sources.filesystem import join_path, require_paths_exist
from tallyrisk.sources.readers import read_delivery_lines, read_ledger_and_labels
from tallyrisk.sources.writers import read_json, write_csv, write_json, write_table

_LOG = logging.getLogger(__name__)

_PLOTS = {
    "txn_count_histogram": partial(
        distributions.count_histogram, column="num_transactions"
    ),
    "avg_amount_histogram": partial(
        distributions.histogram, column="avg_transaction_amount"
    ),
    "avg_amount_density": partial(
        distributions.density, column="avg_transaction_amount"
    ),
    "credit_debit_by_label": distributions.scatter_points,
}


def build_training_set(
    spark: SparkSession, ledger: str, labels: str, output: str
) -> DataFrame:
    """Run the main job: audit the inputs, and write ``training_set`` as CSV and the plot data to ``plots``."""
    transactions, label_rows = read_ledger_and_labels(
        spark, ledger, labels, many_passes=True
    )
    written, _ = run_concurrently(
        spark,
        lambda: _write_with_plots(
            checkpoint(training_set(transactions, label_rows)), output
        ),
        lambda: write_audit(transactions, label_rows, output),
    )
    return written


def build_training_set_from_deliveries(
    spark: SparkSession, ledger_deliveries: str, label_deliveries: str, output: str
) -> DataFrame:
    """Build ``training_set`` from raw CSV deliveries and write malformed lines to ``quarantine``."""
    require_paths_exist(spark, ledger_deliveries, label_deliveries)
    ledger_lines = read_delivery_lines(spark, ledger_deliveries)
    label_lines = read_delivery_lines(spark, label_deliveries)
    training_df = training_set(
        LEDGER_FEED.accepted(ledger_lines), LABEL_FEED.accepted(label_lines), "line_id"
    )
    written, _, _ = run_concurrently(
        spark,
        lambda: _write_training_csv(training_df, output),
        lambda: write_table(
            LEDGER_FEED.malformed(ledger_lines),
            join_path(output, "quarantine", "ledger"),
        ),
        lambda: write_table(
            LABEL_FEED.malformed(label_lines), join_path(output, "quarantine", "labels")
        ),
    )
    return written


def build_basic_training_set(
    spark: SparkSession,
    ledger: str,
    labels: str,
    output: str,
    text_in_parts: bool = False,
) -> DataFrame:
    """Write the basic ``training_set``: totals, concatenated text and whole-word match flags per customer.

    With ``text_in_parts``, the text is written to ``description_parts`` instead, in chunks of bounded size.
    """
    transactions, label_rows = read_ledger_and_labels(spark, ledger, labels)
    if text_in_parts:
        write_table(
            description_parts(transactions), join_path(output, "description_parts")
        )
    training_df = basic_training_set(
        transactions, label_rows, with_text=not text_in_parts
    )
    return write_csv(training_df, join_path(output, "training_set"))


def build_cleansed_training_set(
    spark: SparkSession, ledger: str, labels: str, output: str
) -> DataFrame:
    """Build ``training_set`` from deduplicated transactions and write rejected labels to ``quarantine``."""
    transactions, label_rows = read_ledger_and_labels(spark, ledger, labels)
    written, _ = run_concurrently(
        spark,
        lambda: _write_training_csv(
            cleansed_training_set(transactions, label_rows), output
        ),
        lambda: write_table(
            get_rejected_labels(label_rows), join_path(output, "quarantine")
        ),
    )
    return written


def export_scoring_records(
    spark: SparkSession, ledger: str, labels: str, output: str
) -> DataFrame:
    """Export each customer in the training set to ``scoring_records`` as JSON, using the model's feature names."""
    path = join_path(output, "scoring_records")
    write_json(
        scoring_records(training_set(*read_ledger_and_labels(spark, ledger, labels))),
        path,
    )
    return read_json(spark, path, SCORING_RECORD)


def _write_training_csv(training_df: DataFrame, output: str) -> DataFrame:
    return write_csv(
        training_df.orderBy(CUSTOMER_ID), join_path(output, "training_set")
    )


def _write_with_plots(training_df: DataFrame, output: str) -> DataFrame:
    def write_plot(name: str) -> None:
        write_table(_PLOTS[name](training_df), join_path(output, "plots", name))

    written, *_ = run_concurrently(
        training_df.sparkSession,
        lambda: _write_training_csv(training_df, output),
        lambda: log_rows(
            _LOG,
            "Start of the training set",
            training_df.orderBy(CUSTOMER_ID),
            PREVIEW_ROWS,
        ),
        *(partial(write_plot, name) for name in _PLOTS),
    )
    return written
