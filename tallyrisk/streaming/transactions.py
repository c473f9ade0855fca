"""Streaming queries over transactions: ingestion, deduplication and outlier alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrisk.operators.amounts import filter_outside_bounds, compute_outlier_bounds
from tallyrisk.operators.deliveries import LEDGER_FEED, summarize_ingestion_by_file
from tallyrisk.operators.rows import sum_by_key
from tallyrisk.runtime import cached, run_concurrently
from tallyrisk.schemas import CUSTOMER_ID, DELIVERY_LINES
from tallyrisk.sources.filesystem import join_path, exists
from tallyrisk.sources.readers import delivery_lines, read_ledger
from tallyrisk.sources.stored_table import BATCH, BatchDirectories
from tallyrisk.sources.writers import write_table
from tallyrisk.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream_by_digest,
    read_ledger_stream,
    start,
    start_line_stream,
)


def stream_ingest(
    spark: SparkSession,
    deliveries: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append incoming CSV lines to ``transactions`` or ``quarantine``, and per-file summaries to ``account``."""
    transactions, quarantine, summaries = (
        BatchDirectories(spark, join_path(output, name))
        for name in ("transactions", "quarantine", "account")
    )

    def ingest_batch(batch_id: int, lines: DataFrame) -> None:
        with cached(lines):
            accepted, quarantined = run_concurrently(
                spark,
                lambda: transactions.write(batch_id, LEDGER_FEED.accepted(lines)),
                lambda: quarantine.write(batch_id, LEDGER_FEED.malformed(lines)),
            )
            null_flags = {
                "no_timestamp": F.col("txn_timestamp").isNull(),
                "no_amount": F.col("amount").isNull(),
            }
            file_summary = summarize_ingestion_by_file(
                LEDGER_FEED.skipped(lines),
                quarantined,
                accepted.withColumns(null_flags),
                F.count_if("no_timestamp").alias("null_timestamps"),
                F.count_if("no_amount").alias("null_amounts"),
                F.zeroifnull(F.sum("amount")).alias("net_amount"),
            )
            summaries.write(batch_id, file_summary)

    return start_line_stream(
        spark, deliveries, DELIVERY_LINES, delivery_lines, ingest_batch, progress, pace
    )


def read_ingest_account(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``stream_ingest`` summaries, aggregated across micro-batches to one row per file."""
    totals = sum_by_key(
        BatchDirectories(spark, join_path(output, "account")).read().drop(BATCH),
        ["file_name"],
    )
    return totals.withColumn("net_amount", F.col("net_amount").cast("double"))


def stream_dedupe(
    spark: SparkSession,
    ledger: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each distinct record to ``distinct_transactions``, dropping duplicates however late they arrive."""
    table = BatchDirectories(spark, join_path(output, "distinct_transactions"))
    return start(
        deduplicate_stream_by_digest(read_ledger_stream(spark, ledger, pace)),
        table.write,
        progress,
        pace,
    )


def read_distinct_transactions(spark: SparkSession, output: str) -> DataFrame:
    """Read all transactions written by ``stream_dedupe``."""
    return (
        BatchDirectories(spark, join_path(output, "distinct_transactions"))
        .read()
        .drop(BATCH)
    )


def stream_outlier_alerts(
    spark: SparkSession,
    deliveries: str,
    ledger: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append incoming transactions outside the stored ledger's three-sigma bounds to ``alerts``.

    The first run persists the ``bounds``, so restarts reuse the same values without rescanning the ledger.
    """
    bounds_path = join_path(output, "bounds")
    alerts = BatchDirectories(spark, join_path(output, "alerts"))
    if exists(spark, join_path(bounds_path, "_SUCCESS")):
        bounds = spark.read.parquet(bounds_path)
    else:
        bounds = write_table(
            compute_outlier_bounds(read_ledger(spark, ledger)), bounds_path
        )

    def write_alerts(batch_id: int, lines: DataFrame) -> None:
        outliers = filter_outside_bounds(LEDGER_FEED.accepted(lines), bounds)
        alerts.write(
            batch_id,
            outliers.select(
                "line_id",
                "transaction_id",
                CUSTOMER_ID,
                "side",
                "amount_value",
                "bound",
            ),
        )

    return start_line_stream(
        spark, deliveries, DELIVERY_LINES, delivery_lines, write_alerts, progress, pace
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all alerts written by ``stream_outlier_alerts``."""
    return BatchDirectories(spark, join_path(output, "alerts")).read().drop(BATCH)
