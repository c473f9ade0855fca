"""Streaming queries that maintain per-customer tables using the same aggregations as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrisk.models.estimators import load_estimator
from tallyrisk.models.scoring import is_scorable, with_keyed_answer
from tallyrisk.operators.features import customer_features, scoring_records
from tallyrisk.operators.history import compute_weekly_sliding_totals
from tallyrisk.schemas import CUSTOMER_ID
from tallyrisk.sources.filesystem import join_path
from tallyrisk.sources.stored_table import StoredTable
from tallyrisk.streaming.runner import AVAILABLE_NOW, Pace, read_ledger_stream, start


def feature_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the output table of ``stream_customer_features``."""
    return StoredTable(spark, join_path(output, "customer_features"), [CUSTOMER_ID])


def rolling_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the output table of ``stream_rolling_totals``."""
    return StoredTable(
        spark, join_path(output, "rolling_totals"), [CUSTOMER_ID, "period_start"]
    )


def score_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the output table of ``stream_customer_scores``."""
    return StoredTable(spark, join_path(output, "customer_scores"), [CUSTOMER_ID])


def stream_customer_features(
    spark: SparkSession,
    ledger: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep every customer's twelve features current as transactions arrive."""
    features = customer_features(read_ledger_stream(spark, ledger, pace))
    return start(features, feature_table(spark, output).commit, progress, pace)


def stream_rolling_totals(
    spark: SparkSession,
    ledger: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain four-week cash-flow totals per customer. Late rows update the windows that they fall in."""
    totals = compute_weekly_sliding_totals(read_ledger_stream(spark, ledger, pace))
    return start(totals, rolling_table(spark, output).commit, progress, pace)


def stream_customer_scores(
    spark: SparkSession,
    ledger: str,
    model: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Rescore customers as their transactions arrive. Fails at startup if no model is available.

    The streaming state holds features rather than scores, so the query can restart with a newer model.
    """
    estimator = load_estimator(spark, model)
    table = score_table(spark, output)

    def score_batch(batch_id: int, batch_df: DataFrame) -> None:
        scored = with_keyed_answer(batch_df.filter(is_scorable()), estimator)
        table.commit(
            batch_id,
            scored.select(
                CUSTOMER_ID,
                F.col("txn_count").cast("long"),
                "probability",
                "prediction",
            ),
        )

    return start(
        scoring_records(customer_features(read_ledger_stream(spark, ledger, pace))),
        score_batch,
        progress,
        pace,
    )
