"""Monthly, rolling-window and point-in-time customer features."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.amounts import sum_credits, sum_debits, to_pounds
from tallyrisk.functions.timestamps import month_start, week_start
from tallyrisk.operators.amounts import with_pence
from tallyrisk.operators.features import (
    BASE_AGGREGATES,
    cash_flow_columns,
    filter_rows_with_customer,
    net_pence,
    aggregate_by_customer,
)
from tallyrisk.operators.flags import MODEL_INPUT_FLAGS
from tallyrisk.operators.rows import union_all
from tallyrisk.operators.running import Running
from tallyrisk.operators.skew import build_hot_key_predicate
from tallyrisk.runtime import checkpoint
from tallyrisk.schemas import CUSTOMER_ID, MODEL_FLAG_INPUTS, ROW_ORDER

_TIMESTAMP_COLUMN = "txn_timestamp"
_TOTAL_TYPE = "decimal(38,2)"


def drop_null_timestamps(ledger: DataFrame) -> DataFrame:
    """Drop transactions with a null timestamp."""
    return ledger.filter(F.col(_TIMESTAMP_COLUMN).isNotNull())


def monthly_features(ledger: DataFrame) -> DataFrame:
    """Compute cash flow per customer and calendar month, with the cumulative net flow including that month."""
    monthly_df = aggregate_by_customer(
        drop_null_timestamps(ledger),
        by=[month_start(F.col(_TIMESTAMP_COLUMN)).alias("month_start")],
    )
    cumulative_window = Window.partitionBy(CUSTOMER_ID).orderBy("month_start")
    return monthly_df.select(
        CUSTOMER_ID,
        "month_start",
        *cash_flow_columns(),
        to_pounds(net_pence()).alias("balance_change"),
        to_pounds(F.sum(net_pence()).over(cumulative_window)).alias("running_change"),
    )


def compute_rolling_inputs(ledger: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute the nine model inputs over the last ``window_days`` calendar days for each day a customer was active.

    The window runs over daily aggregates, so it processes one row per day regardless of transaction volume.
    """
    daily_df = aggregate_by_customer(
        drop_null_timestamps(ledger),
        MODEL_INPUT_FLAGS,
        by=[F.col(_TIMESTAMP_COLUMN).cast("date").alias("as_of_date")],
    )
    rolling_window = (
        Window.partitionBy(CUSTOMER_ID)
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    rolling_df = daily_df.withColumn(
        "day_number", F.unix_date("as_of_date")
    ).withColumns(
        {name: F.sum(name).over(rolling_window) for name in BASE_AGGREGATES}
        | {name: F.max(name).over(rolling_window) for name in MODEL_FLAG_INPUTS}
    )
    return rolling_df.select(
        CUSTOMER_ID, "as_of_date", *cash_flow_columns(), *MODEL_FLAG_INPUTS
    )


def compute_weekly_sliding_totals(
    ledger: DataFrame, window_weeks: int = 4
) -> DataFrame:
    """Compute cash flow per customer over sliding windows of ``window_weeks`` weeks starting every Monday.

    Supports batch and streaming input.
    """
    txn_week_start = week_start(F.col(_TIMESTAMP_COLUMN))
    window_starts = F.array(
        *(F.date_sub(txn_week_start, 7 * offset) for offset in range(window_weeks))
    )
    window_totals = aggregate_by_customer(
        drop_null_timestamps(ledger).withColumn(
            "period_start", F.explode(window_starts)
        ),
        by=["period_start"],
    )
    return window_totals.select(CUSTOMER_ID, "period_start", *cash_flow_columns())


def compute_point_in_time_inputs(
    ledger: DataFrame, observations: DataFrame, key: str, time: str
) -> DataFrame:
    """Compute the nine model inputs from a customer's transactions strictly before each observation time.

    ``observations`` must have a unique integer ``key``, a ``customer_id`` and a ``time`` column. A range
    join would be quadratic per customer, so both inputs are unioned into one timeline and each observation
    reads the running aggregates. Timelines too large for one task (hot keys) are range-partitioned.
    """
    pence = F.col("pence")
    transactions = filter_rows_with_customer(drop_null_timestamps(ledger))
    transaction_events = MODEL_INPUT_FLAGS.mark(with_pence(transactions)).select(
        CUSTOMER_ID,
        F.col(_TIMESTAMP_COLUMN).alias(time),
        F.lit(True).alias("is_booking"),
        F.col(ROW_ORDER).alias(key),
        F.col("transaction_id").isNotNull().cast("int").alias("txn_count"),
        pence.isNotNull().cast("int").alias("n_amounts"),
        F.when(pence < 0, pence).cast("decimal(18,0)").alias("debit_pence"),
        F.when(pence > 0, pence).cast("decimal(18,0)").alias("credit_pence"),
        *MODEL_FLAG_INPUTS,
    )
    observation_events = checkpoint(
        observations.select(CUSTOMER_ID, time, F.lit(False).alias("is_booking"), key)
    )
    timeline = union_all([transaction_events, observation_events])
    # Observations sort before transactions with the same timestamp, which excludes those from their aggregates.
    order_by = [time, "is_booking", key]
    running_aggs = Running(
        sums={name: name for name in BASE_AGGREGATES},
        maxima={name: name for name in MODEL_FLAG_INPUTS},
    )

    is_hot_key = build_hot_key_predicate(timeline, CUSTOMER_ID)
    cumulative_df = running_aggs.over_small_groups(
        timeline if is_hot_key is None else timeline.filter(~is_hot_key),
        [CUSTOMER_ID],
        order_by,
    )
    if is_hot_key is not None:
        cumulative_df = cumulative_df.unionByName(
            running_aggs.over_ranges(
                timeline.filter(is_hot_key), [CUSTOMER_ID], order_by
            )
        )
    flags = (F.zeroifnull(name).alias(name) for name in MODEL_FLAG_INPUTS)
    return cumulative_df.filter(~F.col("is_booking")).select(
        key, CUSTOMER_ID, time, *cash_flow_columns(), *flags
    )


def get_retention_cutoff(ledger: DataFrame, retention_days: int) -> date | None:
    """Return the first date of the retention period ending on the latest transaction date, or None if there is none."""
    return ledger.agg(
        F.date_sub(F.max(_TIMESTAMP_COLUMN).cast("date"), retention_days - 1)
    ).first()[0]


def split_by_cutoff(
    ledger: DataFrame, cutoff_date: date | None
) -> tuple[DataFrame, DataFrame]:
    """Split into retained rows, including those with null timestamps, and expired rows dated before ``cutoff_date``."""
    is_expired = F.col(_TIMESTAMP_COLUMN) < F.lit(cutoff_date).cast("date").cast(
        "timestamp_ntz"
    )
    return ledger.filter(~is_expired | is_expired.isNull()), ledger.filter(is_expired)


def compute_customer_totals(ledger: DataFrame, prefix: str) -> DataFrame:
    """Compute ``<prefix>_rows`` and the exact decimal totals ``<prefix>_debit`` and ``<prefix>_credit`` per customer."""
    pence = F.col("pence")
    return (
        with_pence(filter_rows_with_customer(ledger))
        .groupBy(CUSTOMER_ID)
        .agg(
            F.count("*").alias(f"{prefix}_rows"),
            (sum_debits(pence) / 100).cast(_TOTAL_TYPE).alias(f"{prefix}_debit"),
            (sum_credits(pence) / 100).cast(_TOTAL_TYPE).alias(f"{prefix}_credit"),
        )
    )
