"""Per-customer cash-flow and keyword features.

All of a customer's features come from one aggregation with fixed-size buffers. Partial aggregation runs
before the shuffle, so even a customer with a third of the ledger's rows does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.amounts import mean_pounds, sum_credits, sum_debits, to_pounds
from tallyrisk.operators.amounts import with_pence
from tallyrisk.operators.flags import (
    MODEL_FLAG_TO_FEATURE,
    NO_FLAGS,
    SUBSTRING_FLAGS,
    KeywordFlags,
)
from tallyrisk.schemas import CUSTOMER_ID

BASE_AGGREGATES = ("txn_count", "n_amounts", "debit_pence", "credit_pence")


def filter_rows_with_customer(ledger: DataFrame) -> DataFrame:
    """Return transactions with a non-null customer ID."""
    return ledger.filter(F.col(CUSTOMER_ID).isNotNull())


def aggregate_by_customer(
    ledger: DataFrame,
    flags: KeywordFlags = NO_FLAGS,
    by: Sequence[Column | str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``BASE_AGGREGATES``, flags and any ``extra`` aggregates, grouped by customer and ``by``.

    Base aggregates are exact and additive across periods; flags are combined with max. Debits and credits
    are classified by the sign of the amount, regardless of ``txn_type``.
    """
    pence = F.col("pence")
    return (
        flags.mark(with_pence(filter_rows_with_customer(ledger)))
        .groupBy(CUSTOMER_ID, *by)
        .agg(
            F.count("transaction_id").alias("txn_count"),
            F.count(pence).alias("n_amounts"),
            sum_debits(pence).alias("debit_pence"),
            sum_credits(pence).alias("credit_pence"),
            *(F.max(name).alias(name) for name in flags.names),
            *extra,
        )
    )


def net_pence() -> Column:
    """Return the net cash flow in pence (credits plus signed debits) from ``BASE_AGGREGATES``."""
    return F.col("debit_pence") + F.col("credit_pence")


def cash_flow_columns() -> list[Column]:
    """Derive ``txn_count``, ``total_debit``, ``total_credit`` and ``avg_amount`` from ``BASE_AGGREGATES``."""
    return [
        F.col("txn_count"),
        to_pounds(F.col("debit_pence")).alias("total_debit"),
        to_pounds(F.col("credit_pence")).alias("total_credit"),
        mean_pounds(net_pence(), F.col("n_amounts")).alias("avg_amount"),
    ]


def customer_features(
    ledger: DataFrame,
    flags: KeywordFlags = SUBSTRING_FLAGS,
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Compute the seven numeric features and the flags for each customer. Supports batch and streaming input.

    ``also_sum`` lists additional columns to sum in the same pass.
    """
    volatility = (
        F.when(F.min("pence") < F.max("pence"), F.stddev_samp("pence"))
        .otherwise(0.0)
        .alias("std_pence")
    )
    aggregated_df = aggregate_by_customer(
        ledger,
        flags,
        extra=[volatility, *(F.sum(name).alias(name) for name in also_sum)],
    )
    debit = to_pounds(F.col("debit_pence"))
    credit = to_pounds(F.col("credit_pence"))
    return aggregated_df.select(
        CUSTOMER_ID,
        F.col("txn_count").alias("num_transactions"),
        mean_pounds(net_pence(), F.col("n_amounts")).alias("avg_transaction_amount"),
        debit.alias("total_debit"),
        credit.alias("total_credit"),
        to_pounds(net_pence()).alias("balance_change"),
        (F.abs(debit) / (credit + 1)).alias("debit_credit_amount_ratio"),
        to_pounds(F.col("std_pence")).alias("std_dev_amount"),
        *flags.names,
        *also_sum,
    )


def numeric_features(ledger: DataFrame) -> DataFrame:
    """Compute count, mean, totals, net flow, debit ratio and volatility per customer. Descriptions are not read."""
    return customer_features(ledger, NO_FLAGS)


def text_features(
    ledger: DataFrame, flags: KeywordFlags = SUBSTRING_FLAGS
) -> DataFrame:
    """Compute keyword flags per customer, set if any of their descriptions matches. Amounts are not read."""
    flagged_df = flags.mark(filter_rows_with_customer(ledger))
    return flagged_df.groupBy(CUSTOMER_ID).agg(
        *(F.max(name).alias(name) for name in flags.names)
    )


def scoring_records(features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map ``customer_features`` output to the nine model inputs by name, passing through the ``keep`` columns."""
    return features.select(
        CUSTOMER_ID,
        F.col("num_transactions").cast("double").alias("txn_count"),
        "total_debit",
        "total_credit",
        F.col("avg_transaction_amount").alias("avg_amount"),
        *(
            F.col(feature).alias(name)
            for name, feature in MODEL_FLAG_TO_FEATURE.items()
        ),
        *keep,
    )
