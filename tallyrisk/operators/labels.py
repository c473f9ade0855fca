"""Resolve duplicate and conflicting label rows to one label per customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.operators.rows import union_all
from tallyrisk.operators.skew import join_lookup
from tallyrisk.schemas import CUSTOMER_ID, LABEL, ROW_ORDER


def has_valid_label() -> Column:
    """Return a predicate that is true when the label is 0 or 1."""
    return F.col(LABEL).isin(0, 1)


def outcome_aggregates() -> list[Column]:
    """Return the ``customers``, ``defaults`` and ``default_rate`` aggregates. Rows must satisfy ``has_valid_label``."""
    return [
        F.count("*").alias("customers"),
        F.sum(LABEL).alias("defaults"),
        F.avg(LABEL).alias("default_rate"),
    ]


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Keep rows with a non-null customer ID and a label of 0 or 1."""
    return labels.filter(F.col(CUSTOMER_ID).isNotNull() & has_valid_label())


def get_first_labels(labels: DataFrame, order_col: str = ROW_ORDER) -> DataFrame:
    """Return each customer's earliest label by ``order_col``, even if that label is null."""
    customer_labels = labels.filter(F.col(CUSTOMER_ID).isNotNull())
    return customer_labels.groupBy(CUSTOMER_ID).agg(
        F.min_by(LABEL, order_col).alias(LABEL)
    )


def get_known_outcomes(labels: DataFrame) -> DataFrame:
    """Return the rows from ``get_first_labels`` whose label is 0 or 1."""
    return get_first_labels(labels).filter(has_valid_label())


def union_stored_and_delivered(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Union the valid labels from both inputs, with a ``row_ord`` that sorts stored rows first."""

    def select_with_sort_key(
        df: DataFrame, source_rank: int, order_col: str
    ) -> DataFrame:
        sort_key = F.struct(
            F.lit(source_rank).alias("source"), F.col(order_col).alias("place")
        )
        return filter_valid_labels(df).select(
            sort_key.alias(ROW_ORDER), CUSTOMER_ID, LABEL
        )

    return select_with_sort_key(stored, 0, ROW_ORDER).union(
        select_with_sort_key(delivered, 1, "line_id")
    )


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one row per customer whose valid labels all agree, with their earliest ``row_ord`` and row count."""
    return _aggregate_labels_by_customer(labels).filter("agreed").drop("agreed")


def get_rejected_labels(labels: DataFrame) -> DataFrame:
    """Return the rows excluded by ``get_consistent_labels``, each with a rejection ``reason``."""
    rejection_reason = (
        F.when(F.col(CUSTOMER_ID).isNull(), "no_customer_id")
        .when(F.col(LABEL).isNull(), "no_label")
        .when(~has_valid_label(), "label_not_0_or_1")
    )
    invalid_labels = labels.withColumn("reason", rejection_reason).filter(
        F.col("reason").isNotNull()
    )
    conflicting_ids = (
        _aggregate_labels_by_customer(labels)
        .filter(~F.col("agreed"))
        .select(CUSTOMER_ID)
    )
    conflicting_labels = join_lookup(
        filter_valid_labels(labels), conflicting_ids, CUSTOMER_ID
    )
    return invalid_labels.unionByName(
        conflicting_labels.withColumn("reason", F.lit("contradicting_labels"))
    )


def find_duplicate_label_keys(labels: DataFrame) -> DataFrame:
    """Return duplicate customer IDs (including null), each with a conflict flag and its earliest label."""
    return (
        labels.groupBy(CUSTOMER_ID)
        .agg(
            (F.count("*") - 1).alias("surplus_rows"),
            (~F.min(LABEL).eqNullSafe(F.max(LABEL))).alias("conflicting"),
            F.min_by(LABEL, ROW_ORDER).alias("first_label"),
        )
        .filter(F.col("surplus_rows") > 0)
    )


def compute_label_coverage(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify every customer in either table as ``matched``, ``unlabelled`` or ``orphan_label``."""
    combined_df = union_all(
        [
            ledger.select(CUSTOMER_ID, F.lit(1).alias("in_ledger")),
            labels.select(CUSTOMER_ID, F.lit(1).alias("in_labels")),
        ]
    )
    coverage = (
        F.when(F.col("label_rows") == 0, "unlabelled")
        .when(F.col("ledger_rows") == 0, "orphan_label")
        .otherwise("matched")
    )
    return (
        combined_df.filter(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(
            F.count("in_ledger").alias("ledger_rows"),
            F.count("in_labels").alias("label_rows"),
        )
        .withColumn("coverage", coverage)
    )


def _aggregate_labels_by_customer(labels: DataFrame) -> DataFrame:
    return (
        filter_valid_labels(labels)
        .groupBy(CUSTOMER_ID)
        .agg(
            F.min(LABEL).alias(LABEL),
            F.min(ROW_ORDER).alias("first_row_ord"),
            F.count("*").alias("label_rows"),
            (F.min(LABEL) == F.max(LABEL)).alias("agreed"),
        )
    )
