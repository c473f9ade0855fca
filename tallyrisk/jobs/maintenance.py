"""Maintenance jobs that keep stored tables up to date.

The merge jobs initialize their store from ``ledger`` or ``labels`` on the first run. They reread a file only
if its size or modification time has changed, so they can run daily against the same landing directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators.features import filter_rows_with_customer
from tallyrisk.operators.history import (
    get_retention_cutoff,
    monthly_features,
    compute_customer_totals,
    split_by_cutoff,
)
from tallyrisk.operators.rows import sum_by_key
from tallyrisk.runtime import run_concurrently
from tallyrisk.schemas import CUSTOMER_ID
from tallyrisk.sources.filesystem import join_path, detect_format
from tallyrisk.sources.readers import (
    list_files,
    read_delivered_files,
    read_delivery_lines,
    read_labels,
    read_ledger,
    read_table,
)
from tallyrisk.sources.writers import write_table
from tallyrisk.stores.features import FeatureStore
from tallyrisk.stores.labels import LabelStore
from tallyrisk.stores.ledger import LedgerStore


def merge_ledger_deliveries(
    spark: SparkSession, ledger: str, deliveries: str, store: str
) -> DataFrame:
    """Upsert transactions into the stored ledger, replacing resent or corrected ones."""
    return _merge(
        spark, LedgerStore(spark, store), lambda: read_ledger(spark, ledger), deliveries
    )


def merge_label_deliveries(
    spark: SparkSession, labels: str, deliveries: str, store: str
) -> DataFrame:
    """Merge newly delivered outcomes into the stored labels without overwriting known outcomes."""
    return _merge(
        spark, LabelStore(spark, store), lambda: read_labels(spark, labels), deliveries
    )


def refresh_feature_store(
    spark: SparkSession, ledger: str, deliveries: str, store: str
) -> DataFrame:
    """Merge deliveries into the stored ledger and recompute features for the affected customers."""
    return _merge(
        spark,
        FeatureStore(spark, store),
        lambda: read_ledger(spark, ledger),
        deliveries,
    )


def store_monthly_features(spark: SparkSession, ledger: str, output: str) -> DataFrame:
    """Write cash-flow totals per customer and month to ``monthly_features``."""
    return write_table(
        monthly_features(read_ledger(spark, ledger)),
        join_path(output, "monthly_features"),
    )


def retain_recent_ledger(
    spark: SparkSession,
    ledger: str,
    output: str,
    days: int = 90,
    earlier_totals: str | None = None,
) -> DataFrame:
    """Retain the last ``days`` days in ``kept_transactions`` and aggregate older rows into ``archived_totals``.

    Rows with a null customer ID go to ``rows_without_customer``. If a previous run already trimmed ``ledger``,
    pass that run's archive as ``earlier_totals`` to carry it forward. Returns the retained and archived totals
    per customer.
    """
    transactions = read_ledger(spark, ledger)
    cutoff = get_retention_cutoff(transactions, days)
    recent, expired = split_by_cutoff(filter_rows_with_customer(transactions), cutoff)
    archive = compute_customer_totals(expired, "archived")
    if earlier_totals:
        archive = sum_by_key(
            archive.unionByName(read_table(spark, earlier_totals, archive.schema)),
            [CUSTOMER_ID],
        )
    retained, archived, _ = run_concurrently(
        spark,
        lambda: write_table(recent, join_path(output, "kept_transactions")),
        lambda: write_table(archive, join_path(output, "archived_totals")),
        lambda: write_table(
            transactions.filter(F.col(CUSTOMER_ID).isNull()),
            join_path(output, "rows_without_customer"),
        ),
    )
    totals = (
        compute_customer_totals(retained, "kept")
        .join(archived, CUSTOMER_ID, "full")
        .fillna(0)
    )
    metric_columns = (
        F.col(name).cast("long" if name.endswith("_rows") else "double")
        for name in totals.columns[1:]
    )
    return totals.select(
        CUSTOMER_ID, F.lit(cutoff).cast("date").alias("kept_from"), *metric_columns
    )


def _merge(
    spark: SparkSession,
    store: LedgerStore | LabelStore | FeatureStore,
    read_initial_load: Callable[[], DataFrame],
    deliveries: str,
) -> DataFrame:
    is_csv = detect_format(spark, deliveries) == "csv"
    if store.table.version() is None:
        store.create(read_initial_load())
    if is_csv:
        pending_files = store.journal.unopened(list_files(spark, deliveries))
        store.merge(read_delivered_files(pending_files), pending_files)
    else:
        store.merge(read_delivery_lines(spark, deliveries))
    return store.read()
