"""Queries that run the ingestion, cleansing, merge and retention jobs and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.jobs import cleansing, maintenance
from tallyrisk.plans.data_folder import LABEL_LINES, LABELS, LEDGER, LEDGER_LINES
from tallyrisk.runtime import new_scratch_path
from tallyrisk.stores.features import FeatureStore
from tallyrisk.stores.ledger import LedgerStore


def ingest_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered transactions into typed rows, quarantining malformed lines."""
    accepted = cleansing.ingest_ledger(
        spark, LEDGER_LINES.path(data_dir), new_scratch_path(spark)
    )
    return _cast_amount_to_double(accepted).drop("file_name")


def ingest_labels_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered labels into typed rows, quarantining malformed lines."""
    return cleansing.ingest_labels(
        spark, LABEL_LINES.path(data_dir), new_scratch_path(spark)
    ).drop("file_name")


def dedupe_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ledger, keeping the first occurrence of each record."""
    return cleansing.dedupe_ledger(
        spark, LEDGER.path(data_dir), new_scratch_path(spark)
    )


def cleanse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one label per customer, excluding customers with conflicting labels."""
    return cleansing.cleanse_labels(
        spark, LABELS.path(data_dir), new_scratch_path(spark)
    )


def upsert_ledger_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delivered transactions and return the stored ledger."""
    return _cast_amount_to_double(
        _run_incremental_merges(
            LedgerStore(spark, new_scratch_path(spark)), spark, data_dir
        )
    )


def refresh_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delivered transactions and return the refreshed customer features."""
    return _run_incremental_merges(
        FeatureStore(spark, new_scratch_path(spark)), spark, data_dir
    )


def merge_label_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all label deliveries and return the stored labels."""
    input_paths = LABELS.path(data_dir), LABEL_LINES.path(data_dir)
    return maintenance.merge_label_deliveries(
        spark, *input_paths, new_scratch_path(spark)
    )


def retain_recent_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 90-day retention and summarize each customer's retained transactions and archived totals."""
    return maintenance.retain_recent_ledger(
        spark, LEDGER.path(data_dir), new_scratch_path(spark)
    )


def _run_incremental_merges(
    store: LedgerStore | FeatureStore, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run the initial load, a backfill, and a daily incremental merge in which only the last file is new."""
    lines = LEDGER_LINES.read(spark, data_dir)
    store.create(LEDGER.read(spark, data_dir))
    store.merge(
        lines.filter(F.col("file_name") < lines.agg(F.max("file_name")).first()[0])
    )
    store.merge(lines)
    return store.read()


def _cast_amount_to_double(df: DataFrame) -> DataFrame:
    return df.withColumn("amount", F.col("amount").cast("double"))
