"""Definitions and loaders for the standard bank tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyrisk import schemas
from tallyrisk.operators.quality import AuditedTable, build_audited_tables
from tallyrisk.operators.training_sets import training_set
from tallyrisk.sources.filesystem import join_path
from tallyrisk.sources.readers import read_table


@dataclass(frozen=True)
class Table:
    """A table stored as the Parquet file or directory ``<name>.parquet`` in a data folder."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return join_path(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return read_table(spark, self.path(data_dir), self.schema)


LEDGER = Table("bank_transactions", schemas.LEDGER)
LABELS = Table("default_labels", schemas.LABELS)
LEDGER_LINES = Table("ledger_csv_lines", schemas.DELIVERY_LINES)
LABEL_LINES = Table("label_csv_lines", schemas.DELIVERY_LINES)
REQUESTS = Table("scoring_requests", schemas.REQUESTS)
SERVICE_LOG = Table("service_log", schemas.SERVICE_LOG)
MODELS = Table("risk_models", schemas.build_model_schema(schemas.MODEL_INPUTS))
KEYWORD_RULES = Table("keyword_rules", schemas.KEYWORD_RULES)

TABLES = (
    LEDGER,
    LABELS,
    LEDGER_LINES,
    LABEL_LINES,
    REQUESTS,
    SERVICE_LOG,
    MODELS,
    KEYWORD_RULES,
)


def load_audited_tables(spark: SparkSession, data_dir: str) -> list[AuditedTable]:
    """Load the ledger and the labels for auditing."""
    return build_audited_tables(
        LEDGER.read(spark, data_dir), LABELS.read(spark, data_dir)
    )


def load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set lazily so Spark can prune feature columns that a report does not use."""
    return training_set(LEDGER.read(spark, data_dir), LABELS.read(spark, data_dir))
