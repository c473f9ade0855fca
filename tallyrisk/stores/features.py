"""Per-customer features maintained incrementally from a ledger store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators.features import customer_features
from tallyrisk.runtime import checkpoint
from tallyrisk.schemas import CUSTOMER_ID
from tallyrisk.sources.filesystem import join_path
from tallyrisk.sources.stored_table import DELETED, StoredTable
from tallyrisk.stores.ledger import LedgerStore


class FeatureStore:
    """Feature table that recomputes and writes only the customers affected by a delivery.

    Running totals are not enough, since a correction can clear a flag or reassign a transaction to another
    customer. The table's version matches the ledger version it reflects, so an interrupted run can resume.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = LedgerStore(spark, root)
        self.journal = self.ledger.journal
        self.table = StoredTable(spark, join_path(root, "features"), [CUSTOMER_ID])

    def create(self, ledger: DataFrame) -> None:
        """Initialize the ledger store and write every customer's features, skipping steps already completed."""
        self.ledger.create(ledger)
        self._catch_up()

    def merge(self, lines: DataFrame, listing: DataFrame | None = None) -> None:
        """Merge deliveries into the ledger, then upsert or delete the affected customers."""
        self.ledger.merge(lines, listing)
        self._catch_up()

    def read(self) -> DataFrame:
        """Return the current features."""
        return self.table.read()

    def _catch_up(self) -> None:
        feature_version = self.table.version()
        ledger_version = self.ledger.table.version()
        if feature_version is None:
            self.table.commit(ledger_version, customer_features(self.ledger.read()))
        elif feature_version < ledger_version:
            self.table.commit(
                ledger_version,
                self._rebuilt(
                    checkpoint(self.ledger.customers_changed_after(feature_version))
                ),
            )

    def _rebuilt(self, changed_customers: DataFrame) -> DataFrame:
        features = changed_customers.join(
            customer_features(self.ledger.read(at_least=changed_customers)),
            CUSTOMER_ID,
            "left",
        )
        return features.withColumn(DELETED, F.col("num_transactions").isNull())
