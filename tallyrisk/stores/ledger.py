"""Ledger store with one row per transaction id, upserted from deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators.amounts import parse_ledger_amount
from tallyrisk.operators.deliveries import LEDGER_FEED
from tallyrisk.operators.rows import get_first_per_key
from tallyrisk.runtime import checkpoint
from tallyrisk.schemas import CUSTOMER_ID, ROW_ORDER
from tallyrisk.sources.filesystem import join_path
from tallyrisk.sources.stored_table import StoredTable
from tallyrisk.stores.journal import Journal, RewrittenFileError, delivery_order

_KEY = "transaction_id"


class LedgerStore:
    """Transaction table in which each row tracks its source line and is never overwritten by an earlier line.

    Files can therefore be merged in any order and grouping. A merge writes only the changed rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(
            spark, join_path(root, "ledger"), [_KEY], looked_up=True
        )
        self.journal = Journal(spark, root, self.table)

    def create(self, ledger: DataFrame) -> None:
        """Initialize the store with the earliest row per transaction id, unless it already exists."""
        if self.table.version() is not None:
            return
        self.journal.record(0, rows_without_id=ledger.filter(F.col(_KEY).isNull()))
        earliest = get_first_per_key(
            ledger.filter(F.col(_KEY).isNotNull()), [_KEY], [ROW_ORDER]
        )
        initial_rows = earliest.select(*LEDGER_FEED.columns).withColumns(
            {
                "amount": parse_ledger_amount(ledger),
                "origin": F.lit("kept"),
                "delivered_as": F.lit(None).cast(
                    "struct<series string, line_id bigint>"
                ),
                "previous_customer_id": F.lit(None).cast("string"),
            }
        )
        self.table.commit(0, initial_rows)

    def merge(self, lines: DataFrame, listing: DataFrame | None = None) -> None:
        """Merge new lines into the ledger. Lines that are malformed or have no id go to ``quarantine``.

        Pass the file ``listing`` if the lines were read from files. A known file may be appended to or
        corrected. If it drops a previously applied transaction, the merge fails and applies nothing.
        """
        version = self.journal.next_version()
        delivery = self.journal.compare(lines, listing)
        if delivery is None:
            return
        new_lines = delivery.fresh
        from_files = listing is not None
        records = checkpoint(LEDGER_FEED.accepted(new_lines, keep=new_lines.columns))
        without_id = records.filter(F.col(_KEY).isNull()).select(
            *new_lines.columns, F.lit("no_transaction_id").alias("reason")
        )
        if delivery.withdrawn is not None:
            records = checkpoint(LEDGER_FEED.accepted(delivery.offered))
            retracted = LEDGER_FEED.accepted(delivery.withdrawn).dropna(subset=_KEY)
            if missing_row := retracted.join(
                records, [_KEY, "file_name" if from_files else "line_id"], "left_anti"
            ).first():
                raise RewrittenFileError(missing_row["file_name"])
        self.journal.record(
            version,
            delivery,
            quarantine=LEDGER_FEED.malformed(new_lines).unionByName(without_id),
        )
        incoming = records.filter(F.col(_KEY).isNotNull()).select(
            *LEDGER_FEED.columns, delivery_order(from_files).alias("delivered_as")
        )
        self.table.commit(version, self._changes(incoming, from_files))

    def read(self, at_least: DataFrame | None = None) -> DataFrame:
        """Return the current ledger, optionally pruned to a subset that includes the customers in ``at_least``.

        A row's ``origin`` is ``kept`` if its id was never delivered, ``inserted`` if the id appeared only in
        deliveries, and ``replaced`` if it appeared in both the initial ledger and a delivery.
        """
        return self.table.read(at_least).select(*LEDGER_FEED.columns, "origin")

    def customers_changed_after(self, version: int) -> DataFrame:
        """Return the customers with a transaction inserted, reassigned or corrected after ``version``."""
        customer_ids = F.explode(F.array(CUSTOMER_ID, "previous_customer_id")).alias(
            CUSTOMER_ID
        )
        return (
            self.table.changes_after(version).select(customer_ids).dropna().distinct()
        )

    def _changes(self, incoming: DataFrame, from_files: bool) -> DataFrame:
        """Return the rows to upsert, with origin and previous customer. A re-read file supersedes its old version."""
        stored = self.table.read(at_least=incoming.select(_KEY))
        existing = stored.select(
            _KEY, F.struct("origin", "delivered_as", CUSTOMER_ID).alias("before")
        )
        order_column = "delivered_as.series" if from_files else "delivered_as"
        is_stale = F.col(f"before.{order_column}") > F.col(order_column)
        return (
            get_first_per_key(incoming, [_KEY], [F.desc("delivered_as")])
            .join(existing, _KEY, "left")
            .filter(~is_stale | is_stale.isNull())
            .select(
                *LEDGER_FEED.columns,
                F.when(F.col("before.origin") != "inserted", "replaced")
                .otherwise("inserted")
                .alias("origin"),
                "delivered_as",
                F.col("before")[CUSTOMER_ID].alias("previous_customer_id"),
            )
        )
