"""Label store with one outcome per customer. Deliveries add labels without overwriting the initial ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators.deliveries import LABEL_FEED
from tallyrisk.operators.labels import filter_valid_labels
from tallyrisk.operators.skew import join_lookup
from tallyrisk.runtime import checkpoint
from tallyrisk.schemas import CUSTOMER_ID, LABEL, ROW_ORDER
from tallyrisk.sources.filesystem import join_path
from tallyrisk.sources.stored_table import StoredTable
from tallyrisk.stores.journal import (
    LINE_POSITION_COLUMNS,
    Journal,
    RewrittenFileError,
    delivery_order,
)


class LabelStore:
    """Stores each customer's first valid label (0 or 1). Initial labels take precedence over delivered ones.

    Each row holds the selected candidate and the counts of zeros and ones seen. Incoming labels use the same
    schema, so a merge is a single aggregation and files can arrive in any order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(
            spark, join_path(root, "labels"), [CUSTOMER_ID], looked_up=True
        )
        self.journal = Journal(spark, root, self.table)

    def create(self, labels: DataFrame) -> None:
        """Initialize the store from ``labels``, unless it already exists."""
        if self.table.version() is None:
            initial_labels = labels.withColumns(
                {"line_id": F.col(ROW_ORDER), "file_name": F.lit("")}
            )
            self._commit(
                0,
                _build_label_candidates(
                    initial_labels, delivered=False, by_file_name=False
                ),
            )

    def merge(self, lines: DataFrame, listing: DataFrame | None = None) -> None:
        """Merge new lines into the store. Pass the file ``listing`` if the lines were read from files.

        Malformed lines go to ``quarantine``, and labels that conflict with the selected one to ``contradictions``.
        A known file may be appended to. If it changes or moves an applied label, the merge fails and applies nothing.
        """
        version = self.journal.next_version()
        delivery = self.journal.compare(lines, listing)
        if delivery is None:
            return
        labels = checkpoint(LABEL_FEED.accepted(delivery.fresh))
        if delivery.withdrawn is not None:
            applied_labels = filter_valid_labels(
                LABEL_FEED.accepted(delivery.withdrawn)
            )
            join_keys = [*LINE_POSITION_COLUMNS, CUSTOMER_ID, LABEL]
            if missing_row := applied_labels.join(
                labels, join_keys, "left_anti"
            ).first():
                raise RewrittenFileError(missing_row["file_name"])
            labels = labels.join(applied_labels, join_keys, "left_anti")
        self.journal.record(
            version, delivery, quarantine=LABEL_FEED.malformed(delivery.fresh)
        )
        candidates = _build_label_candidates(
            labels, delivered=True, by_file_name=listing is not None
        )
        self._commit(
            version,
            candidates.unionByName(
                self.table.read(at_least=candidates.select(CUSTOMER_ID))
            ),
        )

    def read(self) -> DataFrame:
        """Return each customer's label, its origin (``stored`` or ``delivered``) and its conflict count."""
        label = F.col("claim")[LABEL]
        return self.table.read().select(
            CUSTOMER_ID,
            label.alias(LABEL),
            F.when(F.col("claim.delivered"), "delivered")
            .otherwise("stored")
            .alias("origin"),
            F.when(label == 1, F.col("zeros"))
            .otherwise(F.col("ones"))
            .alias("contradictions"),
        )

    def _commit(self, version: int, candidates: DataFrame) -> None:
        resolved = checkpoint(
            candidates.groupBy(CUSTOMER_ID).agg(
                F.min("claim").alias("claim"),
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
            )
        )
        customers_with_conflicts = resolved.filter(
            (F.col("zeros") > 0) & (F.col("ones") > 0)
        )
        selected_labels = customers_with_conflicts.select(
            CUSTOMER_ID, F.col("claim")[LABEL].alias("winner")
        )
        conflicting_labels = (
            join_lookup(
                candidates.select(CUSTOMER_ID, "claim.*"), selected_labels, CUSTOMER_ID
            )
            .filter(F.col(LABEL) != F.col("winner"))
            .select(CUSTOMER_ID, LABEL, "file_name", "place.line_id")
        )
        self.journal.record(version, contradictions=conflicting_labels)
        self.table.commit(version, resolved)


def _build_label_candidates(
    labels: DataFrame, delivered: bool, by_file_name: bool
) -> DataFrame:
    candidate = F.struct(
        F.lit(delivered).alias("delivered"),
        delivery_order(by_file_name).alias("place"),
        LABEL,
        "file_name",
    )
    ones = F.col(LABEL).cast("long")
    return filter_valid_labels(labels).select(
        CUSTOMER_ID,
        candidate.alias("claim"),
        (1 - ones).alias("zeros"),
        ones.alias("ones"),
    )
