"""Parse raw CSV lines into typed rows. Each line is classified as skipped, malformed or accepted."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.amounts import amount_value
from tallyrisk.functions.csv_fields import (
    detect_line_error,
    null_if_missing,
    split_raw_fields,
    unquote_field,
)
from tallyrisk.functions.numbers import zero_or_one
from tallyrisk.functions.timestamps import iso_timestamp
from tallyrisk.operators.rows import with_pushdown_barrier, union_all
from tallyrisk.schemas import CUSTOMER_ID, LABEL, LEDGER_FIELDS


@dataclass(frozen=True)
class CsvFeed:
    """The schema of a CSV feed: ordered column names and parsers for the non-string columns.

    Methods take a batch or streaming DataFrame with ``line_id``, ``file_name`` and ``csv_line`` columns and
    do not shuffle.
    """

    columns: Sequence[str]
    parsers: Mapping[str, Callable[[Column], Column]]

    def skipped(self, lines: DataFrame) -> DataFrame:
        """Return blank lines and header lines."""
        return lines.filter(self._is_skipped())

    def malformed(self, lines: DataFrame) -> DataFrame:
        """Return lines with too many fields or an improperly closed quote, with the error in ``reason``."""
        validated_df = lines.filter(~self._is_skipped()).withColumn(
            "reason", self._fault()
        )
        return validated_df.filter(F.col("reason").isNotNull())

    def accepted(
        self, lines: DataFrame, keep: Sequence[str] = ("line_id", "file_name")
    ) -> DataFrame:
        """Parse well-formed data lines into typed columns, passing through the ``keep`` columns.

        Missing trailing fields, missing-value tokens and unparseable values become null without dropping the row.
        """
        well_formed_df = lines.filter(~self._is_skipped() & self._fault().isNull())
        split_df = with_pushdown_barrier(
            well_formed_df.withColumn("fields", split_raw_fields(F.col("csv_line"))),
            "fields",
        )
        unquoted_df = split_df.select(
            *keep,
            *(
                unquote_field(F.get("fields", index)).alias(name)
                for index, name in enumerate(self.columns)
            ),
        )
        normalized_df = unquoted_df.withColumns(
            {name: null_if_missing(F.col(name)) for name in self.columns}
        )
        return normalized_df.withColumns(
            {name: parse(F.col(name)) for name, parse in self.parsers.items()}
        )

    def _is_skipped(self) -> Column:
        line = F.col("csv_line")
        return (F.trim(line) == "") | (line == ",".join(self.columns))

    def _fault(self) -> Column:
        return detect_line_error(F.col("csv_line"), len(self.columns))


LEDGER_FEED = CsvFeed(
    LEDGER_FIELDS, {"txn_timestamp": iso_timestamp, "amount": amount_value}
)
LABEL_FEED = CsvFeed((CUSTOMER_ID, LABEL), {LABEL: zero_or_one})


def summarize_ingestion_by_file(
    skipped: DataFrame, quarantined: DataFrame, accepted: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Count skipped, quarantined and accepted lines per file. ``extra_aggs`` are computed over all three inputs."""
    dfs_by_status = {
        "skipped": skipped,
        "quarantined": quarantined,
        "accepted": accepted,
    }
    return (
        union_all(
            df.withColumn("way", F.lit(status)) for status, df in dfs_by_status.items()
        )
        .groupBy("file_name")
        .agg(
            *(
                F.count_if(F.col("way") == status).alias(f"{status}_lines")
                for status in dfs_by_status
            ),
            *extra_aggs,
        )
    )
