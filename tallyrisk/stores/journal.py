"""Journal of the delivered lines that a store has applied and the rows it has rejected."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators.rows import get_first_per_key
from tallyrisk.operators.skew import join_lookup
from tallyrisk.runtime import checkpoint, run_concurrently
from tallyrisk.schemas import DELIVERY_LINES, FILE_LISTING
from tallyrisk.sources.filesystem import MissingInputError, join_path
from tallyrisk.sources.stored_table import BATCH, BatchDirectories, StoredTable

LINE_POSITION_COLUMNS = ["file_name", "line_id"]


class RewrittenFileError(ValueError):
    """Raised when a rewritten file retracts records that the store has applied and cannot roll back."""

    def __init__(self, file_name: str):
        super().__init__(
            f"{file_name} takes back records that were applied. Send corrections under a new name."
        )


def delivery_order(by_file_name: bool) -> Column:
    """Return a sort key that orders lines across all deliveries and is comparable between runs.

    In a table of lines, ``line_id`` is globally ordered. Lines read from files are numbered per file, so
    they sort first by file name, which contains the date.
    """
    series = F.col("file_name") if by_file_name else F.lit("")
    return F.struct(series.alias("series"), "line_id")


@dataclass(frozen=True)
class Delivery:
    """The new or changed files detected by a run.

    ``offered`` holds all their lines, and ``fresh`` those not yet applied. ``withdrawn`` holds previously
    applied lines that have since been changed or removed, or is None if there are none.
    """

    contents: DataFrame
    offered: DataFrame
    fresh: DataFrame
    withdrawn: DataFrame | None
    listing: DataFrame | None


class Journal:
    """Side outputs of the runs that write to ``table``, stored as one batch per table version."""

    def __init__(self, spark: SparkSession, root: str, table: StoredTable):
        self._spark = spark
        self._root = root
        self._table = table

    def next_version(self) -> int:
        """Return the version that the next run will commit."""
        current_version = self._table.version()
        if current_version is None:
            raise MissingInputError(f"No store has been created at {self._root}")
        return current_version + 1

    def unopened(self, listing: DataFrame) -> DataFrame:
        """Return listed files that no committed run has read at this size and mtime. File names must be unique."""
        if (
            duplicate := listing.groupBy("file_name")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(
                f"Several delivered files are named {duplicate['file_name']}."
            )
        return checkpoint(
            self._unrecorded(
                listing, "opened_files", ["file_name", "length", "modified_at"]
            )
        )

    def compare(self, lines: DataFrame, listing: DataFrame | None) -> Delivery | None:
        """Diff ``lines`` against the journal and return the changes, or None if there are no files to process.

        With a ``listing``, ``lines`` must hold the full contents of its files. Without one, unchanged files are
        skipped by checksum. Only previously applied files that may have changed are compared line by line.
        """
        checksum = F.bit_xor(F.xxhash64("line_id", "csv_line")).alias("checksum")
        file_stats = lines.groupBy("file_name").agg(
            F.count("*").alias("lines"), checksum
        )
        if listing is None:
            file_stats = self._unrecorded(
                file_stats, "applied_files", file_stats.columns
            )
        file_stats = checkpoint(file_stats)
        if file_stats.isEmpty():
            return None
        file_names = file_stats.select("file_name")
        incoming = join_lookup(lines, file_names, "file_name", "left_semi").select(
            DELIVERY_LINES.names
        )
        applied = self._applied_lines(file_names)
        if applied is None:
            return Delivery(file_stats, incoming, incoming, None, listing)

        # When comparing complete files, treat a deleted line as blank.
        joined = incoming.join(
            applied, LINE_POSITION_COLUMNS, "left" if listing is None else "full"
        ).fillna("", "csv_line")
        changed = checkpoint(
            joined.filter(~F.col("csv_line").eqNullSafe(F.col("applied_line")))
        )
        retracted = (
            changed.withColumn("csv_line", F.col("applied_line"))
            .select(DELIVERY_LINES.names)
            .dropna()
        )
        new_lines = changed.select(DELIVERY_LINES.names)
        return Delivery(
            file_stats,
            incoming,
            new_lines,
            None if retracted.isEmpty() else retracted,
            listing,
        )

    def record(
        self, version: int, delivery: Delivery | None = None, **outputs: DataFrame
    ) -> None:
        """Write the delivery's journal entries and any other side outputs. Call before committing ``version``."""
        if delivery:
            opened_files = (
                self._no_files() if delivery.listing is None else delivery.listing
            )
            outputs |= {
                "applied_files": delivery.contents,
                "applied_lines": delivery.fresh,
                "opened_files": opened_files,
            }
        run_concurrently(
            self._spark,
            *(
                partial(self._folders(name).write, version, df)
                for name, df in outputs.items()
            ),
        )

    def read(self, output_name: str) -> DataFrame:
        """Read the named side output across all committed runs."""
        batch_dirs = self._folders(output_name)
        next_version = self.next_version()
        return batch_dirs.read(
            [batch_id for batch_id in batch_dirs.numbers() if batch_id < next_version]
        )

    def _unrecorded(
        self, df: DataFrame, output_name: str, keys: list[str]
    ) -> DataFrame:
        return (
            df
            if self.next_version() == 1
            else df.join(self.read(output_name), keys, "left_anti").select(df.columns)
        )

    def _applied_lines(self, file_names: DataFrame) -> DataFrame | None:
        """Return the latest ``applied_line`` per position in the given files, reading only batches that have them."""
        if self.next_version() == 1:
            return None
        batches = (
            self.read("applied_files")
            .join(file_names, "file_name", "left_semi")
            .select(BATCH)
            .distinct()
            .collect()
        )
        if not batches:
            return None
        lines = self._folders("applied_lines").read([row[BATCH] for row in batches])
        latest = get_first_per_key(
            join_lookup(lines, file_names, "file_name", "left_semi"),
            LINE_POSITION_COLUMNS,
            [F.desc(BATCH)],
        )
        return latest.select(
            *LINE_POSITION_COLUMNS, F.col("csv_line").alias("applied_line")
        )

    def _no_files(self) -> DataFrame:
        return self._spark.range(0, numPartitions=1).to(FILE_LISTING)

    def _folders(self, output_name: str) -> BatchDirectories:
        return BatchDirectories(self._spark, join_path(self._root, output_name))
