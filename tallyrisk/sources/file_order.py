"""Record numbering for text files.

Rules such as keeping the first label depend on file order, which a distributed scan does not preserve: Spark
divides files into splits and reads them in any order. Order is only guaranteed within a split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.operators.running import Running
from tallyrisk.operators.skew import fits_broadcast
from tallyrisk.runtime import checkpoint

FILE_PATH = "_file_path"
SPLIT_COLUMNS = [FILE_PATH, "_split_start"]


def with_split_columns(scan: DataFrame) -> DataFrame:
    """Add each record's source file path and split offset to a batch or streaming file scan."""
    return scan.withColumns(
        {
            FILE_PATH: F.col("_metadata.file_path"),
            "_split_start": F.col("_metadata.file_block_start"),
        }
    )


def with_record_numbers(
    records: DataFrame, output_col: str, per_file: bool = False, keep_path: bool = False
) -> DataFrame:
    """Add 1-based record numbers to the output of ``with_split_columns``, ordered by file path and position.

    ``per_file`` restarts the numbering in each file, and ``keep_path`` keeps the ``FILE_PATH`` column.

    The records are checkpointed because Spark may split the files differently on a second scan if
    executors are added or removed. The window then processes only one row per split.
    """
    indexed_df = checkpoint(
        records.withColumn("_place", F.monotonically_increasing_id())
    )
    split_sizes = indexed_df.groupBy(*SPLIT_COLUMNS).agg(
        F.count("*").alias("_records"), F.min("_place").alias("_first")
    )
    partition_cols = [FILE_PATH] if per_file else []
    offsets = checkpoint(
        Running(sums={"_before": "_records"}).over_small_groups(
            split_sizes, partition_cols, SPLIT_COLUMNS
        )
    )
    record_number = F.col("_before") + (F.col("_place") - F.col("_first")) + 1
    joined_df = indexed_df.join(
        F.broadcast(offsets) if fits_broadcast(offsets) else offsets, SPLIT_COLUMNS
    )
    projected_df = (
        records.drop("_split_start") if keep_path else records.drop(*SPLIT_COLUMNS)
    )
    return joined_df.select(record_number.alias(output_col), *projected_df.columns)


def reassemble_records(
    fragments: DataFrame,
    record_id: Column,
    order_col: str,
    separator: str,
    *extra_aggs: Column
) -> DataFrame:
    """Concatenate ``value`` fragments by ``record_id``, the ``order_col`` value of each record's first fragment.

    Blocks of consecutive records act as splits, so the result can be passed to ``with_record_numbers``.
    """
    blocks = fragments.withColumns(
        {"record": record_id, "_split_start": F.shiftright(record_id, 16)}
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, "value")))["value"], separator
    )
    records = (
        blocks.repartition(*SPLIT_COLUMNS)
        .groupBy(*SPLIT_COLUMNS, "record")
        .agg(text.alias("value"), *extra_aggs)
    )
    return records.sortWithinPartitions(*SPLIT_COLUMNS, "record")
