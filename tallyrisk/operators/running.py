"""Running sums and maxima over groups of any size.

A window function sorts an entire group in one task. To avoid this, each group is split into ordered *blocks*.
The window is evaluated per block, and the aggregates of the preceding blocks are then joined back as a carry.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.runtime import checkpoint, get_shuffle_partition_count


@dataclass(frozen=True)
class Running:
    """Running aggregates to compute, as mappings from output column to source column.

    ``sums`` and ``maxima`` cover the strictly preceding rows of the group, defaulting to 0 and null respectively.
    ``totals`` are sums over the entire group.
    """

    sums: Mapping[str, str] = field(default_factory=dict)
    maxima: Mapping[str, str] = field(default_factory=dict)
    totals: Mapping[str, str] = field(default_factory=dict)

    def over_small_groups(
        self, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        """Compute the aggregates with a plain window. Each group must fit in a single task."""
        group_window = Window.partitionBy(*group_cols)
        preceding_window = group_window.orderBy(*order_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return df.withColumns(
            {
                name: F.zeroifnull(F.sum(source).over(preceding_window))
                for name, source in self.sums.items()
            }
            | {
                name: F.max(source).over(preceding_window)
                for name, source in self.maxima.items()
            }
            | {
                name: F.sum(source).over(group_window)
                for name, source in self.totals.items()
            }
        )

    def over_integers(
        self, df: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        """Compute the aggregates ordered by an integer column that is unique within each group.

        ``group_cols`` must not contain nulls. The integer's high bits are the block ID, so no sampling or
        checkpointing is needed. For any input, a block has at most 2^16 rows and a window over blocks at most 2^24.
        """
        sort_key = F.zeroifnull(F.col(order_col).cast("long"))
        block_cols = {
            "_wide_block": F.shiftright(sort_key, 40),
            "_block": F.shiftright(sort_key, 16),
        }
        return self._over_nested_blocks(
            df.withColumns(block_cols), group_cols, list(block_cols), order_col
        ).drop(*block_cols)

    def over_ranges(
        self, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        """Compute the aggregates ordered by any columns that form a unique key within each group.

        ``group_cols`` must not contain nulls. Blocks are Spark range partitions, which stay balanced for any key
        distribution. Their bounds are sampled, so they are checkpointed before being read twice.
        """
        num_blocks = get_shuffle_partition_count(df.sparkSession)
        keys = [*group_cols, "_block"]
        df = checkpoint(
            df.repartitionByRange(num_blocks, *group_cols, *order_cols).withColumn(
                "_block", F.spark_partition_id()
            )
        )
        partial_df = self.over_small_groups(
            df.repartitionById(num_blocks, "_block"), keys, order_cols
        )
        carry_df = self._of_summaries().over_small_groups(
            self._summaries(df, keys), group_cols, ["_block"]
        )
        # Only groups that span a block boundary need a carry, so at most two rows per block are broadcast.
        spanning_df = carry_df.withColumn(
            "_blocks", F.count("*").over(Window.partitionBy(*group_cols))
        ).filter("_blocks > 1")
        return self._with_carry(
            partial_df, F.broadcast(spanning_df), keys, "left"
        ).drop("_block")

    def _over_nested_blocks(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        block_cols: Sequence[str],
        order_col: str,
    ) -> DataFrame:
        keys = [*group_cols, *block_cols]
        partial_df = self.over_small_groups(df, keys, [order_col])
        if not block_cols:
            return partial_df
        carry_df = self._of_summaries()._over_nested_blocks(
            self._summaries(df, keys), group_cols, block_cols[:-1], block_cols[-1]
        )
        return self._with_carry(partial_df, carry_df, keys, "inner")

    def _summaries(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate to one row per block, naming each partial aggregate after its output column."""
        return df.groupBy(*keys).agg(
            *(
                F.sum(source).alias(name)
                for name, source in {**self.sums, **self.totals}.items()
            ),
            *(F.max(source).alias(name) for name, source in self.maxima.items()),
        )

    def _of_summaries(self) -> "Running":
        return Running(
            *(
                {name: name for name in names}
                for names in (self.sums, self.maxima, self.totals)
            )
        )

    def _with_carry(
        self, partial_df: DataFrame, carry_df: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        """Combine each block's partial results with the aggregates carried over from the other blocks."""
        packed_df = carry_df.select(
            *keys, F.struct(*self.sums, *self.maxima, *self.totals).alias("_carried")
        )
        carry = F.col("_carried")
        combined_cols = (
            {name: F.col(name) + F.zeroifnull(carry[name]) for name in self.sums}
            | {name: F.greatest(name, carry[name]) for name in self.maxima}
            | {name: F.coalesce(carry[name], name) for name in self.totals}
        )
        return (
            partial_df.join(packed_df, keys, how)
            .withColumns(combined_cols)
            .select(partial_df.columns)
        )
