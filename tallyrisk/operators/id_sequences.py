"""Gap detection for sequential IDs.

Observed ID numbers are stored as a sparse bitmap of 64-bit words. Consecutive IDs compress 64-fold before
the shuffle, and cost scales with row count rather than ID range: an outlier ID of 10^17 adds only one word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.ids import id_number
from tallyrisk.functions.numbers import shift_left
from tallyrisk.operators.rows import union_all
from tallyrisk.operators.running import Running
from tallyrisk.runtime import checkpoint


@dataclass(frozen=True)
class IdSequence:
    """An ID column whose values are expected to be ``prefix`` followed by consecutive numbers."""

    table_name: str
    rows: DataFrame
    column_name: str
    prefix: str

    def number(self) -> Column:
        """Return the numeric part of each ID, or null if it has none."""
        return id_number(F.col(self.column_name), self.prefix)


def check_contiguity(sequences: Sequence[IdSequence]) -> DataFrame:
    """Return one row per sequence with its ID range, missing ID count and check ``outcome``."""

    def build_stats(index: int, sequence: IdSequence) -> Column:
        ignored_rows, bits, word_min, word_max = (
            F.when(F.col("sequence") == index, F.col(name))
            for name in ("ignored", "bits", "least", "greatest")
        )
        distinct_ids = F.zeroifnull(F.sum(F.bit_count(bits)))
        return F.struct(
            F.lit(sequence.table_name).alias("table_name"),
            F.lit(sequence.column_name).alias("column_name"),
            F.zeroifnull(F.sum(ignored_rows)).alias("ignored_rows"),
            F.min(word_min).alias("min_id"),
            F.max(word_max).alias("max_id"),
            distinct_ids.alias("distinct_ids"),
            (F.max(word_max) - F.min(word_min) + 1 - distinct_ids).alias("missing_ids"),
        )

    missing_ids = F.col("missing_ids")
    outcome = (
        F.when(missing_ids == 0, "contiguous")
        .when(missing_ids > 0, "gapped")
        .otherwise("no_valid_ids")
    )
    stats_df = _build_bitmaps(sequences).agg(
        F.array(*(build_stats(*entry) for entry in enumerate(sequences))).alias(
            "packed"
        )
    )
    return stats_df.select(F.inline("packed")).withColumn("outcome", outcome)


def find_missing_ranges(sequences: Sequence[IdSequence]) -> DataFrame:
    """Return one row per maximal range of missing IDs between each sequence's minimum and maximum."""
    bitmap_df = checkpoint(_build_bitmaps(sequences).filter(F.col("bits").isNotNull()))
    bitmap_df = Running(maxima={"seen_before": "greatest"}).over_integers(
        bitmap_df, ["sequence"], "word"
    )

    # A gap ends just before a run start (a set bit whose next lower bit is unset) and begins after the previous set bit.
    bits = F.col("bits")
    bit_index = F.col("bit")
    base_id = F.shiftleft("word", 6)
    run_starts = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    lower_bits = bits.bitwiseAND(F.bitwise_not(shift_left(-1, bit_index)))
    previous_id = F.when(
        lower_bits != 0, base_id + F.length(F.bin(lower_bits)) - 1
    ).otherwise(F.col("seen_before"))
    return (
        bitmap_df.withColumn(
            "bit",
            F.explode(
                F.sequence(F.col("least") - base_id, F.col("greatest") - base_id)
            ),
        )
        .filter(F.bit_get(run_starts, bit_index.cast("int")) == 1)
        .select(
            *_names(sequences),
            (previous_id + 1).alias("gap_start"),
            (base_id + bit_index - 1).alias("gap_end")
        )
        .withColumn("gap_length", F.col("gap_end") - F.col("gap_start") + 1)
        .filter(F.col("gap_length") > 0)
    )


def rank_id_numbers(sequences: Sequence[IdSequence]) -> DataFrame:
    """Return each distinct ID number with its 1-based rank, row count and number of distinct string forms."""
    raw_id_counts = _union_with_sequence_index(
        [
            sequence.rows.groupBy(sequence.column_name)
            .count()
            .select(sequence.number().alias("id_number"), "count")
            for sequence in sequences
        ]
    )
    id_number_counts = (
        raw_id_counts.groupBy("sequence", "id_number")
        .agg(F.sum("count").alias("n_rows"), F.count("id_number").alias("spellings"))
        .filter(F.col("spellings") > 0)
        .withColumn("one", F.least(F.col("n_rows"), F.lit(1)))
    )
    ranked_df = Running(sums={"lower": "one"}).over_integers(
        id_number_counts, ["sequence"], "id_number"
    )
    rank = (F.col("lower") + 1).alias("id_rank")
    return ranked_df.select(
        *_names(sequences), "id_number", rank, "n_rows", "spellings"
    )


def _build_bitmaps(sequences: Sequence[IdSequence]) -> DataFrame:
    """Build the bitmap for each ``sequence``. Adjacent sequences on the same DataFrame share one scan."""
    scans = []
    for df, entries in groupby(enumerate(sequences), lambda entry: entry[1].rows):
        id_structs = (
            F.struct(F.lit(index).alias("sequence"), sequence.number().alias("number"))
            for index, sequence in entries
        )
        scans.append(df.select(F.inline(F.array(*id_structs))))
    number = F.col("number")
    return (
        union_all(scans)
        .groupBy("sequence", F.shiftright(number, 6).alias("word"))
        .agg(
            F.bit_or(shift_left(1, number % 64)).alias("bits"),
            F.min(number).alias("least"),
            F.max(number).alias("greatest"),
            F.count_if(number.isNull()).alias("ignored"),
        )
    )


def _union_with_sequence_index(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one DataFrame per sequence, tagging each with its index.

    An integer index is cheaper to shuffle and sort than the table and column names.
    """
    return union_all(
        df.withColumn("sequence", F.lit(index)) for index, df in enumerate(dfs)
    )


def _names(sequences: Sequence[IdSequence]) -> list[Column]:
    return [
        F.get(F.lit([sequence.table_name for sequence in sequences]), "sequence").alias(
            "table_name"
        ),
        F.get(
            F.lit([sequence.column_name for sequence in sequences]), "sequence"
        ).alias("column_name"),
    ]
