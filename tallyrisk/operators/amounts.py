"""Summary statistics and outlier detection for ledger amounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.amounts import (
    amount_value,
    amount_side,
    sum_pence,
    to_pence,
    to_pounds,
)
from tallyrisk.operators.quantiles import summarize_counts, value_counts
from tallyrisk.operators.rows import with_pushdown_barrier
from tallyrisk.schemas import MONEY, ROW_ORDER

OUTLIER_SIGMAS = 3.0
PREVIEW_ROWS = 5
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_PREVIEW_SHARDS = 1024

# A single task merges each group's sketches, so cap the sketch count regardless of the number of input splits.
_SKETCHES_PER_GROUP = 20_000


def parse_ledger_amount(ledger: DataFrame) -> Column:
    """Return the ledger's ``amount`` as a numeric column, whether it is stored as a string or a number."""
    amount = F.col("amount")
    return (
        amount
        if ledger.schema["amount"].dataType == MONEY
        else amount_value(amount.cast("string"))
    )


def with_pence(ledger: DataFrame) -> DataFrame:
    """Add a ``pence`` column with the amount in whole pence, or null if it cannot be parsed."""
    return ledger.withColumn("pence", to_pence(parse_ledger_amount(ledger)))


def coerce_amounts(ledger: DataFrame) -> DataFrame:
    """Add ``amount_value`` and ``side`` columns. Rows with unparseable amounts are retained."""
    pence = F.col("pence")
    parsed_df = with_pence(ledger).withColumns(
        {"amount_value": to_pounds(pence), "side": amount_side(pence)}
    )
    return parsed_df.drop("pence")


def count_by_amount(ledger: DataFrame) -> DataFrame:
    """Count rows (``n``) per distinct amount in pence (``value``), so statistics need no further ledger scan."""
    return value_counts(with_pence(ledger).select(F.col("pence").alias("value")), [])


def describe_amounts(counts: DataFrame) -> DataFrame:
    """Summarize ``count_by_amount`` output in one row: count, mean, std, min, exact quartiles and max."""
    summary_df = summarize_counts(counts, [], QUARTILES)
    return summary_df.withColumns(
        {name: to_pounds(F.col(name)) for name in summary_df.columns if name != "count"}
    )


def estimate_percentiles(
    ledger: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles of all amounts, credits and debits in one pass, using mergeable sketches."""
    pence = F.col("pence")
    groups = F.when(pence != 0, F.array(F.lit("all"), amount_side(pence))).when(
        pence == 0, F.array(F.lit("all"))
    )
    estimates = F.percentile_approx(
        pence, [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    return (
        with_pence(ledger)
        .coalesce(_SKETCHES_PER_GROUP)
        .select(pence, F.explode(groups).alias("side"))
        .groupBy("side")
        .agg(F.count("*").alias("n_amounts"), estimates.alias("estimates"))
        .select("side", "n_amounts", F.posexplode("estimates").alias("place", "pence"))
        .select(
            "side",
            F.get(F.lit(list(percentiles)), "place").alias("percent"),
            "n_amounts",
            to_pounds(pence).alias("amount_value"),
        )
    )


def compute_outlier_bounds(
    ledger: DataFrame, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Compute the outlier ``bound`` in pounds for each ``side``, ``sigmas`` standard deviations beyond its mean.

    The bound is null for a side with fewer than two amounts, and for the ``zero`` and ``missing`` sides.
    """
    pence = F.col("pence")
    mean = F.try_divide(sum_pence(pence).cast("double"), F.count(pence))
    return (
        with_pence(ledger)
        .groupBy(amount_side(pence).alias("side"))
        .agg(_outlier_bound(mean, F.stddev_samp(pence), sigmas))
    )


def bounds_from_counts(counts: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Compute the same bounds as ``compute_outlier_bounds`` from precomputed ``count_by_amount`` output."""
    value = F.col("value")
    n = F.col("n")
    mean = F.col("mean")
    df = counts.withColumn("side", amount_side(value))
    total = F.sum(value.cast("decimal(19,0)") * n).cast("double")
    means_df = df.groupBy("side").agg(F.try_divide(total, F.sum(n)).alias("mean"))
    stddev = F.when(
        F.sum(n) > 1,
        F.sqrt(F.sum(n * (value - mean) * (value - mean)) / (F.sum(n) - 1)),
    )
    return (
        df.join(F.broadcast(means_df), "side")
        .groupBy("side")
        .agg(_outlier_bound(F.max(mean), stddev, sigmas))
    )


def filter_outside_bounds(transactions: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return batch or streaming rows strictly outside the bounds from ``compute_outlier_bounds`` (at most four)."""
    joined_df = with_pushdown_barrier(
        coerce_amounts(transactions), "amount_value", "side"
    ).join(F.broadcast(bounds), "side")
    return joined_df.filter(F.abs("amount_value") > F.abs("bound"))


def find_outliers(ledger: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Return unusually large credits and debits, using per-side bounds computed over the whole ledger."""
    return filter_outside_bounds(ledger, compute_outlier_bounds(ledger, sigmas))


def preview_outliers(
    ledger: DataFrame, bounds: DataFrame, rows_per_side: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first outliers for each side, with all ledger columns and the side's total outlier count.

    Each side is sharded first, so only each shard's row count and first rows reach the per-side window.
    """
    by_shard = Window.partitionBy("side", "shard")
    by_side = Window.partitionBy("side")
    example_no = F.col("example_no")
    shard_cols = {
        "example_no": F.row_number().over(by_shard.orderBy(ROW_ORDER)),
        "shard_size": F.count("*").over(by_shard),
    }
    side_cols = {
        "example_no": F.row_number().over(by_side.orderBy(ROW_ORDER)),
        "side_outliers": F.sum(F.when(example_no == 1, F.col("shard_size"))).over(
            by_side
        ),
    }
    return (
        filter_outside_bounds(ledger, bounds)
        .withColumn("shard", F.pmod(F.xxhash64(ROW_ORDER), F.lit(_PREVIEW_SHARDS)))
        .withColumns(shard_cols)
        .filter(example_no <= rows_per_side)
        .withColumns(side_cols)
        .filter(example_no <= rows_per_side)
        .select("side", "example_no", "side_outliers", *ledger.columns)
    )


def _outlier_bound(mean: Column, stddev: Column, sigmas: float) -> Column:
    signed_sigmas = F.when(F.col("side") == "credit", sigmas).when(
        F.col("side") == "debit", -sigmas
    )
    # Floating-point error in stddev varies with row order. Round so it cannot reclassify amounts on the bound.
    return to_pounds(F.round(mean + signed_sigmas * stddev, 8)).alias("bound")
