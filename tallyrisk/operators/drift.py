"""Input and score drift, measured by weekly population stability index (PSI). Labels are not required."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import round_half_up, integer_divide
from tallyrisk.functions.probabilities import (
    NUM_BINS,
    count_per_bin,
    band_of,
    population_stability_index,
)
from tallyrisk.functions.timestamps import week_start
from tallyrisk.operators.evaluation import MODEL_COLUMN, served_probabilities
from tallyrisk.operators.feature_analysis import COMPARISON_DECIMALS
from tallyrisk.operators.quantiles import value_at, value_counts, with_cumulative_counts
from tallyrisk.operators.requests import get_valid_inputs
from tallyrisk.operators.rows import unpivot_features
from tallyrisk.schemas import MODEL_INPUTS


def score_drift(log: DataFrame) -> DataFrame:
    """Compute the PSI of each model's weekly score distribution, using its earliest week as the baseline."""
    probability = F.col("probability")
    weekly_df = (
        served_probabilities(log, "called_at")
        .withColumn("band", band_of(probability))
        .groupBy(MODEL_COLUMN, week_start(F.col("called_at")).alias("week_start"))
        .agg(
            F.count("*").alias("calls"),
            F.avg(probability).alias("mean_probability"),
            count_per_bin(F.col("band")).alias("counts"),
        )
    )
    return (
        weekly_df.withColumn(
            "baseline",
            F.first("counts").over(
                Window.partitionBy(MODEL_COLUMN).orderBy("week_start")
            ),
        )
        .withColumn(
            "psi", population_stability_index(F.col("counts"), F.col("baseline"))
        )
        .drop("counts", "baseline")
    )


def compute_input_baseline(records: DataFrame) -> DataFrame:
    """Return one row per model input with its nine exact decile ``cuts`` and ``baseline`` bin counts.

    A value's bin number is one plus the number of cut points strictly below it.
    """
    values_df = _unpivot_inputs(records, keep=[]).filter(F.col("value").isNotNull())
    cut_ranks = [
        integer_divide(F.col("total") * decile + (NUM_BINS - 1), NUM_BINS)
        for decile in range(1, NUM_BINS)
    ]
    bin_no = sum((rank <= F.col("below")).cast("int") for rank in cut_ranks) + 1
    return (
        with_cumulative_counts(value_counts(values_df, ["feature"]), ["feature"])
        .withColumn("band", bin_no)
        .groupBy("feature")
        .agg(
            F.array(*(value_at(rank - 1) for rank in cut_ranks)).alias("cuts"),
            count_per_bin(F.col("band"), F.col("n")).alias("baseline"),
        )
    )


def compute_input_drift(requests: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the weekly PSI of each model input over valid requests.

    ``baseline`` comes from ``compute_input_baseline`` and has at most nine rows, so it is safe to broadcast.
    """
    weekly_df = get_valid_inputs(requests).withColumn(
        "week_start", week_start(F.col("received_at"))
    )
    bin_no = (
        sum(
            (F.get("cuts", index) < F.col("value")).cast("int")
            for index in range(NUM_BINS - 1)
        )
        + 1
    )
    return (
        _unpivot_inputs(weekly_df, keep=["week_start"])
        .join(F.broadcast(baseline), "feature")
        .withColumn("band", bin_no)
        .groupBy("feature", "week_start", "baseline")
        .agg(
            F.count("*").alias("requests"), count_per_bin(F.col("band")).alias("counts")
        )
        .withColumn(
            "psi", population_stability_index(F.col("counts"), F.col("baseline"))
        )
        .drop("counts", "baseline")
    )


def _unpivot_inputs(df: DataFrame, keep: list[str]) -> DataFrame:
    values_df = unpivot_features(df, keep, MODEL_INPUTS)
    return values_df.withColumn(
        "value", round_half_up(F.col("value"), COMPARISON_DECIMALS)
    )
