"""Feature statistics, correlations and default rates for customers labelled 0 or 1."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import round_half_up, integer_divide
from tallyrisk.operators.labels import has_valid_label
from tallyrisk.operators.quantiles import summarize, with_cumulative_counts
from tallyrisk.operators.rows import unpivot_features, with_blank_row
from tallyrisk.runtime import checkpoint
from tallyrisk.schemas import FEATURES, LABEL

# Feature values are rounded to this many decimal places before comparison.
COMPARISON_DECIMALS = 6


def summarize_by_label(
    training: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact median of each feature per label."""
    summary = summarize(
        _unpivot_features(training, features), ["feature", LABEL], {"median": 0.5}
    )
    renames = {
        name: f"{name}_value" for name in ("mean", "std", "min", "median", "max")
    }
    return summary.withColumnsRenamed({"count": "n_values", **renames})


def compute_correlations(
    training: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and label, using rows where both are non-null.

    The result is null if either column is constant. The matrix's upper triangle is computed in one pass.
    """
    column_names = sorted([*features, LABEL])
    last_index = F.lit(len(column_names) - 1)
    a, b = F.col("a"), F.col("b")
    both_non_constant = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    clamped_coefficient = F.greatest(F.least(coefficient, F.lit(1.0)), F.lit(-1.0))
    return (
        training.filter(has_valid_label())
        .select(
            F.array(*(F.col(name).cast("double") for name in column_names)).alias(
                "values"
            )
        )
        .transform(with_blank_row)
        .withColumn("row", F.explode(F.sequence(F.lit(0), last_index - 1)))
        .withColumn("column", F.explode(F.sequence(F.col("row") + 1, last_index)))
        .select(
            "row",
            "column",
            F.get("values", "row").alias("a"),
            F.get("values", "column").alias("b"),
        )
        .withColumns({"a": F.when(b.isNotNull(), a), "b": F.when(a.isNotNull(), b)})
        .groupBy("row", "column")
        .agg(
            F.count(a).alias("customers"),
            F.when(both_non_constant, clamped_coefficient).alias("correlation"),
        )
        .select(
            F.get(F.lit(column_names), "row").alias("feature_a"),
            F.get(F.lit(column_names), "column").alias("feature_b"),
            "customers",
            "correlation",
        )
    )


def default_rate_by_decile(
    training: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the default rate per decile of each feature. Customers with tied values share a decile."""
    raw_value = F.col("value")
    values_df = _unpivot_features(training, features).filter(raw_value.isNotNull())
    counts_by_value = values_df.groupBy(
        "feature", round_half_up(raw_value, COMPARISON_DECIMALS).alias("value")
    ).agg(
        F.count("*").alias("n"),
        F.sum(LABEL).alias("defaults"),
        F.min(raw_value).alias("least"),
        F.max(raw_value).alias("greatest"),
    )
    decile = integer_divide(10 * F.col("below"), F.col("total")) + 1
    return (
        with_cumulative_counts(counts_by_value, ["feature"])
        .groupBy("feature", decile.cast("int").alias("decile"))
        .agg(
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
            F.sum("n").alias("customers"),
            F.sum("defaults").alias("defaults"),
            (F.sum("defaults") / F.sum("n")).alias("default_rate"),
        )
    )


def _unpivot_features(training: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot features to long format, checkpointing first because the values become shuffle keys.

    A standard deviation recomputed after executor loss can differ in its last digit.
    """
    return unpivot_features(
        checkpoint(training.filter(has_valid_label()).select(LABEL, *features)),
        [LABEL],
        features,
    )
