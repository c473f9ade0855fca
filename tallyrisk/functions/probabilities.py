"""Probabilities, class predictions and evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import round_half_even

DECISION_THRESHOLD = 0.5
NUM_BINS = 10


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability. Extreme values saturate to exactly 0 or 1."""
    return 1 / (1 + F.exp(-log_odds))


def rounded_probability(probability: Column) -> Column:
    """Round a probability to four decimals for output, with ties to even."""
    return round_half_even(probability, 4)


def predict_class(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if ``probability`` is at or above ``threshold``, otherwise 0."""
    return (probability >= threshold).cast("int")


def is_probability(value: Column) -> Column:
    """Check whether ``value`` is in [0, 1]. False for NaN, which Spark orders above all other numbers."""
    return value.between(0, 1)


def band_of(probability: Column) -> Column:
    """Assign a probability to one of ten equal-width bins, numbered from 1. The last bin includes 1.0."""
    return F.least(F.floor(probability * NUM_BINS) + 1, F.lit(NUM_BINS)).cast("int")


def weighted_count_if(condition: Column, weight: Column | int) -> Column:
    """Aggregate function: count the rows matching ``condition``, weighting each by ``weight``."""
    return F.sum(F.when(condition, weight).otherwise(0))


def confusion_counts(
    prediction: Column, label: Column, weight: Column | int = 1
) -> list[Column]:
    """Return ``true_pos``, ``false_pos``, ``false_neg`` and ``true_neg`` aggregates. The positive class is 1."""
    cells = {
        "true_pos": (1, 1),
        "false_pos": (1, 0),
        "false_neg": (0, 1),
        "true_neg": (0, 0),
    }
    return [
        weighted_count_if((prediction == predicted) & (label == actual), weight).alias(
            name
        )
        for name, (predicted, actual) in cells.items()
    ]


def count_per_bin(bin_index: Column, weight: Column | int = 1) -> Column:
    """Aggregate function: return an array with the weighted count for each of the ten bins."""
    return F.array(
        *(weighted_count_if(bin_index == i, weight) for i in range(1, NUM_BINS + 1))
    )


def population_stability_index(counts: Column, baseline_counts: Column) -> Column:
    """Compute the population stability index (PSI) between two ``count_per_bin`` results.

    Add-one smoothing keeps the logarithm finite for empty bins.
    """
    terms = F.zip_with(
        _smoothed_proportions(counts),
        _smoothed_proportions(baseline_counts),
        lambda a, b: (a - b) * F.log(a / b),
    )
    return _array_sum(terms)


def _smoothed_proportions(counts: Column) -> Column:
    return F.transform(
        counts, lambda count: (count + 1) / (_array_sum(counts) + NUM_BINS)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
