"""Evaluation of served predictions against observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.probabilities import (
    DECISION_THRESHOLD,
    band_of,
    confusion_counts,
    weighted_count_if,
    is_probability,
)
from tallyrisk.functions.timestamps import week_start
from tallyrisk.operators.labels import has_valid_label, get_known_outcomes
from tallyrisk.operators.running import Running
from tallyrisk.operators.service import deduplicate_calls
from tallyrisk.operators.skew import join_lookup
from tallyrisk.schemas import CUSTOMER_ID, LABEL

MODEL_COLUMN = "model_name"


def served_probabilities(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated calls that have a model name and a probability in [0, 1], including ``extra_cols``."""
    valid_df = log.filter(
        F.col(MODEL_COLUMN).isNotNull() & is_probability(F.col("probability"))
    )
    return deduplicate_calls(valid_df, MODEL_COLUMN, "probability", *extra_cols)


def count_invalid_predictions(log: DataFrame) -> DataFrame:
    """Count invalid probabilities, invalid classes and class/probability mismatches per model and week.

    Logged probabilities are rounded, so either class is consistent with exactly 0.5.
    """
    probability = F.col("probability")
    prediction = F.col("prediction")
    is_valid_probability = is_probability(probability)
    is_valid_class = prediction.isin(0, 1)
    expected_class = F.when(probability > DECISION_THRESHOLD, 1).when(
        probability < DECISION_THRESHOLD, 0
    )
    return (
        deduplicate_calls(
            log.filter(F.col(MODEL_COLUMN).isNotNull()),
            MODEL_COLUMN,
            "called_at",
            "probability",
            "prediction",
        )
        .groupBy(MODEL_COLUMN, week_start(F.col("called_at")).alias("week_start"))
        .agg(
            F.count("*").alias("answers"),
            (F.count("*") - F.count_if(is_valid_probability)).alias(
                "bad_probabilities"
            ),
            (F.count("*") - F.count_if(is_valid_class)).alias("bad_predictions"),
            F.count_if(
                is_valid_probability & is_valid_class & (prediction != expected_class)
            ).alias("contradictions"),
        )
    )


def compute_ranking_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``cases``, ``defaults``, and the exact ``auc``, ``ks`` and ``brier`` of ``probability`` per group.

    Cumulative counts avoid a pairwise join: at each distinct probability, defaulters outrank non-defaulters
    with lower scores and tie with those with equal scores. ``auc`` and ``ks`` are null unless both labels occur.
    """
    probability = F.col("probability")
    positives = F.col("bad")
    negatives = F.col("good")
    counts_by_score = scored_df.groupBy(*by, probability).agg(
        F.count_if(F.col(LABEL) == 1).alias("bad"),
        F.count_if(F.col(LABEL) == 0).alias("good"),
    )
    running_aggs = Running(
        sums={"bad_below": "bad", "good_below": "good"},
        totals={"all_bad": "bad", "all_good": "good"},
    )

    def divide_by_total(count: Column, total_col: str) -> Column:
        return F.try_divide(count, F.col(total_col))

    cdf_diff = divide_by_total(
        F.col("bad_below") + positives, "all_bad"
    ) - divide_by_total(F.col("good_below") + negatives, "all_good")
    return (
        running_aggs.over_ranges(counts_by_score, by, ["probability"])
        .groupBy(*by)
        .agg(
            F.sum(positives + negatives).alias("cases"),
            F.sum(positives).alias("defaults"),
            F.sum(
                divide_by_total(positives, "all_bad")
                * divide_by_total(F.col("good_below") + negatives / 2, "all_good")
            ).alias("auc"),
            F.max(F.abs(cdf_diff)).alias("ks"),
            (
                F.sum(positives * (1 - probability) ** 2 + negatives * probability**2)
                / F.sum(positives + negatives)
            ).alias("brier"),
        )
    )


def compute_served_ranking_metrics(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply ``compute_ranking_metrics`` to each served model's calls for customers with a known outcome."""
    calls = join_lookup(
        served_probabilities(log, CUSTOMER_ID), get_known_outcomes(labels), CUSTOMER_ID
    )
    return compute_ranking_metrics(calls, [MODEL_COLUMN]).withColumnRenamed(
        "cases", "calls"
    )


def compute_weekly_accuracy(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall of logged predictions per model and week."""
    prediction = F.col("prediction")
    valid_df = log.filter(F.col(MODEL_COLUMN).isNotNull() & prediction.isin(0, 1))
    calls = deduplicate_calls(
        valid_df, MODEL_COLUMN, CUSTOMER_ID, "called_at", "prediction"
    )
    tp, fp, fn, tn = map(F.col, ("true_pos", "false_pos", "false_neg", "true_neg"))
    return (
        _with_outcomes(
            calls,
            labels,
            [week_start(F.col("called_at")).alias("week_start"), prediction],
        )
        .groupBy(MODEL_COLUMN, "week_start")
        .agg(*confusion_counts(prediction, F.col(LABEL), F.col("calls")))
        .withColumns(
            {
                "accuracy": (tp + tn) / (tp + fp + fn + tn),
                "precision_rate": F.try_divide(tp, tp + fp),
                "recall_rate": F.try_divide(tp, tp + fn),
            }
        )
    )


def compute_calibration(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the mean predicted probability and the observed default rate per model and probability bin."""
    probability = F.col("probability")
    binned_df = _with_outcomes(
        served_probabilities(log, CUSTOMER_ID),
        labels,
        [band_of(probability).alias("band")],
        F.sum(probability).alias("expected_defaults"),
    )
    call_count = F.sum("calls")
    default_count = F.sum(F.col("calls") * F.col(LABEL))
    return binned_df.groupBy(MODEL_COLUMN, "band").agg(
        call_count.alias("calls"),
        default_count.alias("defaults"),
        (F.sum("expected_defaults") / call_count).alias("mean_probability"),
        (default_count / call_count).alias("default_rate"),
    )


def threshold_sweep(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix at thresholds from 0% to 100% in steps of 1%.

    A probability at or above the threshold is a positive prediction. Each call is counted once, at the
    highest threshold it meets, and the counts are then summed cumulatively.
    """
    probability = F.col("probability")
    nearest_pct = F.rint(probability * 100)
    max_threshold_pct = (
        F.when(probability >= nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .cast("int")
    )
    label_counts = F.struct(
        weighted_count_if(F.col(LABEL) == 1, F.col("calls")).alias("bad"),
        weighted_count_if(F.col(LABEL) == 0, F.col("calls")).alias("good"),
    )
    counts_by_threshold = (
        _with_outcomes(
            served_probabilities(log, CUSTOMER_ID),
            labels,
            [max_threshold_pct.alias("reached")],
        )
        .groupBy(MODEL_COLUMN, "reached")
        .agg(label_counts.alias("counts"))
        .groupBy(MODEL_COLUMN)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("reached", "counts"))).alias(
                "counts"
            )
        )
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .withColumn("counts", F.try_element_at("counts", F.col("threshold_pct")))
        .select(MODEL_COLUMN, "threshold_pct", "counts.*")
    )
    running_aggs = Running(
        sums={"false_neg": "bad", "true_neg": "good"},
        totals={"all_bad": "bad", "all_good": "good"},
    )
    return running_aggs.over_small_groups(
        counts_by_threshold, [MODEL_COLUMN], ["threshold_pct"]
    ).select(
        MODEL_COLUMN,
        "threshold_pct",
        (F.col("all_bad") - F.col("false_neg")).alias("true_pos"),
        (F.col("all_good") - F.col("true_neg")).alias("false_pos"),
        "false_neg",
        "true_neg",
    )


def get_latest_predictions(log: DataFrame) -> DataFrame:
    """Return each customer's latest call with a prediction of 0 or 1.

    Ties are broken by the highest call ID. Supports batch and streaming input.
    """
    valid_df = log.filter(
        F.col(CUSTOMER_ID).isNotNull() & F.col("prediction").isin(0, 1)
    )
    latest_call = F.max(F.struct("called_at", "call_id", MODEL_COLUMN, "prediction"))
    return valid_df.groupBy(CUSTOMER_ID).agg(
        *(
            latest_call[name].alias(name)
            for name in ("call_id", "called_at", MODEL_COLUMN, "prediction")
        )
    )


def mark_correct(predictions: DataFrame, customer_labels: DataFrame) -> DataFrame:
    """Left-join the labels (one per customer) and add ``correct``, which is null unless the label is 0 or 1."""
    labelled_df = predictions.join(customer_labels, CUSTOMER_ID, "left")
    return labelled_df.withColumn(
        "correct", F.when(has_valid_label(), F.col("prediction") == F.col(LABEL))
    )


def _with_outcomes(
    calls: DataFrame, labels: DataFrame, by: Sequence[Column], *extra_aggs: Column
) -> DataFrame:
    """Join calls to known outcomes, pre-aggregating by customer, model and ``by`` to reduce join skew."""
    call_counts = calls.groupBy(CUSTOMER_ID, MODEL_COLUMN, *by).agg(
        F.count("*").alias("calls"), *extra_aggs
    )
    return call_counts.join(get_known_outcomes(labels), CUSTOMER_ID)
