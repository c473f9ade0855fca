"""Holdout evaluation and cross-validation.

Customers are split by the last character of their ID, so splits are deterministic across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.probabilities import sigmoid
from tallyrisk.models.fitting import FitTask, fit_logistic_batch
from tallyrisk.models.logistic import LogisticModel
from tallyrisk.operators.evaluation import compute_ranking_metrics
from tallyrisk.operators.features import customer_features
from tallyrisk.operators.flags import MODEL_FLAG_TO_FEATURE, WHOLE_WORD_FLAGS
from tallyrisk.operators.labels import get_first_labels
from tallyrisk.operators.running import Running
from tallyrisk.operators.training_sets import filter_trainable_rows
from tallyrisk.runtime import checkpoint
from tallyrisk.schemas import CUSTOMER_ID, LABEL

NUM_FOLDS = 5

_CASH_FLOW_FEATURES = (
    "num_transactions",
    "total_debit",
    "total_credit",
    "avg_transaction_amount",
)
_INPUTS_BY_VARIANT = {
    "substring": (*_CASH_FLOW_FEATURES, *MODEL_FLAG_TO_FEATURE.values()),
    "whole_word": (*_CASH_FLOW_FEATURES, *WHOLE_WORD_FLAGS.names),
}


def is_held_out() -> Column:
    """Check whether the customer is in the holdout set (IDs ending in 0 or 5)."""
    return F.substring(CUSTOMER_ID, -1, 1).isin("0", "5")


def fold_number() -> Column:
    """Return the last digit of the customer ID modulo ``NUM_FOLDS``, or 0 if the ID does not end in a digit."""
    last_char = F.substring(CUSTOMER_ID, -1, 1)
    return F.when(
        last_char.rlike("[0-9]"), last_char.cast("int") % NUM_FOLDS
    ).otherwise(0)


def compute_held_out_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the ranking metrics and ``accuracy`` for rows marked ``held_out``."""
    held_out_df = predictions.filter("held_out")
    accuracy_df = held_out_df.agg(
        F.avg((F.col("prediction") == F.col(LABEL)).cast("int"))
    )
    return compute_ranking_metrics(held_out_df, []).withColumn(
        "accuracy", accuracy_df.scalar()
    )


def compute_held_out_brier_scores(
    examples: DataFrame, models: Sequence[LogisticModel]
) -> tuple[int, list[float | None]]:
    """Return the holdout row count and each model's Brier score. Scores are None if the holdout set is empty."""
    brier_exprs = (
        F.avg((sigmoid(model.log_odds()) - F.col(LABEL)) ** 2) for model in models
    )
    n_customers, *brier_scores = (
        examples.filter(is_held_out()).agg(F.count("*"), *brier_exprs).first()
    )
    return n_customers, brier_scores


def cross_validate_flag_variants(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute per-fold AUC and Brier score for the nine-feature model, comparing substring and whole-word flags."""
    word_flags = WHOLE_WORD_FLAGS.names
    features_df = customer_features(WHOLE_WORD_FLAGS.mark(ledger), also_sum=word_flags)
    examples_df = checkpoint(
        filter_trainable_rows(features_df.join(get_first_labels(labels), CUSTOMER_ID))
        .withColumns({name: F.signum(name) for name in word_flags})
        .select(
            fold_number().alias("fold"),
            LABEL,
            *_INPUTS_BY_VARIANT["substring"],
            *word_flags
        )
    )
    fold = F.col("fold")
    runs = [
        (variant, fold_id)
        for variant in _INPUTS_BY_VARIANT
        for fold_id in range(NUM_FOLDS)
    ]
    fits = fit_logistic_batch(
        examples_df,
        [FitTask(_INPUTS_BY_VARIANT[variant], fold != n) for variant, n in runs],
    )

    log_odds = F.when(F.lit(False), 0.0)
    for (variant, fold_id), fit in zip(runs, fits):
        if fit:
            is_test_row = (F.col("flag_variant") == variant) & (fold == fold_id)
            log_odds = log_odds.when(is_test_row, fit.finished_model().log_odds())
    exploded_variants = F.explode(F.lit(list(_INPUTS_BY_VARIANT)))
    scored_df = examples_df.withColumn("flag_variant", exploded_variants).withColumn(
        "probability", sigmoid(log_odds)
    )
    fitted_folds = sorted({fold_id for (_, fold_id), fit in zip(runs, fits) if fit})
    metrics_df = compute_ranking_metrics(
        scored_df.filter(fold.isin(fitted_folds)), ["flag_variant", "fold"]
    )

    fold_sizes_df = examples_df.groupBy(fold).agg(F.count("*").alias("test_customers"))
    return (
        Running(totals={"customers": "test_customers"})
        .over_small_groups(
            fold_sizes_df.withColumn("flag_variant", exploded_variants),
            ["flag_variant"],
            ["fold"],
        )
        .withColumn("train_customers", F.col("customers") - F.col("test_customers"))
        .join(metrics_df, ["flag_variant", "fold"], "left")
        .select(
            "flag_variant", "fold", "train_customers", "test_customers", "auc", "brier"
        )
    )
