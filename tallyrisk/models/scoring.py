"""Model scoring. Logistic weights are inlined as literals in the query plan, so scoring needs no join or shuffle."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import round_half_up
from tallyrisk.functions.probabilities import (
    predict_class,
    confusion_counts,
    rounded_probability,
    sigmoid,
)
from tallyrisk.models.logistic import LogisticModel, weighted_sum
from tallyrisk.operators.rows import union_all, with_blank_row, with_global_aggregates
from tallyrisk.operators.skew import join_lookup
from tallyrisk.runtime import checkpoint
from tallyrisk.schemas import CUSTOMER_ID, LABEL, MODEL_INPUTS

MODELS_PER_PASS = 1000
INPUT_TOLERANCE = 0.01

# Any classifier that takes the nine features and adds the ``probability`` of default and a class ``prediction``.
Scorer = Callable[[DataFrame], DataFrame]

_LOG = logging.getLogger(__name__)


def with_keyed_answer(records: DataFrame, model: Scorer) -> DataFrame:
    """Add ``probability`` rounded to four decimals and the model's ``prediction``, determined before rounding."""
    return model(records).withColumn(
        "probability", rounded_probability(F.col("probability"))
    )


def with_unkeyed_answer(records: DataFrame, model: Scorer) -> DataFrame:
    """Add the unrounded ``probability`` and a ``prediction`` that is 1 when ``probability >= 0.5``."""
    return model(records).withColumn("prediction", predict_class(F.col("probability")))


def is_scorable() -> Column:
    """Check that a scoring record has all its features. ``avg_amount`` is null if no amount could be parsed."""
    return F.col("avg_amount").isNotNull()


def get_top_risk_factors(
    records: DataFrame, model: LogisticModel, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` features that most increase each customer's log-odds relative to the average customer."""
    records = with_global_aggregates(
        records, **{f"mean_{name}": F.avg(name) for name in model.weights}
    )
    contributions = (
        F.struct(
            ((F.col(name) - F.col(f"mean_{name}")) * weight).alias("added_log_odds"),
            F.lit(name).alias("input"),
        )
        for name, weight in model.weights.items()
    )
    top_contributions = F.slice(
        F.sort_array(F.array(*contributions), asc=False), 1, top_n
    )
    return (
        records.select(
            CUSTOMER_ID, F.posexplode(top_contributions).alias("place", "reason")
        )
        .select(
            CUSTOMER_ID,
            (F.col("place") + 1).alias("reason_no"),
            "reason.input",
            "reason.added_log_odds",
        )
        .filter(F.col("added_log_odds") > 0)
    )


def reconcile(requests: DataFrame, records: DataFrame, model: Scorer) -> DataFrame:
    """Report feature and prediction mismatches between valid keyed requests and their customers' scoring records.

    Requests with no matching record are retained, with nulls in the comparison columns.
    """
    scored_requests_df = checkpoint(
        _score_with_model(requests, model, "stated", "request_id")
    )
    joined_df = join_lookup(
        scored_requests_df,
        _score_with_model(records, model, "ledger"),
        CUSTOMER_ID,
        "left",
    )
    stated, ledger = F.col("stated"), F.col("ledger")
    mismatches = (
        F.when(
            round_half_up(F.abs(stated[name] - ledger[name]), 6) > INPUT_TOLERANCE, name
        ).otherwise("")
        for name in MODEL_INPUTS
    )
    return joined_df.select(
        "request_id",
        CUSTOMER_ID,
        ledger.isNotNull().alias("in_ledger"),
        F.when(ledger.isNotNull(), F.array_remove(F.array(*mismatches), "")).alias(
            "differing_inputs"
        ),
        stated["probability"].alias("stated_probability"),
        ledger["probability"].alias("ledger_probability"),
        (stated["prediction"] != ledger["prediction"]).alias("decision_differs"),
    )


def compare_with_current(records: DataFrame, model_table: DataFrame) -> DataFrame:
    """Compare each saved model's predictions on ``records`` with those of the current model.

    Returns an empty DataFrame if the current model is missing or corrupt.
    """
    models = _collect_models_newest_first(model_table)
    if not models or not models[0].is_sound:
        _LOG.warning("There is no sound current model to compare with.")
        models = []
    current_probability = (
        sigmoid(models[0].log_odds()) if models else F.lit(None).cast("double")
    )
    probability = F.col("probability")
    prediction = F.col("prediction")
    current_prediction = predict_class(F.col("current"))
    return _aggregate_per_model(
        records.withColumn("current", current_probability),
        models,
        F.count(probability).alias("requests"),
        F.avg(probability).alias("mean_probability"),
        F.count_if(prediction == 1).alias("flagged"),
        F.count_if(prediction > current_prediction).alias("newly_flagged"),
        F.count_if(prediction < current_prediction).alias("newly_cleared"),
        F.avg(F.abs(probability - F.col("current"))).alias("mean_abs_change"),
    )


def backtest(labelled_records: DataFrame, model_table: DataFrame) -> DataFrame:
    """Compute each saved model's confusion matrix, accuracy and Brier score on records labelled 0 or 1."""
    label = F.col(LABEL)
    prediction = F.col("prediction")
    return _aggregate_per_model(
        labelled_records,
        _collect_models_newest_first(model_table),
        *confusion_counts(prediction, label),
        F.avg((prediction == label).cast("int")).alias("accuracy"),
        F.avg((F.col("probability") - label) ** 2).alias("brier"),
    )


def _score_with_model(
    records: DataFrame, model: Scorer, name: str, *keep: str
) -> DataFrame:
    inputs = (F.col(column).cast("double").alias(column) for column in MODEL_INPUTS)
    score_struct = F.struct(*inputs, "probability", "prediction").alias(name)
    return with_keyed_answer(records, model).select(*keep, CUSTOMER_ID, score_struct)


def _collect_models_newest_first(model_table: DataFrame) -> list[LogisticModel]:
    """Collect all versions to the driver. Each is eleven numbers, and the table does not grow with data volume."""
    return sorted(
        map(LogisticModel.from_row, model_table.collect()),
        key=lambda model: -model.model_id,
    )


def _aggregate_per_model(
    records: DataFrame, models: Sequence[LogisticModel], *agg_exprs: Column
) -> DataFrame:
    """Score ``records`` with all valid models, in batches of ``MODELS_PER_PASS``, and aggregate per model."""
    if corrupt_ids := [model.model_id for model in models if not model.is_sound]:
        _LOG.warning("Leaving out corrupt models: %s", corrupt_ids)
    valid_models = [
        {
            "model_id": model.model_id,
            "intercept": model.intercept,
            "weights": model.weights,
        }
        for model in models
        if model.is_sound
    ]
    weights_schema = ", ".join(f"{name} double" for name in MODEL_INPUTS)
    batch_schema = f"array<struct<model_id bigint, intercept double, weights struct<{weights_schema}>>>"
    log_odds = weighted_sum(
        F.col("intercept"), ((F.col(x), F.col("weights")[x]) for x in MODEL_INPUTS)
    )

    def evaluate_batch(batch: list[dict]) -> DataFrame:
        exploded_df = with_blank_row(records).select(
            "*", F.inline(F.from_json(F.lit(json.dumps(batch)), batch_schema))
        )
        scored_df = with_unkeyed_answer(
            exploded_df, lambda df: df.withColumn("probability", sigmoid(log_odds))
        )
        return scored_df.groupBy("model_id").agg(*agg_exprs)

    offsets = range(0, max(len(valid_models), 1), MODELS_PER_PASS)
    return union_all(
        evaluate_batch(valid_models[offset : offset + MODELS_PER_PASS])
        for offset in offsets
    )
