"""Training, evaluating and publishing default-risk models.

The ``train_`` jobs hold out 20% of the customers as a test set. They save the ``model``, reload it,
use the reloaded model to write ``scores`` for all examples, and write the held-out ``metrics``.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.functions.probabilities import predict_class
from tallyrisk.models.descriptions import fit_description_model
from tallyrisk.models.estimators import apply_pipeline
from tallyrisk.models.fitting import Fit, fit_logistic
from tallyrisk.models.logistic import (
    ModelUnavailableError,
    load_current_model,
    publish_model,
)
from tallyrisk.models.scoring import with_unkeyed_answer
from tallyrisk.models.validation import (
    compute_held_out_brier_scores,
    compute_held_out_metrics,
    is_held_out,
)
from tallyrisk.operators.deliveries import LABEL_FEED
from tallyrisk.operators.features import scoring_records
from tallyrisk.operators.labels import union_stored_and_delivered
from tallyrisk.operators.training_sets import filter_trainable_rows, training_set
from tallyrisk.runtime import checkpoint, log_rows
from tallyrisk.schemas import CUSTOMER_ID, FEATURES, LABEL, MODEL_INPUTS
from tallyrisk.sources.filesystem import join_path
from tallyrisk.sources.readers import read_delivery_lines, read_ledger_and_labels
from tallyrisk.sources.writers import write_table

_COMPARISON_SCHEMA = (
    "model_role string, train_customers bigint, test_customers bigint, weights array<double>, brier double, "
    "chosen boolean"
)

_LOG = logging.getLogger(__name__)


def train_default_model(
    spark: SparkSession, ledger: str, labels: str, output: str
) -> DataFrame:
    """Train and evaluate a model on the nine input features that the scoring jobs supply."""
    examples_df = scoring_records(_load_examples(spark, ledger, labels), keep=[LABEL])
    return _train_logistic(examples_df, MODEL_INPUTS, output)


def train_rich_model(
    spark: SparkSession, ledger: str, labels: str, output: str
) -> DataFrame:
    """Train and test a model on all twelve features, with net flow, debit ratio and volatility."""
    return _train_logistic(_load_examples(spark, ledger, labels), FEATURES, output)


def train_description_model(
    spark: SparkSession, ledger: str, labels: str, output: str
) -> DataFrame:
    """Train and evaluate a model on all transaction description tokens instead of predefined keywords."""
    transactions_df, labels_df = read_ledger_and_labels(
        spark, ledger, labels, many_passes=True
    )
    targets_df = checkpoint(
        filter_trainable_rows(training_set(transactions_df, labels_df)).select(
            CUSTOMER_ID, LABEL
        )
    )
    model_path = join_path(output, "model")
    fit_description_model(
        transactions_df, targets_df.filter(~is_held_out())
    ).write().overwrite().save(model_path)
    scored_df = apply_pipeline(PipelineModel.load(model_path), transactions_df).join(
        targets_df, CUSTOMER_ID
    )
    return _write_metrics_report(
        scored_df.withColumn("prediction", predict_class(F.col("probability"))), output
    )


def publish_logistic_weights(
    spark: SparkSession, ledger: str, labels: str, model: str
) -> DataFrame:
    """Fit the nine weights on all labelled customers and publish them as the model table's current version.

    Returns one row per term. The weights are not published if the fit does not converge.
    """
    examples_df = scoring_records(_load_examples(spark, ledger, labels), keep=[LABEL])
    fit = _log_fit(fit_logistic(checkpoint(examples_df), MODEL_INPUTS))
    if fit.converged:
        _LOG.info(
            "Published model %d to %s",
            publish_model(spark, model, fit.model).model_id,
            model,
        )
    else:
        _LOG.error("Nothing was published to %s", model)
    terms = {"intercept": fit.model.intercept, **fit.model.weights}
    return spark.range(1, numPartitions=1).select(
        F.explode(
            F.map_from_arrays(F.lit(list(terms)), F.lit(list(terms.values())))
        ).alias("term", "weight"),
        F.lit(fit.examples).cast("long").alias("customers"),
        F.lit(fit.objective).alias("objective"),
    )


def retrain_and_promote(
    spark: SparkSession,
    ledger: str,
    labels: str,
    deliveries: str,
    model: str,
    output: str,
) -> DataFrame:
    """Fit a challenger on stored and newly delivered labels, and promote it if it outperforms the current model.

    Promotion requires a strictly lower Brier score on the held-out customers, unless there is no valid current model.
    A promoted model is added to the version history in ``models`` under ``output``, which may be the ``model``
    table itself. The ``comparison`` table is written whether or not the challenger is promoted.
    """
    transactions_df, stored_labels_df = read_ledger_and_labels(spark, ledger, labels)
    labels_df = union_stored_and_delivered(
        stored_labels_df, LABEL_FEED.accepted(read_delivery_lines(spark, deliveries))
    )
    examples_df = checkpoint(
        scoring_records(
            filter_trainable_rows(training_set(transactions_df, labels_df)),
            keep=[LABEL],
        )
    )
    fit = _log_fit(fit_logistic(examples_df.filter(~is_held_out()), MODEL_INPUTS))
    candidates = {"challenger": fit.finished_model()}
    try:
        candidates["current"] = load_current_model(spark, model)
    except ModelUnavailableError as error:
        _LOG.warning("The challenger stands alone. %s", error)

    test_count, (challenger_brier, *baseline_briers) = compute_held_out_brier_scores(
        examples_df, list(candidates.values())
    )
    promoted = all(
        test_count > 0 and challenger_brier < brier for brier in baseline_briers
    )
    rows = [
        (
            role,
            fit.examples,
            test_count,
            [candidate.intercept, *candidate.weights.values()],
            brier,
            chosen,
        )
        for (role, candidate), brier, chosen in zip(
            candidates.items(),
            [challenger_brier, *baseline_briers],
            [promoted, not promoted],
        )
    ]
    comparison_df = write_table(
        spark.createDataFrame(rows, _COMPARISON_SCHEMA).coalesce(1),
        join_path(output, "comparison"),
    )
    if promoted:
        published_model = publish_model(
            spark, join_path(output, "models"), candidates["challenger"], history=model
        )
        _LOG.info(
            "Published model %d to %s",
            published_model.model_id,
            join_path(output, "models"),
        )
    return comparison_df


def _load_examples(spark: SparkSession, ledger: str, labels: str) -> DataFrame:
    return filter_trainable_rows(
        training_set(*read_ledger_and_labels(spark, ledger, labels))
    )


def _train_logistic(
    examples_df: DataFrame, feature_cols: Sequence[str], output: str
) -> DataFrame:
    spark = examples_df.sparkSession
    model_path = join_path(output, "model")
    examples_df = checkpoint(examples_df)
    publish_model(
        spark,
        model_path,
        _log_fit(
            fit_logistic(examples_df.filter(~is_held_out()), feature_cols)
        ).finished_model(),
    )
    return _write_metrics_report(
        with_unkeyed_answer(
            examples_df, load_current_model(spark, model_path, inputs=None)
        ),
        output,
    )


def _log_fit(fit: Fit) -> Fit:
    level, status = (
        (logging.INFO, "converged")
        if fit.converged
        else (logging.WARNING, "did not converge")
    )
    _LOG.log(
        level,
        "Fit %s in %d passes: objective %.6f, %d rows",
        status,
        fit.passes,
        fit.objective,
        fit.examples,
    )
    return fit


def _write_metrics_report(scored_df: DataFrame, output: str) -> DataFrame:
    scores_df = scored_df.select(
        CUSTOMER_ID, LABEL, is_held_out().alias("held_out"), "probability", "prediction"
    )
    written_df = write_table(scores_df, join_path(output, "scores"))
    log_rows(
        _LOG,
        "Held-out customers",
        write_table(compute_held_out_metrics(written_df), join_path(output, "metrics")),
        1,
    )
    return written_df
