"""Tests for model fitting against a NumPy reference, holdout evaluation, and each saved model format."""

import json
import math
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tallyrisk.jobs import training
from tallyrisk.jobs.scoring import score_keyed_requests, score_unkeyed_requests
from tallyrisk.models import scoring
from tallyrisk.models.descriptions import fit_description_model
from tallyrisk.models.estimators import apply_pipeline, load_estimator
from tallyrisk.models.fitting import NotConvergedError, fit_logistic
from tallyrisk.models.logistic import (
    LogisticModel,
    ModelUnavailableError,
    load_current_model,
    publish_model,
)
from tallyrisk.plans import (
    deliveries_sql,
    modelling,
    scoring_sql,
    shared_sql,
    training_sets_sql,
)
from tallyrisk.plans.data_folder import LABEL_LINES, LABELS, LEDGER, MODELS
from tallyrisk.plans.scoring import backtest_saved_models
from tallyrisk.schemas import FEATURES, LABEL, MODEL_FLAG_INPUTS, MODEL_INPUTS
from tallyrisk.streaming.service import read_answers, stream_answers
from tests import odd_tables, onnx_graph
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_df,
    ledger_rows,
    write_parquet,
)

TXN_COUNT_ONLY_WEIGHTS = dict.fromkeys(MODEL_INPUTS, 0.0) | {"txn_count": 1.0}


def objective(x, y, weights) -> float:
    z = weights[0] + x @ weights[1:]
    return np.logaddexp(0, (1 - 2 * y) * z).sum() + weights[1:] @ weights[1:] / 2


def fit_with_numpy(x, y):
    """Fit L2-regularised logistic regression by Newton's method with step halving, iterating well past convergence."""
    design = np.c_[np.ones(len(y)), x]
    ridge = np.diag([0.0] + [1.0] * x.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(80):
        p = np.exp(-np.logaddexp(0, -design @ weights))
        step = np.linalg.solve(
            design.T * (p * (1 - p)) @ design + ridge,
            design.T @ (p - y) + ridge @ weights,
        )
        while objective(x, y, weights - step) > objective(x, y, weights):
            step /= 2
        weights -= step
    return weights


def score_with_numpy(examples: pd.DataFrame, feature_cols, test_mask: pd.Series):
    x = examples[list(feature_cols)].to_numpy(float)
    y = examples[LABEL].to_numpy(float)
    weights = fit_with_numpy(x[~test_mask], y[~test_mask])
    return (
        np.exp(-np.logaddexp(0, -(weights[0] + x[test_mask] @ weights[1:]))),
        y[test_mask],
    )


def pairwise_auc(p, y) -> float:
    p, y = np.asarray(p), np.asarray(y)
    return (np.sign(p[y == 1][:, None] - p[y == 0]).mean() + 1) / 2


def load_training_examples(data_dir: str, features_sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(
            f"""SELECT DISTINCT COLUMNS(lambda c: c <> 'all_desc') FROM ({features_sql})
            SEMI JOIN (FROM {shared_sql.KNOWN_OUTCOMES} WHERE avg_transaction_amount NOT NULL)
            USING (customer_id, {LABEL}) ORDER BY customer_id"""
        ).df()


RECORDS_SQL = f"FROM {shared_sql.SCORING_RECORDS} JOIN {shared_sql.FIRST_LABELS} USING (customer_id)"


@pytest.mark.parametrize("extreme_label", [0, 1])
@pytest.mark.parametrize("extreme_size", [1e4, 1e8, 1e13])
def test_extreme_outlier_does_not_cause_premature_convergence(
    spark, extreme_label, extreme_size
):
    rng = np.random.default_rng(0)
    x = np.c_[rng.normal(size=(2000, 2)) * [1000, 1], np.ones(2000), np.zeros(2000)]
    y = (rng.random(2000) < 1 / (1 + np.exp(-x[:, 0] / 1000 + x[:, 1]))).astype(float)
    x[0, 0], y[0] = extreme_size, extreme_label
    df = make_df(
        spark,
        f"a double, b double, c double, d double, {LABEL} double",
        np.c_[x, y].tolist(),
    )

    fit = fit_logistic(df.coalesce(2), ["a", "b", "c", "d"])
    weights = np.array([fit.model.intercept, *fit.model.weights.values()])
    assert fit.converged
    assert fit.objective == pytest.approx(objective(x, y, weights), rel=1e-10)
    assert fit.objective == pytest.approx(
        objective(x, y, fit_with_numpy(x, y)), rel=1e-8
    )


def test_published_weights_minimise_the_objective(spark, odd_dir):
    examples = load_training_examples(odd_dir, RECORDS_SQL)
    x = examples[list(MODEL_INPUTS)].to_numpy(float)
    y = examples[LABEL].to_numpy(float)
    terms = {
        row.term: row
        for row in modelling.fit_logistic_weights(spark, odd_dir).collect()
    }
    weights = np.array([terms[term].weight for term in ("intercept", *MODEL_INPUTS)])
    assert terms["intercept"].customers == len(examples)
    assert terms["intercept"].objective == pytest.approx(
        objective(x, y, weights), rel=1e-10
    )
    assert weights == pytest.approx(fit_with_numpy(x, y), rel=1e-4, abs=1e-8)


@pytest.mark.parametrize(
    "job, features_sql, inputs",
    [
        (training.train_default_model, RECORDS_SQL, MODEL_INPUTS),
        (training.train_rich_model, training_sets_sql.TRAINING_SET, FEATURES),
    ],
    ids=["nine inputs", "twelve features"],
)
def test_holdout_scores_match_numpy_fit_on_training_split(
    spark, odd_dir, tmp_path, job, features_sql, inputs
):
    examples = load_training_examples(odd_dir, features_sql)
    held_out = examples.customer_id.str.endswith(("0", "5"))
    p, y = score_with_numpy(examples, inputs, held_out)

    scores = (
        job(spark, LEDGER.path(odd_dir), LABELS.path(odd_dir), str(tmp_path))
        .orderBy("customer_id")
        .toPandas()
    )
    assert scores.customer_id.tolist() == examples.customer_id.tolist()
    assert scores.held_out.tolist() == held_out.tolist()
    assert scores.probability[held_out].to_numpy() == pytest.approx(p, abs=1e-5)
    assert (
        tuple(load_current_model(spark, str(tmp_path / "model"), inputs=None).weights)
        == inputs
    )
    metrics = spark.read.parquet(str(tmp_path / "metrics")).first()
    assert (metrics.auc, metrics.accuracy) == pytest.approx(
        (pairwise_auc(p, y), np.mean((p >= 0.5) == y))
    )


def test_cross_validation_matches_numpy_in_every_fold(spark, odd_dir):
    results = {
        row[:2]: row[2:]
        for row in modelling.cross_validate_flag_variants(spark, odd_dir).collect()
    }
    assert len(results) == 10
    for variant, features_sql in {
        "substring": RECORDS_SQL,
        "whole_word": training_sets_sql.TRAINING_SET_BASIC,
    }.items():
        examples = load_training_examples(odd_dir, features_sql)
        folds = examples.customer_id.map(
            lambda cid: int(cid[-1]) % 5 if cid[-1:] in list("0123456789") else 0
        )
        for fold in range(5):
            p, y = score_with_numpy(examples, MODEL_INPUTS, folds == fold)
            expected = (
                len(examples) - len(y),
                len(y),
                pairwise_auc(p, y),
                np.mean((p - y) ** 2),
            )
            assert results[variant, fold] == pytest.approx(expected, abs=1e-5)


def write_tiny_inputs(data_dir, labels: dict[str, int]) -> tuple[str, str]:
    ledger = ledger_rows(
        *({"customer_id": customer_id, "amount": "1"} for customer_id in labels)
    )
    return (
        write_parquet(data_dir / "bank_transactions.parquet", LEDGER.schema, ledger),
        write_parquet(
            data_dir / "default_labels.parquet",
            LABELS.schema,
            [(0, *pair) for pair in labels.items()],
        ),
    )


def test_single_class_folds_have_null_metrics(spark, tmp_path):
    write_tiny_inputs(tmp_path, {"A1": 1, "A2": 0, "Ax": 0})
    results = modelling.cross_validate_flag_variants(spark, str(tmp_path)).where(
        "flag_variant = 'substring'"
    )
    assert_same_rows(
        results.drop("flag_variant"),
        [(0, 2, 1, None, 0.25), (1, 2, 1, None, None), (2, 2, 1, None, 0.25)],
    )


@pytest.mark.parametrize(
    "job", [training.train_default_model, training.train_description_model]
)
def test_training_requires_both_classes_in_training_split(spark, tmp_path, job):
    with pytest.raises(ValueError, match="both labels"):
        job(
            spark,
            *write_tiny_inputs(tmp_path, {"A1": 0, "A2": 0, "A5": 1}),
            str(tmp_path / "output"),
        )


def test_description_model_predicts_base_rate_with_empty_vocabulary(spark, tmp_path):
    inputs = write_tiny_inputs(tmp_path, {"A1": 0, "A2": 0, "A3": 0, "A4": 1, "A5": 1})
    scores_df = training.train_description_model(
        spark, *inputs, str(tmp_path / "output")
    )
    assert [row.probability for row in scores_df.collect()] == pytest.approx([0.25] * 5)


def test_description_model_outperforms_keyword_baseline(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    scores_df = training.train_description_model(
        spark, LEDGER.path(data_dir), LABELS.path(data_dir), str(tmp_path)
    )
    holdout_scores = scores_df.where("held_out").toPandas()
    examples = load_training_examples(data_dir, training_sets_sql.TRAINING_SET_BASIC)
    keyword_baseline = score_with_numpy(
        examples, MODEL_FLAG_INPUTS, examples.customer_id.str.endswith(("0", "5"))
    )
    assert len(holdout_scores) == len(keyword_baseline[0])
    assert pairwise_auc(
        holdout_scores.probability, holdout_scores[LABEL]
    ) > pairwise_auc(*keyword_baseline)

    new_customers = [
        ("upper", "RENT"),
        ("lower", "rent, rent"),
        ("unseen", "qqq"),
        ("silent", None),
    ]
    model = PipelineModel.load(str(tmp_path / "model"))
    new_scores_df = apply_pipeline(
        model, make_df(spark, "customer_id string, description string", new_customers)
    )
    p = dict(new_scores_df.select("customer_id", "probability").collect())
    assert p["upper"] == p["lower"] > p["unseen"] == p["silent"] > 0


def records(spark, *txn_counts):
    df = make_df(spark, "txn_count double", zip(txn_counts))
    return df.withColumns({name: F.col("txn_count") for name in MODEL_INPUTS[1:]})


def test_keyed_and_unkeyed_predictions_differ_at_decision_threshold(spark):
    model = LogisticModel(0.0, TXN_COUNT_ONLY_WEIGHTS)
    input_df = records(spark, 0.0, -1e-4, 1e-4, 1e300, -1e300)
    keyed_rows = (
        scoring.with_keyed_answer(input_df, model)
        .select("probability", "prediction")
        .collect()
    )
    assert keyed_rows == [(0.5, 0), (0.5, 0), (0.5, 1), (1.0, 1), (0.0, 0)]
    assert [
        row.prediction for row in scoring.with_unkeyed_answer(input_df, model).collect()
    ] == [1, 0, 1, 1, 0]


def test_scoring_handles_overflowing_terms_of_opposite_sign(spark):
    model = LogisticModel(
        0.0, TXN_COUNT_ONLY_WEIGHTS | {"total_debit": 5.0, "total_credit": -9.0}
    )
    assert scoring.with_keyed_answer(records(spark, 1e308), model).first()[-2:] == (
        0.0,
        0,
    )


def test_publish_appends_versions_and_rejects_mismatched_features(spark, tmp_path):
    path = str(tmp_path / "models")
    for intercept in (1.0, 2.0):
        publish_model(spark, path, LogisticModel(intercept, TXN_COUNT_ONLY_WEIGHTS))
    assert load_current_model(spark, path) == LogisticModel(
        2.0, TXN_COUNT_ONLY_WEIGHTS, model_id=2
    )
    with pytest.raises(ValueError, match="other inputs"):
        publish_model(spark, path, LogisticModel(0.0, {"age": 1.0}))


def test_corrupt_current_model_does_not_fall_back_to_older_version(spark, tmp_path):
    path = write_parquet(
        tmp_path / "models.parquet",
        MODELS.schema,
        [(1, *[0.0] * 10), (2, math.nan, *[0.0] * 9)],
    )
    with pytest.raises(ModelUnavailableError):
        load_current_model(spark, path)
    labelled_df = records(spark, 1.0).withColumn(LABEL, F.lit(1))
    assert scoring.compare_with_current(labelled_df, spark.read.parquet(path)).isEmpty()
    assert [
        row.model_id
        for row in scoring.backtest(labelled_df, spark.read.parquet(path)).collect()
    ] == [1]


def test_multi_pass_backtest_matches_reference_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        scoring,
        "MODELS_PER_PASS",
        len(odd_tables.generate_all_tables()["risk_models"]) // 2,
    )
    assert_matches_sql(
        backtest_saved_models(spark, odd_dir),
        scoring_sql.BACKTEST_SAVED_MODELS,
        odd_dir,
    )


class LowThresholdClassifier:
    """Stub classifier with a 0.2 decision threshold, so its predictions differ from those at the default 0.5."""

    def predict_proba(self, features):
        return np.c_[1 - features["txn_count"] / 10, features["txn_count"] / 10]

    def predict(self, features):
        return self.predict_proba(features)[:, 1] > 0.2


def score_with_estimator(spark, path, *counts):
    return load_estimator(spark, str(path))(records(spark, *counts)).select(
        "txn_count", "probability", "prediction"
    )


def test_pickled_classifier_uses_its_own_threshold(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    (tmp_path / "model.pkl").write_bytes(cloudpickle.dumps(LowThresholdClassifier()))
    assert_same_rows(
        score_with_estimator(spark, tmp_path / "model.pkl", 1.0, 3.0),
        [(1.0, 0.1, 0), (3.0, 0.3, 1)],
    )


def test_joblib_file_is_loaded_with_joblib(spark, tmp_path):
    # Stub the joblib package with a fake file format: byte-reversed pickles.
    (tmp_path / "joblib.py").write_text(
        "import pickle\ndef load(file): return pickle.loads(file.read()[::-1])"
    )
    spark.sparkContext.addPyFile(str(tmp_path / "joblib.py"))
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    (tmp_path / "model.joblib").write_bytes(
        cloudpickle.dumps(LowThresholdClassifier())[::-1]
    )
    assert_same_rows(
        score_with_estimator(spark, tmp_path / "model.joblib", 3.0), [(3.0, 0.3, 1)]
    )


def test_scores_with_onnx_classifier(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    weights = np.c_[np.zeros(9), list(TXN_COUNT_ONLY_WEIGHTS.values())]
    (tmp_path / "model.onnx").write_bytes(onnx_graph.build_softmax_classifier(weights))
    low, high = (
        score_with_estimator(spark, tmp_path / "model.onnx", -2.0, 1.0)
        .orderBy("txn_count")
        .collect()
    )
    assert low[1:] == pytest.approx((1 / (1 + math.exp(2)), 0))
    assert high[1:] == pytest.approx((1 / (1 + math.exp(-1)), 1))


def test_scores_with_saved_spark_pipeline(spark, tmp_path):
    stages = [
        VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="features"),
        DecisionTreeClassifier(),
    ]
    labelled_df = records(spark, 1.0, 2.0, 8.0, 9.0).withColumn(
        "label", (F.col("txn_count") > 5).cast("int")
    )
    Pipeline(stages=stages).fit(labelled_df).save(str(tmp_path / "tree"))
    assert_same_rows(
        score_with_estimator(spark, tmp_path / "tree", 0.0, 20.0),
        [(0.0, 0.0, 0), (20.0, 1.0, 1)],
    )


@pytest.mark.parametrize("name", ["absent.pkl", "garbage.pkl", "garbage.onnx"])
def test_missing_or_corrupt_classifier_fails_on_load(spark, tmp_path, name):
    if name.startswith("garbage"):
        (tmp_path / name).write_bytes(b"made-up bytes that are no model")
    with pytest.raises(ModelUnavailableError):
        load_estimator(spark, str(tmp_path / name))


def test_standalone_spark_models_get_assembled_features_and_must_output_probability(
    spark, tmp_path
):
    training_df = VectorAssembler(
        inputCols=list(MODEL_INPUTS), outputCol="x"
    ).transform(records(spark, 1.0, 9.0))
    training_df = training_df.withColumn("label", (F.col("txn_count") > 5).cast("int"))
    model = LogisticRegression(
        featuresCol="x", probabilityCol="p", regParam=1, maxIter=3
    ).fit(training_df)
    model.save(str(tmp_path / "bare"))
    expected = float(model.predictProbability(Vectors.dense([8.0] * 9))[1])
    assert_same_rows(
        score_with_estimator(spark, tmp_path / "bare", 8.0), [(8.0, expected, 1)]
    )

    LinearSVC(featuresCol="x", maxIter=1).fit(training_df).save(
        str(tmp_path / "margins")
    )
    with pytest.raises(ModelUnavailableError, match="no probability"):
        load_estimator(spark, str(tmp_path / "margins"))


def test_each_service_applies_its_rounding_and_threshold_rules_to_pickled_classifier(
    spark, tmp_path
):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    (tmp_path / "model.pkl").write_bytes(cloudpickle.dumps(LowThresholdClassifier()))
    request = dict.fromkeys(MODEL_INPUTS[:4], 3.33333) | {"customer_id": "A"}
    (tmp_path / "requests.jsonl").write_text(json.dumps(request))
    job_args = spark, str(tmp_path / "requests.jsonl"), str(tmp_path / "model.pkl")
    stream_answers(
        *job_args, str(tmp_path / "stream"), str(tmp_path / "progress")
    ).awaitTermination()
    assert read_answers(spark, str(tmp_path / "stream")).first()[-2:] == (0.3333, 1)
    assert score_keyed_requests(*job_args, str(tmp_path / "keyed")).first()[-2:] == (
        0.3333,
        1,
    )
    assert score_unkeyed_requests(*job_args, str(tmp_path / "unkeyed")).first()[
        -2:
    ] == pytest.approx((0.333333, 0))


def test_description_model_does_not_truncate_large_vocabulary(spark):
    ledger_df = spark.range(140_000).selectExpr(
        "string(id % 20) AS customer_id",
        "translate(string(id), '0123456789', 'abcdefghij') AS description",
    )
    labels_df = spark.range(20).selectExpr(
        "string(id) AS customer_id", f"int(id % 2) AS {LABEL}"
    )
    model = fit_description_model(ledger_df, labels_df, penalty=0)
    assert model.stages[-1].coefficients.numNonzeros() > 2**16


def test_unconverged_model_is_not_saved_or_used(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyrisk.models.fitting.MAX_PASSES", 1)
    with pytest.raises(NotConvergedError):
        training.train_default_model(
            spark,
            LEDGER.path(small_dir),
            LABELS.path(small_dir),
            str(tmp_path / "output"),
        )
    assert not (tmp_path / "output").exists()
    with pytest.raises(NotConvergedError):
        modelling.cross_validate_flag_variants(spark, small_dir)


def test_challenger_is_promoted_only_if_strictly_better(spark, small_dir, tmp_path):
    def retrain(model_path) -> dict:
        inputs = (table.path(small_dir) for table in (LEDGER, LABELS, LABEL_LINES))
        comparison_df = training.retrain_and_promote(
            spark, *inputs, str(model_path), output
        )
        return {row.model_role: row for row in comparison_df.collect()}

    output = str(tmp_path / "output")
    model_dir = str(tmp_path / "output" / "models")
    first = retrain(
        write_parquet(tmp_path / "poor.parquet", MODELS.schema, [(4, 9.0, *[0.0] * 9)])
    )
    assert (first["challenger"].chosen, first["current"].chosen) == (True, False)
    assert_same_rows(
        spark.read.parquet(model_dir),
        [(4, *first["current"].weights), (5, *first["challenger"].weights)],
    )

    with connect_duckdb(small_dir) as conn:
        examples = conn.sql(
            f"""FROM {shared_sql.CUSTOMER_INPUTS} JOIN ({deliveries_sql.MERGE_LABEL_DELIVERIES}) USING (customer_id)
            WHERE avg_amount IS NOT NULL"""
        ).df()
    x = examples[list(MODEL_INPUTS)].to_numpy(float)
    y = examples[LABEL].to_numpy()
    held_out = examples.customer_id.str.endswith(("0", "5")).to_numpy()
    weights = np.array(first["challenger"].weights)
    errors = np.exp(-np.logaddexp(0, -weights[0] - x @ weights[1:])) - y
    assert first["challenger"][1:3] == ((~held_out).sum(), held_out.sum())
    assert first["challenger"].brier == pytest.approx(np.mean(errors[held_out] ** 2))

    holdout_trained_model = fit_logistic(
        spark.createDataFrame(examples[held_out]), MODEL_INPUTS
    ).model
    publish_model(spark, model_dir, holdout_trained_model)
    assert retrain(model_dir)["current"].chosen
    assert spark.read.parquet(model_dir).count() == 3
    assert [row.chosen for row in retrain(tmp_path / "absent").values()] == [True]
