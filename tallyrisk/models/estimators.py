"""Load a user-supplied classifier and score rows that contain the nine model features.

| Format | Detected by | Runs in |
| --- | --- | --- |
| Spark ML classifier, pipeline or tuned model | ``metadata`` directory | JVM |
| Table of logistic regression weights | fallback, read as Parquet | JVM |
| ONNX graph with class and probability outputs | ``.onnx`` | Python workers (Arrow batches) |
| Object with ``predict_proba`` and ``predict`` | ``.pkl``, ``.pickle``, ``.joblib`` | Python workers (Arrow batches) |

Unpickling can execute arbitrary code, so only load pickle and joblib files from a trusted source.
"""

import io
import pickle
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrisk.models.logistic import ModelUnavailableError, load_current_model
from tallyrisk.models.scoring import Scorer
from tallyrisk.schemas import MODEL_INPUTS
from tallyrisk.sources.filesystem import join_path, exists

MAX_MODEL_BYTES = 2**30


def load_estimator(spark: SparkSession, path: str) -> Scorer:
    """Load a classifier as a reusable scorer that adds the class 1 ``probability`` and the model's ``prediction``."""
    if not exists(spark, path):
        raise ModelUnavailableError(f"There is no saved model at {path}")
    suffix = path.rsplit(".", 1)[-1].lower()
    if suffix in ("onnx", "pkl", "pickle", "joblib"):
        return _load_python_scorer(spark, path, suffix)
    if exists(spark, join_path(path, "metadata")):
        return _load_spark_ml_scorer(spark, path)
    return load_current_model(spark, path)


def apply_pipeline(model: Transformer, rows: DataFrame) -> DataFrame:
    """Apply a Spark ML model, adding the class 1 ``probability`` and an integer ``prediction``."""
    classifiers = [
        stage for stage in _get_stages(model) if stage.hasParam("probabilityCol")
    ]
    if not classifiers:
        raise ModelUnavailableError("The model gives no probability.")
    # A tree trained without positive labels has no class 1 entry in its probability vector.
    probability = F.zeroifnull(
        F.get(vector_to_array(F.col(classifiers[-1].getProbabilityCol())), 1)
    )
    prediction = F.col(classifiers[-1].getPredictionCol()).cast("int")
    return model.transform(rows).withColumns(
        {"probability": probability, "prediction": prediction}
    )


def _get_stages(model: Transformer) -> list[Transformer]:
    model = getattr(model, "bestModel", model)
    if isinstance(model, PipelineModel):
        return [stage for child in model.stages for stage in _get_stages(child)]
    return [model]


def _with_assembled_inputs(model: Transformer) -> PipelineModel:
    """Prepend a VectorAssembler for the nine features if the first stage expects a feature vector."""
    stages = _get_stages(model)
    for param_name in ("featuresCol", "inputCol"):
        if stages[0].hasParam(param_name) and stages[0].isDefined(param_name):
            if (vector_col := stages[0].getOrDefault(param_name)) not in MODEL_INPUTS:
                return PipelineModel(
                    [
                        VectorAssembler(
                            inputCols=list(MODEL_INPUTS), outputCol=vector_col
                        ),
                        *stages,
                    ]
                )
    return PipelineModel(stages)


def _load_spark_ml_scorer(spark: SparkSession, path: str) -> Scorer:
    dummy_df = spark.range(1, numPartitions=1).select(
        *(F.lit(0.0).alias(name) for name in MODEL_INPUTS)
    )
    try:
        scorer = partial(
            apply_pipeline,
            _with_assembled_inputs(DefaultParamsReader.loadParamsInstance(path, spark)),
        )
        scorer(dummy_df).select("probability", "prediction").collect()
    except Exception as error:
        raise ModelUnavailableError(
            f"{path} is not a usable classifier: {error}"
        ) from error
    return scorer


def _load_python_scorer(spark: SparkSession, path: str, suffix: str) -> Scorer:
    model_file = (
        spark.read.format("binaryFile")
        .load(path)
        .where(F.col("length") <= MAX_MODEL_BYTES)
        .first()
    )
    if model_file is None:
        raise ModelUnavailableError(
            f"{path} is empty or larger than {MAX_MODEL_BYTES} bytes"
        )
    model_broadcast = spark.sparkContext.broadcast(bytes(model_file["content"]))
    input_names = list(MODEL_INPUTS)

    # Nested functions are serialized by value, so executors do not need this package installed.
    def load_onnx():
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            model_broadcast.value, options, providers=["CPUExecutionProvider"]
        )
        (input_spec,) = session.get_inputs()
        input_dtype = np.float64 if input_spec.type == "tensor(double)" else np.float32

        def predict(inputs):
            classes, probabilities = session.run(
                None, {input_spec.name: inputs.astype(input_dtype)}
            )
            return format_predictions([row[1] for row in probabilities], classes)

        return predict

    def load_pickled():
        if suffix == "joblib":
            import joblib

            estimator = joblib.load(io.BytesIO(model_broadcast.value))
        else:
            estimator = pickle.loads(model_broadcast.value)

        def predict(inputs):
            pdf = pd.DataFrame(inputs, columns=input_names)
            return format_predictions(
                np.asarray(estimator.predict_proba(pdf))[:, 1], estimator.predict(pdf)
            )

        return predict

    def format_predictions(probabilities, classes):
        return {
            "probability": np.asarray(probabilities, np.float64),
            "prediction": np.asarray(classes, np.int32),
        }

    make_predict_fn = load_onnx if suffix == "onnx" else load_pickled
    try:
        make_predict_fn()(np.zeros((1, len(input_names))))
    except Exception as error:
        raise ModelUnavailableError(
            f"{path} is not a usable classifier: {error}"
        ) from error
    predict_udf = predict_batch_udf(
        make_predict_fn,
        return_type=StructType()
        .add("probability", "double")
        .add("prediction", "integer"),
        batch_size=10_000,
        input_tensor_shapes=[[len(input_names)]],
    )
    return lambda rows: rows.withColumn(
        "_answer", predict_udf(F.array(*input_names))
    ).select(*rows.columns, "_answer.*")
