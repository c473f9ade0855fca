"""Logistic regression models, stored as one table row per version: ``model_id``, ``intercept`` and ``w_<input>``.

Weight columns follow feature order, and the highest ``model_id`` is the current model.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyrisk.functions.probabilities import sigmoid
from tallyrisk.schemas import MODEL_INPUTS, WEIGHT_PREFIX, build_model_schema
from tallyrisk.sources.filesystem import exists

# Scaling by a power of two loses no precision, and stops large terms of opposite sign from overflowing to NaN.
_OVERFLOW_SCALE = 2.0**64


class ModelUnavailableError(RuntimeError):
    """There is no saved model, or it is corrupt."""


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature, in feature order."""

    intercept: float
    weights: Mapping[str, float]
    model_id: int | None = None

    @classmethod
    def from_row(cls, row: Row) -> "LogisticModel":
        """Build a model from a model table row."""
        weights = {
            name.removeprefix(WEIGHT_PREFIX): weight
            for name, weight in row.asDict().items()
            if name.startswith(WEIGHT_PREFIX)
        }
        return cls(row["intercept"], weights, row["model_id"])

    @property
    def is_sound(self) -> bool:
        """Whether the intercept and all weights are non-null and finite."""
        return all(
            x is not None and math.isfinite(x)
            for x in (self.intercept, *self.weights.values())
        )

    def log_odds(self) -> Column:
        """Return the log-odds of default as an expression over the model's feature columns."""
        terms = ((F.col(name), F.lit(weight)) for name, weight in self.weights.items())
        return weighted_sum(F.lit(self.intercept), terms)

    def __call__(self, records: DataFrame) -> DataFrame:
        """Add the ``probability`` of default and the predicted class, ``prediction``."""
        log_odds = F.col("_log_odds")
        output_cols = {
            "probability": sigmoid(log_odds),
            "prediction": (log_odds > 0).cast("int"),
        }
        return (
            records.withColumn("_log_odds", self.log_odds())
            .withColumns(output_cols)
            .drop("_log_odds")
        )


def weighted_sum(intercept: Column, terms: Iterable[tuple[Column, Column]]) -> Column:
    """Return ``intercept`` plus the sum of ``value * weight`` over ``terms``."""
    return (
        sum(
            (value * (weight / _OVERFLOW_SCALE) for value, weight in terms),
            intercept / _OVERFLOW_SCALE,
        )
        * _OVERFLOW_SCALE
    )


def read_model_table(
    spark: SparkSession, path: str, inputs: Sequence[str] | None = MODEL_INPUTS
) -> DataFrame:
    """Read the model table with weight columns for ``inputs``, or infer the schema if ``inputs`` is None."""
    if not exists(spark, path):
        raise ModelUnavailableError(f"There is no saved model at {path}")
    return (
        spark.read if inputs is None else spark.read.schema(build_model_schema(inputs))
    ).parquet(path)


def load_current_model(
    spark: SparkSession, path: str, inputs: Sequence[str] | None = MODEL_INPUTS
) -> LogisticModel:
    """Load the latest model version. A corrupt model is treated as missing, with no fallback to older versions."""
    latest_row = (
        read_model_table(spark, path, inputs).orderBy(F.desc("model_id")).first()
    )
    if latest_row is None:
        raise ModelUnavailableError(f"There is no saved model at {path}")
    model = LogisticModel.from_row(latest_row)
    if not model.is_sound:
        raise ModelUnavailableError(
            f"Model {model.model_id} at {path} lacks a finite weight for some input"
        )
    return model


def publish_model(
    spark: SparkSession, path: str, model: LogisticModel, history: str | None = None
) -> LogisticModel:
    """Append ``model`` to the model table as the new current version, creating the table if needed.

    Versions in the ``history`` table that are missing from the target are backfilled in the same write.
    """
    coefficients = {"intercept": model.intercept} | {
        WEIGHT_PREFIX + name: w for name, w in model.weights.items()
    }
    model_df = spark.range(1, numPartitions=1).select(
        F.col("id").alias("model_id"),
        *(F.lit(float(value)).alias(name) for name, value in coefficients.items()),
    )

    def read_versions(table: str | None) -> DataFrame:
        df = (
            read_model_table(spark, table, inputs=None)
            if table and exists(spark, table)
            else model_df.limit(0)
        )
        if df.columns != model_df.columns:
            raise ValueError(
                f"The models at {table} take other inputs than {list(model.weights)}"
            )
        return df

    published_df = read_versions(path)
    backfill_df = read_versions(history).join(published_df, "model_id", "left_anti")
    model_id = (
        published_df.union(backfill_df).agg(F.zeroifnull(F.max("model_id"))).first()[0]
        + 1
    )
    backfill_df.union(model_df.withColumn("model_id", F.lit(model_id))).coalesce(
        1
    ).write.mode("append").parquet(path)
    return replace(model, model_id=model_id)
