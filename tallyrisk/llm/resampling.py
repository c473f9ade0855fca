"""Importance resampling: sample raw documents to approximate a target distribution.

A document's weight is the ratio of its likelihoods under the target and raw-corpus n-gram models. Adding Gumbel
noise to the log weights and taking the top k gives a weighted sample of k documents without replacement.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.expressions import text_or_empty
from tallyrisk.llm.ngram_model import NgramRatio
from tallyrisk.operators.running import Running
from tallyrisk.runtime import materialize_to_parquet


def importance_resample(
    documents: DataFrame,
    model: NgramRatio,
    size: int,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``gumbel_key``, ``draw`` (1-based rank) and ``kept`` for each document.

    The top ``size`` rows are marked as kept, or all rows if there are fewer. The noise is a hash of the seed, id
    and text, so the sample is deterministic across retries and repartitioning. Rows with the same id and text tie
    and get consecutive ranks. Null or empty text has a null weight and ranks last. Ids may be null, and other
    columns are ignored. Text is never shuffled, and the sample is never collected into a single task.
    """
    if size < 0:
        raise ValueError("The size of the sample must not be negative.")
    text = text_or_empty(text_col)
    scored = materialize_to_parquet(
        documents.select(
            F.col(id_col).alias("doc_id"),
            model.evidence(text).alias("evidence"),
            gumbel_noise(F.lit(seed), F.col(id_col), text).alias("noise"),
        )
    )
    log_weight = F.when(F.col("evidence.n_grams") > 0, F.col("evidence.log_ratio"))
    keyed = scored.select(
        "doc_id",
        log_weight.alias("log_weight"),
        (log_weight + F.col("noise")).alias("gumbel_key"),
    )
    rank_input = keyed.withColumns(
        {
            "lateness": F.coalesce(-F.col("gumbel_key"), F.lit(float("inf"))),
            "one": F.lit(1),
        }
    )
    ranked = Running(sums={"earlier": "one"}).over_ranges(
        rank_input, [], ["lateness", "doc_id"]
    )
    return ranked.select(
        *keyed.columns,
        (F.col("earlier") + 1).alias("draw"),
        (F.col("earlier") < size).alias("kept")
    )


def gumbel_noise(*key_cols: Column) -> Column:
    """Return a standard Gumbel variate derived deterministically from ``key_cols``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*key_cols), 12) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))
