"""The likelihood ratio of two bag-of-n-grams models: one of target text, one of the raw corpus."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.expressions import let, escape_regex, text_or_empty, split_words


@dataclass(frozen=True, eq=False)
class NgramRatio:
    """Stores log(target probability / raw probability) for each hash bucket of token unigrams and bigrams."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target_df: DataFrame,
        raw_df: DataFrame,
        buckets: int = 2**15,
        smoothing: float = 5.0,
        text_col: str = "text",
    ) -> "NgramRatio":
        """Fit the model on all n-grams in both DataFrames. Each task emits at most ``buckets`` partial counts.

        Both multinomials are interpolated with the uniform distribution using the same weight, equivalent to
        ``smoothing`` target n-grams per bucket. Sparse buckets therefore have a ratio near 1, regardless of the
        relative input sizes. If either input has no tokens, all ratios are 1.
        """
        if buckets < 1 or buckets.bit_count() > 1 or smoothing <= 0:
            raise ValueError(
                "The buckets must be a power of two, and the smoothing positive."
            )
        target_counts, raw_counts = (
            _bucket_counts(df, text_col, buckets) for df in (target_df, raw_df)
        )
        expected = (
            raw_counts * (target_counts.sum() / raw_counts.sum())
            if raw_counts.any()
            else target_counts
        )
        return cls(
            np.log((target_counts + smoothing) / (expected + smoothing)).round(5)
        )

    def evidence(self, text: Column) -> Column:
        """Return a struct of the text's n-gram count (``n_grams``) and summed ``log_ratio``, without a join."""
        # Spark constant-folds this into a single array. A literal list would be sent element by element.
        lookup = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )

        def score_ngrams(unigrams: Column) -> Column:
            n_bigrams = F.greatest(F.size(unigrams) - 1, F.lit(0))
            bigrams = F.zip_with(
                F.slice(unigrams, 1, n_bigrams),
                F.slice(unigrams, 2, n_bigrams),
                _bigram_bucket,
            )
            total = F.aggregate(
                F.concat(unigrams, bigrams),
                F.lit(0.0),
                lambda acc, bucket: acc + lookup[bucket],
            )
            return F.struct(
                (F.size(unigrams).cast("long") + n_bigrams).alias("n_grams"),
                total.alias("log_ratio"),
            )

        return let(
            F.transform(
                _tokens(text), lambda token: _bucket(token, len(self.log_ratios))
            ),
            score_ngrams,
        )


def _tokens(text: Column) -> Column:
    """Tokenize text, preserving case and treating ASCII punctuation runs as tokens, since both signal quality."""
    return split_words(
        F.regexp_replace(text, f"[{escape_regex(string.punctuation)}]+", " $0 ")
    )


def _bucket(token: Column, buckets: int) -> Column:
    return F.hash(token).bitwiseAND(buckets - 1)


def _bigram_bucket(first: Column, second: Column) -> Column:
    """Combine two token buckets into a bigram bucket. The shift makes the hash order-sensitive."""
    return F.shiftright(first, 1).bitwiseXOR(second)


def _bucket_counts(df: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    # These steps compile to one loop. Using posexplode_outer keeps Spark from tokenizing every text twice.
    tokenized_df = df.select(_tokens(text_or_empty(text_col)).alias("tokens"))
    tokens_df = tokenized_df.select(
        "tokens", F.posexplode_outer("tokens").alias("place", "token")
    ).filter("token IS NOT NULL")
    unigram = _bucket(F.col("token"), buckets)
    bigram = F.when(
        F.col("place") > 0,
        _bigram_bucket(_bucket(F.get("tokens", F.col("place") - 1), buckets), unigram),
    )
    buckets_df = tokens_df.select(F.explode(F.array(unigram, bigram)).alias("bucket"))
    counts = np.zeros(buckets)
    for bucket, count in buckets_df.dropna().groupBy("bucket").count().collect():
        counts[bucket] = count
    return counts
