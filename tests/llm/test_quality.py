"""Tests for the quality rules, the n-gram scoring model and importance resampling."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyrisk.llm import corpus
from tallyrisk.llm.ngram_model import NgramRatio
from tallyrisk.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from tallyrisk.llm.resampling import importance_resample
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import make_df

ZERO_WEIGHT_MODEL = NgramRatio(np.zeros(8))
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def make_numbered_words(count: int) -> str:
    return " ".join(f"w{i}" for i in range(count))


@pytest.fixture(scope="module")
def held_out(spark, data_root):
    """Return all documents, a model trained on two thirds of the labels, and the held-out labels."""
    documents_df, labels_df = (
        table.read(spark, data_root / "sf0.01")
        for table in (corpus.DOCUMENTS, corpus.LABELS)
    )
    model = NgramRatio.fit(
        corpus.filter_trusted_documents(
            documents_df, labels_df.filter("doc_id % 3 > 0")
        ),
        documents_df,
    )
    return documents_df, model, labels_df.filter("doc_id % 3 = 0")


def test_text_statistics_match_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c x a b c", "a b a b a", "a b c\na b c\na b c d"]
    rows = (
        evaluate_quality(
            with_clashing_columns(make_texts_df(spark, texts)), ZERO_WEIGHT_MODEL
        )
        .sort("doc_id")
        .collect()
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(plain.text_statistics, texts)
    )
    assert (rows[0].base_failed, rows[0].kept, rows[0].score) == (True, False, 0)
    assert_clashing_columns_preserved(rows)


def test_base_rules_at_threshold_boundaries(spark):
    texts = [
        make_numbered_words(49),
        make_numbered_words(50),
        "a " * 25 + make_numbered_words(25),
        "a " * 26 + make_numbered_words(25),
    ]
    documents_df = make_texts_df(spark, texts).withColumn("kept", F.lit("mine"))
    assert sorted(drop_low_quality(documents_df, ZERO_WEIGHT_MODEL).collect()) == [
        (1, texts[1], "mine"),
        (2, texts[2], "mine"),
    ]


def test_scores_match_hand_computed_values(spark):
    # The target has 2 n-grams and the raw corpus has 4, so "good" and "bad" each have an expected target count of 1.
    target_df = make_texts_df(spark, ["good", "good"])
    raw_df = make_texts_df(spark, ["good", "good", "bad", "bad", None])
    model = NgramRatio.fit(target_df, raw_df, smoothing=1)
    rules = QualityRules(min_words=0, min_score=0.0)
    rows = (
        evaluate_quality(
            make_texts_df(spark, ["good", "bad", "good bad", "new"]), model, rules
        )
        .sort("doc_id")
        .collect()
    )
    good_score = math.log(3 / 2)
    bad_score = math.log(1 / 2)
    assert [row.score for row in rows] == pytest.approx(
        [good_score, bad_score, (good_score + bad_score) / 3, 0], abs=1e-5
    )
    assert [row.kept for row in rows] == [True, False, False, True]


def test_log_ratios_are_zero_when_either_corpus_is_empty(spark):
    non_empty_df = make_texts_df(spark, ["a few words"])
    empty_df = make_texts_df(spark, [])
    assert not NgramRatio.fit(empty_df, non_empty_df).log_ratios.any()
    assert not NgramRatio.fit(non_empty_df, empty_df).log_ratios.any()


def test_score_alone_separates_held_out_documents_by_quality(held_out):
    documents_df, model, labels_df = held_out
    scored_df = evaluate_quality(
        documents_df, model, QualityRules(min_words=0, max_repeat_percent=100)
    ).join(labels_df, "doc_id")
    pass_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.2


def test_resampling_favors_high_quality_held_out_documents(held_out):
    documents_df, model, labels_df = held_out
    resampled_df = importance_resample(documents_df, model, size=850)
    assert resampled_df.filter("kept").count() == 850
    assert (
        resampled_df.join(labels_df, "doc_id")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        >= 0.93
    )


def test_samples_documents_in_proportion_to_weight(spark):
    # Each n-gram doubles the weight, so two words (three n-grams) have four times the weight of one word.
    documents_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', 'a b') AS text"
    )
    sample_df = importance_resample(
        documents_df, NgramRatio(np.log([2.0])), size=1000
    ).filter("kept")
    assert sample_df.selectExpr("avg(doc_id % 2)").first()[0] == pytest.approx(
        0.8, abs=0.04
    )


def test_sample_has_exact_size_with_ties_and_is_deterministic_per_seed(
    spark, many_partitions
):
    rows = (
        [(7, "same")] * 30
        + [(None, "no id"), (1, None), (2, "")]
        + [(10 + n, "other") for n in range(30)]
    )
    documents_df = with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows)
    )

    def get_sample_order(n_partitions: int, seed: int) -> list:
        resampled_rows = (
            importance_resample(
                documents_df.repartition(n_partitions), ZERO_WEIGHT_MODEL, 40, seed
            )
            .sort("draw")
            .collect()
        )
        assert [(row.draw, row.kept) for row in resampled_rows] == [
            (rank, rank <= 40) for rank in range(1, 64)
        ]
        return [row.doc_id for row in resampled_rows]

    baseline = get_sample_order(1, seed=0)
    assert baseline[-2:] == [1, 2]
    assert baseline == get_sample_order(5, seed=0) != get_sample_order(1, seed=1)
