"""Tests that decontamination matches benchmark passages exactly and preserves all other text."""

import pytest
from pyspark.sql import functions as F

from tallyrisk.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
    remove_benchmark_passages,
)
from tallyrisk.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import make_df, settings


def make_question(start: int, end: int) -> str:
    return " ".join(f"q{i}" for i in range(start, end))


# These benchmark items are synthetic.
BENCHMARK_ITEMS = [
    (10, make_question(0, 20)),
    (9, make_question(5, 18)),
    (2, "q8 q9"),
    (3, "École"),
    (4, "?!"),
    (5, None),
    (None, "one"),
]


@pytest.fixture
def items(spark) -> Benchmark:
    return Benchmark(
        make_df(
            spark, "item_id long, text string", BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1]
        )
    )


@pytest.mark.parametrize("plan", [{}, {BROADCAST_BYTES_SETTING: 600}])
def test_hits_match_reference_implementation(spark, items, plan):
    texts = [
        *EDGE_CASE_TEXTS,
        make_question(0, 20),
        make_question(0, 12),
        make_question(3, 16).upper().replace(" ", "_\n"),
        "q8",
    ]
    texts += [
        "école ÉCOLE",
        f"{make_question(0, 14)} gap {make_question(6, 20)}",
        " ".join([make_question(0, 20)] * 2000),
    ]
    with settings(spark, plan):
        rows = (
            find_contamination(
                with_clashing_columns(make_texts_df(spark, texts)), items
            )
            .sort("doc_id")
            .collect()
        )
    expected = [plain.find_benchmark_hits(text, BENCHMARK_ITEMS) for text in texts]
    assert [(row.n_words, row.hit_spans, row.item_ids) for row in rows] == expected
    assert all(
        row.n_hit == sum(end - start for start, end in row.hit_spans) for row in rows
    )
    assert_clashing_columns_preserved(rows)


def test_item_that_is_prefix_of_longer_item_matches_only_its_own_words(spark):
    benchmark = Benchmark(
        make_df(
            spark,
            "item_id long, text string",
            [(1, make_question(0, 13)), (2, make_question(0, 2))],
        )
    )
    row = find_contamination(make_texts_df(spark, ["x q0 q1"]), benchmark).first()
    assert (row.hit_spans, row.item_ids) == ([(1, 3)], [2])


def test_drops_documents_at_five_percent_overlap(spark, items):
    at_threshold = "q8 q9" + " x" * 38
    below_threshold = "q8 q9" + " x" * 39
    rows = [
        (1, at_threshold),
        (1, below_threshold),
        (1, below_threshold),
        (None, at_threshold),
        (None, None),
    ]
    documents_df = make_df(spark, "doc_id long, text string", rows).withColumn(
        "n_words", F.lit("mine")
    )
    clean_rows = drop_contaminated(documents_df, items).collect()
    assert sorted(clean_rows, key=str) == [
        (1, below_threshold, "mine"),
        (1, below_threshold, "mine"),
        (None, None, "mine"),
    ]


def test_drops_skewed_hits_over_broadcast_limit_without_python_workers(
    spark, monkeypatch
):
    benchmark = Benchmark(spark.range(1).selectExpr("id AS item_id", "'q8 q9' AS text"))
    text_expr = "CASE id % 3 WHEN 0 THEN 'q8 q9' WHEN 1 THEN 'q8 q9 ' || id ELSE nullif('q8 ' || id, 'q8 2') END AS text"
    documents_df = with_clashing_columns(
        spark.range(300).selectExpr("id AS doc_id", text_expr)
    )
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    with settings(spark, {BROADCAST_BYTES_SETTING: 600, HOT_KEY_ROWS_SETTING: 20}):
        clean_rows = drop_contaminated(documents_df, benchmark).collect()
    assert sorted(row.doc_id for row in clean_rows) == list(range(2, 300, 3))
    assert_clashing_columns_preserved(clean_rows)


def test_hash_collision_is_not_a_hit(spark, items, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.pmod(F.hash(*columns), F.lit(2))
    )
    result_df = find_contamination(
        make_texts_df(spark, [make_question(30, 90), "q8 q9"]), items
    )
    assert dict(result_df.select("doc_id", "n_hit").collect()) == {0: 0, 1: 2}


def test_passage_removal_preserves_surrounding_text(spark, items):
    expected_by_input = {
        f" Before: {make_question(2, 17)}, after.\nQ8-q9 End!": " Before: after.\nEnd!"
    }
    expected_by_input |= {"q8 q9": "", "q9,  q8": "q9,  q8"}
    result_df = remove_benchmark_passages(
        make_texts_df(spark, [*expected_by_input, None]), items
    )
    assert [row.text for row in result_df.sort("doc_id").collect()] == [
        *expected_by_input.values(),
        None,
    ]
