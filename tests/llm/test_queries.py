"""Tests for the named corpus queries and the pipeline on typical, edge-case and empty tables."""

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tallyrisk.llm import corpus, queries
from tallyrisk.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from tallyrisk.runtime import materialize_to_parquet
from tests.llm.samples import (
    TABLES,
    assert_clashing_columns_preserved,
    make_document,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_reference_sql,
    simulate_executor_loss,
    settings,
)


def conversation_digests(spark, data_dir):
    return queries.compute_conversation_digests(
        corpus.CONVERSATIONS.read(spark, data_dir)
    )


PER_DOCUMENT_QUERIES = [
    queries.quality_verdicts,
    queries.token_counts,
    queries.simhash_groups,
    queries.resampled_documents,
    queries.repeat_removals,
]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    "query", [queries.texts_without_boilerplate, queries.benchmark_overlap]
)
def test_queries_match_reference_sql(request, spark, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        query(spark, data_dir), get_reference_sql(query), data_dir, TABLES
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_edge_case_document_and_survives_executor_loss(
    spark, awkward_corpus, query
):
    result_df = query(spark, awkward_corpus)
    rows = result_df.collect()
    assert_same_rows(
        [row[:1] for row in rows],
        corpus.DOCUMENTS.read(spark, awkward_corpus).select("doc_id"),
    )
    simulate_executor_loss(spark)
    assert_same_rows(result_df, rows)


@pytest.mark.parametrize("query", [queries.simhash_groups, queries.repeat_removals])
def test_results_are_unchanged_with_hot_keys_and_broadcast_disabled(
    spark, tmp_path, query
):
    texts = (
        [generate_prose(150, 0)] * 30
        + [f"{generate_prose(3, seed)} {generate_prose(600, 1)}" for seed in range(20)]
        + [generate_prose(150, 2)]
    )
    data_dir = write_corpus(
        tmp_path, documents=[make_document(*entry) for entry in enumerate(texts)]
    )
    expected = query(spark, data_dir).collect()
    large_scale_conf = {
        BROADCAST_BYTES_SETTING: 1,
        HOT_KEY_ROWS_SETTING: 5,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, large_scale_conf):
        assert_same_rows(query(spark, data_dir), expected)


def test_reports_repeated_passage_over_50_words_even_if_too_short_to_remove(
    spark, tmp_path
):
    word_counts = {"a": 51, "b": 50, "longword": 51}
    reportable, too_short, removable = (
        " ".join(f"{prefix}{i}" for i in range(n_words))
        for prefix, n_words in word_counts.items()
    )
    texts = [
        f"one {reportable} two",
        f"three {reportable}",
        f"four {too_short}",
        f"{too_short} five",
        removable,
        removable,
        generate_prose(900, 0),
    ]
    data_dir = write_corpus(
        tmp_path, documents=[make_document(*entry) for entry in enumerate(texts)]
    )
    result_df = queries.repeat_removals(spark, data_dir)
    rows = result_df.sort("doc_id").collect()
    assert result_df.columns[:5] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert [row.n_removed for row in rows] == [0, 0, 0, 0, 550, 550, 0]
    assert rows[0].kept_sha256 == hashlib.sha256(texts[0].encode()).hexdigest()
    assert [row.n_repeated_passage_bytes for row in rows] == [
        193,
        193,
        0,
        0,
        550,
        550,
        0,
    ]


def test_deduplication_keeps_one_row_per_group_when_duplicates_exceed_broadcast_limit(
    spark, tmp_path
):
    expected = [
        make_document(0, generate_prose(150, 0)),
        make_document(50, generate_prose(150, 1)),
        make_document(None, generate_prose(150, 2)),
        make_document(60, None),
    ]
    duplicates = [
        make_document(doc_id, generate_prose(150, 0)) for doc_id in range(1, 30)
    ] + [expected[1]] * 10
    data_dir = write_corpus(tmp_path, documents=duplicates + expected)
    documents_df = with_clashing_columns(corpus.DOCUMENTS.read(spark, data_dir))
    with settings(spark, {BROADCAST_BYTES_SETTING: 600, HOT_KEY_ROWS_SETTING: 5}):
        rows = corpus_pipeline.deduplicate_documents(
            spark, documents_df, data_dir
        ).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert_clashing_columns_preserved(rows)


@pytest.mark.parametrize(
    "query",
    [
        *PER_DOCUMENT_QUERIES,
        queries.packed_pieces,
        queries.page_texts,
        conversation_digests,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.benchmark_overlap, conversation_digests]
)
def test_jvm_only_queries_run_without_python_workers(
    spark, awkward_corpus, monkeypatch, query
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert query(spark, awkward_corpus).collect()


def test_each_pipeline_stage_removes_its_injected_defects(spark, tmp_path, library_ids):
    clean_texts = {doc_id: generate_prose(600, doc_id) for doc_id in range(30)}
    dirty_texts = {
        100: "too short",
        101: " ".join(f"{word}###" for word in generate_prose(600, 101).split()),
        102: clean_texts[3],
        103: clean_texts[4].replace("b", "B", 1),
        104: f"{generate_prose(100, 104)} {generate_prose(30, 200)}",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            make_document(doc_id, f"{text}\nShare this page")
            for doc_id, text in (clean_texts | dirty_texts).items()
        ],
        labels=[(doc_id, 1, 0) for doc_id in range(20)],
        benchmark=[(1, generate_prose(30, 200))],
    )
    documents_df = input_df = with_clashing_columns(
        corpus.DOCUMENTS.read(spark, data_dir)
    )
    for (_, stage), remaining_dirty_ids in zip(
        corpus_pipeline.STAGES, [{102, 103, 104}, {102, 103, 104}, {104}, set()]
    ):
        documents_df = materialize_to_parquet(stage(spark, documents_df, data_dir))
        assert documents_df.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in documents_df.collect()) == sorted(
            {*clean_texts, *remaining_dirty_ids}
        )
    assert_same_rows(
        documents_df.select(corpus.DOCUMENTS.schema.names),
        [make_document(*entry) for entry in clean_texts.items()],
    )
    assert_clashing_columns_preserved(documents_df.collect())

    token_ids = {doc_id: [] for doc_id in clean_texts}
    for chunk in corpus_pipeline.run(spark, data_dir).sort("doc_id", "piece").collect():
        assert (
            chunk.ids_crc32 == zlib.crc32(chunk.ids)
            and chunk.offset + chunk.length <= 1024
        )
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert token_ids == {
        doc_id: [*library_ids(text), 2] for doc_id, text in clean_texts.items()
    }


def test_pipeline_handles_edge_case_and_empty_tables(
    spark, awkward_corpus, empty_corpus
):
    first_chunks_df = (
        corpus_pipeline.run(spark, awkward_corpus).filter("piece = 0").select("doc_id")
    )
    # Two documents share doc_id 10, and one of them starts with a benchmark item.
    assert_same_rows(first_chunks_df, zip([None, 10, 12, *range(110, 116)]))
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
