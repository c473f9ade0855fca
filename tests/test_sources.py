"""Tests for readers, writers and StoredTable. The edge-case strings are synthetic."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from tallyrisk.schemas import LEDGER
from tallyrisk.sources import readers
from tallyrisk.sources.filesystem import MissingInputError, detect_format
from tallyrisk.sources.stored_table import StoredTable
from tallyrisk.sources.writers import write_csv, write_json, write_table
from tests import odd_tables
from tests.support import assert_same_rows, make_df, settings, write_parquet


@pytest.mark.parametrize("write", [write_csv, write_json])
def test_written_rows_round_trip_exactly(spark, tmp_path, write):
    texts = [
        *odd_tables.EDGE_CASE_CUSTOMERS,
        *odd_tables.DESCRIPTIONS,
        "a\rb",
        '""',
        "﻿x",
        *'\r\n"\\\x00',
    ]
    timestamp = datetime(2024, 3, 31, 1, 30, 0, 123456)
    rows = [
        (text, index, 0.1 + index * 1e17, timestamp) for index, text in enumerate(texts)
    ] + [(None, -1, None, None)]
    written_df = write(
        make_df(spark, "text string, place long, x double, at timestamp_ntz", rows),
        str(tmp_path / "out"),
    )
    assert {tuple(row) for row in written_df.collect()} == set(rows)


def test_writer_refuses_to_overwrite_its_input_or_unrelated_files(spark, tmp_path):
    output_dir = tmp_path / "output, with spaces é"
    existing_df = write_table(spark.range(3), str(output_dir))
    with pytest.raises(FileExistsError, match="input"):
        write_table(existing_df.filter("id > 0"), str(output_dir))
    assert write_table(spark.range(5), str(output_dir)).count() == 5

    (output_dir / "notes.txt").write_text("keep")
    for path in (output_dir, output_dir / "notes.txt"):
        with pytest.raises(FileExistsError, match="other than"):
            write_table(spark.range(1), str(path))
    assert (output_dir / "notes.txt").read_text() == "keep"


def test_reader_rejects_table_with_mismatched_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="has the columns"):
        readers.read_labels(
            spark, write_parquet(tmp_path / "ledger.parquet", LEDGER, [])
        )


def test_ledger_csv_with_quotes_line_breaks_and_null_tokens(spark, tmp_path):
    path = tmp_path / "transactions.csv"
    path.write_text(
        f"{odd_tables.LEDGER_HEADER}\n"
        'T1,CUST_1,2025-02-01T10:05:00,-4.10,debit,"two\nlines, ""quoted"" \\"\n'
        "NA,CUST_1 ,not booked,null,, padded \n"
    )
    ledger = readers.read_ledger(spark, str(path))
    assert ledger.dtypes == make_df(spark, LEDGER, []).dtypes
    assert_same_rows(
        ledger,
        [
            (
                1,
                "T1",
                "CUST_1",
                datetime(2025, 2, 1, 10, 5),
                "-4.10",
                "debit",
                'two\nlines, "quoted" \\',
            ),
            (2, None, "CUST_1 ", None, None, None, " padded "),
        ],
    )


def test_csv_columns_are_resolved_by_name_and_all_headers_must_match(spark, tmp_path):
    spreadsheet_export = (
        "\ufeffdefaulted_within_90d,note.1,customer_id\r\n1.0,checked,CUST_1\r\n"
    )
    (tmp_path / "a.csv").write_bytes(spreadsheet_export.encode())
    assert_same_rows(readers.read_labels(spark, str(tmp_path)), [(1, "CUST_1", 1)])
    with pytest.raises(ValueError, match="lacks"):
        readers.read_ledger(spark, str(tmp_path))

    (tmp_path / "b.csv").write_text(
        "customer_id,note.1,defaulted_within_90d\nCUST_2,,0\n"
    )
    with pytest.raises(Py4JJavaError, match="header"):
        readers.read_labels(spark, str(tmp_path)).collect()


def test_file_order_is_preserved_across_splits_and_filters(spark, tmp_path):
    row_counts, customers = {"a.csv": 40, "b.csv": 900, "c.csv": 3}, []
    for name, row_count in row_counts.items():
        file_customers = [f"{name} {index}" for index in range(row_count)]
        (tmp_path / name).write_text(
            "\n".join(
                [
                    odd_tables.LABEL_HEADER,
                    *(f"{customer},1" for customer in file_customers),
                ]
            )
        )
        customers += file_customers
    expected = [
        (row_number, customer, 1)
        for row_number, customer in enumerate(customers, start=1)
    ]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        labels = readers.read_labels(spark, str(tmp_path))
        assert_same_rows(labels, expected)
        assert_same_rows(
            labels.filter("customer_id LIKE '%7'"),
            [row for row in expected if row[1].endswith("7")],
        )
        lines = (
            readers.read_delivery_lines(spark, str(tmp_path))
            .orderBy("line_id")
            .collect()
        )
    assert [row[1:] for row in lines] == [
        (n, line) for n in row_counts for line in (tmp_path / n).read_text().split("\n")
    ]


def test_reads_requests_from_json_lines(spark, tmp_path):
    (tmp_path / "monday.jsonl").write_text('{"a": 1}\nnot json\n')
    requests = readers.read_requests(spark, str(tmp_path)).drop("received_at")
    assert_same_rows(
        requests, [(1, "monday.jsonl", '{"a": 1}'), (2, "monday.jsonl", "not json")]
    )


def test_format_is_detected_from_first_data_file(spark, tmp_path):
    for name in (
        "gz/_SUCCESS",
        "gz/day=1/part.CSV.gz",
        "table.csv/part-0.snappy.parquet",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    assert detect_format(spark, str(tmp_path / "gz")) == "csv"
    assert detect_format(spark, str(tmp_path / "g*/*/*.gz")) == "csv"
    assert detect_format(spark, str(tmp_path / "table.csv")) == "parquet"
    with pytest.raises(MissingInputError):
        detect_format(spark, str(tmp_path / "absent"))


def test_stored_table_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    commits = [
        {"a": 1, "b": 1, "gone": None},
        {"b": 2, "c": 2},
        {"a": None, "c": 3},
        {"a": 4},
        {"b": None},
    ]
    table, expected = StoredTable(spark, str(tmp_path), ["key"], compact_after=3), {}
    for version, changes in enumerate(commits):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.commit(
            version, make_df(spark, "key string, value int, is_deleted boolean", rows)
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_same_rows(
            StoredTable(spark, str(tmp_path), ["key"]).read(), expected.items()
        )
    assert ["/".join(path.split("/")[-2:]) for path in table.superseded_folders()] == [
        "snapshots/batch=0",
        "changes/batch=1",
        "changes/batch=2",
        "changes/batch=3",
    ]


def test_lookup_ignores_superseded_values(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.commit(
        0, make_df(spark, "key string, owner string", [("a", "x"), ("b", "x")])
    )
    table.commit(1, make_df(spark, "key string, owner string", [("a", "y")]))
    assert_same_rows(table.read(make_df(spark, "owner string", [("x",)])), [("b", "x")])


def test_incomplete_commits_are_ignored_and_only_latest_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    df = make_df(spark, "key string", [("a",)])
    table.commit(0, df)
    write_parquet(
        tmp_path / "changes" / "batch=1" / "part-of-a-stopped-run.parquet",
        df.schema,
        [("stray",)],
    )
    assert table.version() == 0

    for _ in range(2):
        table.commit(1, make_df(spark, "key string", [("b",)]))
        assert_same_rows(table.read(), [("a",), ("b",)])
    with pytest.raises(ValueError, match="version 0"):
        table.commit(0, df)
