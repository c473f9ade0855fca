"""Tests that CSV and JSON files are either read in full or rejected. The malformed files are synthetic."""

import csv
import json
import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyrisk.functions.timestamps import parse_lenient_iso_timestamp
from tallyrisk.jobs import imports
from tallyrisk.jobs.training_sets import build_training_set
from tallyrisk.schemas import LABELS, MODEL_NUMERIC_INPUTS
from tallyrisk.sources.csv_files import MULTI_LINE_SETTING, read_csv
from tallyrisk.sources.filesystem import MalformedFileError
from tallyrisk.sources.json_files import read_json_objects
from tallyrisk.sources.readers import read_ledger, read_requests
from tallyrisk.streaming.transactions import read_distinct_transactions, stream_dedupe
from tests.odd_tables import LEDGER_HEADER
from tests.support import assert_same_rows, make_df, settings, write_parquet

SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": 600}
MALFORMED_LINES = {
    "bad_quote": 'T2,B,,-1,debit,"RENT',
    "too_many_fields": "T2,B,,-1,250.00,debit,RENT",
}
RECORDS = [
    dict.fromkeys(MODEL_NUMERIC_INPUTS, 1)
    | {"customer_id": 'A }, {"\\', "history": [{"deep": {}}, {}]},
    {},
    dict.fromkeys(MODEL_NUMERIC_INPUTS, 2),
]


def write_ledger_file(base_dir, *lines: str) -> str:
    (base_dir / "landing").mkdir()
    (base_dir / "landing" / "monday.csv").write_text("\n".join([LEDGER_HEADER, *lines]))
    return str(base_dir / "landing")


@pytest.mark.parametrize("fault", MALFORMED_LINES)
def test_malformed_record_fails_batch_and_stream_with_file_name(spark, tmp_path, fault):
    ledger_path = write_ledger_file(
        tmp_path,
        "T1,A,,1",
        MALFORMED_LINES[fault],
        *(f"T{n},C{n},,1" for n in range(3, 1000)),
    )
    labels_path = write_parquet(tmp_path / "labels.parquet", LABELS, [(1, "A", 0)])
    with pytest.raises(MalformedFileError, match=f"{fault} in .*monday.csv: T2"):
        build_training_set(spark, ledger_path, labels_path, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()
    with pytest.raises(StreamingQueryException, match=f"{fault} in .*monday.csv"):
        stream_dedupe(
            spark, ledger_path, str(tmp_path / "output"), str(tmp_path / "progress")
        ).awaitTermination()


def test_csv_without_multiline_records_is_read_in_multiple_partitions(spark, tmp_path):
    with settings(spark, SMALL_SPLIT_CONF):
        ledger_df = read_ledger(
            spark,
            write_ledger_file(tmp_path, *(f'T{n},A,,1,,a 5" nail' for n in range(100))),
        )
    assert ledger_df.select(F.spark_partition_id()).distinct().count() > 2
    assert ledger_df.filter(F.col("description") == 'a 5" nail').count() == 100


def test_reads_csv_from_hive_style_partition_directories(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "part.csv").write_text("a,b\n1,2")
    assert read_csv(spark, str(tmp_path), ["b"], "place").collect() == [(1, "2")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_records_across_input_splits(
    spark, tmp_path, many_partitions, line_end
):
    rng = random.Random(0)
    rows = [
        ["".join(rng.choices('x ,"\n\r\\', k=rng.randint(1, 9))) for _ in "ab"]
        for _ in range(200)
    ]
    for name, file_rows in (("first.csv", rows[:150]), ("second.csv", rows[150:])):
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [["a", "b"], *file_rows]
            )
    with settings(spark, SMALL_SPLIT_CONF):
        records_df = read_csv(spark, str(tmp_path), ["a", "b"], "place")
    assert_same_rows(
        records_df, [(row_ord, *row) for row_ord, row in enumerate(rows, start=1)]
    )


def test_stream_reads_quoted_line_breaks_when_multiline_is_enabled(spark, tmp_path):
    ledger_path = write_ledger_file(
        tmp_path, 'T1,A,,1,,"two\n""lines"""\r', "", "T2,A,,1,,one"
    )
    output_path = str(tmp_path / "output")
    with settings(spark, {MULTI_LINE_SETTING: "true"}):
        stream_dedupe(
            spark, ledger_path, output_path, str(tmp_path / "progress")
        ).awaitTermination()
    assert_same_rows(
        read_distinct_transactions(spark, output_path).select("description"),
        [('two\n"lines"',), ("one",)],
    )


def test_parses_lenient_iso_timestamp_formats(spark):
    cases = {
        "2025-07-01T10:05": datetime(2025, 7, 1, 10, 5),
        "2025-07-01 10": datetime(2025, 7, 1, 10),
        "20250701": datetime(2025, 7, 1),
        "20250701T100507": datetime(2025, 7, 1, 10, 5, 7),
        "2025-03-30T01:30:07.5Z": datetime(2025, 3, 30, 1, 30, 7, 500000),
        "2025-07-01T00:05:07,123456789+01:00": datetime(2025, 6, 30, 23, 5, 7, 123456),
        "2025-07-01T10:05-0230": datetime(2025, 7, 1, 12, 35),
        **dict.fromkeys(
            [
                "2025-02-30T10:05",
                "2025-07-01T25:00",
                "2025-07",
                "01/07/2025",
                "now",
                "",
                None,
            ]
        ),
    }
    parsed_df = make_df(spark, "text string", zip(cases)).select(
        "text", parse_lenient_iso_timestamp(F.col("text"))
    )
    assert dict(parsed_df.collect()) == cases


def test_import_counts_unparseable_values(spark, tmp_path):
    export_path = write_ledger_file(
        tmp_path, "T1,A,2025-02-01T10:05Z,1", "T2,A,yesterday,NA", "T3,A,,some"
    )
    assert (
        imports.import_ledger_export(
            spark, export_path, str(tmp_path / "output")
        ).count()
        == 3
    )
    assert spark.read.parquet(
        str(tmp_path / "output" / "account")
    ).first().asDict() == {
        "records": 3,
        "unreadable_timestamps": 1,
        "unreadable_amounts": 1,
    }


def test_reads_json_records_in_each_layout(spark, tmp_path, many_partitions):
    indented = json.dumps(RECORDS * 4, indent=2)
    layouts = {
        "list.json": indented,
        "bare.json": indented[1:-1].strip(),
        "line.json": json.dumps(RECORDS * 4),
    }
    (tmp_path / "in").mkdir()
    for name, text in layouts.items():
        (tmp_path / "in" / name).write_text(text)
    with settings(spark, SMALL_SPLIT_CONF):
        validation_df = imports.ingest_json_records(
            spark, str(tmp_path / "in"), str(tmp_path / "output")
        )
        requests = (
            read_requests(spark, str(tmp_path / "in")).orderBy("request_id").collect()
        )
    assert [json.loads(row.payload) for row in requests] == RECORDS * 12
    assert_same_rows(
        validation_df.select(
            F.substring_index("file_path", "/", -1), "record_no", F.size("bad_fields")
        ),
        [
            (name, record_no, error_count)
            for name in layouts
            for record_no, error_count in enumerate([0, 5, 1] * 4, start=1)
        ],
    )
    assert [
        spark.read.parquet(f"{tmp_path}/output/{name}").count()
        for name in ("accepted", "quarantine")
    ] == [24, 12]


@pytest.mark.parametrize("text", ['{"a": {}', "[{},\n{}", "{},\n", "{}}{", "{} 7 {}"])
def test_malformed_json_error_includes_file_name(spark, tmp_path, text):
    (tmp_path / "sound.json").write_text("{}")
    (tmp_path / "broken.json").write_text(text)
    with pytest.raises(MalformedFileError, match="broken.json"):
        read_json_objects(spark, str(tmp_path))
