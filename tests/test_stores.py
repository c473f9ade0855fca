"""Tests that delivery merges are order-independent, idempotent and recoverable after a crash."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyrisk.jobs import maintenance
from tallyrisk.plans import deliveries_sql
from tallyrisk.plans.data_folder import LABEL_LINES, LABELS, LEDGER, LEDGER_LINES
from tallyrisk.sources.stored_table import StoredTable
from tallyrisk.stores.features import FeatureStore
from tallyrisk.stores.journal import RewrittenFileError
from tallyrisk.stores.labels import LabelStore
from tallyrisk.stores.ledger import LedgerStore
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    ledger_rows,
    write_parquet,
)

OUT_OF_ORDER_RUNS = [
    ["day_2.csv"],
    ["day_3.csv", "day_0.csv"],
    ["day_2.csv"],
    ["day_1.csv", "day_3.csv"],
]


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def stop(*_):
    raise SimulatedCrash


def test_ledger_and_feature_merges_are_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    FeatureStore(spark, str(tmp_path)).create(LEDGER.read(spark, odd_dir))
    for files in OUT_OF_ORDER_RUNS:
        store = FeatureStore(spark, str(tmp_path))
        store.merge(
            LEDGER_LINES.read(spark, odd_dir).filter(F.col("file_name").isin(files))
        )

    ledger = store.ledger.read().withColumn("amount", F.col("amount").cast("double"))
    assert_matches_sql(ledger, deliveries_sql.UPSERT_LEDGER_DELIVERIES, odd_dir)
    assert_matches_sql(store.read(), deliveries_sql.REFRESH_FEATURE_STORE, odd_dir)
    quarantine = store.ledger.journal.read("quarantine").collect()
    assert len({row.line_id for row in quarantine}) == len(quarantine)
    assert {row.reason for row in quarantine} == {
        "bad_quote",
        "too_many_fields",
        "no_transaction_id",
    }


def test_label_merges_are_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    store = LabelStore(spark, str(tmp_path))
    store.create(LABELS.read(spark, odd_dir))
    for files in OUT_OF_ORDER_RUNS:
        store.merge(
            LABEL_LINES.read(spark, odd_dir).filter(F.col("file_name").isin(files))
        )
    assert_matches_sql(store.read(), deliveries_sql.MERGE_LABEL_DELIVERIES, odd_dir)


def test_label_merge_retried_after_crash_counts_each_conflict_once(
    spark, tmp_path, monkeypatch
):
    store = LabelStore(spark, str(tmp_path))
    store.create(make_df(spark, LABELS.schema, [(1, "A", 1), (2, "B", None)]))
    lines = make_df(
        spark,
        LABEL_LINES.schema,
        [(1, "f", "A,0"), (2, "f", "B,0"), (3, "f", "B,1"), (4, "f", "B,1,x")],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "commit", stop)
        store.merge(lines)

    store.merge(lines)
    assert_same_rows(store.read(), [("A", 1, "stored", 1), ("B", 0, "delivered", 1)])
    assert_same_rows(
        store.journal.read("contradictions"), [("A", 0, "f", 1, 1), ("B", 1, "f", 3, 1)]
    )
    assert_same_rows(
        store.journal.read("quarantine"), [(4, "f", "B,1,x", "too_many_fields", 1)]
    )


def test_corrections_update_only_affected_customers_even_after_crashes(
    spark, tmp_path, monkeypatch
):
    initial_rows = ledger_rows(
        {"customer_id": "tenant", "amount": "-500", "description": "RENT"},
        {"customer_id": "mistaken", "amount": "7"},
        {"customer_id": "bystander", "amount": "1"},
    )
    lines = make_df(
        spark,
        LEDGER_LINES.schema,
        [(1, "f", "T1,tenant,,-5,,BUS"), (2, "f", "T2,rightful,,7")],
    )
    store = FeatureStore(spark, str(tmp_path))
    store.create(make_df(spark, LEDGER.schema, initial_rows))
    for table in (store.ledger.table, store.table):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(table, "commit", stop)
            store.merge(lines)

    store.merge(lines)
    assert_same_rows(
        store.read().select(
            "customer_id", "num_transactions", "balance_change", "has_rent"
        ),
        [("tenant", 1, -5.0, 0), ("rightful", 1, 7.0, 0), ("bystander", 1, 1.0, 0)],
    )
    assert_same_rows(
        store.table.changes_after(0).select("customer_id", "is_deleted"),
        [("tenant", False), ("rightful", False), ("mistaken", True)],
    )


def test_landing_dir_can_be_merged_incrementally(spark, odd_dir, tmp_path):
    lines_by_file = defaultdict(list)
    for _, name, line in sorted(odd_tables.generate_all_tables()["ledger_csv_lines"]):
        lines_by_file[name].append(line)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for new_files in (["day_3.csv", "day_1.csv"], ["day_0.csv", "day_2.csv"]):
        for name in new_files:
            (landing_dir / name).write_text(
                "\n".join(lines_by_file[name]), encoding="utf-8"
            )
        ledger = maintenance.merge_ledger_deliveries(
            spark, LEDGER.path(odd_dir), str(landing_dir), str(tmp_path / "store")
        )
    ledger = ledger.withColumn("amount", F.col("amount").cast("double"))
    assert_matches_sql(ledger, deliveries_sql.UPSERT_LEDGER_DELIVERIES, odd_dir)


def test_interrupted_refresh_resumes_without_new_files(spark, tmp_path, monkeypatch):
    ledger_path = write_parquet(
        tmp_path / "ledger.parquet", LEDGER.schema, ledger_rows({"amount": "1"})
    )
    (tmp_path / "day.csv").write_text("T1,CUST_1,,2")
    args = spark, ledger_path, str(tmp_path / "day.csv"), str(tmp_path / "store")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(LedgerStore, "customers_changed_after", stop)
        maintenance.refresh_feature_store(*args)
    assert maintenance.refresh_feature_store(*args).first().total_credit == 2.0


def test_file_names_allow_special_characters_but_must_be_unique(spark, tmp_path):
    labels_path = write_parquet(tmp_path / "labels.parquet", LABELS.schema, [])

    def deliver_and_merge(subdir: str):
        (tmp_path / "landing" / subdir).mkdir(parents=True)
        (tmp_path / "landing" / subdir / "week [1] 100%.csv").write_text("A,1")
        return maintenance.merge_label_deliveries(
            spark, labels_path, f"{tmp_path}/landing/*", str(tmp_path / "store")
        )

    assert_same_rows(deliver_and_merge("north"), [("A", 1, "delivered", 0)])
    with pytest.raises(ValueError, match="Several delivered files"):
        deliver_and_merge("south")


def test_initial_load_runs_only_once(spark, tmp_path):
    deliveries_path = write_parquet(tmp_path / "lines.parquet", LEDGER_LINES.schema, [])
    for amount in ("1", "2"):
        ledger_path = write_parquet(
            tmp_path / f"{amount}.parquet",
            LEDGER.schema,
            ledger_rows({"amount": amount}),
        )
        features = maintenance.refresh_feature_store(
            spark, ledger_path, deliveries_path, str(tmp_path / "store")
        )
        assert features.first().total_credit == 1.0


@pytest.mark.parametrize(
    "kind, first_load, texts",
    [
        (LedgerStore, LEDGER, ["T1,A,,5", "T1,A,,7", "T9,B,,1"]),
        (FeatureStore, LEDGER, ["T1,A,,5", "T1,A,,7", "T9,B,,1"]),
        (LabelStore, LABELS, ["A,1", "A,0", "B,0"]),
    ],
)
def test_merging_partial_then_complete_file_matches_single_merge(
    spark, tmp_path, kind, first_load, texts
):
    lines = make_df(
        spark,
        LEDGER_LINES.schema,
        [(line_id, "f", text) for line_id, text in enumerate(texts)],
    )
    baseline_store, incremental_store = (
        kind(spark, str(tmp_path / name)) for name in ("at_once", "in_steps")
    )
    for store, batches in (
        (baseline_store, [lines]),
        (incremental_store, [lines.filter("line_id = 1"), lines, lines]),
    ):
        store.create(make_df(spark, first_load.schema, []))
        for batch_df in batches:
            store.merge(batch_df)
    assert_same_rows(incremental_store.read(), baseline_store.read())
    assert incremental_store.read().count() == incremental_store.table.version() == 2


def redeliver(spark, tmp_path, job, initial_table, text: str):
    (tmp_path / "day.csv").write_text(text)
    initial_path = write_parquet(tmp_path / "first.parquet", initial_table.schema, [])
    return job(spark, initial_path, str(tmp_path / "day.csv"), str(tmp_path / "store"))


def test_redelivered_ledger_file_allows_appends_and_updates_but_not_deletes(
    spark, tmp_path
):
    def merge_and_get_amounts(text: str) -> dict:
        ledger = redeliver(
            spark, tmp_path, maintenance.merge_ledger_deliveries, LEDGER, text
        )
        return dict(ledger.select("transaction_id", "amount").collect())

    assert merge_and_get_amounts("T1,A,,5\nT9,A,,1") == {"T1": 5, "T9": 1}
    assert merge_and_get_amounts("T1,A,,5\nT9,A,,12\nT1,A,,7") == {"T1": 7, "T9": 12}
    assert merge_and_get_amounts("T1,A,,5\nT9,A,,3\n") == {"T1": 5, "T9": 3}
    with pytest.raises(RewrittenFileError, match="day.csv"):
        merge_and_get_amounts("T1,A,,5")


def test_redelivered_label_file_allows_appends_but_not_label_changes(spark, tmp_path):
    def merge_and_get_labels(text: str):
        return redeliver(
            spark, tmp_path, maintenance.merge_label_deliveries, LABELS, text
        ).drop("origin")

    assert_same_rows(merge_and_get_labels("A,1\nA,0\nB,"), [("A", 1, 1)])
    assert_same_rows(
        merge_and_get_labels("A,1\nA,0.0\nB,0\nC,1"),
        [("A", 1, 1), ("B", 0, 0), ("C", 1, 0)],
    )
    with pytest.raises(RewrittenFileError, match="day.csv"):
        merge_and_get_labels("A,0\nA,0.0\nB,0\nC,1\n")
