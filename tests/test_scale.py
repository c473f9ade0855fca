"""Tests for query plans and fallback strategies that only matter at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyrisk.jobs.audit import write_audit
from tallyrisk.operators.distributions import scatter_sample
from tallyrisk.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    build_hot_key_predicate,
    join_lookup,
    join_sparse_lookup,
)
from tallyrisk.operators.training_sets import (
    description_parts,
    concat_customer_descriptions,
)
from tallyrisk.plans.catalog import named_queries
from tallyrisk.plans.data_folder import LABELS, LEDGER, load_training_set
from tallyrisk.runtime import get_shared_dir
from tallyrisk.sources import filesystem
from tallyrisk.sources.stored_table import BUCKETS_SETTING, StoredTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_reference_sql,
    simulate_executor_loss,
    count_records_read,
    settings,
)

QUERIES = named_queries()
AUTO_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "features_at_scoring_time",
        "training_set_basic",
        "join_labels_inner",
        "category_spend",
        "word_default_rates",
        "merge_label_deliveries",
        "default_rate_by_decile",
        "feature_summary_by_label",
        "feature_drift",
        "prediction_ranking_quality",
        "service_outages",
        "service_concurrency",
    ],
)
def test_results_match_reference_with_hot_keys_and_low_broadcast_threshold(
    spark, odd_dir, many_partitions, name
):
    large_scale_conf = {
        HOT_KEY_ROWS_SETTING: 40,
        BROADCAST_BYTES_SETTING: 700,
        AUTO_BROADCAST: -1,
    }
    with settings(spark, large_scale_conf):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), get_reference_sql(QUERIES[name]), odd_dir
        )


@pytest.mark.parametrize(
    "name", ["upsert_ledger_deliveries", "stream_rolling_features"]
)
def test_bucketed_snapshots_match_reference_and_leave_no_catalog_tables(
    spark, odd_dir, name
):
    with settings(
        spark, {BUCKETS_SETTING: 5, BROADCAST_BYTES_SETTING: 700, AUTO_BROADCAST: -1}
    ):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), get_reference_sql(QUERIES[name]), odd_dir
        )
    assert spark.catalog.listTables() == []


def test_bucketed_snapshot_read_shuffles_only_changes(spark, tmp_path):
    with settings(spark, {BUCKETS_SETTING: 5, AUTO_BROADCAST: -1}):
        table = StoredTable(spark, str(tmp_path / "it's a table"), ["id"])
        table.commit(0, spark.range(100))
        table.commit(1, spark.range(90, 110))
        current_df = table.read()
        assert get_final_plan(current_df).count("Exchange") == 1
    assert sorted(row.id for row in current_df.collect()) == list(range(110))


@pytest.mark.parametrize("name", ["refresh_feature_store", "merge_label_deliveries"])
def test_stores_match_reference_with_high_bitmap_false_positive_rate(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr("tallyrisk.operators.skew._BITMAP_WORDS", 1)
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), get_reference_sql(QUERIES[name]), odd_dir
    )


def test_hot_keys_are_detected_by_row_fraction(spark):
    def collect_hot_keys(repeat_every: int) -> list[int]:
        df = spark.range(600_000).selectExpr(
            f"if(id % {repeat_every} = 0, -1, id) AS key"
        )
        is_hot = build_hot_key_predicate(df, "key")
        return (
            []
            if is_hot is None
            else [row.key for row in df.filter(is_hot).distinct().collect()]
        )

    assert collect_hot_keys(repeat_every=2) == [-1]
    assert collect_hot_keys(repeat_every=100) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, many_partitions, how
):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, -1, nullif(id, 0)) AS key", "1 AS _salt"
    )
    lookup = spark.range(-1, 1000).selectExpr("id AS key", "id * 2 AS value")
    with settings(spark, {BROADCAST_BYTES_SETTING: 1, AUTO_BROADCAST: -1}):
        joined = join_lookup(df, lookup, "key", how)
        expected = df.join(lookup, "key", how)
        assert_same_rows(
            joined.groupBy(joined.columns).count(),
            expected.groupBy(expected.columns).count(),
        )
        assert (
            joined.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 60_000
        )


@pytest.mark.parametrize("key", ["number", "binary(string(number))"])
def test_sparse_lookup_join_does_not_shuffle_unmatched_rows(
    spark, many_partitions, monkeypatch, key
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    numbers = spark.range(9000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 1, -1, nullif(id, 0)) AS number"
    )
    df = numbers.selectExpr("id AS _word", f"{key} AS key")
    lookup = (
        spark.range(-1, 100)
        .toDF("number")
        .selectExpr(f"{key} AS key", "number * 2 AS value")
    )
    with settings(
        spark,
        {BROADCAST_BYTES_SETTING: 1, HOT_KEY_ROWS_SETTING: 500, AUTO_BROADCAST: -1},
    ):
        joined = (
            join_sparse_lookup(df, lookup, "key")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_same_rows([row[:-1] for row in joined], df.join(lookup, "key", "left"))
    assert (
        len({(row["_word"] // 2250, row.task) for row in joined if row.value is None})
        == 4
    )
    assert len({row.task for row in joined if row.value == -2}) > 1


def test_checkpoint_joins_to_its_source_with_aqe_disabled(spark, odd_dir):
    query = QUERIES["cleanse_labels"]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_matches_sql(query(spark, odd_dir), get_reference_sql(query), odd_dir)


@pytest.mark.parametrize(
    "name", ["service_outages", "category_spend", "default_rate_by_decile"]
)
def test_checkpointed_results_survive_loss_of_all_executors(spark, odd_dir, name):
    result = QUERIES[name](spark, odd_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result, get_reference_sql(QUERIES[name]), odd_dir)


def test_training_set_scans_and_shuffles_each_table_once(spark, small_dir):
    with settings(spark, {AUTO_BROADCAST: -1}):
        plan = get_final_plan(load_training_set(spark, small_dir))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 2
    assert not re.search("SortAggregate|ObjectHashAggregate|Python|txn_timestamp", plan)


@pytest.mark.parametrize(
    "name, unread",
    [
        ("numeric_features", "description"),
        ("text_features", "amount"),
        ("credit_debit_grid", "description"),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, name, unread):
    assert unread not in get_final_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["describe_amount", "distinct_ids_approx", "keyword_trigger_words"]
)
def test_plan_branches_share_one_scan(spark, small_dir, name):
    assert get_final_plan(QUERIES[name](spark, small_dir)).count("FileScan") == 1


def test_filter_on_validation_result_does_not_reparse_payload(spark, small_dir):
    plan = (
        QUERIES["feature_vectors"](spark, small_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    # The second from_json is a fallback that runs only for long payloads the first fails to parse.
    assert plan.count("from_json") == 2
    assert (
        len(
            re.findall(
                r"WHEN \(octet_length\(payload#\d+\) >= \d+\) THEN \S*from_json", plan
            )
        )
        == 1
    )


@pytest.mark.parametrize("master", ["yarn", "spark://master:7077"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_dir(fake_spark) == "hdfs:///shared"


def test_audit_scans_ledger_four_times(spark, small_dir, tmp_path):
    replicated_df = (
        LEDGER.read(spark, small_dir)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(30))))
        .drop("copy")
    )
    replicated_df.write.parquet(str(tmp_path / "ledger"))
    ledger = spark.read.parquet(str(tmp_path / "ledger"))
    labels = LABELS.read(spark, small_dir)
    assert (
        count_records_read(
            spark, lambda: write_audit(ledger, labels, str(tmp_path / "output"))
        )
        // ledger.count()
        == 4
    )


@pytest.mark.parametrize(
    "name, scans",
    [("category_spend", 1), ("unmatched_spend_top", 1), ("training_set_basic", 2)],
)
def test_ledger_scan_count_per_query(spark, small_dir, name, scans):
    records_read = count_records_read(
        spark, lambda: QUERIES[name](spark, small_dir).collect()
    )
    assert records_read // LEDGER.read(spark, small_dir).count() == scans


def test_description_parts_split_by_length_and_concatenate_to_full_text(spark, odd_dir):
    ledger, parts = LEDGER.read(spark, odd_dir), {}
    for customer, _, text in (
        description_parts(ledger, part_chars=300).orderBy("row_ord").collect()
    ):
        parts.setdefault(customer, []).append(text)
    full_texts = dict(concat_customer_descriptions(ledger).collect())
    max_length = ledger.agg(F.max(F.length("description"))).first()[0]
    assert {
        customer: " ".join(customer_parts) for customer, customer_parts in parts.items()
    } == full_texts
    assert all(
        len(text) < 300 + max_length
        for customer_parts in parts.values()
        for text in customer_parts
    )
    assert {
        len(parts[customer])
        for customer, full_text in full_texts.items()
        if len(full_text) < 300
    } == {1}
    assert max(map(len, parts.values())) > 1


def test_small_commits_to_large_table_have_constant_cost_and_skip_compaction(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), ["id"], compact_after=1)
    accessed_paths = []
    locate = filesystem._locate
    table.commit(0, spark.range(100_000))
    table.commit(1, spark.range(1))
    monkeypatch.setattr(
        filesystem,
        "_locate",
        lambda session, path: accessed_paths[-1].append(path) or locate(session, path),
    )
    for version in range(2, 7):
        accessed_paths.append([])
        table.commit(version, spark.range(1, numPartitions=1))
        assert all(
            path.endswith(f"changes/batch={version}") for path in accessed_paths[-1]
        )
    assert table.superseded_folders() == []
    table.commit(7, spark.range(60_000))
    assert len(table.superseded_folders()) == 8


@pytest.mark.parametrize("buckets", [0, 2])
def test_key_lookup_skips_most_snapshot_rows(spark, tmp_path, buckets):
    with settings(spark, {BUCKETS_SETTING: buckets}):
        table = StoredTable(spark, str(tmp_path), ["id"], looked_up=True)
        table.commit(0, spark.range(1_000_000))
    lookup_keys = spark.range(5, 1_000_000, 999_990)
    assert_same_rows(table.read(lookup_keys), lookup_keys)
    assert count_records_read(spark, table.read(lookup_keys).collect) < 150_000


def test_sample_is_unchanged_above_window_group_limit_threshold(spark, small_dir):
    training_df = load_training_set(spark, small_dir)
    expected = scatter_sample(training_df, per_label=10).collect()
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 5}):
        assert_same_rows(scatter_sample(training_df, per_label=10), expected)
