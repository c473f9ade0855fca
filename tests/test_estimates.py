"""Tests comparing sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallyrisk.operators.distributions import scatter_sample
from tallyrisk.operators.keywords import find_frequent_descriptions
from tallyrisk.plans import amounts, audit, exploration, shared_sql, text
from tests.support import assert_same_rows, connect_duckdb, make_df


@pytest.fixture(params=["large", "odd_dir", "empty_dir"])
def data_dir(request, data_root, many_partitions):
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(sql).fetchall()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    period_exprs = {
        "day": "txn_timestamp::DATE::TEXT",
        "month": "strftime(txn_timestamp, '%Y-%m')",
        "all": "'all'",
    }
    exact_counts = {
        (grain, period): counts
        for grain, period_expr in period_exprs.items()
        for period, *counts in run_duckdb_query(
            data_dir,
            f"""SELECT {period_expr}, count(*), count(DISTINCT customer_id), count(DISTINCT transaction_id)
            FROM bank_transactions WHERE txn_timestamp IS NOT NULL {'' if grain == 'all' else 'GROUP BY 1'}""",
        )
    }
    estimates = audit.distinct_ids_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        row_count, *distinct_counts = exact_counts[row[:2]]
        assert row.n_rows == row_count
        assert [row.customers, row.transaction_ids] == pytest.approx(
            distinct_counts, rel=0.05, abs=3
        )


def test_percentile_rank_error_is_within_tolerance(spark, data_dir):
    values = [
        x
        for (x,) in run_duckdb_query(
            data_dir,
            f"SELECT value::DOUBLE FROM {shared_sql.LEDGER} WHERE value NOT NULL",
        )
    ]
    groups = {
        "all": values,
        "credit": [x for x in values if x > 0],
        "debit": [x for x in values if x < 0],
    }
    groups = {side: sorted(group) for side, group in groups.items() if group}
    estimates = amounts.amount_quantiles_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == [
        (side, p) for side in groups for p in (1, 5, 25, 50, 75, 95, 99)
    ]
    for side, percentile, group_size, value in estimates:
        assert group_size == len(groups[side])
        assert (
            bisect_left(groups[side], value)
            <= (percentile / 100 + 0.001) * group_size + 1
        )
        assert (
            bisect_right(groups[side], value)
            >= (percentile / 100 - 0.001) * group_size - 1
        )


def test_frequent_descriptions_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    normalized_expr = shared_sql.normalize_text("description")
    counts = dict(
        run_duckdb_query(
            data_dir,
            f"SELECT {normalized_expr} AS t, count(*) FROM bank_transactions WHERE t <> '' GROUP BY t",
        )
    )
    total = sum(counts.values())
    estimates = text.frequent_descriptions_approx(spark, data_dir).collect()
    assert {row.clean_text for row in estimates} >= {
        description for description, count in counts.items() if count >= 0.005 * total
    }
    for clean_text, estimate, total_rows in estimates:
        assert total_rows == total
        assert counts[clean_text] >= 0.004 * total
        assert abs(estimate - counts[clean_text]) <= 0.001 * total


def test_frequent_descriptions_are_empty_when_cleaning_leaves_no_text(spark):
    assert (
        find_frequent_descriptions(
            make_df(spark, "description string", [(None,), ("4711",)])
        ).collect()
        == []
    )


def test_scatter_sample_matches_population_distribution_per_label(spark, data_dir):
    columns = "customer_id, total_debit, total_credit, defaulted_within_90d"
    population = run_duckdb_query(
        data_dir, f"SELECT {columns} FROM {shared_sql.KNOWN_OUTCOMES}"
    )
    sample = exploration.credit_debit_sample(spark, data_dir).collect()
    assert {row[:4] for row in sample} <= set(population)
    for label in (0, 1):
        label_population, label_sample = (
            [row for row in rows if row[3] == label] for rows in (population, sample)
        )
        assert (
            len({row.customer_id for row in label_sample})
            == len(label_sample)
            == min(len(label_population), 1000)
        )
        assert all(row.label_customers == len(label_population) for row in label_sample)
        for column_index in (1, 2):
            population_values, sample_values = (
                sorted(row[column_index] for row in rows)
                for rows in (label_population, label_sample)
            )
            cdf_diffs = (
                bisect_right(population_values, x) / len(population_values)
                - bisect_right(sample_values, x) / len(sample_values)
                for x in population_values
            )
            assert all(abs(diff) <= 0.08 for diff in cdf_diffs)


def test_scatter_sample_is_independent_of_partitioning_and_row_order(spark):
    training_df = spark.range(500).select(
        F.col("id").cast("string").alias("customer_id"),
        (-F.col("id")).alias("total_debit"),
        F.col("id").alias("total_credit"),
        (F.col("id") % 3).alias("defaulted_within_90d"),
    )
    reordered_df = training_df.repartition(5).sortWithinPartitions("total_debit")
    assert_same_rows(
        scatter_sample(training_df, per_label=20),
        scatter_sample(reordered_df, per_label=20),
    )
