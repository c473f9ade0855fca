"""Tests for block-partitioned running aggregates, quantiles and ID gaps against brute-force references."""

import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrisk.operators.id_sequences import (
    IdSequence,
    check_contiguity,
    find_missing_ranges,
)
from tallyrisk.operators.quantiles import summarize
from tallyrisk.operators.running import Running
from tests.support import assert_same_rows, make_df

RUNNING_AGGREGATES = Running(
    sums={"sum": "x"}, maxima={"max": "x"}, totals={"total": "x"}
)


def make_block_boundary_rows() -> list[tuple]:
    """Build rows whose positions straddle block boundaries at both levels and approach the limits of a long."""
    rng = random.Random(0)
    centres = [-(2**63) + 9, -(2**40), -(2**16), 0, 2**16, 2**17, 2**40, 2**63 - 9]
    positions = [centre + offset for centre in centres for offset in range(-8, 8)]
    groups = {"large": positions, "medium": rng.sample(positions, 20), "single": [5]}
    return [
        (name, pos, rng.choice([None, *range(-9, 9)]))
        for name, pos_list in groups.items()
        for pos in pos_list
    ]


@pytest.mark.parametrize(
    "run",
    [
        lambda df: RUNNING_AGGREGATES.over_small_groups(df, ["name"], ["place"]),
        lambda df: RUNNING_AGGREGATES.over_integers(df, ["name"], "place"),
        lambda df: RUNNING_AGGREGATES.over_ranges(df, ["name"], ["place"]),
    ],
    ids=["small groups", "integers", "ranges"],
)
def test_running_aggregates_match_brute_force(spark, many_partitions, run):
    rows, expected = make_block_boundary_rows(), []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows, preceding = list(group_rows), []
        non_null = [x for *_, x in group_rows if x is not None]
        for row in group_rows:
            expected.append(
                (
                    *row,
                    sum(preceding),
                    max(preceding, default=None),
                    sum(non_null) if non_null else None,
                )
            )
            preceding += [row[2]] * (row[2] is not None)
    assert_same_rows(
        run(make_df(spark, "name string, place long, x long", rows)), expected
    )


@pytest.mark.parametrize("data_type, convert", [("long", int), ("double", float)])
def test_summary_statistics_match_numpy(spark, many_partitions, data_type, convert):
    heavy_tailed = np.random.default_rng(0).standard_cauchy(400) * 1e5
    groups = {
        "wide": heavy_tailed,
        "tied": [3] * 200 + [4, 10**15],
        "four": [1, 2, 3, 10],
        "one": [7],
        "none": [],
    }
    groups = {name: list(map(convert, values)) for name, values in groups.items()}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"p25": 0.25, "p50": 0.5, "p99": 0.99}

    def summarize_with_numpy(values):
        if not values:
            return [None] * 7
        stddev = np.std(values, ddof=1) if len(values) > 1 else None
        return (
            np.mean(values),
            stddev,
            min(values),
            *np.quantile(values, list(quantiles.values())),
            max(values),
        )

    assert_same_rows(
        summarize(
            make_df(spark, f"name string, value {data_type}", rows), ["name"], quantiles
        ),
        [
            (name, len(values), *summarize_with_numpy(values))
            for name, values in groups.items()
        ],
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 400) | st.integers(0, 10**17), st.integers(1, 140)),
        min_size=1,
        max_size=8,
    )
)
def test_id_gaps_match_brute_force(spark, id_ranges):
    numbers = sorted(
        {start + offset for start, length in id_ranges for offset in range(length)}
    )
    sequences = [
        IdSequence(
            "ledger",
            make_df(spark, "id string", [(f"T{number}",) for number in numbers]),
            "id",
            "T",
        )
    ]
    gaps = [
        ("ledger", "id", a + 1, b - 1, b - a - 1)
        for a, b in pairwise(numbers)
        if b - a > 1
    ]

    assert_same_rows(find_missing_ranges(sequences), gaps)
    summary = check_contiguity(sequences).first()
    assert (summary.distinct_ids, summary.missing_ids) == (
        len(numbers),
        sum(gap[-1] for gap in gaps),
    )
    assert summary.outcome == ("gapped" if gaps else "contiguous")
