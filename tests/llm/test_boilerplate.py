"""Tests for boilerplate detection by each line's page frequency within a site. All pages and URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tallyrisk.llm.boilerplate import (
    find_boilerplate_lines,
    remove_boilerplate,
    url_host,
)
from tallyrisk.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from tests.llm.samples import assert_clashing_columns_preserved, with_clashing_columns
from tests.support import make_df, settings


def pages(spark, *rows: tuple):
    return make_df(
        spark,
        "page int, source string, text string",
        [(index, *row) for index, row in enumerate(rows)],
    )


@pytest.mark.parametrize(
    "plan", [{}, {BROADCAST_BYTES_SETTING: 1, HOT_KEY_ROWS_SETTING: 2}]
)
def test_removes_boilerplate_lines_per_site(spark, plan):
    cases = [
        ("a", "Menu\nhalf\n\nfirst\nMenu", "half\n\nfirst", 2),
        ("a", " Menu\r\n\nhalf\n", "\nhalf\n", 1),
        ("a", "Menu", "", 1),
        ("a", "own\nown\nown\n\nmenu", "own\nown\nown\n\nmenu", 0),
        ("b", "Menu\nalone", "Menu\nalone", 0),
        ("c", None, None, 0),
        ("c", "", "", 0),
        *[(None, "Menu", "Menu", 0)] * 3,
    ]
    with settings(spark, plan):
        input_df = with_clashing_columns(pages(spark, *(case[:2] for case in cases)))
        rows = (
            remove_boilerplate(input_df, max_ratio=0.5, min_pages=2)
            .sort("page")
            .collect()
        )
    assert [(row.text, row.n_lines_removed) for row in rows] == [
        case[2:] for case in cases
    ]
    assert [row.n_lines for row in rows[:7]] == [5, 4, 1, 5, 2, 0, 0]
    assert_clashing_columns_preserved(rows)


def test_ratio_includes_empty_and_duplicate_pages(spark):
    input_df = pages(
        spark, ("a", "x"), ("a", "x"), ("a", None), ("a", ""), ("a", "y")
    ).drop("place")
    assert find_boilerplate_lines(input_df, 0.3, 1).select(
        "site", "pages", "ratio"
    ).collect() == [("a", 2, 0.4)]


def test_removes_boilerplate_from_very_long_pages(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(60_000))
    input_df = pages(spark, *[("a", f"{boilerplate}\nown {i}") for i in range(2)])
    assert sorted(
        row.text for row in remove_boilerplate(input_df, 0.5, 2).collect()
    ) == ["own 0", "own 1"]


def test_extracts_host_from_url(spark):
    hosts = {
        "https://WWW.Example.org:8080/a b?c#d": "www.example.org",
        "http://someone@example.org?x=@y": "example.org",
        "http://[::1]/": "[::1]",
        "/relative": None,
        None: None,
    }
    assert (
        dict(
            make_df(spark, "url string", zip(hosts))
            .select("url", url_host(F.col("url")))
            .collect()
        )
        == hosts
    )
