"""Fuzz test comparing CSV line parsing with Python's strict CSV reader."""

import csv
import random

from tallyrisk.functions.csv_fields import MISSING_TOKENS
from tallyrisk.operators.deliveries import CsvFeed
from tallyrisk.schemas import DELIVERY_LINES
from tests.support import make_df

FEED = CsvFeed(("a", "b", "c"), {})


def python_outcome(line: str):
    if line.strip(" ") == "" or line == "a,b,c":
        return "skipped"
    try:
        (fields,) = csv.reader([line], strict=True)
    except csv.Error:
        return "bad_quote"
    if len(fields) > 3:
        return "too_many_fields"
    return tuple(
        None if field in MISSING_TOKENS else field for field in [*fields, "", ""][:3]
    )


def test_each_line_has_exactly_one_outcome_matching_python_csv(spark):
    rng = random.Random(0)
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        " ",
        "a",
        "é",
        "\\",
        "NA",
        "\t",
        "#",
        "\uffff",
        "\u2028",
    ]
    lines = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(8000)]
    lines += ["a,b,c", '"' + 'x""' * 40_000 + '",b', *MISSING_TOKENS]
    lines_df = make_df(
        spark,
        DELIVERY_LINES,
        [(line_id, "file", line) for line_id, line in enumerate(lines)],
    )

    outcomes = [
        *((row.line_id, "skipped") for row in FEED.skipped(lines_df).collect()),
        *((row.line_id, row.reason) for row in FEED.malformed(lines_df).collect()),
        *(
            (row.line_id, (row.a, row.b, row.c))
            for row in FEED.accepted(lines_df).collect()
        ),
    ]
    assert sorted(outcomes) == list(enumerate(map(python_outcome, lines)))
