"""Generators for small edge-case test tables. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from tallyrisk.operators.deliveries import LABEL_FEED, LEDGER_FEED
from tallyrisk.schemas import MODEL_FLAG_INPUTS, MODEL_INPUTS

SKEWED_CUSTOMER = "CUST_0007"
LEDGER_HEADER = ",".join(LEDGER_FEED.columns)
LABEL_HEADER = ",".join(LABEL_FEED.columns)

CUSTOMERS = [f"CUST_{number:04}" for number in range(1, 80) if number % 11]
EDGE_CASE_CUSTOMERS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "CUST_0001 ",
    "cust_0001",
    "CUST_1",
    "#5",
    'say "hi", then\nleave',
    "back\\slash",
    "two\r\nlines",
    "客户5",
    "CUST_999999999999999999",
    "CUST_1000000000000000000",
]
EDGE_CASE_IDS = [
    None,
    "",
    "T",
    "T0",
    "T000",
    "T63",
    "T64",
    "T0064x",
    "t9",
    " T9",
    "T999999999999999999",
    "T" + "9" * 30,
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "0.00",
    "-0.00",
    "7.",
    ".5",
    "+3",
    " 4.10 ",
    "125e-2",
    "1E3",
    "0.005",
    "-0.005",
    "0.0049",
    "1.005",
    "pending",
    "NaN",
    "Infinity",
    "-inf",
    "£4.10",
    "4,10",
    "4.10D",
    "1f",
    "0x10",
    "(5)",
    "5\n",
    "\t5",
    "1e13",
    "٣",
    ".",
    "-",
    "e5",
    "1e",
    "1 000",
]
DESCRIPTIONS = [
    None,
    "",
    "#4711",
    "CURRENT ACCOUNT",
    "PAY-ROLL",
    "PAY ROLL",
    "Mill payroll 7",
    "INSURER PAYOUT",
    "upwork",
    " TESCO 42 LEEDS ",
    "rent4flat",
    "RENT rent Rent",
    "\tCafé Bonus\n",
    "NETFLIX.COM",
    "NETFL\u0130X",
    "UPWOR\u212a",
    "re\xa0nt",
    "re\u200bnt",
    "\u2003te5sco\x1f",
    "parental rental",
    "bonusrent",
    "аренда",
    "a\u2028b",
    "VAN  RENTAL",
    'quoted "gym", twice',
    "gymnast",
    "loan\r\ninstalment",
    "\U0001f600bet\U0001f600",
    "filler " * 3000 + "bonus",
]
# Timestamps around London's spring and autumn DST transitions, plus outliers and calendar boundaries.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 31, 0, 59, 59, 999999),
    datetime(2024, 3, 31, 1, 30),
    datetime(2024, 3, 31, 2, 10),
    datetime(2023, 10, 29, 1, 30),
    datetime(1970, 1, 1),
    datetime(1969, 12, 28, 23),
    datetime(2024, 2, 29),
    datetime(2024, 3, 4),
    datetime(2024, 3, 3, 23, 59, 59, 999999),
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    "",
    "NULL",
    "2024-05-03",
    "2024-05-03 07:22:49",
    "2024-03-31T01:30:00.123456",
    "2024-05-03T07:22:49.1234567",
    "2024-02-30T10:00:00",
    "2024-05-03T24:00:00",
    "2024-05-03T07:22:60",
    "2024-05-03T07:22",
    "2024-5-3",
    " 2024-05-03",
    "2024-05-03T07:22:49Z",
    "0000-01-01",
    "not booked",
]
EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    LEDGER_HEADER,
    LEDGER_HEADER + " ",
    LABEL_HEADER,
    ",",
    ",,,,,",
    ",,,,,,",
    '"',
    '""',
    '"""',
    '"a"b,1',
    '"a" ,1',
    ' "a,b",1',
    'a"b,1',
    '"a""b",1',
    '"NA",1',
    "NA ,1",
    'T5,CUST_0002,,1,,"ends in \\"',
    "#T6,1",
    'T7,CUST_0002,,1,,"cut off',
    'T8,CUST_0002,,1,,"x",',
    "only one field",
]
EDGE_CASE_JSON_VALUES = [
    "null",
    "true",
    "false",
    '"true"',
    '"null"',
    '"3"',
    '" 3 "',
    '"+1e0"',
    '"3."',
    '""',
    '"abc"',
    '"NaN"',
    '"1e999"',
    '"4D"',
    '"\\t3"',
    '"\\u0033"',
    "1.0",
    "1.5",
    "7",
    "-0",
    "1e2",
    "1e300",
    "[1]",
    '{"a": 1, "a": 2}',
    "NaN",
    "01",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    "[{}]",
    "{} {}",
    "{}]",
    "{'a': 1}",
    '{"a": 1,}',
    "{",
]


def generate_all_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows in random order for every table in a data folder."""
    rng = random.Random(seed)
    tables = {
        "bank_transactions": ledger(rng),
        "default_labels": labels(rng),
        "ledger_csv_lines": generate_ledger_lines(rng),
        "label_csv_lines": generate_label_lines(rng),
        "scoring_requests": requests(rng),
        "service_log": service_log(rng),
        "risk_models": models(rng),
        "keyword_rules": keyword_rules(),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def ledger(rng: random.Random) -> list[tuple]:
    records = [
        (
            _maybe_edge_case(rng, EDGE_CASE_IDS, f"T{i * 7 // 6:05}"),
            _random_customer(rng),
            _maybe_edge_case(
                rng,
                [None, *EDGE_CASE_TIMESTAMPS],
                datetime(2024, 1, 1) + timedelta(hours=3 * i),
            ),
            _amount(rng),
            rng.choice(["credit", "debit", "DEBIT", "debit ", None]),
            rng.choice(DESCRIPTIONS),
        )
        for i in range(900)
    ]
    records += [
        (None, customer, None, None, None, None)
        for customer in (None, None, "CUST_0100")
    ]
    records += [("T1", "CUST_0105", None, "unreadable", None, None)]
    return _assign_row_order(rng, records + rng.choices(records, k=60))


def labels(rng: random.Random) -> list[tuple]:
    customers = [
        *CUSTOMERS[3:],
        *EDGE_CASE_CUSTOMERS,
        *rng.choices(CUSTOMERS, k=30),
        None,
        "CLOSED_1",
    ]
    sampled = [
        (customer, rng.choice([0, 0, 0, 0, 1, 1, 1, None, -1]))
        for customer in customers
    ]
    return _assign_row_order(
        rng,
        [
            (SKEWED_CUSTOMER, 0),
            ("CUST_0100", 1),
            ("CUST_0105", 0),
            *sampled,
            *[(SKEWED_CUSTOMER, 1)] * 40,
        ],
    )


def generate_ledger_lines(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        return _format_csv_line(
            rng,
            _maybe_edge_case(
                rng, ["NA", *EDGE_CASE_IDS], f"T{rng.randrange(900, 1200):05}"
            ),
            _random_customer(rng),
            _maybe_edge_case(
                rng,
                EDGE_CASE_TIMESTAMP_STRINGS,
                f"2024-05-{rng.randint(1, 14):02}T07:22:49",
                share=0.3,
            ),
            _amount(rng),
            rng.choice(["credit", "debit", "n/a"]),
            rng.choice(DESCRIPTIONS),
        )

    return _split_into_deliveries(
        rng, LEDGER_HEADER, [generate_line() for _ in range(300)]
    )


def generate_label_lines(rng: random.Random) -> list[tuple]:
    raw_labels = [
        "0",
        "1",
        "0",
        "1",
        "1.0",
        " 0 ",
        "-0",
        "10e-1",
        "+1",
        "2",
        "0.5",
        "disputed",
        "NA",
        None,
    ]
    customers = [*CUSTOMERS, *EDGE_CASE_CUSTOMERS, "CUST_0200", "CUST_0201"]
    lines = [
        _format_csv_line(rng, rng.choice(customers), rng.choice(raw_labels))
        for _ in range(250)
    ]
    return _split_into_deliveries(rng, LABEL_HEADER, lines)


def requests(rng: random.Random) -> list[tuple]:
    rows = [
        (
            i * 3 - 50,
            _maybe_edge_case(
                rng,
                EDGE_CASE_TIMESTAMPS,
                datetime(2024, 5, 1) + timedelta(hours=i, microseconds=i),
            ),
            rng.choice(["app 1", "app 2", "", None]),
            _maybe_edge_case(rng, EDGE_CASE_PAYLOADS, payload(rng)),
        )
        for i in range(500)
    ]
    return rows + rng.choices(rows, k=40)


def payload(rng: random.Random) -> str:
    count = rng.randint(0, 30)
    debit = -rng.randint(0, 90000) / 100
    credit = rng.randint(0, 90000) / 100
    values = [
        count,
        debit,
        credit,
        round((debit + credit) / max(count, 1), 2),
        *rng.choices([0, 1], k=5),
    ]
    fields = [
        ("customer_id", json.dumps(_random_customer(rng))),
        *zip(MODEL_INPUTS, map(json.dumps, values)),
    ]
    fields = [
        field
        for field in fields
        if rng.random() > (0.3 if field[0] in MODEL_FLAG_INPUTS else 0.02)
    ]
    names = [
        *MODEL_INPUTS,
        "customer_id",
        "Total_Debit",
        "note",
        "",
        "end",
        "~txn_count",
        "a.b",
    ]
    fields += [
        (rng.choice(names), rng.choice(EDGE_CASE_JSON_VALUES))
        for _ in range(rng.choice([0, 0, 1, 1, 2]))
    ]
    rng.shuffle(fields)
    return (
        "{"
        + rng.choice([",", ", ", ",\n\t"]).join(
            f'"{name}": {value}' for name, value in fields
        )
        + "}"
    )


def service_log(rng: random.Random) -> list[tuple]:
    timestamps = [
        *EDGE_CASE_TIMESTAMPS,
        *(datetime(2024, 2, 5) + timedelta(hours=93 * step) for step in range(15)),
    ]
    rows = [
        (
            call_id,
            rng.choice(timestamps)
            + timedelta(milliseconds=rng.choice([0, 0, 1, 50, 100, 150, 3_600_000])),
            rng.choice(["north", "north", "south", ""]),
            rng.choice(["/predict"] * 6 + ["/health", "/Predict"]),
            rng.choice([200, 200, 422, 500, 503, None]),
            rng.choice([None, -1, 0, 1, 50, 99, 100, 150, 70_000, 2**31 - 1]),
            rng.choice(["old", "new", "", None]),
            _random_customer(rng),
            _maybe_edge_case(
                rng,
                [None, float("nan"), 1.5, -0.1, -0.0, 0.0, 1.0, 0.1, 0.29, 0.57, 0.5],
                rng.random(),
                0.5,
            ),
            rng.choice([0, 0, 1, 1, 2, None]),
        )
        for call_id in rng.sample(range(-100, 2000), 700)
    ]
    singleton_group_row = (
        5000,
        timestamps[0],
        "east",
        "/predict",
        500,
        None,
        "rare",
        "CUST_0100",
        0.3,
        1,
    )
    return [*rows, *rng.choices(rows, k=60), singleton_group_row]


def models(rng: random.Random) -> list[tuple]:
    scales = [1, 0.05, 0.002, 0.002, 0.01, 1, 1, 1, 1, 1]
    zero_weight_model = (1, *[0.0] * len(scales))
    return [
        zero_weight_model,
        *(
            (model_id, *(rng.uniform(-scale, scale) for scale in scales))
            for model_id in (2, 10, 7)
        ),
    ]


def keyword_rules() -> list[tuple]:
    rules = [
        ("housing", "rent", True),
        ("housing", "RENT", True),
        ("housing", "rent flat", False),
        ("loose", "rent", False),
        ("Loose", "a", True),
        ("", "b", False),
        ("never", "123", False),
        ("never", "", True),
        ("food", "Café", True),
        ("health", "gym", True),
        ("debt", "loan-instalment", True),
        ("debt", "l.an", False),
        ("cars", "van rental", True),
        ("income", "bonus", True),
        ("income", "pay", False),
    ]
    return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]


def _maybe_edge_case(
    rng: random.Random, edge_cases: list, default, share: float = 0.12
):
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_customer(rng: random.Random) -> str | None:
    return (
        SKEWED_CUSTOMER
        if rng.random() < 1 / 3
        else _maybe_edge_case(rng, EDGE_CASE_CUSTOMERS, rng.choice(CUSTOMERS))
    )


def _amount(rng: random.Random) -> str | None:
    max_amount = 40_000 if rng.random() < 0.04 else 300
    return _maybe_edge_case(
        rng, EDGE_CASE_AMOUNTS, f"{rng.uniform(-max_amount, max_amount):.2f}", share=0.2
    )


def _assign_row_order(rng: random.Random, records: list[tuple]) -> list[tuple]:
    row_ord, rows = -(2**41), []
    for record in records:
        row_ord += rng.choice([1, 1, 1, 101, 2**16, 2**36])
        rows.append((row_ord, *record))
    return rows


def _format_csv_line(rng: random.Random, *values: str | None) -> str:
    def format_field(text: str) -> str:
        should_quote = (
            any(character in text for character in ',"') or rng.random() < 0.2
        )
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    return ",".join(
        format_field((value or "").replace("\r", "").replace("\n", " "))
        for value in values
    )


def _split_into_deliveries(
    rng: random.Random, header: str, lines: list[str], num_files: int = 4
) -> list[tuple]:
    lines = rng.sample(lines + EDGE_CASE_LINES, len(lines) + len(EDGE_CASE_LINES))
    return _assign_row_order(
        rng,
        [
            (f"day_{day}.csv", line)
            for day in range(num_files)
            for line in [header, *lines[day::num_files]]
        ],
    )
