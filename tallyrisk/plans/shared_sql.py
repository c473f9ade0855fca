"""Shared SQL fragments for the DuckDB reference queries. Each constant is a parenthesised query or an expression.

The queries favour readability over performance and share no code with the Spark operators.
"""

NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
WHITE_SPACE = r"\t-\r\x{1c}-\x{20}\x{85}\p{Z}"
SOURCE_COLUMNS = (
    "transaction_id, customer_id, txn_timestamp, amount, txn_type, description"
)

FLAG_PATTERNS = {
    "rent": "rent",
    "netflix": "netflix",
    "tesco": "tesco",
    "payroll": "payroll|upwork|payout",
    "bonus": "bonus",
}
INPUTS = (
    "txn_count",
    "total_debit",
    "total_credit",
    "avg_amount",
    *(f"kw_{keyword}" for keyword in FLAG_PATTERNS),
)


def parse_amount(expr: str) -> str:
    """Build SQL that parses an amount string as a decimal, or NULL if it is invalid or out of range."""
    return f"""CASE WHEN regexp_full_match({expr}, {NUMBER_PATTERN}) AND abs(TRY_CAST({expr} AS DOUBLE)) < 1e13
        THEN TRY_CAST({expr} AS DECIMAL(18, 2)) END"""


def normalize_text(expr: str) -> str:
    """Build SQL that lowercases text, replaces each run of characters outside a-z with a space, and trims it.

    Full Unicode case mapping lowercases the dotted capital I to an i plus a combining dot. DuckDB drops
    the dot, so that character is replaced explicitly.
    """
    lowercase_expr = f"lower(replace(coalesce({expr}, ''), chr(304), 'i' || chr(775)))"
    return f"trim(regexp_replace({lowercase_expr}, '[^a-z]+', ' ', 'g'))"


def rounded(probability: str) -> str:
    """Build SQL that rounds a probability to four decimal places using half-even rounding."""
    return f"round_even(({probability}) * 1e4, 0) / 1e4"


LETTERS = f"regexp_replace(lower(description), '[^a-z{WHITE_SPACE}]', '', 'g')"

LEDGER = f"(SELECT *, {parse_amount('amount')} AS value FROM bank_transactions)"

DEBITS = "coalesce(sum(value) FILTER (value < 0), 0)::DOUBLE"
CREDITS = "coalesce(sum(value) FILTER (value > 0), 0)::DOUBLE"
MEAN = "(sum(value) * 100)::DOUBLE / (100 * count(value))"
CASH_FLOW = f"""count(transaction_id) AS txn_count, {DEBITS} AS total_debit, {CREDITS} AS total_credit,
    {MEAN} AS avg_amount"""


def substring_flags(prefix: str, keywords=tuple(FLAG_PATTERNS)) -> str:
    """Build SQL aggregates for the substring keyword flags."""
    return ", ".join(
        f"coalesce(bool_or(regexp_matches({LETTERS}, '{FLAG_PATTERNS[keyword]}')), false)::INT AS {prefix}{keyword}"
        for keyword in keywords
    )


def whole_word_flags(expr: str) -> str:
    """Build SQL for the whole-word keyword flags of a normalized text expression."""
    return ", ".join(
        rf"regexp_matches({expr}, '\b{keyword}\b')::INT AS kw_{keyword}"
        for keyword in FLAG_PATTERNS
    )


TEXT_FEATURES = substring_flags(
    "has_", ("rent", "payroll", "netflix", "tesco", "bonus")
)
NUMERIC_FEATURES = f"""count(transaction_id) AS num_transactions, {MEAN} AS avg_transaction_amount,
    {DEBITS} AS total_debit, {CREDITS} AS total_credit, coalesce(sum(value), 0)::DOUBLE AS balance_change,
    abs({DEBITS}) / ({CREDITS} + 1) AS debit_credit_amount_ratio,
    coalesce(stddev_samp(value), 0) AS std_dev_amount"""


def aggregate_features(transactions: str) -> str:
    """The twelve features per customer of rows that have a ``value``."""
    return f"""(SELECT customer_id, {NUMERIC_FEATURES}, {TEXT_FEATURES}
        FROM {transactions} WHERE customer_id IS NOT NULL GROUP BY customer_id)"""


FIRST_LABELS = """(SELECT customer_id, defaulted_within_90d FROM default_labels
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY customer_id))"""

CONSISTENT_LABELS = """(SELECT customer_id, min(defaulted_within_90d) AS defaulted_within_90d,
        min(row_ord) AS first_row_ord, count(*) AS label_rows
    FROM default_labels WHERE customer_id IS NOT NULL AND defaulted_within_90d IN (0, 1)
    GROUP BY customer_id HAVING count(DISTINCT defaulted_within_90d) = 1)"""

TRAINING = f"(SELECT * FROM {aggregate_features(LEDGER)} JOIN {FIRST_LABELS} USING (customer_id))"
KNOWN_OUTCOMES = f"(SELECT * FROM {TRAINING} WHERE defaulted_within_90d IN (0, 1))"

CUSTOMER_INPUTS = f"""(SELECT customer_id, {CASH_FLOW}, {substring_flags('kw_')}
    FROM {LEDGER} WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

SCORING_RECORDS = f"""(SELECT * REPLACE (txn_count::DOUBLE AS txn_count)
    FROM {CUSTOMER_INPUTS} SEMI JOIN default_labels USING (customer_id))"""

SIDE = """CASE WHEN value > 0 THEN 'credit' WHEN value < 0 THEN 'debit' WHEN value = 0 THEN 'zero'
    ELSE 'missing' END"""


def select_outliers(transactions: str) -> str:
    """Build a subquery for rows outside the stored ledger's three-sigma bounds, adding ``side`` and ``bound``."""
    return f"""(SELECT * FROM (SELECT *, {SIDE} AS side FROM {transactions})
        JOIN (SELECT {SIDE} AS side, {MEAN} + 3 * sign(avg(value)) * stddev_samp(value) AS bound
              FROM {LEDGER} WHERE value <> 0 GROUP BY side) USING (side)
        WHERE CASE side WHEN 'credit' THEN value > bound ELSE value < bound END)"""


OUTLIERS = select_outliers(LEDGER)

_CSV_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
MISSING_TOKENS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')"""


def parse_csv_lines(table: str, header: str) -> str:
    """Build a subquery that parses CSV lines into string fields, with each line's parse status in ``way``."""
    column_names = header.split(",")
    pattern = f"^{_CSV_FIELD}" + f"(?:,{_CSV_FIELD})?" * (len(column_names) - 1) + "$"
    fields = ", ".join(
        f"CASE WHEN texts[{index}] NOT IN {MISSING_TOKENS} THEN texts[{index}] END AS {name}"
        for index, name in enumerate(column_names, start=1)
    )
    groups = ", ".join(
        f"regexp_extract(csv_line, '{pattern}', {index + 1})"
        for index in range(len(column_names))
    )
    return f"""(SELECT line_id, file_name, way, {fields} FROM (
        SELECT *,
            CASE WHEN trim(csv_line, ' ') = '' OR csv_line = '{header}' THEN 'skipped'
                 WHEN regexp_matches(csv_line, '{pattern}') THEN 'accepted' ELSE 'quarantined' END AS way,
            [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN [{groups}]] AS texts
        FROM {table}))"""


_TIMESTAMP_PATTERN = (
    r"'\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'"
)

LEDGER_LINES = f"""(SELECT * REPLACE (
        CASE WHEN regexp_full_match(txn_timestamp, {_TIMESTAMP_PATTERN}) AND txn_timestamp NOT LIKE '0000%'
        THEN TRY_CAST(txn_timestamp AS TIMESTAMP) END AS txn_timestamp), {parse_amount('amount')} AS value
    FROM {parse_csv_lines('ledger_csv_lines', SOURCE_COLUMNS.replace(' ', ''))})"""

DELIVERED_LEDGER = f"(SELECT * FROM {LEDGER_LINES} WHERE way = 'accepted')"

DELIVERED_LABELS = f"""(SELECT line_id, customer_id,
        CASE WHEN regexp_full_match(defaulted_within_90d, {NUMBER_PATTERN}) THEN
            CASE TRY_CAST(defaulted_within_90d AS DOUBLE) WHEN 0 THEN 0 WHEN 1 THEN 1 END
        END AS defaulted_within_90d
    FROM {parse_csv_lines('label_csv_lines', 'customer_id,defaulted_within_90d')} WHERE way = 'accepted')"""

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so reject those with a regex.
JSON_OBJECTS = r"""(SELECT DISTINCT * FROM scoring_requests
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
      AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'))"""

REQUEST_FIELDS = f"""(SELECT request_id, field_name, kind, item ->> '$' AS text,
        CASE WHEN isfinite(number) AND (field_name NOT LIKE 'kw%' OR number = floor(number)) THEN number END
            AS number
    FROM (SELECT *,
            CASE WHEN json_type(item) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
                 WHEN json_type(item) = 'VARCHAR' THEN 'string'
                 ELSE coalesce(lower(json_type(item)), 'null') END AS kind,
            CASE WHEN kind = 'boolean' THEN ((item ->> '$') = 'true')::DOUBLE
                 WHEN regexp_full_match(item ->> '$', {NUMBER_PATTERN}) THEN TRY_CAST(item ->> '$' AS DOUBLE)
            END AS number
        FROM (SELECT request_id, unnest(json_keys(payload)) AS field_name,
                unnest(json_extract(payload, '$.*')) AS item,
                generate_subscripts(json_keys(payload), 1) AS place
              FROM {JSON_OBJECTS}))
    QUALIFY place = max(place) OVER (PARTITION BY request_id, field_name))"""


def _request_input(name: str) -> str:
    value_expr = f"max(number) FILTER (field_name = '{name}')"
    if name.startswith("kw_"):
        return f"CASE WHEN bool_or(field_name = '{name}') THEN {value_expr} ELSE 0 END AS {name}"
    return f"{value_expr} AS {name}"


PARSED_REQUESTS = f"""(SELECT *, {' AND '.join(f'{name} IS NOT NULL' for name in INPUTS)} AS valid_unkeyed,
        valid_unkeyed AND customer_id IS NOT NULL AS valid_keyed
    FROM (SELECT request_id, received_at, caller_name,
            max(text) FILTER (field_name = 'customer_id' AND kind = 'string') AS customer_id,
            {', '.join(map(_request_input, INPUTS))}
          FROM {JSON_OBJECTS} LEFT JOIN {REQUEST_FIELDS} USING (request_id)
          GROUP BY request_id, received_at, caller_name))"""

VALID_REQUESTS = f"(SELECT * FROM {PARSED_REQUESTS} WHERE valid_unkeyed)"


def score_records(records: str, current_only: bool = True) -> str:
    """Build a subquery that adds log-odds ``z`` and probability ``p`` to rows with the nine model inputs.

    Uses the current model, or every saved model if ``current_only`` is false.
    """
    weighted_sum = " + ".join(f"{name} * w_{name}" for name in INPUTS)
    join_condition = (
        "model_id = (SELECT max(model_id) FROM risk_models)" if current_only else "true"
    )
    return f"(SELECT *, intercept + {weighted_sum} AS z, 1 / (1 + exp(-z)) AS p FROM {records} JOIN risk_models ON {join_condition})"


KEYED_RESPONSE_COLUMNS = f"{rounded('p')} AS probability, (z > 0)::INT AS prediction"


def confusion_aggregates(prediction: str) -> str:
    """Build SQL aggregates for the four cells of a confusion matrix."""
    cells = {
        "true_pos": (1, 1),
        "false_pos": (1, 0),
        "false_neg": (0, 1),
        "true_neg": (0, 0),
    }
    return ", ".join(
        f"count(*) FILTER (({prediction})::INT = {predicted} AND defaulted_within_90d = {actual}) AS {name}"
        for name, (predicted, actual) in cells.items()
    )


CALLS = "(SELECT DISTINCT * FROM service_log)"
