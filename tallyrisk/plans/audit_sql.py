"""DuckDB reference queries for the data-quality reports."""

from tallyrisk.plans import shared_sql as sql
from tallyrisk.plans.amounts_sql import DESCRIBE_AMOUNT

_COLUMNS = {
    "bank_transactions": dict.fromkeys(sql.SOURCE_COLUMNS.split(", "), "string")
    | {"txn_timestamp": "timestamp_ntz"},
    "default_labels": {"customer_id": "string", "defaulted_within_90d": "int"},
}
_KEYS = {"bank_transactions": "transaction_id", "default_labels": "customer_id"}
_SEQUENCES = [
    ("bank_transactions", "transaction_id", "T"),
    ("bank_transactions", "customer_id", "CUST_"),
    ("default_labels", "customer_id", "CUST_"),
]


def _union_per_sequence(select_list: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {select_list}
        FROM (SELECT spelling, CASE WHEN digits < 1000000000000000000 THEN digits END AS id_number
              FROM (SELECT {column} AS spelling,
                        TRY_CAST(regexp_extract({column}, '^{prefix}([0-9]+)', 1) AS BIGINT) AS digits
                    FROM {table}))""" for table, column, prefix in _SEQUENCES
    )


TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_position,
        '{data_type}' AS data_type, count(*) AS table_rows, count({column}) AS filled_rows,
        count(*) FILTER ({column} IS NULL) AS null_rows
    FROM {table}"""
    for table, columns in _COLUMNS.items()
    for position, (column, data_type) in enumerate(columns.items(), start=1)
)

DUPLICATE_TXN_IDS = f"""
SELECT transaction_id, count(*) - 1 AS surplus_rows, count(DISTINCT row({sql.SOURCE_COLUMNS})) AS versions,
    min(row_ord) AS first_row_ord, max(row_ord) AS last_row_ord
FROM bank_transactions GROUP BY transaction_id HAVING count(*) > 1
"""

DUPLICATE_LABEL_KEYS = """
SELECT customer_id, count(*) - 1 AS surplus_rows, count(DISTINCT defaulted_within_90d) > 1 AS conflicting,
    first(defaulted_within_90d ORDER BY row_ord) AS first_label
FROM default_labels GROUP BY customer_id HAVING count(*) > 1
"""

DUPLICATE_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column,
        count(*) - count(DISTINCT row({', '.join(_COLUMNS[table])})) AS duplicate_rows,
        count(*) - count(DISTINCT row({key})) AS duplicate_keys
    FROM {table}""" for table, key in _KEYS.items()
)

ID_CONTIGUITY = _union_per_sequence(
    """count(*) - count(id_number) AS ignored_rows, min(id_number) AS min_id, max(id_number) AS max_id,
    count(DISTINCT id_number) AS distinct_ids, max_id - min_id + 1 - distinct_ids AS missing_ids,
    CASE WHEN distinct_ids = 0 THEN 'no_valid_ids' WHEN missing_ids = 0 THEN 'contiguous' ELSE 'gapped' END
        AS outcome"""
)

SORTED_IDS = f"""
SELECT table_name, column_name, id_number,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY id_number) AS id_rank,
    count(*) AS n_rows, count(DISTINCT spelling) AS spellings
FROM ({_union_per_sequence('*')}) WHERE id_number IS NOT NULL GROUP BY table_name, column_name, id_number
"""

MISSING_ID_RANGES = f"""
SELECT *, gap_end - gap_start + 1 AS gap_length
FROM (SELECT table_name, column_name,
        lag(id_number) OVER (PARTITION BY table_name, column_name ORDER BY id_number) + 1 AS gap_start,
        id_number - 1 AS gap_end
      FROM ({SORTED_IDS}))
WHERE gap_start <= gap_end
"""

QUALITY_REPORT = f"""
WITH profile AS ({TABLE_PROFILE}), repeats AS ({DUPLICATE_ROWS}), amounts AS ({DESCRIBE_AMOUNT}),
wholes (table_name, column_name, metric, whole_value) AS (
    SELECT table_name, '*', 'rows', max(table_rows) FROM profile GROUP BY table_name
    UNION ALL SELECT table_name, '*', 'columns', count(*) FROM profile GROUP BY table_name
    UNION ALL SELECT table_name, column_name, 'nulls', null_rows FROM profile
    UNION ALL SELECT table_name, '*', 'duplicate_rows', duplicate_rows FROM repeats
    UNION ALL SELECT table_name, key_column, 'duplicate_keys', duplicate_keys FROM repeats
    UNION ALL SELECT table_name, column_name, unnest(['min_id', 'max_id', 'missing_ids']),
        unnest([min_id, max_id, missing_ids]) FROM ({ID_CONTIGUITY})
    UNION ALL SELECT 'bank_transactions', 'amount', 'count', n_amounts FROM amounts
    UNION ALL SELECT 'bank_transactions', 'amount', unnest(['credit_outliers', 'debit_outliers']),
        unnest([count(*) FILTER (value > 0), count(*) FILTER (value < 0)]) FROM {sql.OUTLIERS})
SELECT *, NULL::DOUBLE AS amount_value FROM wholes
UNION ALL SELECT 'bank_transactions', 'amount', unnest(['mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']), NULL,
    unnest([mean_amount, std_amount, min_amount, p25, p50, p75, max_amount]) FROM amounts
"""

LABEL_COVERAGE = """
SELECT customer_id, coalesce(ledger.n, 0) AS ledger_rows, coalesce(labels.n, 0) AS label_rows,
    CASE WHEN labels.n IS NULL THEN 'unlabelled' WHEN ledger.n IS NULL THEN 'orphan_label' ELSE 'matched' END
        AS coverage
FROM (SELECT customer_id, count(*) AS n FROM bank_transactions GROUP BY ALL) ledger
FULL JOIN (SELECT customer_id, count(*) AS n FROM default_labels GROUP BY ALL) labels USING (customer_id)
WHERE customer_id IS NOT NULL
"""

DAILY_QUALITY_TREND = f"""
SELECT txn_timestamp::DATE AS txn_date, count(*) AS n_rows,
    count(*) - count(transaction_id) AS null_transaction_ids, count(*) - count(customer_id) AS null_customer_ids,
    count(*) - count(description) AS null_descriptions, count(*) - count(value) AS unreadable_amounts,
    count(*) FILTER (lower(txn_type) = 'debit' AND value > 0 OR lower(txn_type) = 'credit' AND value < 0)
        AS type_mismatches,
    count(*) - count(DISTINCT row({sql.SOURCE_COLUMNS})) AS duplicate_rows
FROM {sql.LEDGER} GROUP BY txn_date
"""

LATE_ARRIVAL_PROFILE = """
SELECT hours_late, count(*) AS n_rows,
    sum(count(*)) OVER (ORDER BY hours_late) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT (epoch_us(max(txn_timestamp) OVER (ORDER BY row_ord)) - epoch_us(txn_timestamp) + 3599999999)
            // 3600000000 AS hours_late
      FROM bank_transactions WHERE txn_timestamp IS NOT NULL)
GROUP BY hours_late
"""
