"""DuckDB reference queries for the individual pipeline steps."""

from tallyrisk.plans import audit_sql
from tallyrisk.plans import shared_sql as sql
from tallyrisk.plans.text_sql import CLEAN_DESCRIPTIONS

_FEATURES = sql.aggregate_features(sql.LEDGER)
_CLEANED = (
    f"(SELECT * FROM ({CLEAN_DESCRIPTIONS}) JOIN bank_transactions USING (row_ord))"
)
_SCORED = f"(SELECT * FROM {sql.score_records(sql.CUSTOMER_INPUTS)} WHERE avg_amount IS NOT NULL)"

NULL_COUNTS = f"SELECT table_name, column_name, null_rows FROM ({audit_sql.TABLE_PROFILE}) WHERE null_rows > 0"

DUPLICATE_ROWS = audit_sql.DUPLICATE_ROWS

EXTRACT_NUMERIC_ID = """
SELECT row_ord,
    TRY_CAST(regexp_extract(transaction_id, '^T([0-9]+)', 1) AS DECIMAL(18, 0))::BIGINT AS transaction_id_number,
    TRY_CAST(regexp_extract(customer_id, '^CUST_([0-9]+)', 1) AS DECIMAL(18, 0))::BIGINT AS customer_id_number
FROM bank_transactions
"""

MISSING_IDS = f"""
SELECT gap_start, gap_end, gap_length FROM ({audit_sql.MISSING_ID_RANGES}) WHERE column_name = 'transaction_id'
"""

CREDIT_OUTLIERS = (
    f"SELECT row_ord, {sql.SOURCE_COLUMNS} FROM {sql.OUTLIERS} WHERE value > 0"
)

DEBIT_OUTLIERS = (
    f"SELECT row_ord, {sql.SOURCE_COLUMNS} FROM {sql.OUTLIERS} WHERE value < 0"
)

COERCE_AMOUNT = f"SELECT amount, value::DOUBLE AS amount_value, count(*) AS n_rows FROM {sql.LEDGER} GROUP BY ALL"

SPLIT_BY_SIGN = f"""
SELECT row_ord, {sql.SIDE} AS side, txn_type, value::DOUBLE AS amount_value FROM {sql.LEDGER} WHERE value <> 0
"""

TXN_COUNT = f"SELECT customer_id, num_transactions FROM {_FEATURES}"

AVG_AMOUNT = f"SELECT customer_id, avg_transaction_amount FROM {_FEATURES}"

TOTAL_DEBIT = f"SELECT customer_id, total_debit FROM {_FEATURES}"

TOTAL_CREDIT = f"SELECT customer_id, total_credit FROM {_FEATURES}"

AMOUNT_VOLATILITY = f"SELECT customer_id, std_dev_amount FROM {_FEATURES}"

BALANCE_CHANGE = f"SELECT customer_id, balance_change FROM {_FEATURES}"

DEBIT_CREDIT_RATIO = f"SELECT customer_id, debit_credit_amount_ratio FROM {_FEATURES}"

JOIN_VOLATILITY = (
    f"SELECT customer_id, avg_transaction_amount, std_dev_amount FROM {_FEATURES}"
)

CLEAN_TEXT_DELETE = (
    f"SELECT DISTINCT description, clean_deleted AS clean_text FROM {_CLEANED}"
)

CLEAN_TEXT_SPACE = (
    f"SELECT DISTINCT description, clean_spaced AS clean_text FROM {_CLEANED}"
)

KEYWORD_SUBSTRING = f"SELECT description, {sql.TEXT_FEATURES} FROM bank_transactions GROUP BY description"

KEYWORD_WHOLE_WORD = f"SELECT DISTINCT description, {sql.whole_word_flags('clean_spaced')} FROM {_CLEANED}"

KEYWORD_ANY = " UNION ALL ".join(
    f"SELECT customer_id, 'has_{keyword}' AS flag_name FROM {_FEATURES} WHERE has_{keyword} = 1"
    for keyword in sql.FLAG_PATTERNS
)

CONCAT_DESCRIPTIONS = f"""
SELECT customer_id, string_agg(clean_spaced, ' ' ORDER BY row_ord) AS all_desc
FROM {_CLEANED} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

DISTINCT_KEYS = "SELECT DISTINCT customer_id FROM bank_transactions"

ALIGN_FLAGS = f"SELECT customer_id, COLUMNS('^has_') FROM ({DISTINCT_KEYS}) LEFT JOIN {_FEATURES} USING (customer_id)"

JOIN_FEATURE_SETS = f"SELECT * FROM {_FEATURES}"

JOIN_LABELS_INNER = f"SELECT * EXCLUDE (row_ord) FROM {_FEATURES} JOIN default_labels USING (customer_id)"

JOIN_LABELS_LEFT = f"SELECT * EXCLUDE (row_ord) FROM {_FEATURES} LEFT JOIN default_labels USING (customer_id)"

DEDUPE_KEEP_FIRST = """
SELECT * FROM default_labels WHERE row_ord IN (SELECT min(row_ord) FROM default_labels GROUP BY customer_id)
"""

ORDER_BY_CUSTOMER = f"SELECT * FROM {sql.TRAINING} ORDER BY customer_id"

PREVIEW_ROWS = f"{ORDER_BY_CUSTOMER} LIMIT 5"

WRITE_TRAINING_CSV = ORDER_BY_CUSTOMER

TO_SCORING_RECORD = (
    f"SELECT * REPLACE (txn_count::DOUBLE AS txn_count) FROM {sql.CUSTOMER_INPUTS}"
)

FEATURE_VECTOR = (
    f"SELECT customer_id, [{', '.join(sql.INPUTS)}] AS features FROM {_SCORED}"
)

VALIDATE_FEATURES = f"""
SELECT request_id, customer_id, {', '.join(sql.INPUTS)}
FROM (SELECT DISTINCT request_id FROM scoring_requests) LEFT JOIN {sql.PARSED_REQUESTS} USING (request_id)
"""

SCORE_SAVED_MODEL = (
    f"SELECT customer_id, p AS probability, (z > 0)::INT AS prediction FROM {_SCORED}"
)

SCORE_PROBABILITY = f"SELECT customer_id, p AS probability FROM {_SCORED}"

ROUND_PROBABILITY = f"SELECT customer_id, p AS probability, {sql.rounded('p')} AS rounded FROM {_SCORED}"

PREDICT_THRESHOLD = f"SELECT customer_id, p AS probability, (p >= 0.5)::INT AS prediction FROM {_SCORED}"

PREDICT_MODEL_CLASS = f"SELECT customer_id, {sql.KEYED_RESPONSE_COLUMNS} FROM {_SCORED}"

WRITE_PREDICTIONS_JSON = PREDICT_MODEL_CLASS
