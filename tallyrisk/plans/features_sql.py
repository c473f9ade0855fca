"""DuckDB reference queries for the customer features."""

from tallyrisk.plans import shared_sql as sql

_CUSTOMER_TXNS = f"(SELECT * FROM {sql.LEDGER} WHERE customer_id IS NOT NULL)"
_TIMESTAMPED_TXNS = f"(SELECT * FROM {_CUSTOMER_TXNS} WHERE txn_timestamp IS NOT NULL)"

# Precompute per-row flags so the joins below only need to compare and aggregate.
_FLAGGED_TXNS = f"""SELECT row_ord, customer_id, txn_timestamp, transaction_id, value, {sql.substring_flags('kw_')}
    FROM {_TIMESTAMPED_TXNS} GROUP BY row_ord, customer_id, txn_timestamp, transaction_id, value"""
_ANY_FLAGS = ", ".join(
    f"coalesce(max(kw_{word}), 0) AS kw_{word}" for word in sql.FLAG_PATTERNS
)

NUMERIC_FEATURES = f"SELECT customer_id, {sql.NUMERIC_FEATURES} FROM {_CUSTOMER_TXNS} GROUP BY customer_id"

TEXT_FEATURES = f"SELECT customer_id, {sql.TEXT_FEATURES} FROM {_CUSTOMER_TXNS} GROUP BY customer_id"

MONTHLY_CUSTOMER_FEATURES = f"""
SELECT customer_id, month_start, {sql.CASH_FLOW}, coalesce(sum(value), 0)::DOUBLE AS balance_change,
    coalesce(sum(sum(value)) OVER (PARTITION BY customer_id ORDER BY month_start), 0)::DOUBLE AS running_change
FROM (SELECT *, date_trunc('month', txn_timestamp)::DATE AS month_start FROM {_TIMESTAMPED_TXNS})
GROUP BY customer_id, month_start
"""

ROLLING_CUSTOMER_FEATURES = f"""
WITH flagged AS MATERIALIZED ({_FLAGGED_TXNS})
SELECT days.customer_id, as_of_date, {sql.CASH_FLOW}, {_ANY_FLAGS}
FROM (SELECT DISTINCT customer_id, txn_timestamp::DATE AS as_of_date FROM flagged) days
JOIN flagged ON flagged.customer_id = days.customer_id
    AND txn_timestamp::DATE BETWEEN as_of_date - 29 AND as_of_date
GROUP BY days.customer_id, as_of_date
"""

FEATURES_AT_SCORING_TIME = f"""
WITH flagged AS MATERIALIZED ({_FLAGGED_TXNS})
SELECT call_id, calls.customer_id, called_at, {sql.CASH_FLOW}, {_ANY_FLAGS}
FROM {sql.CALLS} calls
LEFT JOIN flagged ON flagged.customer_id = calls.customer_id AND txn_timestamp < called_at
WHERE route = '/predict' AND calls.customer_id IS NOT NULL
GROUP BY call_id, calls.customer_id, called_at
"""
