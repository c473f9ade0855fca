"""DuckDB reference queries for each stream's output after all input is processed."""

from tallyrisk.plans import shared_sql as sql

SCORE_STREAM = f"""
SELECT request_id, delivered.received_at, customer_id, {sql.KEYED_RESPONSE_COLUMNS}
FROM scoring_requests delivered JOIN {sql.score_records(sql.VALID_REQUESTS)} USING (request_id) WHERE valid_keyed
"""

STREAM_INGEST_LEDGER_CSV = f"""
SELECT file_name, count(*) FILTER (way = 'skipped') AS skipped_lines,
    count(*) FILTER (way = 'quarantined') AS quarantined_lines, count(*) FILTER (way = 'accepted') AS accepted_lines,
    count(*) FILTER (way = 'accepted' AND txn_timestamp IS NULL) AS null_timestamps,
    count(*) FILTER (way = 'accepted' AND value IS NULL) AS null_amounts,
    coalesce(sum(value) FILTER (way = 'accepted'), 0)::DOUBLE AS net_amount
FROM {sql.LEDGER_LINES} GROUP BY file_name
"""

STREAM_DEDUPE_TRANSACTIONS = (
    f"SELECT DISTINCT {sql.SOURCE_COLUMNS} FROM bank_transactions"
)

STREAM_OUTLIER_ALERTS = f"""
SELECT line_id, transaction_id, customer_id, side, value::DOUBLE AS amount_value, bound
FROM {sql.select_outliers(sql.DELIVERED_LEDGER)}
"""

STREAM_CUSTOMER_FEATURES = f"SELECT * FROM {sql.aggregate_features(sql.LEDGER)}"

STREAM_ROLLING_FEATURES = f"""
SELECT customer_id, period_start, {sql.CASH_FLOW}
FROM (SELECT *, date_trunc('week', txn_timestamp)::DATE - unnest([0, 7, 14, 21]) AS period_start
      FROM {sql.LEDGER} WHERE customer_id IS NOT NULL AND txn_timestamp IS NOT NULL)
GROUP BY customer_id, period_start
"""

STREAM_RESCORE_CUSTOMERS = f"""
SELECT customer_id, txn_count, {sql.KEYED_RESPONSE_COLUMNS} FROM {sql.score_records(sql.CUSTOMER_INPUTS)} WHERE avg_amount IS NOT NULL
"""

STREAM_SERVICE_HEALTH = f"""
SELECT replica_name, date_trunc('hour', called_at) AS hour_start, count(*) FILTER (route = '/health') AS health_checks,
    count(*) FILTER (route = '/predict') AS calls,
    count(*) FILTER (route = '/predict' AND status_code >= 500) AS failed,
    count(*) FILTER (route = '/predict' AND latency_ms >= 100) AS slow_calls,
    avg(latency_ms) FILTER (route = '/predict' AND latency_ms >= 0) AS mean_latency_ms
FROM {sql.CALLS} GROUP BY replica_name, hour_start
"""

STREAM_PREDICTION_OUTCOMES = f"""
SELECT customer_id, call_id, called_at, model_name, prediction, defaulted_within_90d,
    CASE WHEN defaulted_within_90d IN (0, 1) THEN prediction = defaulted_within_90d END AS correct
FROM {sql.CALLS} LEFT JOIN {sql.FIRST_LABELS} USING (customer_id)
WHERE customer_id IS NOT NULL AND prediction IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY called_at DESC, call_id DESC) = 1
"""
