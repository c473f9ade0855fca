"""DuckDB definitions of the training sets."""

from tallyrisk.plans import shared_sql as sql

TRAINING_SET = f"SELECT * FROM {sql.TRAINING}"

TRAINING_SET_FROM_CSV = f"""
SELECT * FROM {sql.aggregate_features(sql.DELIVERED_LEDGER)}
JOIN (SELECT customer_id, defaulted_within_90d FROM {sql.DELIVERED_LABELS}
      QUALIFY line_id = min(line_id) OVER (PARTITION BY customer_id)) USING (customer_id)
"""

TRAINING_SET_BASIC = f"""
SELECT customers.*, {sql.whole_word_flags('all_desc')}, defaulted_within_90d
FROM (SELECT customer_id, {sql.CASH_FLOW}, string_agg({sql.normalize_text('description')}, ' ' ORDER BY row_ord) AS all_desc
      FROM {sql.LEDGER} WHERE customer_id IS NOT NULL GROUP BY customer_id) customers
LEFT JOIN default_labels USING (customer_id)
"""

TRAINING_SET_CLEANSED = f"""
WITH records AS (SELECT {sql.SOURCE_COLUMNS}, value, count(*) AS copies FROM {sql.LEDGER} GROUP BY ALL)
SELECT features.*, defaulted_within_90d, removed_rows
FROM {sql.aggregate_features('records')} features
JOIN {sql.CONSISTENT_LABELS} USING (customer_id)
JOIN (SELECT customer_id, sum(copies - 1)::BIGINT AS removed_rows FROM records GROUP BY ALL) USING (customer_id)
"""

EXPORT_SCORING_RECORDS = f"SELECT * FROM {sql.SCORING_RECORDS}"
