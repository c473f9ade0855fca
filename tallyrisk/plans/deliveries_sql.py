"""DuckDB reference queries for the output of the ingestion, cleansing, merge and retention jobs."""

from tallyrisk.plans import shared_sql as sql

_TYPED_COLUMNS = "transaction_id, customer_id, txn_timestamp, value::DOUBLE AS amount, txn_type, description"

_MERGED_LEDGER = f"""(
WITH stored AS (SELECT * FROM {sql.LEDGER} WHERE transaction_id IS NOT NULL
                QUALIFY row_ord = min(row_ord) OVER (PARTITION BY transaction_id)),
delivered AS (SELECT * FROM {sql.DELIVERED_LEDGER} WHERE transaction_id IS NOT NULL
              QUALIFY line_id = max(line_id) OVER (PARTITION BY transaction_id))
SELECT {sql.SOURCE_COLUMNS}, value, 'kept' AS origin FROM stored ANTI JOIN delivered USING (transaction_id)
UNION ALL SELECT {sql.SOURCE_COLUMNS}, value, 'inserted' FROM delivered ANTI JOIN stored USING (transaction_id)
UNION ALL SELECT {sql.SOURCE_COLUMNS}, value, 'replaced' FROM delivered SEMI JOIN stored USING (transaction_id)
)"""

INGEST_LEDGER_CSV = f"SELECT line_id, {_TYPED_COLUMNS} FROM {sql.DELIVERED_LEDGER}"

INGEST_LABELS_CSV = f"SELECT * FROM {sql.DELIVERED_LABELS}"

DEDUPE_LEDGER = f"""
SELECT min(row_ord) AS row_ord, {sql.SOURCE_COLUMNS}, count(*) AS copies FROM bank_transactions GROUP BY ALL
"""

CLEANSE_LABELS = f"SELECT * FROM {sql.CONSISTENT_LABELS}"

UPSERT_LEDGER_DELIVERIES = f"SELECT {_TYPED_COLUMNS}, origin FROM {_MERGED_LEDGER}"

REFRESH_FEATURE_STORE = f"SELECT * FROM {sql.aggregate_features(_MERGED_LEDGER)}"

MERGE_LABEL_DELIVERIES = f"""
WITH candidates AS (
    SELECT customer_id, defaulted_within_90d, 'stored' AS origin, row_ord AS place FROM default_labels
    UNION ALL SELECT customer_id, defaulted_within_90d, 'delivered', line_id FROM {sql.DELIVERED_LABELS})
SELECT customer_id, defaulted_within_90d, origin,
    count(*) OVER (PARTITION BY customer_id) - count(*) OVER (PARTITION BY customer_id, defaulted_within_90d)
        AS contradictions
FROM candidates WHERE customer_id IS NOT NULL AND defaulted_within_90d IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY origin = 'delivered', place) = 1
"""

_TOTALS = ", ".join(
    f"""count(*) FILTER (part = '{status}') AS {status}_rows,
    coalesce(sum(value) FILTER (part = '{status}' AND value < 0), 0)::DOUBLE AS {status}_debit,
    coalesce(sum(value) FILTER (part = '{status}' AND value > 0), 0)::DOUBLE AS {status}_credit"""
    for status in ("kept", "archived")
)

RETAIN_RECENT_LEDGER = f"""
SELECT customer_id, kept_from, {_TOTALS}
FROM (SELECT *, CASE WHEN txn_timestamp < kept_from THEN 'archived' ELSE 'kept' END AS part
      FROM (SELECT *, (max(txn_timestamp) OVER ())::DATE - 89 AS kept_from FROM {sql.LEDGER}))
WHERE customer_id IS NOT NULL GROUP BY customer_id, kept_from
"""
