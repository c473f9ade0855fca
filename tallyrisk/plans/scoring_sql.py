"""DuckDB reference queries for request validation and scoring."""

from tallyrisk.plans import shared_sql as sql

_EXPECTED_FIELDS = sorted(["customer_id", *sql.INPUTS])
_INVALID_FIELDS = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in _EXPECTED_FIELDS
)

VALIDATE_REQUESTS = f"""
SELECT request_id, valid_keyed, valid_unkeyed, [name FOR name IN [{_INVALID_FIELDS}] IF name IS NOT NULL] AS bad_fields
FROM {sql.PARSED_REQUESTS}
UNION ALL SELECT DISTINCT request_id, false, false, ['payload']
FROM scoring_requests ANTI JOIN {sql.JSON_OBJECTS} USING (request_id)
"""

FEATURE_VECTORS = f"SELECT request_id, [{', '.join(sql.INPUTS)}] AS features FROM {sql.VALID_REQUESTS}"

SCORE_REQUESTS_KEYED = f"""
SELECT request_id, customer_id, {sql.KEYED_RESPONSE_COLUMNS} FROM {sql.score_records(sql.VALID_REQUESTS)} WHERE valid_keyed
"""

SCORE_REQUESTS_UNKEYED = f"""
SELECT request_id, p AS probability, (p >= 0.5)::INT AS prediction FROM {sql.score_records(sql.VALID_REQUESTS)}
"""

SCORE_CUSTOMERS = f"""
SELECT customer_id, model_id, {sql.KEYED_RESPONSE_COLUMNS} FROM {sql.score_records(sql.CUSTOMER_INPUTS)} WHERE avg_amount IS NOT NULL
"""

_MISMATCHED_FIELDS = ", ".join(
    f"if(round(abs(s.{name} - l.{name}), 6) > 0.01, '{name}', NULL)"
    for name in sql.INPUTS
)

RECONCILE_REQUESTS = f"""
SELECT request_id, customer_id, l.p IS NOT NULL AS in_ledger,
    CASE WHEN l.p IS NOT NULL THEN [name FOR name IN [{_MISMATCHED_FIELDS}] IF name IS NOT NULL] END AS differing_inputs,
    {sql.rounded('s.p')} AS stated_probability, {sql.rounded('l.p')} AS ledger_probability,
    (s.z > 0) <> (l.z > 0) AS decision_differs
FROM (FROM {sql.score_records(sql.VALID_REQUESTS)} WHERE valid_keyed) AS s
LEFT JOIN (FROM {sql.score_records(sql.CUSTOMER_INPUTS)} WHERE avg_amount IS NOT NULL) AS l USING (customer_id)
"""

SCORE_REASONS = f"""
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY effect DESC, input DESC))::INT AS reason_no,
    input, effect AS added_log_odds
FROM (SELECT *, (x - avg(x) OVER (PARTITION BY input)) * weight AS effect
      FROM (SELECT customer_id, unnest({list(sql.INPUTS)}) AS input, unnest([{', '.join(sql.INPUTS)}]) AS x,
                unnest([{', '.join(f'w_{name}' for name in sql.INPUTS)}]) AS weight
            FROM {sql.score_records(sql.CUSTOMER_INPUTS)} WHERE avg_amount IS NOT NULL))
WHERE effect > 0 QUALIFY reason_no <= 3
"""

COMPARE_MODELS = f"""
SELECT model_id, count(p) AS requests, avg(p) AS mean_probability, count(*) FILTER (p >= 0.5) AS flagged,
    count(*) FILTER (p >= 0.5 AND current_p < 0.5) AS newly_flagged,
    count(*) FILTER (p < 0.5 AND current_p >= 0.5) AS newly_cleared, avg(abs(p - current_p)) AS mean_abs_change
FROM risk_models
LEFT JOIN (SELECT model_id, p, arg_max(p, model_id) OVER (PARTITION BY request_id) AS current_p
           FROM {sql.score_records(sql.VALID_REQUESTS, current_only=False)}) USING (model_id)
GROUP BY model_id
"""

_EXAMPLES = f"""(SELECT * FROM {sql.CUSTOMER_INPUTS} JOIN {sql.FIRST_LABELS} USING (customer_id)
    WHERE defaulted_within_90d IN (0, 1) AND avg_amount IS NOT NULL)"""

BACKTEST_SAVED_MODELS = f"""
SELECT model_id, {sql.confusion_aggregates('p >= 0.5')}, avg(((p >= 0.5)::INT = defaulted_within_90d)::INT) AS accuracy,
    avg(pow(p - defaulted_within_90d, 2)) AS brier
FROM risk_models LEFT JOIN {sql.score_records(_EXAMPLES, current_only=False)} USING (model_id) GROUP BY model_id
"""

REQUEST_SCHEMA_DRIFT = f"""
SELECT caller_name, field_name, coalesce(kind, 'absent') AS json_type,
    list_contains({_EXPECTED_FIELDS}, field_name) AS expected, count(*) AS requests,
    count(*) FILTER (NOT valid_keyed) AS rejected, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM {sql.REQUEST_FIELDS}
FULL JOIN (SELECT request_id, unnest({_EXPECTED_FIELDS}) AS field_name FROM {sql.JSON_OBJECTS}) USING (request_id, field_name)
JOIN {sql.PARSED_REQUESTS} USING (request_id)
GROUP BY ALL
"""

_HAS_INVALID_FLAG = " OR ".join(
    f"kw_{keyword} NOT IN (0, 1)" for keyword in sql.FLAG_PATTERNS
)

REQUEST_CONSISTENCY = f"""
SELECT caller_name, count(*) AS requests, count(*) FILTER (odd_count) AS bad_count,
    count(*) FILTER (odd_sign) AS bad_sign, count(*) FILTER (odd_flag) AS bad_flag,
    count(*) FILTER (odd_mean) AS bad_mean,
    count(*) FILTER (odd_count OR odd_sign OR odd_flag OR odd_mean) AS implausible
FROM (SELECT caller_name, txn_count < 1 OR txn_count <> floor(txn_count) AS odd_count,
        total_debit > 0 OR total_credit < 0 AS odd_sign, {_HAS_INVALID_FLAG} AS odd_flag,
        txn_count > 0 AND round(abs(avg_amount - (total_debit + total_credit) / txn_count), 6) > 0.01 AS odd_mean
      FROM {sql.VALID_REQUESTS})
GROUP BY caller_name
"""
