"""DuckDB reference queries for the production monitoring reports."""

from tallyrisk.plans import shared_sql as sql

_LABELLED_CALLS = f"""(SELECT * FROM {sql.CALLS} JOIN {sql.FIRST_LABELS} USING (customer_id)
    WHERE model_name IS NOT NULL AND defaulted_within_90d IN (0, 1))"""
_SCORED_CALLS = f"(SELECT * FROM {_LABELLED_CALLS} WHERE probability BETWEEN 0 AND 1)"
_BAND = "least(10, 1 + floor(10 * probability))::INT"


def _unpivot_inputs(relation: str, keep: str) -> str:
    return f"""SELECT {keep}, unnest({list(sql.INPUTS)}) AS feature,
        round(unnest([{', '.join(sql.INPUTS)}]), 6) AS x FROM {relation}"""


def _psi(current_bins: str, baseline_bins: str) -> str:
    def smoothed_share(bins: str) -> str:
        return f"((len([b FOR b IN {bins} IF b = band]) + 1) / (len({bins}) + 10))"

    actual = smoothed_share(current_bins)
    expected = smoothed_share(baseline_bins)
    return f"list_sum([({actual} - {expected}) * ln({actual} / {expected}) FOR band IN range(1, 11)])"


FEATURE_DRIFT = f"""
WITH baseline AS (SELECT * FROM ({_unpivot_inputs(sql.SCORING_RECORDS, 'customer_id')}) WHERE x IS NOT NULL),
incoming AS ({_unpivot_inputs(sql.VALID_REQUESTS, "date_trunc('week', received_at)::DATE AS week_start")}),
cuts AS (SELECT feature, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS cuts
         FROM (SELECT feature, list(x ORDER BY x) AS xs FROM baseline GROUP BY feature))
SELECT feature, week_start, len(bands) AS requests, {_psi('bands', 'baseline_bands')} AS psi
FROM (SELECT feature, week_start, list(1 + len([c FOR c IN cuts IF c < x])) AS bands
      FROM incoming JOIN cuts USING (feature) GROUP BY feature, week_start)
JOIN (SELECT feature, list(1 + len([c FOR c IN cuts IF c < x])) AS baseline_bands
      FROM baseline JOIN cuts USING (feature) GROUP BY feature) USING (feature)
"""

SCORE_DRIFT = f"""
SELECT model_name, week_start, calls, mean_probability, {_psi('bands', 'first_bands')} AS psi
FROM (SELECT *, first(bands) OVER (PARTITION BY model_name ORDER BY week_start) AS first_bands
      FROM (SELECT model_name, date_trunc('week', called_at)::DATE AS week_start, count(*) AS calls,
                avg(probability) AS mean_probability, list({_BAND}) AS bands
            FROM {sql.CALLS} WHERE model_name IS NOT NULL AND probability BETWEEN 0 AND 1
            GROUP BY model_name, week_start))
"""

SERVED_ANSWER_FAULTS = f"""
SELECT model_name, date_trunc('week', called_at)::DATE AS week_start, count(*) AS answers,
    count(*) FILTER (probability IS NULL OR probability NOT BETWEEN 0 AND 1) AS bad_probabilities,
    count(*) FILTER (prediction IS NULL OR prediction NOT IN (0, 1)) AS bad_predictions,
    count(*) FILTER (prediction = 1 AND probability >= 0 AND probability < 0.5
                     OR prediction = 0 AND probability > 0.5 AND probability <= 1) AS contradictions
FROM {sql.CALLS} WHERE model_name IS NOT NULL GROUP BY model_name, week_start
"""

PREDICTION_ACCURACY = f"""
SELECT model_name, date_trunc('week', called_at)::DATE AS week_start, {sql.confusion_aggregates('prediction')},
    (true_pos + true_neg) / count(*) AS accuracy, true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
    true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM {_LABELLED_CALLS} WHERE prediction IN (0, 1) GROUP BY model_name, week_start
"""

PREDICTION_RANKING_QUALITY = f"""
SELECT model_name, count(*) AS calls, sum(y)::BIGINT AS defaults,
    (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc,
    max(abs(bad_share - good_share)) AS ks, avg(pow(probability - y, 2)) AS brier
FROM (SELECT *, (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank,
        sum(y) OVER up_to / nullif(sum(y) OVER whole, 0) AS bad_share,
        sum(1 - y) OVER up_to / nullif(sum(1 - y) OVER whole, 0) AS good_share
      FROM (SELECT model_name, probability, defaulted_within_90d AS y FROM {_SCORED_CALLS})
      WINDOW whole AS (PARTITION BY model_name), up_to AS (PARTITION BY model_name ORDER BY probability))
GROUP BY model_name
"""

CALIBRATION_TABLE = f"""
SELECT model_name, {_BAND} AS band, count(*) AS calls, sum(defaulted_within_90d)::BIGINT AS defaults,
    avg(probability) AS mean_probability, avg(defaulted_within_90d) AS default_rate
FROM {_SCORED_CALLS} GROUP BY model_name, band
"""

THRESHOLD_SWEEP = f"""
SELECT model_name, threshold_pct, {sql.confusion_aggregates('probability >= threshold_pct::DOUBLE / 100')}
FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM {_SCORED_CALLS}) GROUP BY model_name, threshold_pct
"""

SERVICE_LATENCY_THROUGHPUT = f"""
SELECT date_trunc('hour', called_at) AS hour_start, count(*) AS calls, count(*) FILTER (status_code = 422) AS rejected,
    count(*) FILTER (status_code >= 500) AS failed, count(*) FILTER (known >= 100) AS slow_calls,
    quantile_cont(known, 0.5) AS p50_ms, quantile_cont(known, 0.95) AS p95_ms, quantile_cont(known, 0.99) AS p99_ms,
    max(known) AS max_ms
FROM (SELECT *, CASE WHEN latency_ms >= 0 THEN latency_ms END AS known FROM {sql.CALLS} WHERE route = '/predict')
GROUP BY hour_start
"""

SERVICE_OUTAGES = f"""
SELECT arg_min(call_id, place) AS first_call_id, replica_name, min(called_at) AS started_at,
    max(called_at) AS last_failed_at, last(next_at ORDER BY place) AS recovered_at, count(*) AS failed_calls
FROM (SELECT *, place - row_number() OVER (PARTITION BY replica_name ORDER BY place) AS run
      FROM (SELECT *, row_number() OVER in_order AS place, lead(called_at) OVER in_order AS next_at
            FROM {sql.CALLS} WHERE route = '/predict' AND status_code IS NOT NULL
            WINDOW in_order AS (PARTITION BY replica_name ORDER BY called_at, call_id))
      WHERE status_code >= 500)
GROUP BY replica_name, run
"""

SERVICE_CONCURRENCY = f"""
WITH timed AS (SELECT *, called_at + to_milliseconds(latency_ms) AS ended_at FROM {sql.CALLS} WHERE latency_ms >= 1)
SELECT replica_name, in_flight, count(*) AS calls, avg(latency_ms) AS mean_latency_ms,
    count(*) FILTER (latency_ms >= 100) AS slow_calls
FROM (SELECT one.call_id, one.replica_name, one.latency_ms, count(*) AS in_flight
      FROM timed one JOIN timed other ON other.replica_name = one.replica_name
        AND other.called_at <= one.called_at AND one.called_at < other.ended_at
      GROUP BY ALL)
GROUP BY replica_name, in_flight
"""
