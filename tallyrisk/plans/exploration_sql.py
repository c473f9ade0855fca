"""DuckDB reference queries for the plot data and feature analysis."""

from tallyrisk.plans import shared_sql as sql

_MEANS = f"means AS (SELECT avg_transaction_amount AS x FROM {sql.TRAINING} WHERE x IS NOT NULL)"

_VARIABLES = f"""(
    FROM (SELECT customer_id, defaulted_within_90d AS label, COLUMNS(* EXCLUDE (customer_id))::DOUBLE
          FROM {sql.KNOWN_OUTCOMES})
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (customer_id, label)))))"""
_FEATURES = f"(SELECT * FROM {_VARIABLES} WHERE feature <> 'defaulted_within_90d')"

TXN_COUNT_HISTOGRAM = f"""
WITH spread AS (
    SELECT num_transactions AS x, min(num_transactions) OVER () AS least, max(num_transactions) OVER () AS most
    FROM {sql.TRAINING}),
binned AS (
    SELECT greatest(1, most) AS k, least - if(least = most, 0.5, 0) AS lo, greatest(most - least, 1) AS span,
        least(k, 1 + if(least = most, k // 2, (x - least) * k // span)) AS bin_no
    FROM spread)
SELECT bin_no, lo + span * (bin_no - 1) / k AS bin_low, lo + span * bin_no / k AS bin_high, count(*) AS customers
FROM binned GROUP BY ALL
"""

AVG_AMOUNT_HISTOGRAM = f"""
WITH {_MEANS},
span AS (SELECT if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi FROM means),
bins AS (
    SELECT bin_no, lo + (hi - lo) * (bin_no - 1) / 20 AS bin_low, lo + (hi - lo) * bin_no / 20 AS bin_high
    FROM (SELECT *, unnest(range(1, 21))::INT AS bin_no FROM span WHERE lo IS NOT NULL))
SELECT bin_no, bin_low, bin_high, count(x) AS customers
FROM bins LEFT JOIN means ON x >= bin_low AND (x < bin_high OR bin_no = 20) GROUP BY ALL
"""

AVG_AMOUNT_DENSITY = f"""
WITH {_MEANS},
grid AS (
    SELECT *, lo + (hi - lo) * (point_no - 1) / 199 AS grid_amount
    FROM (SELECT *, unnest(range(1, 201))::INT AS point_no
          FROM (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) * pow(n, -0.2) AS h FROM means)
          WHERE lo < hi)),
curve AS (
    SELECT *, (SELECT avg(exp(-0.5 * pow((grid_amount - x) / h, 2))) FROM means) / (h * sqrt(2 * pi())) AS height
    FROM grid)
SELECT point_no, grid_amount, if(height < 1e-100, 0, height) AS density,
    density * n * (hi - lo) / 20 AS scaled_density
FROM curve
"""

CREDIT_DEBIT_BY_LABEL = f"""
SELECT customer_id, total_debit, total_credit, defaulted_within_90d
FROM {sql.TRAINING} WHERE defaulted_within_90d IS NOT NULL
"""

CREDIT_DEBIT_GRID = f"""
SELECT 500 * floor(total_debit / 500)::BIGINT AS debit_low, 500 * floor(total_credit / 500)::BIGINT AS credit_low,
    count(*) AS customers, sum(defaulted_within_90d)::BIGINT AS defaults, avg(defaulted_within_90d) AS default_rate
FROM {sql.KNOWN_OUTCOMES} GROUP BY ALL
"""

FEATURE_SUMMARY_BY_LABEL = f"""
SELECT feature, label AS defaulted_within_90d, count(x) AS n_values, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, median(x) AS median_value, max(x) AS max_value
FROM {_FEATURES} GROUP BY feature, label
"""

FEATURE_CORRELATIONS = f"""
WITH variables AS {_VARIABLES},
names AS (SELECT column_name AS name FROM (DESCRIBE FROM {sql.TRAINING}) WHERE column_name <> 'customer_id'),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS customers,
        CASE WHEN count(DISTINCT a.x + 0 * b.x) > 1 AND count(DISTINCT b.x + 0 * a.x) > 1 THEN corr(a.x, b.x) END
            AS correlation
    FROM variables a JOIN variables b USING (customer_id) GROUP BY a.feature, b.feature)
SELECT feature_a, feature_b, coalesce(customers, 0) AS customers, correlation
FROM (SELECT a.name AS feature_a, b.name AS feature_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN pairs USING (feature_a, feature_b)
"""

DEFAULT_RATE_BY_DECILE = f"""
SELECT feature, decile, min(x) AS min_value, max(x) AS max_value, count(*) AS customers,
    sum(label)::BIGINT AS defaults, avg(label) AS default_rate
FROM (SELECT *, (1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY round(x, 6)) - 1)
                    // count(*) OVER (PARTITION BY feature))::INT AS decile
      FROM {_FEATURES} WHERE x IS NOT NULL)
GROUP BY feature, decile
"""
