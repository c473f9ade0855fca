"""DuckDB reference queries for the amount reports."""

from tallyrisk.plans import shared_sql as sql

COERCE_AMOUNTS = f"SELECT row_ord, value::DOUBLE AS amount_value, {sql.SIDE} AS side FROM {sql.LEDGER}"

DESCRIBE_AMOUNT = f"""
SELECT count(x) AS n_amounts, {sql.MEAN} AS mean_amount, stddev_samp(x) AS std_amount, min(x) AS min_amount,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_amount
FROM (SELECT value, value::DOUBLE AS x FROM {sql.LEDGER})
"""

AMOUNT_OUTLIERS = f"""
SELECT row_ord, transaction_id, customer_id, side, value::DOUBLE AS amount_value, bound FROM {sql.OUTLIERS}
"""

OUTLIER_PREVIEW = f"""
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY row_ord))::INT AS example_no,
    count(*) OVER (PARTITION BY side) AS side_outliers, row_ord, {sql.SOURCE_COLUMNS}
FROM {sql.OUTLIERS} QUALIFY example_no <= 5
"""
