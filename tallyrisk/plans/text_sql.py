"""DuckDB reference queries for the transaction description reports."""

from tallyrisk.plans import shared_sql as sql

_NORMALIZED_DESCRIPTION = sql.normalize_text("description")

_CLEANED = f"""
cleaned AS (SELECT *, {_NORMALIZED_DESCRIPTION} AS clean_text FROM {sql.LEDGER}),
matches AS (
    SELECT DISTINCT clean_text, category
    FROM (SELECT DISTINCT clean_text FROM cleaned)
    JOIN (SELECT category, whole_word, {sql.normalize_text('keyword')} AS needle FROM keyword_rules)
      ON needle <> '' AND contains(' ' || clean_text || ' ', if(whole_word, ' ' || needle || ' ', needle)))
"""

CLEAN_DESCRIPTIONS = f"""
SELECT row_ord, regexp_replace({sql.LETTERS}, '^[{sql.WHITE_SPACE}]+|[{sql.WHITE_SPACE}]+$', '', 'g') AS clean_deleted,
    {_NORMALIZED_DESCRIPTION} AS clean_spaced
FROM bank_transactions
"""

FLAG_VARIANT_COMPARISON = " UNION ALL ".join(
    rf"""SELECT '{keyword}' AS keyword, coalesce(sum(inside), 0)::BIGINT AS substring_rows,
        coalesce(sum(whole), 0)::BIGINT AS word_rows, count(*) FILTER (inside > 0) AS substring_customers,
        count(*) FILTER (whole > 0) AS word_customers,
        count(*) FILTER ((inside > 0) <> (whole > 0)) AS differing_customers
    FROM (SELECT count(*) FILTER (regexp_matches({sql.LETTERS}, '{pattern}')) AS inside,
            count(*) FILTER (regexp_matches({_NORMALIZED_DESCRIPTION}, '\b{keyword}\b')) AS whole
          FROM bank_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id)"""
    for keyword, pattern in sql.FLAG_PATTERNS.items()
)

_TRIGGERS = " UNION ALL ".join(
    f"SELECT 'has_{keyword}' AS flag_name, * FROM row_words WHERE regexp_matches(word, '{pattern}')"
    for keyword, pattern in sql.FLAG_PATTERNS.items()
)

KEYWORD_TRIGGER_WORDS = f"""
WITH row_words AS (
    SELECT DISTINCT row_ord, customer_id, unnest(regexp_split_to_array({sql.LETTERS}, '[{sql.WHITE_SPACE}]')) AS word
    FROM bank_transactions WHERE customer_id IS NOT NULL)
SELECT flag_name, word, count(*) AS n_rows, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (words = 1) AS sole_customers
FROM (SELECT *, count(DISTINCT word) OVER (PARTITION BY flag_name, customer_id) AS words FROM ({_TRIGGERS}))
GROUP BY flag_name, word
"""

WORD_DEFAULT_RATES = f"""
WITH population AS {sql.KNOWN_OUTCOMES}
SELECT word, count(*) AS customers, sum(defaulted_within_90d)::BIGINT AS defaults,
    avg(defaulted_within_90d) AS default_rate,
    default_rate / (SELECT nullif(avg(defaulted_within_90d), 0) FROM population) AS lift
FROM (SELECT DISTINCT customer_id, unnest(string_split({_NORMALIZED_DESCRIPTION}, ' ')) AS word FROM bank_transactions)
JOIN population USING (customer_id) WHERE word <> '' GROUP BY word
"""

CATEGORY_SPEND = f"""
WITH {_CLEANED}
SELECT customer_id, category, count(*) AS n_rows, {sql.DEBITS} AS total_debit, {sql.CREDITS} AS total_credit
FROM cleaned JOIN matches USING (clean_text) WHERE customer_id IS NOT NULL GROUP BY customer_id, category
"""

UNMATCHED_SPEND_TOP = f"""
WITH {_CLEANED}
SELECT (row_number() OVER (ORDER BY sum(value), clean_text))::INT AS spend_rank, clean_text,
    {sql.DEBITS} AS total_debit, count(*) AS n_rows, count(DISTINCT customer_id) AS customers
FROM cleaned ANTI JOIN matches USING (clean_text) WHERE value < 0 GROUP BY clean_text QUALIFY spend_rank <= 100
"""

RECURRING_PAYMENTS = f"""
SELECT customer_id, clean_text, side, min(month) AS first_month, count(*) AS months, avg(total) AS monthly_amount
FROM (SELECT customer_id, {_NORMALIZED_DESCRIPTION} AS clean_text, {sql.SIDE} AS side,
        date_trunc('month', txn_timestamp)::DATE AS month, sum(value) AS total
      FROM {sql.LEDGER} WHERE customer_id IS NOT NULL AND txn_timestamp IS NOT NULL AND value <> 0 GROUP BY ALL)
GROUP BY customer_id, clean_text, side
HAVING months >= 3 AND date_diff('month', min(month), max(month)) = months - 1
    AND max(abs(total)) <= 1.1 * min(abs(total))
"""

DESCRIPTION_PARTS = f"""
SELECT customer_id, min(row_ord) AS row_ord, string_agg(cleaned, ' ' ORDER BY row_ord) AS text
FROM (SELECT *, sum(length(cleaned) + 1) OVER (PARTITION BY customer_id ORDER BY row_ord) AS chars_so_far
      FROM (SELECT customer_id, row_ord, {_NORMALIZED_DESCRIPTION} AS cleaned FROM bank_transactions WHERE customer_id IS NOT NULL))
GROUP BY customer_id, (chars_so_far - length(cleaned) - 1) // 1048576
"""
