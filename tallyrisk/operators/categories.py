"""Keyword-based spend categorization and recurring payment detection."""

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.amounts import (
    mean_pounds,
    amount_side,
    sum_credits,
    sum_debits,
    sum_pence,
    to_pounds,
)
from tallyrisk.functions.text import clean_spaced, contains_any, padded
from tallyrisk.functions.timestamps import month_start
from tallyrisk.operators.amounts import with_pence
from tallyrisk.operators.features import filter_rows_with_customer
from tallyrisk.operators.history import drop_null_timestamps
from tallyrisk.operators.rows import with_pushdown_barrier, union_all
from tallyrisk.operators.skew import split_for_broadcast, join_lookup
from tallyrisk.runtime import checkpoint
from tallyrisk.schemas import CUSTOMER_ID

# Maximum number of rules evaluated inline on each row. Larger rule sets use an equivalent prefix join.
RULES_TESTED_DIRECTLY = 400

_PREFIX_LENGTH = 3


def with_categories(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the distinct ``categories`` whose rules match ``clean_text``. Runtime is linear in the text length."""
    keyword = clean_spaced(F.col("keyword"))
    pattern = F.when(F.col("whole_word"), padded(keyword)).otherwise(keyword)
    patterns_df = rules.filter(keyword != "").select(
        "category", pattern.alias("needle")
    )
    pattern_rows = patterns_df.take(RULES_TESTED_DIRECTLY + 1)
    if len(pattern_rows) > RULES_TESTED_DIRECTLY:
        return _with_categories_by_prefix_join(df, patterns_df)

    by_category = defaultdict(set)
    for category, term in pattern_rows:
        by_category[category].add(term)
    text = F.col("haystack")
    matches = (
        F.when(contains_any(text, sorted(terms)), F.lit(category))
        for category, terms in by_category.items()
    )
    categories = F.array_compact(F.array(*matches).cast("array<string>"))
    padded_df = df.withColumn("haystack", padded(F.col("clean_text")))
    return padded_df.withColumn("categories", categories).drop("haystack")


def category_spend(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate row counts, debits and credits by customer and category. A row counts once per matching category."""
    pence = F.col("pence")
    cleaned_df = filter_rows_with_customer(ledger).withColumn(
        "clean_text", clean_spaced(F.col("description"))
    )
    categorized_df = with_pushdown_barrier(
        with_categories(cleaned_df, rules), "categories"
    )
    return (
        with_pence(categorized_df)
        .withColumn("category", F.explode("categories"))
        .groupBy(CUSTOMER_ID, "category")
        .agg(
            F.count("*").alias("n_rows"),
            to_pounds(sum_debits(pence)).alias("total_debit"),
            to_pounds(sum_credits(pence)).alias("total_credit"),
        )
    )


def top_unmatched_spend(
    ledger: DataFrame, rules: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` cleaned descriptions by spend that match no rule, breaking ties alphabetically."""
    pence = F.col("pence")
    spend_df = (
        with_pence(ledger)
        .filter(pence < 0)
        .groupBy(clean_spaced(F.col("description")).alias("clean_text"), CUSTOMER_ID)
        .agg(F.count("*").alias("n_rows"), sum_debits(pence).alias("debit"))
        .groupBy("clean_text")
        .agg(
            F.sum("debit").alias("debit"),
            F.sum("n_rows").alias("n_rows"),
            F.count(CUSTOMER_ID).alias("customers"),
        )
    )
    unmatched_df = with_pushdown_barrier(
        with_categories(spend_df, rules), "categories"
    ).filter(F.size("categories") == 0)
    sort_cols = ["debit", "clean_text"]
    return (
        unmatched_df.orderBy(sort_cols)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(sort_cols)).alias("spend_rank"),
            "clean_text",
            to_pounds(F.col("debit")).alias("total_debit"),
            "n_rows",
            "customers",
        )
    )


def recurring_payments(
    ledger: DataFrame, min_months: int = 3, tolerance_pct: int = 10
) -> DataFrame:
    """Detect recurring income and expenses, such as wages and rent, without keyword rules.

    A customer's credits or debits with the same cleaned description are recurring if they span at least
    ``min_months`` calendar months with no gaps and the largest monthly total is within ``tolerance_pct``
    percent of the smallest.
    """
    pence = F.col("pence")
    month = F.col("month")
    abs_total = F.abs("month_pence")
    monthly_df = (
        with_pence(filter_rows_with_customer(drop_null_timestamps(ledger)))
        .filter(pence != 0)
        .groupBy(
            CUSTOMER_ID,
            clean_spaced(F.col("description")).alias("clean_text"),
            amount_side(pence).alias("side"),
            month_start(F.col("txn_timestamp")).alias("month"),
        )
        .agg(sum_pence(pence).alias("month_pence"))
    )
    n_months = F.count("*")
    is_consecutive = n_months == F.months_between(F.max(month), F.min(month)) + 1
    is_within_tolerance = 100 * F.max(abs_total) <= (100 + tolerance_pct) * F.min(
        abs_total
    )
    return (
        monthly_df.groupBy(CUSTOMER_ID, "clean_text", "side")
        .agg(
            F.min(month).alias("first_month"),
            n_months.alias("months"),
            mean_pounds(F.sum("month_pence"), n_months).alias("monthly_amount"),
            ((n_months >= min_months) & is_consecutive & is_within_tolerance).alias(
                "recurs"
            ),
        )
        .filter("recurs")
        .drop("recurs")
    )


def _with_categories_by_prefix_join(df: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join each position in each distinct text to the rules by prefix, then check those candidates for a full match.

    Rules are broadcast to avoid shuffling the exploded positions, and matches hold a hash instead of the full text.
    Cleaned text is ASCII, and is sliced as binary because substring cost on strings is linear in the offset.
    """
    patterns = patterns.withColumn("needle", F.col("needle").cast("binary"))
    prefix_length = patterns.agg(
        F.least(F.min(F.length("needle")), F.lit(_PREFIX_LENGTH))
    ).first()[0]
    hashed_df = df.withColumn("digest", F.sha2("clean_text", 256))
    text, start = F.col("haystack"), F.col("start")
    distinct_df = hashed_df.select(
        "digest", padded(F.col("clean_text")).cast("binary").alias("haystack")
    ).distinct()
    positions_df = distinct_df.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.length(text)))
    )
    prefix_match = F.substring(text, start, prefix_length) == F.substring(
        "needle", 1, prefix_length
    )
    full_match = F.startswith(
        F.substring(text, start, F.length("needle")), F.col("needle")
    )
    matches_df = union_all(
        checkpoint(
            positions_df.join(chunk_df, prefix_match & full_match)
            .select("digest", "category")
            .distinct()
        )
        for chunk_df in split_for_broadcast(patterns)
    )
    categories_df = matches_df.groupBy("digest").agg(
        F.collect_set("category").alias("categories")
    )
    joined_df = join_lookup(hashed_df, categories_df, "digest", "left")
    return joined_df.withColumn("categories", F.coalesce("categories", F.array())).drop(
        "digest"
    )
