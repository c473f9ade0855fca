"""Reports for selecting and validating the keywords used by the text features."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.text import clean_spaced, contains_any, normalize_text, words
from tallyrisk.operators.features import filter_rows_with_customer
from tallyrisk.operators.flags import (
    MODEL_FLAG_TO_FEATURE,
    SUBSTRING_FLAGS,
    WHOLE_WORD_FLAGS,
    KeywordFlags,
)
from tallyrisk.operators.labels import get_known_outcomes, outcome_aggregates
from tallyrisk.operators.rows import with_pushdown_barrier, union_all
from tallyrisk.operators.skew import join_lookup
from tallyrisk.schemas import CUSTOMER_ID, LABEL

_SKETCH_MERGE_GROUPS = 64


def compare_flag_variants(ledger: DataFrame) -> DataFrame:
    """Count the rows and customers flagged by substring and by whole-word matching for each keyword."""
    flagged_df = WHOLE_WORD_FLAGS.mark(
        SUBSTRING_FLAGS.mark(filter_rows_with_customer(ledger))
    )
    flag_names = SUBSTRING_FLAGS.names + WHOLE_WORD_FLAGS.names
    match_counts = flagged_df.groupBy(CUSTOMER_ID).agg(
        *(F.sum(name).alias(name) for name in flag_names)
    )
    comparisons = []
    for word_flag, substring_flag in MODEL_FLAG_TO_FEATURE.items():
        substring_count = F.col(substring_flag)
        word_count = F.col(word_flag)
        comparisons.append(
            F.struct(
                F.lit(word_flag.removeprefix("kw_")).alias("keyword"),
                F.zeroifnull(F.sum(substring_count)).alias("substring_rows"),
                F.zeroifnull(F.sum(word_count)).alias("word_rows"),
                F.count_if(substring_count > 0).alias("substring_customers"),
                F.count_if(word_count > 0).alias("word_customers"),
                F.count_if((substring_count > 0) != (word_count > 0)).alias(
                    "differing_customers"
                ),
            )
        )
    return match_counts.agg(F.array(*comparisons).alias("comparisons")).select(
        F.inline("comparisons")
    )


def find_trigger_words(
    ledger: DataFrame, flags: KeywordFlags = SUBSTRING_FLAGS
) -> DataFrame:
    """Return the words that trigger each substring flag, with the number of customers flagged by that word alone."""
    word = F.col("word")
    triggered_flags = F.array(
        *(
            F.when(contains_any(word, terms), name)
            for name, terms in flags.keywords.items()
        )
    )
    keywords = [term for terms in flags.keywords.values() for term in terms]
    descriptions = filter_rows_with_customer(ledger).select(
        CUSTOMER_ID, normalize_text(F.col("description")).alias("text")
    )
    word_counts = (
        with_pushdown_barrier(descriptions, "text")
        .filter(contains_any(F.col("text"), keywords))
        .select(
            CUSTOMER_ID, F.explode(F.array_distinct(words(F.col("text")))).alias("word")
        )
        .filter(contains_any(word, keywords))
        .withColumn("flag_name", F.explode(triggered_flags))
        .filter(F.col("flag_name").isNotNull())
        .groupBy("flag_name", "word", CUSTOMER_ID)
        .agg(F.count("*").alias("n_rows"))
    )
    # A word is the sole trigger when it accounts for all of a customer's matches for the flag.
    sole_triggers = (
        word_counts.groupBy("flag_name", CUSTOMER_ID)
        .agg(
            F.min(word).alias("word"),
            (F.max("n_rows") == F.sum("n_rows")).alias("is_sole"),
        )
        .filter("is_sole")
    )
    return (
        union_all([word_counts, sole_triggers])
        .groupBy("flag_name", "word")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("n_rows").alias("customers"),
            F.count("is_sole").alias("sole_customers"),
        )
    )


def count_outcomes_by_word(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute ``outcome_aggregates`` per word over the customers in ``outcomes`` who use it at least once."""
    labelled_df = join_lookup(
        ledger.select(CUSTOMER_ID, "description"), outcomes, CUSTOMER_ID
    )
    customer_words = labelled_df.select(
        CUSTOMER_ID, LABEL, F.explode(words(F.col("description"))).alias("word")
    )
    return customer_words.distinct().groupBy("word").agg(*outcome_aggregates())


def word_default_rates(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the default rate among labelled customers who use each word, and its lift over the overall rate."""
    outcomes = get_known_outcomes(labels)
    overall_rate = (
        outcomes.join(ledger.select(CUSTOMER_ID).distinct(), CUSTOMER_ID)
        .agg(F.avg(LABEL))
        .scalar()
    )
    return count_outcomes_by_word(ledger, outcomes).withColumn(
        "lift", F.try_divide(F.col("default_rate"), overall_rate)
    )


def find_frequent_descriptions(
    ledger: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the cleaned descriptions that make up at least ``min_support`` of all non-empty descriptions.

    Runs in a single pass and shuffles only frequent-items sketches. The count error is less than
    ``tolerance`` of all rows, and no description with support below ``min_support - tolerance`` is returned.
    """
    # A sketch that tracks m items has a count error of at most 3.5 / m of all rows.
    max_items_tracked = math.ceil(8 / tolerance)
    cutoff = min_support - tolerance / 2
    descriptions = ledger.select(
        F.nullif(clean_spaced(F.col("description")), F.lit("")).alias("text"),
        (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger"),
    )
    # Merge in two stages so that no single task receives a sketch from every input split.
    partial_sketches = descriptions.groupBy("merger").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("text"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.count("text").alias("total_rows"),
    )
    # Spark fails when combining zero sketches. A constant grouping key makes empty partitions skip the combine.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    # Empty descriptions are mapped to null, which may occupy one of the top-k slots.
    top_items = F.call_function(
        "approx_top_k_estimate",
        F.col("sketch"),
        F.lit(int(1 / (min_support - tolerance)) + 2),
    )
    return (
        merged_sketch.select(
            F.inline(top_items).alias("clean_text", "n_rows"), "total_rows"
        )
        .filter(F.col("clean_text").isNotNull())
        .filter(F.col("n_rows") >= F.col("total_rows") * cutoff)
    )
