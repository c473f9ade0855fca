"""Reports on transaction descriptions: text cleaning, keywords and spending categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.functions.text import clean_deleted, clean_spaced
from tallyrisk.operators import categories, keywords, training_sets
from tallyrisk.plans.data_folder import KEYWORD_RULES, LABELS, LEDGER
from tallyrisk.schemas import ROW_ORDER


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every description with both methods used by the two training sets."""
    description = F.col("description")
    return LEDGER.read(spark, data_dir).select(
        ROW_ORDER,
        clean_deleted(description).alias("clean_deleted"),
        clean_spaced(description).alias("clean_spaced"),
    )


def flag_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the substring and whole-word keyword flags disagree."""
    return keywords.compare_flag_variants(LEDGER.read(spark, data_dir))


def keyword_trigger_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words that trigger each substring flag, exposing false positives such as "current" for "rent"."""
    return keywords.find_trigger_words(LEDGER.read(spark, data_dir))


def word_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate of customers whose descriptions contain each word, to find candidate keywords."""
    return keywords.word_default_rates(
        LEDGER.read(spark, data_dir), LABELS.read(spark, data_dir)
    )


def frequent_descriptions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned descriptions that occur in at least 0.5% of rows, with approximate counts."""
    return keywords.find_frequent_descriptions(LEDGER.read(spark, data_dir))


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum debits and credits per customer and keyword rule category."""
    return categories.category_spend(
        LEDGER.read(spark, data_dir), KEYWORD_RULES.read(spark, data_dir)
    )


def unmatched_spend_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 descriptions by spend that match no keyword rule."""
    return categories.top_unmatched_spend(
        LEDGER.read(spark, data_dir), KEYWORD_RULES.read(spark, data_dir)
    )


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's recurring monthly credits and debits with stable amounts."""
    return categories.recurring_payments(LEDGER.read(spark, data_dir))


def description_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each customer's descriptions in consecutive chunks to avoid unbounded string sizes."""
    return training_sets.description_parts(LEDGER.read(spark, data_dir))
