"""Individual steps of the audit, training set and scoring pipelines, for tracing how a value is derived.

The jobs combine these steps into as few passes as possible. Here each step runs in isolation, so Spark
reads and computes only what that step needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.functions.ids import id_number
from tallyrisk.functions.probabilities import rounded_probability
from tallyrisk.functions.text import clean_deleted, clean_spaced
from tallyrisk.models.estimators import load_estimator
from tallyrisk.models.logistic import load_current_model
from tallyrisk.models.scoring import is_scorable, with_keyed_answer, with_unkeyed_answer
from tallyrisk.operators import amounts, features, quality, requests
from tallyrisk.operators.duplicates import count_duplicates
from tallyrisk.operators.flags import SUBSTRING_FLAGS, WHOLE_WORD_FLAGS
from tallyrisk.operators.id_sequences import IdSequence, find_missing_ranges
from tallyrisk.operators.rows import get_first_per_key, union_all
from tallyrisk.operators.training_sets import (
    concat_customer_descriptions,
    join_all_labels,
)
from tallyrisk.plans.data_folder import (
    LABELS,
    LEDGER,
    MODELS,
    REQUESTS,
    load_audited_tables,
    load_training_set,
)
from tallyrisk.runtime import new_scratch_path
from tallyrisk.schemas import CUSTOMER_ID, MODEL_INPUTS, ROW_ORDER
from tallyrisk.sources.writers import write_csv, write_json


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    profile_df = quality.profile_tables(load_audited_tables(spark, data_dir))
    return profile_df.filter(F.col("null_rows") > 0).select(
        "table_name", "column_name", "null_rows"
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate keys in each table, excluding first occurrences."""
    return union_all(
        count_duplicates(table.rows, table.key).select(
            F.lit(table.name).alias("table_name"),
            F.lit(table.key).alias("key_column"),
            "*",
        )
        for table in load_audited_tables(spark, data_dir)
    )


def extract_numeric_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numeric part of each row's transaction and customer IDs, or null if there is none."""
    id_cols = (
        id_number(F.col(name), prefix).alias(f"{name}_number")
        for name, prefix in quality.ID_PREFIXES.items()
    )
    return LEDGER.read(spark, data_dir).select(ROW_ORDER, *id_cols)


def missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the transaction ID sequence as ranges."""
    ledger, _ = load_audited_tables(spark, data_dir)
    sequence = IdSequence(
        ledger.name, ledger.rows, ledger.key, quality.ID_PREFIXES[ledger.key]
    )
    return find_missing_ranges([sequence]).select("gap_start", "gap_end", "gap_length")


def credit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unusually large credits, as stored."""
    return _find_outliers_for_side(LEDGER.read(spark, data_dir), "credit")


def debit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unusually large debits, as stored."""
    return _find_outliers_for_side(LEDGER.read(spark, data_dir), "debit")


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct amount string with its parsed value and row count."""
    amount_counts_df = (
        LEDGER.read(spark, data_dir).groupBy("amount").agg(F.count("*").alias("n_rows"))
    )
    return amounts.coerce_amounts(amount_counts_df).select(
        "amount", "amount_value", "n_rows"
    )


def split_by_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify rows as credit or debit by sign, keeping the source ``txn_type`` and dropping zero or null amounts."""
    nonzero_df = amounts.coerce_amounts(LEDGER.read(spark, data_dir)).filter(
        F.col("amount_value") != 0
    )
    return nonzero_df.select(ROW_ORDER, "side", "txn_type", "amount_value")


def txn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a non-null transaction ID per customer."""
    return _load_numeric_features(spark, data_dir).select(
        CUSTOMER_ID, "num_transactions"
    )


def avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean signed amount per customer."""
    return _load_numeric_features(spark, data_dir).select(
        CUSTOMER_ID, "avg_transaction_amount"
    )


def total_debit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the negative amounts per customer."""
    return _load_numeric_features(spark, data_dir).select(CUSTOMER_ID, "total_debit")


def total_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the positive amounts per customer."""
    return _load_numeric_features(spark, data_dir).select(CUSTOMER_ID, "total_credit")


def amount_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of each customer's amounts, or 0 if there are fewer than two."""
    return _load_numeric_features(spark, data_dir).select(CUSTOMER_ID, "std_dev_amount")


def balance_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net cash flow per customer."""
    return _load_numeric_features(spark, data_dir).select(CUSTOMER_ID, "balance_change")


def debit_credit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``abs(total_debit) / (total_credit + 1)`` per customer."""
    return _load_numeric_features(spark, data_dir).select(
        CUSTOMER_ID, "debit_credit_amount_ratio"
    )


def join_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the mean amount and amount volatility on customer ID."""
    return avg_amount(spark, data_dir).join(
        amount_volatility(spark, data_dir), CUSTOMER_ID
    )


def clean_text_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each distinct description by removing digits and punctuation."""
    return _load_distinct_descriptions(spark, data_dir).withColumn(
        "clean_text", clean_deleted(F.col("description"))
    )


def clean_text_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each distinct description by replacing digits and punctuation with spaces."""
    return _load_distinct_descriptions(spark, data_dir).withColumn(
        "clean_text", clean_spaced(F.col("description"))
    )


def keyword_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the substring keyword flags for each distinct description."""
    return SUBSTRING_FLAGS.mark(_load_distinct_descriptions(spark, data_dir))


def keyword_whole_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the whole-word keyword flags for each distinct description."""
    return WHOLE_WORD_FLAGS.mark(_load_distinct_descriptions(spark, data_dir))


def keyword_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and substring flag matched by any of their descriptions."""
    flags_df = features.text_features(LEDGER.read(spark, data_dir))
    return (
        flags_df.unpivot(CUSTOMER_ID, SUBSTRING_FLAGS.names, "flag_name", "is_set")
        .filter("is_set = 1")
        .drop("is_set")
    )


def concat_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each customer's cleaned descriptions in file order."""
    return concat_customer_descriptions(LEDGER.read(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer IDs in the ledger, including null."""
    return LEDGER.read(spark, data_dir).select(CUSTOMER_ID).distinct()


def align_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the distinct customer IDs with their substring flags. A null ID gets null flags."""
    return distinct_keys(spark, data_dir).join(
        features.text_features(LEDGER.read(spark, data_dir)), CUSTOMER_ID, "left"
    )


def join_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's numeric and text features in a single aggregation."""
    return features.customer_features(LEDGER.read(spark, data_dir))


def join_labels_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join features with every matching label row, dropping unlabelled customers."""
    return join_all_labels(
        join_feature_sets(spark, data_dir), LABELS.read(spark, data_dir), "inner"
    )


def join_labels_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join features with every matching label row. Unlabelled customers get one row with a null label."""
    return join_all_labels(
        join_feature_sets(spark, data_dir), LABELS.read(spark, data_dir), "left"
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate labels by customer ID, keeping the first row in file order."""
    return get_first_per_key(LABELS.read(spark, data_dir), [CUSTOMER_ID], [ROW_ORDER])


def order_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the training set by customer ID, the order in which it is written."""
    return load_training_set(spark, data_dir).orderBy(CUSTOMER_ID)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the training set."""
    return order_by_customer(spark, data_dir).limit(amounts.PREVIEW_ROWS)


def write_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set to CSV and return the written rows, skipping the audit and plot data."""
    return write_csv(order_by_customer(spark, data_dir), new_scratch_path(spark))


def to_scoring_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer's features to the column names the model expects."""
    return features.scoring_records(join_feature_sets(spark, data_dir))


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine-element feature vector for each scorable customer, in model input order."""
    return _load_scorable_records(spark, data_dir).select(
        CUSTOMER_ID, F.array(*MODEL_INPUTS).alias("features")
    )


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed fields of each deduplicated request, with invalid fields set to null."""
    validated_df = requests.validate_payloads(
        requests.deduplicate_requests(REQUESTS.read(spark, data_dir))
    )
    return validated_df.select("request_id", *requests.EXPECTED_FIELDS)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's unrounded probability and predicted class, using the generic model loader."""
    scored_df = load_estimator(spark, MODELS.path(data_dir))(
        _load_scorable_records(spark, data_dir)
    )
    return scored_df.select(CUSTOMER_ID, "probability", "prediction")


def score_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of default."""
    return predict_threshold(spark, data_dir).drop("prediction")


def round_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability before and after rounding."""
    return score_probability(spark, data_dir).withColumn(
        "rounded", rounded_probability(F.col("probability"))
    )


def predict_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer as the unkeyed service does: unrounded probability and class at a 0.5 threshold."""
    scored_df = with_unkeyed_answer(
        _load_scorable_records(spark, data_dir),
        load_current_model(spark, MODELS.path(data_dir)),
    )
    return scored_df.select(CUSTOMER_ID, "probability", "prediction")


def predict_model_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer as the keyed service does: rounded probability and the model's predicted class."""
    scored_df = with_keyed_answer(
        _load_scorable_records(spark, data_dir),
        load_current_model(spark, MODELS.path(data_dir)),
    )
    return scored_df.select(CUSTOMER_ID, "probability", "prediction")


def write_predictions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyed predictions to JSON and return the written rows."""
    return write_json(predict_model_class(spark, data_dir), new_scratch_path(spark))


def _load_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.numeric_features(LEDGER.read(spark, data_dir))


def _load_distinct_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return LEDGER.read(spark, data_dir).select("description").distinct()


def _load_scorable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_scoring_record(spark, data_dir).filter(is_scorable())


def _find_outliers_for_side(ledger: DataFrame, side: str) -> DataFrame:
    return (
        amounts.find_outliers(ledger)
        .filter(F.col("side") == side)
        .select(ledger.columns)
    )
