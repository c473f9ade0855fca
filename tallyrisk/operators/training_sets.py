"""Build training sets. Features and labels are aggregated by customer first; Spark picks the join strategy by size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import integer_divide
from tallyrisk.functions.text import clean_spaced
from tallyrisk.operators.duplicates import deduplicate_records
from tallyrisk.operators.features import (
    cash_flow_columns,
    customer_features,
    filter_rows_with_customer,
    aggregate_by_customer,
)
from tallyrisk.operators.flags import WHOLE_WORD_FLAGS
from tallyrisk.operators.labels import (
    get_consistent_labels,
    get_first_labels,
    has_valid_label,
)
from tallyrisk.operators.running import Running
from tallyrisk.operators.skew import find_hot_keys, count_rows_by_key, salted_join
from tallyrisk.runtime import checkpoint
from tallyrisk.schemas import CUSTOMER_ID, LABEL, MODEL_NUMERIC_INPUTS, ROW_ORDER

PART_CHARS = 2**20

_ROW_BLOCK_BITS = 20


def training_set(
    ledger: DataFrame, labels: DataFrame, label_order: str = ROW_ORDER
) -> DataFrame:
    """The twelve features and the earliest label of every customer found in both tables."""
    return customer_features(ledger).join(
        get_first_labels(labels, label_order), CUSTOMER_ID
    )


def cleansed_training_set(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Build ``training_set`` from deduplicated transactions, excluding customers with conflicting labels."""
    deduplicated = deduplicate_records(ledger).withColumn(
        "removed_rows", F.col("copies") - 1
    )
    features = customer_features(deduplicated, also_sum=["removed_rows"])
    labelled = features.join(get_consistent_labels(labels), CUSTOMER_ID)
    return labelled.select(
        *features.drop("removed_rows").columns, LABEL, "removed_rows"
    )


def basic_training_set(
    ledger: DataFrame, labels: DataFrame, with_text: bool = True
) -> DataFrame:
    """Left-join each customer's totals, concatenated descriptions and whole-word flags to all their label rows.

    Rows are sorted by customer. A single string value cannot exceed 2 GB; if a customer's text is
    larger, pass ``with_text=False`` and get the text from ``description_parts``.
    """
    flag_columns = WHOLE_WORD_FLAGS.names
    aggregates = aggregate_by_customer(
        ledger, WHOLE_WORD_FLAGS, extra=[F.count("*").alias("n_rows")]
    )
    features = checkpoint(
        aggregates.select(CUSTOMER_ID, *cash_flow_columns(), *flag_columns, "n_rows")
    )
    if with_text:
        features = features.join(
            concat_customer_descriptions(
                ledger, features.select(CUSTOMER_ID, "n_rows")
            ),
            CUSTOMER_ID,
        )
    text_columns = ["all_desc"] if with_text else []
    return join_all_labels(
        features.select(
            CUSTOMER_ID, *MODEL_NUMERIC_INPUTS, *text_columns, *flag_columns
        ),
        labels,
    )


def join_all_labels(
    features: DataFrame, labels: DataFrame, how: str = "left"
) -> DataFrame:
    """Join customer features to every matching label row, sorted by customer and then by label file order.

    A ``left`` join keeps unlabelled customers; an ``inner`` join drops them.
    """
    hot_keys = find_hot_keys(count_rows_by_key(labels, CUSTOMER_ID))
    is_hot_key = F.col(CUSTOMER_ID).isin(list(hot_keys))
    labelled = features.filter(~is_hot_key).join(
        labels.filter(~is_hot_key), CUSTOMER_ID, how
    )
    if hot_keys:
        labelled = labelled.unionByName(
            salted_join(
                labels.filter(is_hot_key),
                features.filter(is_hot_key),
                CUSTOMER_ID,
                hot_keys,
            )
        )
    return labelled.orderBy(CUSTOMER_ID, ROW_ORDER).select(*features.columns, LABEL)


def filter_trainable_rows(training_df: DataFrame) -> DataFrame:
    """Keep training rows with a label of 0 or 1 and at least one parseable amount."""
    return training_df.filter(
        has_valid_label() & F.col("avg_transaction_amount").isNotNull()
    )


def description_parts(ledger: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Concatenate each customer's cleaned descriptions in file order, in parts of about ``part_chars`` characters.

    Descriptions are bucketed by their start offset in the full text, so most customers have a single part.
    ``row_ord`` is the position of a part's first row. Joining the parts with spaces in that order gives ``all_desc``.
    """
    with_lengths = _get_cleaned_descriptions(ledger).withColumn(
        "chars", F.length("text") + 1
    )
    with_offsets = Running(sums={"chars_before": "chars"}).over_ranges(
        with_lengths, [CUSTOMER_ID], [ROW_ORDER]
    )
    return _concat_by_part(
        with_offsets, integer_divide(F.col("chars_before"), part_chars)
    )


def concat_customer_descriptions(
    ledger: DataFrame, row_counts: DataFrame | None = None
) -> DataFrame:
    """Concatenate each customer's cleaned descriptions into ``all_desc``, space-separated and in file order.

    To mitigate skew, a hot key's rows are sorted and concatenated in parts across many tasks, so the final
    task only merges the parts. Pass per-customer ``row_counts`` if they are already computed.
    """
    hot_keys = find_hot_keys(
        count_rows_by_key(ledger, CUSTOMER_ID) if row_counts is None else row_counts
    )
    descriptions = _get_cleaned_descriptions(ledger)
    if hot_keys:
        is_hot_key = F.col(CUSTOMER_ID).isin(list(hot_keys))
        hot_key_parts = _concat_by_part(
            descriptions.filter(is_hot_key), F.shiftright(ROW_ORDER, _ROW_BLOCK_BITS)
        )
        descriptions = descriptions.filter(~is_hot_key).unionByName(hot_key_parts)
    # Concatenation does not reduce data size, so partial aggregation before the shuffle would be wasted work.
    return (
        descriptions.repartition(CUSTOMER_ID)
        .groupBy(CUSTOMER_ID)
        .agg(_concat_in_file_order().alias("all_desc"))
    )


def _get_cleaned_descriptions(ledger: DataFrame) -> DataFrame:
    return filter_rows_with_customer(ledger).select(
        CUSTOMER_ID, ROW_ORDER, clean_spaced(F.col("description")).alias("text")
    )


def _concat_by_part(descriptions: DataFrame, part_id: Column) -> DataFrame:
    grouped = descriptions.groupBy(CUSTOMER_ID, part_id.alias("part"))
    return grouped.agg(
        F.min(ROW_ORDER).alias(ROW_ORDER), _concat_in_file_order().alias("text")
    ).drop("part")


def _concat_in_file_order() -> Column:
    return F.concat_ws(
        " ", F.sort_array(F.collect_list(F.struct(ROW_ORDER, "text")))["text"]
    )
