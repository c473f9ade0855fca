"""Queries that run each corpus operator on a full table in a data directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.llm.boilerplate import remove_boilerplate
from tallyrisk.llm.chat import ChatTemplate, format_conversations
from tallyrisk.llm.corpus import (
    DOCUMENTS,
    LABELS,
    PAGES,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
    read_benchmark,
    build_training_chunks,
    fit_quality_model,
)
from tallyrisk.llm.decontamination import find_contamination
from tallyrisk.llm.extraction import extract_main_text
from tallyrisk.llm.packing import pack_chunks
from tallyrisk.llm.quality import evaluate_quality
from tallyrisk.llm.repeats import RepeatSearchConfig, remove_repeats
from tallyrisk.llm.resampling import importance_resample
from tallyrisk.llm.simhash import find_near_duplicate_groups
from tallyrisk.llm.tokens import Vocabulary, count_tokens
from tallyrisk.llm.units import Words

TOKEN_LIMIT = 512
LONG_PASSAGES = RepeatSearchConfig(window=51, unit=Words)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return pack_chunks(
        build_training_chunks(DOCUMENTS.read(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, score against the trusted documents, and quality filter result."""
    documents = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return evaluate_quality(
        documents, fit_quality_model(spark, documents, data_dir)
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(PAGES.read(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts_df = count_tokens(
        DOCUMENTS.read(spark, data_dir), Vocabulary.load(TOKENIZER_FILE)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across documents from the same source."""
    return remove_boilerplate(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "source", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(DOCUMENTS.read(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weight and sampling result. The sampling rate is the fraction labeled high quality."""
    documents = DOCUMENTS.read(spark, data_dir)
    high_quality_fraction = (
        LABELS.read(spark, data_dir)
        .agg(F.coalesce(F.avg("quality"), F.lit(1.0)))
        .first()[0]
    )
    sample_size = round(high_quality_fraction * documents.count())
    return importance_resample(
        documents, fit_quality_model(spark, documents, data_dir), sample_size
    )


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remainder.

    A repeated passage of over 50 words is retained if it is shorter than 400 bytes. ``n_repeated_passage_bytes``
    counts the bytes in all repeated passages of over 50 words, whether or not they were removed.
    """
    return remove_repeats(DOCUMENTS.read(spark, data_dir), report=LONG_PASSAGES).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.col("n_reported").alias("n_repeated_passage_bytes"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    contamination_df = find_contamination(
        DOCUMENTS.read(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def compute_conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse the output, and hash the turns and the text included in the training loss.

    SHA-256 digests cannot be merged, so this is the only step that reassembles multi-part conversations.
    """
    formatted_df = format_conversations(turns, template).withColumn(
        "turns", template.parse(F.col("text"))
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    hash_inputs = {
        "turns_sha256": F.concat_ws("", lines),
        "loss_sha256": template.learned_text(F.col("segments")),
    }
    counts = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("loss_sha256"),
        "formatted_chars": F.length("text"),
    }
    is_single_part = F.col("n_parts") == 1
    validation_cols = ["valid", "complete", "first_bad_turn"]

    def hash_when(condition: Column) -> dict[str, Column]:
        return {
            name: F.when(condition, F.sha2(name, 256)).otherwise(F.col(name))
            for name in hash_inputs
        }

    return (
        formatted_df.withColumns(hash_inputs)
        .withColumns(counts | hash_when(is_single_part))
        .groupBy("conv_id", "n_parts", *validation_cols)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            *(_concat_in_part_order(name).alias(name) for name in hash_inputs)
        )
        .withColumns(hash_when(~is_single_part))
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
            *validation_cols
        )
    )


def _concat_in_part_order(text_col: str) -> Column:
    return F.concat_ws(
        "", F.sort_array(F.collect_list(F.struct("part", text_col)))[text_col]
    )
