"""Build packed training sequences from raw documents: filter, clean, deduplicate, decontaminate, pack.

Run it as ``python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``, or through ``spark-submit``. The data directory
contains ``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input columns,
including extra ones, and all stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.llm import corpus
from tallyrisk.llm.boilerplate import remove_boilerplate
from tallyrisk.llm.decontamination import drop_contaminated
from tallyrisk.llm.packing import assemble_sequences, pack_chunks
from tallyrisk.llm.quality import drop_low_quality
from tallyrisk.llm.simhash import drop_near_duplicates
from tallyrisk.runtime import materialize_to_parquet
from tallyrisk.session import build_session
from tallyrisk.sources.filesystem import join_path
from tallyrisk.sources.writers import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike the trusted set. Null and empty texts count as short."""
    return drop_low_quality(docs, corpus.fit_quality_model(spark, docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute ``n_chars`` where the text changed.

    No rows are dropped. Rows with a null text or source are unchanged.
    """
    cleaned = remove_boilerplate(
        docs.select("source", "text", F.struct("*").alias("row"))
    )
    n_chars = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(updated_row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash group. Duplicate rows share a group, as do all texts without words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null and empty texts are kept."""
    return drop_contaminated(docs, corpus.read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row's text, with its token ``ids`` and position in a sequence.

    A null or empty text yields only the end-of-document token.
    """
    packed = pack_chunks(corpus.build_training_chunks(docs), corpus.SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = corpus.DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Build training sequences from a data directory and write them to ``sequences`` in the output directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data")
    parser.add_argument("output")
    args = parser.parse_args()
    write_table(
        assemble_sequences(run(build_session(), args.data)),
        join_path(args.output, "sequences"),
    )


if __name__ == "__main__":
    main()
