"""Standard table definitions for a corpus directory, and settings shared by the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tallyrisk.llm.decontamination import Benchmark
from tallyrisk.llm.ngram_model import NgramRatio
from tallyrisk.llm.packing import tokenize_and_chunk
from tallyrisk.llm.tokens import Vocabulary
from tallyrisk.operators.skew import join_lookup
from tallyrisk.plans.data_folder import Table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def _table(name: str, **column_types) -> Table:
    return Table(
        name,
        StructType(
            [
                StructField(column, data_type())
                for column, data_type in column_types.items()
            ]
        ),
    )


DOCUMENTS = _table(
    "documents",
    doc_id=LongType,
    text=StringType,
    lang=StringType,
    source=StringType,
    n_chars=LongType,
)
LABELS = _table("labels", doc_id=LongType, quality=IntegerType, toxic=IntegerType)
PAGES = _table("pages", page_id=LongType, url=StringType, html=StringType)
BENCHMARK = _table("benchmark", item_id=LongType, text=StringType)
CONVERSATIONS = _table(
    "conversations", conv_id=LongType, turn=LongType, role=StringType, text=StringType
)


def read_benchmark(spark: SparkSession, data_dir: str) -> Benchmark:
    """Read the benchmark in ``data_dir`` with the default matching rule. IDs keep their stored data type."""
    return Benchmark(spark.read.parquet(BENCHMARK.path(data_dir)))


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep documents with at least one high-quality label and no low-quality or toxic labels."""
    is_trusted = (F.min("quality") == 1) & (F.zeroifnull(F.max("toxic")) == 0)
    trust_flags = labels.groupBy("doc_id").agg(is_trusted.alias("trusted"))
    return join_lookup(
        documents, trust_flags.filter("trusted").select("doc_id"), "doc_id", "left_semi"
    )


def fit_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> NgramRatio:
    """Fit an n-gram ratio model of trusted documents against all ``documents``, using the labels in ``data_dir``."""
    return NgramRatio.fit(
        filter_trusted_documents(documents, LABELS.read(spark, data_dir)), documents
    )


def build_training_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize and chunk documents with the default tokenizer and sequence length, adding an ``ids_crc32`` checksum."""
    chunks = tokenize_and_chunk(
        documents, Vocabulary.load(TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))
