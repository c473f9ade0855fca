"""Synthetic texts and tables for the corpus tests."""

import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.llm import corpus
from tests.support import make_df, write_parquet

TABLES = (
    corpus.DOCUMENTS,
    corpus.LABELS,
    corpus.PAGES,
    corpus.BENCHMARK,
    corpus.CONVERSATIONS,
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo é ñu".split()
# Names that the operators use for temporary columns, plus one that requires quoting.
_CLASHING_COLUMNS = "_key _verdict _hits _spans _banned _kept _salt _block _leading words row place rank one key a.b".split()
_CLASHING_COLUMNS += ["_word", "_bits", "_n_words"]


def generate_prose(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a a a a a a",
    "x\n\nx\n x\n\n \n \nx\r\n",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}space \x00 nul \x1f \x85 end ",
    "İSTANBUL ÉCOLE Straße \N{KELVIN SIGN} ΣΑΣ 日本語 の 文 😀😀 e\N{COMBINING ACUTE ACCENT}",
    "#*$%&|<> it's  we'll \n\n  12345 <|endoftext|>  <|endoftext|>x 'll ",
    generate_prose(80, 1),
    generate_prose(80, 1),
    generate_prose(20_000, 2),
]


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of texts, using each text's list index as ``doc_id``."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that test for name collisions, each with its own name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in _CLASHING_COLUMNS))


def assert_clashing_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in _CLASHING_COLUMNS)


def write_corpus(output_dir: Path, **rows_by_table) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for table in TABLES:
        write_parquet(
            Path(table.path(output_dir)),
            table.schema,
            rows_by_table.get(table.name, ()),
        )
    return str(output_dir)


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "site"
) -> tuple:
    return doc_id, text, "xx", source, None if text is None else len(text)
