"""Detect benchmark passages in training documents, and remove the passages or the contaminated documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each document's windows are looked up during
the scan, and every hash match is verified against the actual words. Only the hits are shuffled, along with the
candidate documents if the hits are too large to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.expressions import (
    ascii_lower,
    covered_length,
    gaps_between,
    let,
    escape_regex,
    merge_spans,
    empty_spans,
    span,
    text_key,
    text_or_empty,
    split_words,
)
from tallyrisk.llm.frames import with_sparse_lookup
from tallyrisk.operators.rows import union_all, make_unique_column_name
from tallyrisk.operators.skew import split_for_broadcast
from tallyrisk.runtime import materialize_to_parquet

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_SEPARATOR_PATTERN = f"[{escape_regex(_SEPARATORS)}]*"
_WORD_PATTERN = f"[^{escape_regex(_SEPARATORS)}]+"
_HIT_FIELDS = ("spans", "n_hit", "item_ids")


@dataclass(frozen=True)
class Benchmark:
    """Benchmark ``items`` (``item_id``, ``text``) and the rule for flagging a document as contaminated.

    A window is ``window_words`` consecutive words of an item, or all the words of a shorter, non-empty item.
    Matching ignores ASCII case. A document is contaminated if matching windows cover at least one word and at
    least ``min_hit_percent`` of its words. Items with a null id are matched but omitted from ``item_ids``.
    """

    items: DataFrame
    window_words: int = 13
    min_hit_percent: int = 5

    def windows(self) -> DataFrame:
        """Return each distinct ``window`` with its ``window_hash`` and the ``item_ids`` that contain it."""

        def build_windows(words: Column) -> Column:
            width = F.least(F.size(words), F.lit(self.window_words))
            return F.transform(
                F.sequence(F.lit(1), F.size(words) - width + 1),
                lambda pos: F.slice(words, pos, width),
            )

        exploded = self.items.select(
            "item_id",
            F.explode(
                let(_normalized_words(text_or_empty("text")), build_windows)
            ).alias("window"),
        )
        grouped = (
            exploded.filter(F.size("window") > 0)
            .groupBy("window")
            .agg(F.collect_set("item_id").alias("item_ids"))
        )
        return grouped.withColumn("window_hash", F.xxhash64("window"))

    def contaminates(self, n_hit: Column, n_words: Column) -> Column:
        """Return whether a document is contaminated, given its matched and total word counts."""
        return (n_hit > 0) & (100 * n_hit >= self.min_hit_percent * n_words)


def find_contamination(
    documents: DataFrame, benchmark: Benchmark, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` (word offsets), sorted ``item_ids`` and ``contaminated`` to every row.

    Null or empty text has no words and is never flagged, and an empty benchmark flags nothing. Results depend only
    on the text, so ids may be null or duplicated. Output columns overwrite input columns with the same names.
    """
    hits_col = make_unique_column_name("hits", documents)
    n_words_col = make_unique_column_name("n_words", documents)
    # Count words before the join so the text is not shuffled unless the caller selects it.
    joined = _with_hits(
        documents.withColumn(n_words_col, _word_count(text_or_empty(text_col))),
        hits_col,
        benchmark,
        text_col,
    )
    n_hit = F.zeroifnull(F.col(hits_col)["n_hit"])
    outputs = {
        "n_words": F.col(n_words_col),
        "n_hit": n_hit,
        "hit_spans": F.coalesce(F.col(hits_col)["spans"], empty_spans()),
        "item_ids": F.coalesce(F.col(hits_col)["item_ids"], F.array()),
        "contaminated": benchmark.contaminates(n_hit, F.col(n_words_col)),
    }
    return joined.withColumns(outputs).drop(hits_col, n_words_col)


def drop_contaminated(
    documents: DataFrame, benchmark: Benchmark, text_col: str = "text"
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the rest unchanged."""
    hits_col = make_unique_column_name("hits", documents)
    is_contaminated = benchmark.contaminates(
        F.zeroifnull(F.col(hits_col)["n_hit"]), _word_count(text_or_empty(text_col))
    )
    return (
        _with_hits(documents, hits_col, benchmark, text_col, ["n_hit"])
        .filter(~is_contaminated)
        .drop(hits_col)
    )


def remove_benchmark_passages(
    documents: DataFrame, benchmark: Benchmark, text_col: str = "text"
) -> DataFrame:
    """Remove matched words and their trailing separators. All rows are kept, and text without hits is unchanged."""
    hits_col = make_unique_column_name("hits", documents)

    def drop_matched_words(words: Column) -> Column:
        gaps = gaps_between(F.col(hits_col)["spans"], F.size(words))
        positions = F.transform(
            F.filter(gaps, lambda gap: gap["start"] < gap["end"]),
            lambda gap: F.sequence(gap["start"], gap["end"] - 1),
        )
        return F.transform(F.flatten(positions), lambda pos: words[pos])

    leading_separators = F.regexp_extract(text_col, f"\\A{_SEPARATOR_PATTERN}", 0)
    unmatched = let(
        F.regexp_extract_all(text_col, F.lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0),
        drop_matched_words,
    )
    cleaned = F.when(F.col(hits_col).isNull(), F.col(text_col)).otherwise(
        F.concat_ws("", leading_separators, unmatched)
    )
    return (
        _with_hits(documents, hits_col, benchmark, text_col, ["spans"])
        .withColumn(text_col, cleaned)
        .drop(hits_col)
    )


def _with_hits(
    documents: DataFrame,
    output_col: str,
    benchmark: Benchmark,
    text_col: str,
    fields: Sequence[str] = _HIT_FIELDS,
) -> DataFrame:
    """Add a struct column with the requested ``fields``, or null for documents without hits.

    A benchmark too large for one broadcast is split into chunks, and the documents are scanned once per chunk.
    """
    chunks = split_for_broadcast(materialize_to_parquet(benchmark.windows()))
    texts = documents.select(text_or_empty(text_col).alias("text"))
    matches = union_all(
        materialize_to_parquet(_find_matches(texts, windows)) for windows in chunks
    )

    positions = F.transform(
        F.collect_set("span"), lambda hit: F.sequence(hit["start"], hit["end"] - 1)
    )
    per_text = matches.groupBy("text_key").agg(
        merge_spans(
            F.transform(
                F.array_distinct(F.flatten(positions)), lambda pos: span(pos, pos + 1)
            )
        ).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    hits = per_text.withColumn("n_hit", covered_length(F.col("spans"))).select(
        "text_key", F.struct(*fields)
    )
    return with_sparse_lookup(
        documents, output_col, text_key(text_or_empty(text_col)), hits
    )


def _find_matches(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each verified window match. The steps compile to a single loop, so the text is not copied per word."""
    tokenized = texts.select(
        text_key(F.col("text")).alias("text_key"),
        _normalized_words(F.col("text")).alias("words"),
    )
    # posexplode_outer stops Spark from inferring a filter that would tokenize every text a second time.
    exploded = tokenized.select("*", F.posexplode_outer("words").alias("start", "word"))

    # Only hash windows whose first word and width match those of a benchmark window.
    first_words = windows.select(
        F.xxhash64(F.col("window")[0]).alias("opening"), F.size("window").alias("width")
    )
    candidates = exploded.join(
        F.broadcast(first_words.distinct()), F.xxhash64("word") == F.col("opening")
    )
    candidate_window = F.slice("words", F.col("start") + 1, F.col("width"))
    # An equality check would become part of the join key, which is built for every position.
    is_verified = F.array_contains(F.array("window"), candidate_window)
    matched = candidates.join(
        windows, (F.xxhash64(candidate_window) == F.col("window_hash")) & is_verified
    )
    return matched.select(
        "text_key",
        span(F.col("start"), F.col("start") + F.size("window")).alias("span"),
        "item_ids",
    )


def _normalized_words(text: Column) -> Column:
    return split_words(ascii_lower(text), _SEPARATORS)


def _word_count(text: Column) -> Column:
    return F.size(split_words(text, _SEPARATORS)).cast("long")
