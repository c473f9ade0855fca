"""Quality filtering based on text statistics and the likelihood ratio of trusted text to the raw corpus.

Each document is evaluated with a column expression, so evaluation needs no shuffle and no Python worker.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.expressions import WHITE_SPACE, let, text_or_empty, split_words
from tallyrisk.llm.frames import with_column_evaluated_once, flatten_struct
from tallyrisk.llm.ngram_model import NgramRatio
from tallyrisk.operators.rows import make_unique_column_name

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    ``min_score`` applies to the mean log-likelihood ratio per n-gram. Text from the target distribution scores
    at least 0 on average. The default leaves a margin for short texts and languages underrepresented in the target.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.25


def evaluate_quality(
    documents: DataFrame,
    model: NgramRatio,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Add the ``text_statistics`` fields, ``base_failed``, ``score`` and ``kept`` to every row.

    ``base_failed`` flags too few words or too much repetition. A document is kept if it passes both checks
    and scores at least ``min_score``. Null or empty text gets 0 for all counts and the score. Identical texts get
    identical results, duplicate rows are preserved, and outputs overwrite input columns of the same name.
    """
    result_col = make_unique_column_name("verdict", documents)
    return flatten_struct(
        with_column_evaluated_once(
            documents,
            result_col,
            _quality_result(text_or_empty(text_col), model, rules),
        ),
        result_col,
    )


def drop_low_quality(
    documents: DataFrame,
    model: NgramRatio,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    kept_col = make_unique_column_name("verdict", documents)
    evaluated_df = with_column_evaluated_once(
        documents,
        kept_col,
        _quality_result(text_or_empty(text_col), model, rules)["kept"],
    )
    return evaluated_df.filter(F.col(kept_col)).drop(kept_col)


def text_statistics(text: Column) -> Column:
    """Return a struct of word, symbol and repetition counts for the full text.

    ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` counts ``SYMBOL_PATTERN``
    matches. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words inside any three-word window that occurs more than once.
    """

    def compute_stats(words: Column) -> Column:
        nonblank_lines = F.filter(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
        )
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return let(split_words(text), compute_stats)


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Each window's hash and start index are packed into one long. Candidates are matched by hash, then verified
    by comparing their words.
    """

    def hash_windows(hashes: Column) -> Column:
        def pack_window(first_hash: Column, start: Column) -> Column:
            shifted_hashes = (
                F.shiftleft(hashes[start + offset], offset)
                for offset in range(1, REPEAT_WINDOW)
            )
            return F.shiftleft(
                reduce(lambda acc, x: acc.bitwiseXOR(x), shifted_hashes, first_hash), 32
            ).bitwiseOR(start)

        return F.transform(
            F.slice(
                hashes, 1, F.greatest(F.size(hashes) - REPEAT_WINDOW + 1, F.lit(0))
            ),
            pack_window,
        )

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        window = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(window.alias("words"), start.alias("start"))

    hashed_windows = let(
        F.transform(words, lambda word: F.xxhash64(word)), hash_windows
    )
    candidates = F.transform(
        _filter_duplicates_by_key(
            hashed_windows, lambda packed: F.shiftright(packed, 32)
        ),
        unpack_window,
    )
    starts = _filter_duplicates_by_key(candidates, lambda window: window["words"])[
        "start"
    ]
    positions = F.transform(
        starts,
        lambda start: F.array(*(start + offset for offset in range(REPEAT_WINDOW))),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``. Items must sort by that key first so duplicates are adjacent."""

    def find_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), find_duplicates)


def _quality_result(text: Column, model: NgramRatio, rules: QualityRules) -> Column:
    def apply_rules(stats: Column, score: Column) -> Column:
        too_repetitive = (
            100 * stats["n_repeat_words"] > rules.max_repeat_percent * stats["n_words"]
        )
        base_failed = (stats["n_words"] < rules.min_words) | too_repetitive
        return (
            stats.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & (score >= rules.min_score))
            .withField("score", score)
        )

    mean_log_ratio = let(
        model.evidence(text),
        lambda totals: F.zeroifnull(
            F.try_divide(totals["log_ratio"], totals["n_grams"])
        ),
    )
    return let(
        text_statistics(text),
        lambda stats: let(mean_log_ratio, lambda score: apply_rules(stats, score)),
    )
