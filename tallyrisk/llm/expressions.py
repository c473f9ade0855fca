"""Column expressions for text, words and spans. All run in the JVM, in time roughly linear in the text length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import shift_left

WHITE_SPACE = " \t\n\v\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(column: str | Column) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(column, F.lit(""))


def text_key(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256, as a join key that does not rely on unique ids."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def escape_regex(text: str) -> str:
    """Escape ``text`` for literal use in a Java regex, including inside a character class."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split text into non-empty words on spaces and ``separators``.

    Splitting on a single literal character is several times faster than matching each word with a regex.
    """
    normalized = F.regexp_replace(
        text, f"[{escape_regex(separators.replace(' ', ''))}]+", " "
    )
    return F.array_remove(F.split(normalized, " "), "")


def shingles(words: Column, width: int) -> Column:
    """Return all space-joined n-grams of ``width`` words. Bind ``words`` with ``let``."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return F.transform(
        first_words,
        lambda word, i: F.concat_ws(
            " ", word, *(words[i + offset] for offset in range(1, width))
        ),
    )


def sorted_contains(values: Column, target: Column) -> Column:
    """Check a non-empty sorted array for ``target`` using binary search. Bind both arguments with ``let``."""

    def advance(index: Column, exponent: Column) -> Column:
        probe = (index + shift_left(1, exponent)).cast("int")
        return F.when(F.get(values, probe) <= target, probe).otherwise(index)

    exponents = F.sequence(F.ceil(F.log2(F.size(values))).cast("int"), F.lit(0))
    return values[F.aggregate(exponents, F.lit(0), advance)] == target


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast("array<struct<start: int, end: int>>")


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent. No span may be strictly contained in another."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return F.coalesce(left["end"] < right["start"], F.lit(True))

        first_spans = F.filter(
            sorted_spans,
            lambda current, i: has_gap(F.get(sorted_spans, i - 1), current),
        )
        last_spans = F.filter(
            sorted_spans,
            lambda current, i: has_gap(current, F.get(sorted_spans, i + 1)),
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["end"]),
        )

    return let(F.sort_array(spans), merge_sorted)


def covered_length(spans: Column) -> Column:
    """Return the total length of already merged spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the complement of merged spans within ``[0, length)``. The first and last gaps may be empty."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length.cast("int"))
    return F.zip_with(starts, ends, span)
