"""Two normalization methods for statement text, and keyword matching on the result."""

from collections.abc import Iterable
from functools import reduce
from operator import or_
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = "[a-z]+"

# Unicode whitespace characters. Java's \s matches only a subset of these.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Listing the letters explicitly costs one table lookup per character; only misses are checked for whitespace.
_NEITHER_LETTER_NOR_SPACE = rf"[^{ascii_lowercase} ](?<![{WHITESPACE}])\d*+"


def normalize_text(text: Column) -> Column:
    """Lowercase and remove everything except a-z and whitespace, so ``PAY-ROLL`` becomes ``payroll``."""
    return F.regexp_replace(F.lower(text), _NEITHER_LETTER_NOR_SPACE, "")


def clean_deleted(text: Column) -> Column:
    """Apply ``normalize_text`` and trim both ends, preserving inner whitespace and nulls."""
    return F.btrim(normalize_text(text), F.lit(WHITESPACE))


def clean_spaced(text: Column) -> Column:
    """Lowercase and join the runs of a-z with single spaces, so ``PAY-ROLL`` becomes ``pay roll``.

    Null becomes an empty string.
    """
    return F.trim(
        F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^a-z]+", " ")
    )


def words(text: Column) -> Column:
    """Tokenize text into an array of the words ``clean_spaced`` would produce. Null input returns null."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def padded(spaced_text: Column) -> Column:
    """Pad both ends with a space so whole words can be matched with a substring search for ``" word "``."""
    return F.concat(F.lit(" "), spaced_text, F.lit(" "))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``substrings``. Null input returns null."""
    return reduce(or_, (text.contains(substring) for substring in substrings))
