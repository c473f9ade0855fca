"""Keyword flags: 0/1 columns indicating keyword matches in a transaction's description."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.text import clean_spaced, contains_any, normalize_text, padded
from tallyrisk.schemas import MODEL_FLAG_INPUTS


@dataclass(frozen=True)
class KeywordFlags:
    """A mapping from flag names to the lower-case keywords that set them.

    By default, punctuation and digits are removed and keywords match as substrings, so ``PAY-ROLL``
    matches payroll and ``CURRENT`` matches rent. With ``whole_word``, punctuation and digits act as word
    separators and only whole words match, so neither example does.
    """

    keywords: Mapping[str, Sequence[str]]
    whole_word: bool = False

    @property
    def names(self) -> list[str]:
        """The flag column names, in order."""
        return list(self.keywords)

    def mark(self, df: DataFrame, text_col: str = "description") -> DataFrame:
        """Add the flag columns. All flags are 0 where ``text_col`` is null."""
        normalized_text = (
            padded(clean_spaced(F.col(text_col)))
            if self.whole_word
            else normalize_text(F.col(text_col))
        )
        boundary = " " if self.whole_word else ""
        flags = {
            name: F.when(
                contains_any(
                    F.col("_text"),
                    (boundary + keyword + boundary for keyword in keywords),
                ),
                1,
            ).otherwise(0)
            for name, keywords in self.keywords.items()
        }
        return df.withColumn("_text", normalized_text).withColumns(flags).drop("_text")


NO_FLAGS = KeywordFlags({})

# Keywords used by the full training set.
SUBSTRING_FLAGS = KeywordFlags(
    {
        "has_rent": ["rent"],
        "has_payroll": ["payroll", "upwork", "payout"],
        "has_netflix": ["netflix"],
        "has_tesco": ["tesco"],
        "has_bonus": ["bonus"],
    }
)

# Keywords used by the basic training set.
WHOLE_WORD_FLAGS = KeywordFlags(
    {
        "kw_rent": ["rent"],
        "kw_netflix": ["netflix"],
        "kw_tesco": ["tesco"],
        "kw_payroll": ["payroll"],
        "kw_bonus": ["bonus"],
    },
    whole_word=True,
)

# The model expects the substring flags, but with different names and in a different order.
MODEL_FLAG_TO_FEATURE = {
    name: name.replace("kw_", "has_") for name in MODEL_FLAG_INPUTS
}
MODEL_INPUT_FLAGS = KeywordFlags(
    {
        name: SUBSTRING_FLAGS.keywords[feature]
        for name, feature in MODEL_FLAG_TO_FEATURE.items()
    }
)
