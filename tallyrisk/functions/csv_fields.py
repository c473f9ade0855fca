"""Strict CSV line parsing.

Spark's CSV reader silently repairs improperly closed quotes. Ingestion must quarantine those lines, so they
are validated with a regex. Possessive quantifiers prevent backtracking, keeping matching linear on long lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that upstream sources use for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# A field is either quoted, with inner quotes escaped by doubling, or does not start with a quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_MULTILINE_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\n]*+)'


def detect_line_error(line: Column, max_fields: int) -> Column:
    """Return ``too_many_fields`` or ``bad_quote``, or null for a well-formed line of up to ``max_fields`` fields."""
    return _fault(line, max_fields, _FIELD_PATTERN)


def detect_record_error(record: Column, max_fields: int) -> Column:
    """Validate a multiline record like ``detect_line_error``, allowing line breaks only inside quotes."""
    return _fault(record, max_fields, _MULTILINE_FIELD_PATTERN)


def split_records(text: Column) -> Column:
    """Split file contents on line breaks outside quoted fields. An improperly closed quote ends with its line."""
    pattern = rf"\G\x{{feff}}?((?:{_MULTILINE_FIELD_PATTERN},)*+{_MULTILINE_FIELD_PATTERN}?+[^\n]*+)\n?"
    return F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 1),
        lambda record: F.regexp_replace(record, r"\r\z", ""),
    )


def split_raw_fields(line: Column) -> Column:
    """Split a well-formed line or record into fields, preserving quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field from ``split_raw_fields``."""
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def _fault(text: Column, max_fields: int, field_pattern: str) -> Column:
    error = F.when(
        text.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z"), "too_many_fields"
    ).otherwise("bad_quote")
    return F.when(
        ~text.rlike(rf"\A{field_pattern}(?:,{field_pattern}){{0,{max_fields - 1}}}+\z"),
        error,
    )
