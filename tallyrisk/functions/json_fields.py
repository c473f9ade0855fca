"""Strict parsing of a JSON object's top-level fields, preserving their JSON types.

``from_json`` alone does not distinguish ``3`` from ``"3"`` and ignores trailing content, while
``parse_json`` rejects duplicate keys. To work around this, a marker is inserted after the opening quote of
every string before parsing. A *token* is then a field's value as text: either a marker-prefixed string or
raw JSON such as ``3``, ``true`` or ``[1]``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import null_if_not_numeric

ABSENT = ""

_STRING_MARKER = "~"
_STRING_AFTER_QUOTE = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_ENVELOPE_SCHEMA = "items array<map<string,string>>, corrupt string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
# Shorter input cannot hit the parser's two non-configurable limits.
_MIN_OVERSIZED_LENGTH = 2000
_NULL_OUTSIDE_STRINGS = r'(?s)\G((?:[^"n]++|"(?:[^"\\]++|\\.)*+")*+)null'
_LONG_KEY_PATTERN = rf'"{_STRING_MARKER}(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}}){{1000,}}+"(?=\s*:)'


def parse_enveloped(text: Column) -> Column:
    """Parse ``text`` as the first element of an array whose second element is a sentinel with an unmarked key.

    No input can produce that key, so finding it in the second element proves there is no trailing content.
    Select the result as a separate column and pass that to ``extract_single_object``.
    """
    return F.from_json(_wrap_in_envelope(text), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def extract_single_object(envelope: Column) -> Column:
    """Return the fields as a map, keeping duplicate keys; null unless the input was one standard JSON object."""
    items = envelope["items"]
    is_valid = envelope["corrupt"].isNull() & F.map_contains_key(F.get(items, 1), "end")
    return F.when(is_valid, F.get(items, 0))


def parse_oversized_object(text: Column, names: Sequence[str]) -> Column:
    """Parse only the given fields from a long input that ``parse_enveloped`` rejected.

    The result has the same format as ``extract_single_object``. The parser cannot read a 50,000-character key
    or return a value nested 1,000 levels deep, so other fields are validated and skipped, and long keys are
    blanked. JSON nulls are converted to strings to distinguish them from absent fields.
    """
    preprocessed = F.regexp_replace(
        _wrap_in_envelope(text), _NULL_OUTSIDE_STRINGS, '$1"null"'
    )
    fields_ddl = ", ".join(f"`{_STRING_MARKER}{name}` string" for name in names)
    envelope = F.from_json(
        F.regexp_replace(preprocessed, _LONG_KEY_PATTERN, '""'),
        f"items array<struct<{fields_ddl}, end int>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_fields(parsed: Column) -> Column:
        tokens = (
            F.coalesce(F.get(parsed["items"], 0)[_STRING_MARKER + name], F.lit(ABSENT))
            for name in names
        )
        is_valid = (
            parsed["corrupt"].isNull() & F.get(parsed["items"], 1)["end"].isNotNull()
        )
        return F.when(
            is_valid, F.map_from_arrays(F.array(*map(marked, names)), F.array(*tokens))
        )

    return F.when(
        F.octet_length(text) >= _MIN_OVERSIZED_LENGTH,
        F.transform(F.array(envelope), extract_fields)[0],
    )


def reversed_field_names(fields: Column) -> Column:
    """Return the marked field names in reverse order, so lookups find the last occurrence of a duplicate key."""
    return F.reverse(F.map_keys(fields))


def reversed_field_tokens(fields: Column) -> Column:
    """Return the tokens matching ``reversed_field_names``, with ``ABSENT`` prepended for lookup misses."""
    return F.concat(F.array(F.lit(ABSENT)), F.reverse(F.map_values(fields)))


def marked(name: str) -> Column:
    """Prefix a field name with the string marker, as it appears in ``reversed_field_names``."""
    return F.lit(_STRING_MARKER + name)


def get_field_token(names: Column, tokens: Column, marked_name: Column) -> Column:
    """Look up a field's token, which may be ``ABSENT`` or the string ``null``."""
    return F.coalesce(
        F.get(tokens, F.array_position(names, marked_name).cast("int")), F.lit("null")
    )


def token_to_string(token: Column) -> Column:
    """Strip the marker from a string token or marked name; return null for other types."""
    return F.when(token.startswith(_STRING_MARKER), F.substr(token, F.lit(2)))


def token_to_number(token: Column, absent_is_zero: bool) -> Column:
    """Convert a number, numeric string or boolean (as 1 or 0) to a double.

    Other tokens become null, except that absent fields become 0 if ``absent_is_zero`` is set.
    """
    # Only number tokens start with a character from "-" to "9".
    numeric_text = (
        F.when(token.between("-", ":"), token)
        .when(
            token.startswith(_STRING_MARKER),
            null_if_not_numeric(F.substr(token, F.lit(2))),
        )
        .when(token == "true", "1")
        .when(token.isin("false", ABSENT) if absent_is_zero else token == "false", "0")
    )
    return numeric_text.cast("double")


def token_type(token: Column) -> Column:
    """Classify a token as ``string``, ``number``, ``boolean``, ``null``, ``array``, ``object`` or ``absent``."""
    return (
        F.when(token == ABSENT, "absent")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token == "null", "null")
        .when(token.isin("true", "false"), "boolean")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .otherwise("number")
    )


def _wrap_in_envelope(text: Column) -> Column:
    marked_text = F.regexp_replace(text, _STRING_AFTER_QUOTE, f'"{_STRING_MARKER}$1')
    return F.concat(F.lit('{"items":['), marked_text, F.lit(',{"end":0}]}'))
