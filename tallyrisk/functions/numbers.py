"""Strict number parsing, and arithmetic that differs from Spark's defaults."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sign, decimal point, exponent and surrounding spaces are optional. Spark's casts are more lenient:
# they also accept "NaN", "4.10D" and "0x1p3".
DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def null_if_not_numeric(text: Column) -> Column:
    """Return ``text`` if it matches ``DECIMAL_NUMBER``, otherwise null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text)


def parse_integer(text: Column) -> Column:
    """Parse an integer in decimal or scientific notation; return null for fractional or invalid values."""
    number = null_if_not_numeric(text).cast("double")
    return F.when(number == F.rint(number), number).try_cast("int")


def zero_or_one(text: Column) -> Column:
    """Parse a decimal number exactly equal to 0 or 1, such as ``1.0``; return null for anything else."""
    number = null_if_not_numeric(text).cast("double")
    # A double cannot distinguish 1e-400 from 0, or 1.00000000000000000001 from 1, so check the digits too.
    significant_digits = F.regexp_replace(text, r"[eE].*|[^1-9]", "")
    return F.when((number == 0) & (significant_digits == ""), 0).when(
        (number == 1) & (significant_digits == "1"), 1
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, discarding the remainder; ``/`` would convert to doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def shift_left(value: int, num_bits: Column) -> Column:
    """Left-shift a 64-bit ``value`` by a per-row number of bits."""
    return F.call_function("shiftleft", F.lit(value).cast("long"), num_bits.cast("int"))


def round_half_even(number: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round to an integer with ties to even, and scale back."""
    scale = 10.0**decimals
    return F.rint(number * scale) / scale


def round_half_up(number: Column, decimals: int) -> Column:
    """Apply Spark's ``round``, skipping its slow decimal arithmetic for values that are already rounded."""
    return F.when(round_half_even(number, decimals) == number, number).otherwise(
        F.round(number, decimals)
    )
