"""Monetary amounts, parsed to two decimals and summed as integer pence so totals never depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import DECIMAL_NUMBER, integer_divide
from tallyrisk.schemas import MONEY

AMOUNT_LIMIT = 1e13

_PLAIN_AMOUNT_PATTERN = r"\A-?[0-9]{1,13}+\.[0-9]{2}\z"
_SUM_SPLIT = 10_000_000


def amount_value(text: Column) -> Column:
    """Parse an amount string to a decimal with two places, rounding ties away from zero.

    Returns null unless the text is a plain decimal number with an absolute value below ``AMOUNT_LIMIT``.
    """
    amount = text.try_cast(MONEY)
    magnitude = F.abs(text.try_cast("double"))
    # 9999999999999.9999 is below the limit although its nearest double is not.
    below_limit = (magnitude < AMOUNT_LIMIT) | (
        (magnitude == AMOUNT_LIMIT) & text.rlike(r"\A[ +\-0.]*9")
    )
    # Handle tiny values first so exponents like 1e-999999999 never reach decimal arithmetic.
    fallback = F.when(magnitude < 0.001, F.lit(0).cast(MONEY)).when(below_limit, amount)
    return F.when(text.rlike(_PLAIN_AMOUNT_PATTERN), amount).when(
        text.rlike(DECIMAL_NUMBER), fallback
    )


def to_pence(amount: Column) -> Column:
    """Convert a ``MONEY`` value to integer pence."""
    return (amount * 100).cast("long")


def to_pounds(pence: Column) -> Column:
    """Convert pence to pounds, as the nearest double."""
    return pence.cast("double") / 100


def amount_side(amount: Column) -> Column:
    """Classify an amount by its sign as ``credit``, ``debit``, ``zero`` or ``missing``."""
    return (
        F.when(amount > 0, "credit")
        .when(amount < 0, "debit")
        .when(amount == 0, "zero")
        .otherwise("missing")
    )


def sum_pence(pence: Column) -> Column:
    """Aggregate function: return the exact sum as a decimal, or 0 if there are no non-null values.

    A single long could overflow and a wide decimal is slow to update, so the high and low digits are summed
    as two longs and combined once per group.
    """
    high_sum = F.sum(integer_divide(pence, _SUM_SPLIT)).cast("decimal(19,0)")
    return F.coalesce(high_sum * _SUM_SPLIT + F.sum(pence % _SUM_SPLIT), F.lit(0))


def sum_debits(pence: Column) -> Column:
    """Aggregate function: return the exact sum of the negative amounts, preserving the sign."""
    return sum_pence(F.least(pence, F.lit(0)))


def sum_credits(pence: Column) -> Column:
    """Aggregate function: return the exact sum of the positive amounts."""
    return sum_pence(F.greatest(pence, F.lit(0)))


def mean_pounds(total_pence: Column, count: Column) -> Column:
    """Return the mean in pounds, or null if ``count`` is 0. Divides once so equal means give identical doubles."""
    return F.try_divide(total_pence.cast("double"), count * 100)
