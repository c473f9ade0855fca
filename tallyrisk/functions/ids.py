"""Parsing the numeric part of identifiers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_number(identifier: Column, prefix: str) -> Column:
    """Extract the number directly after a leading ``prefix``: ``T2``, ``T002`` and ``T2x`` all give 2.

    Returns null for non-matching identifiers and for numbers of 10^18 or more.
    """
    digits = F.regexp_extract(
        identifier, rf"\A{re.escape(prefix)}0*([0-9]{{1,18}}+)(?![0-9])", 1
    )
    return F.nullif(digits, F.lit("")).cast("long")
