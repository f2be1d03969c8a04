"""Parsing of money and counter text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money: a plain decimal number with at most two decimals.
MONEY_PATTERN = r"^-?\d+(\.\d{1,2})?\z"
# Counters: a whole number, optionally written with a zero fraction such as ``2.0``.
COUNTER_PATTERN = r"^-?\d+(\.0+)?\z"

MONEY_TYPE = DecimalType(24, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Text to ``decimal(24,2)``; more than two decimals, other text or overflow give null."""
    s = _col(c)
    return F.when(s.rlike(MONEY_PATTERN), s.try_cast(MONEY_TYPE))


def whole_number(c) -> Column:
    """Text to ``bigint``; ``2.0`` reads as 2, anything else (or overflow) is null."""
    s = _col(c)
    return F.when(
        s.rlike(COUNTER_PATTERN), F.regexp_replace(s, r"\.0+$", "").try_cast("bigint")
    )
