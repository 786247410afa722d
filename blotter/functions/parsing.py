"""Lenient parsing of exported text cells into typed columns.

Every parser returns null for text it does not accept and never raises, so
the jobs run unchanged with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus and ASCII digits, surrounded by optional white space.
INTEGER_TEXT = r"^\s*(-?[0-9]+)\s*$"
# Plain decimal notation: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"
# US export layout `M/d/yyyy h:m:s AM`, each number with or without a leading zero.
US_TIMESTAMP_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} (AM|PM)$"
US_TIMESTAMP_FORMAT = "M/d/yyyy h:m:s a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: Column | str) -> Column:
    """Integer from digit text ('07' is 7, ' 2400 ' is 2400); anything else null."""
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast("int")


def double_text(c: Column | str) -> Column:
    """Double from decimal-number text ('34.05'); anything else null."""
    return F.regexp_extract(_col(c), DECIMAL_TEXT, 1).try_cast("double")


def us_timestamp(c: Column | str) -> Column:
    """`timestamp_ntz` from `MM/dd/yyyy hh:mm:ss AM` text, each number padded or not.

    Impossible dates (30 February, month 13), an hour outside 1-12, other
    layouts and nulls give null. The non-failing parse decides validity; the
    value itself is parsed without a time zone, so wall-clock times never shift.
    Both are Spark's own datetime parser, evaluated in generated code.
    """
    c = _col(c)
    fmt = F.lit(US_TIMESTAMP_FORMAT)
    return F.when(c.rlike(US_TIMESTAMP_TEXT) & F.try_to_timestamp(c, fmt).isNotNull(), F.to_timestamp_ntz(c, fmt))


def currency_int(c: Column | str) -> Column:
    """Whole dollars from text such as '$48,943' or '$1,234.50' (truncated); else null.

    Goes through a decimal so '1234.50' truncates toward zero instead of
    failing an integer cast.
    """
    cleaned = F.regexp_replace(_col(c), r"[$,]", "")
    number = F.regexp_extract(cleaned, DECIMAL_TEXT, 1).try_cast("decimal(38,6)")
    truncated = F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number))
    return truncated.try_cast("int")
