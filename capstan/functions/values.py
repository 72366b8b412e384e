"""Typed readings of loosely formatted text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capstan.functions.json import col_of

_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def whole_number(c) -> Column:
    """Text holding an integer, as bigint; anything else gives NULL."""
    c = col_of(c)
    return F.when(c.rlike(_WHOLE), c.try_cast("bigint"))


def number(c) -> Column:
    """Text holding a decimal number (``'21.0'`` is 21), as double; else NULL."""
    c = col_of(c)
    return F.when(F.trim(c).rlike(_NUMBER), F.trim(c).try_cast("double"))


def flag(c) -> Column:
    """Exactly ``'true'`` or ``'false'`` as a boolean; other text gives NULL."""
    c = col_of(c)
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, truncated toward zero."""
    micros = F.unix_micros(col_of(ts))
    return (micros / F.lit(1_000_000)).cast("bigint")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def iso_timestamp(c) -> Column:
    """An ISO-8601 time with offset and up to nine fraction digits.

    The fraction is cut to microseconds and the offset applied.  The service
    writes year 0001 for "never"; that reads as NULL, as does unparsable text.
    """
    c = col_of(c)
    return F.when(~c.startswith("0001-"), F.try_to_timestamp(c))
