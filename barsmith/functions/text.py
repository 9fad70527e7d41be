"""Strict text-to-value parsers.

Each returns NULL for text that does not fit, never an error, so a bad field
becomes a NULL that batch validation then rejects.  All are built-in Spark
expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted for each field type.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def is_number_text(c: Column | str) -> Column:
    return _col(c).rlike(NUMBER_PATTERN)


def parse_long(c: Column | str) -> Column:
    """An optional sign and digits as a 64-bit integer; overflow gives NULL."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """A plain decimal number (optional exponent) as a double."""
    c = _col(c)
    return F.when(is_number_text(c), c.try_cast("double"))


def parse_date(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd``; impossible dates such as 2025-02-30 give NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to 6 digits."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))
