"""Parsing decimal text into doubles without depending on the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing ASCII white space (space, tab, line feed, vertical tab, form feed, return).
WHITESPACE_EDGES = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def strip_whitespace(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, WHITESPACE_EDGES, "")


def is_decimal_text(col) -> Column:
    """True when the text, without surrounding white space, is a decimal number."""
    return strip_whitespace(col).rlike(DECIMAL_PATTERN)


def parse_decimal(col) -> Column:
    """Decimal text to double; anything else (n/a, empty, 1.5d, 1_0) gives null."""
    s = strip_whitespace(col)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def within(col, low, high) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(low)) & (c <= F.lit(high))
