"""Text cleaning and number parsing as JVM-side expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendkit.schema import NA_TOKENS

# Characters removed from both ends of a field: ASCII white space.
WHITE_SPACE = " \t\n\r\f\u000b"

# Decimal notation: optional sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# NaN and infinity spellings, optionally signed, case ignored.
NON_FINITE_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)$"


def strip(c: Column | str) -> Column:
    """Remove surrounding white space; NULL stays NULL."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def is_na_token(c: Column, tokens: list[str] | None = None) -> Column:
    """True when the (already stripped) text equals a missing-value token."""
    return c.isin(list(NA_TOKENS if tokens is None else tokens))


def is_decimal(c: Column) -> Column:
    """True when the text is a number in decimal notation."""
    return c.rlike(DECIMAL_PATTERN)


def is_non_finite(c: Column) -> Column:
    """True when the text spells NaN or infinity."""
    return c.rlike(NON_FINITE_PATTERN)


def parse_decimal(c: Column) -> Column:
    """Double value of decimal text, else NULL; the cast only runs on matching text."""
    return F.when(is_decimal(c), c.try_cast("double"))


def is_whole_int(d: Column) -> Column:
    """True when a double holds a whole number that fits a 32-bit int."""
    return (d == F.floor(d)) & (d >= F.lit(-2147483648.0)) & (d <= F.lit(2147483647.0))
