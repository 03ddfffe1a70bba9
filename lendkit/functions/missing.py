"""Missing-value tests: NULL everywhere, and NaN in floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.FloatType, T.DoubleType)


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the value is NULL, or NaN for a float or double column; never NULL.

    ``isnan`` is applied only to floating columns, so text columns are never cast.
    """
    c = F.col(name)
    if isinstance(df.schema[name].dataType, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL, so aggregates skip it like a gap."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, FLOATING):
        return F.when(~F.isnan(c), c)
    return c


def missing_flags(df: DataFrame, key: str = "Loan_ID", suffix: str = "_missing") -> DataFrame:
    """One boolean ``<column>_missing`` per non-key column, row by row."""
    flags = [is_missing(df, c).alias(f"{c}{suffix}") for c in df.columns if c != key]
    return df.select(F.col(key), *flags)
