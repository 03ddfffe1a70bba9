"""Filters and a repeatable preview."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals a literal exactly; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose listed columns are all non-NULL."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1 in a ``rank`` column.

    Rows sort ascending on every column (or ``order_by``), NULLs first; Spark puts
    NaN after every number and compares text by code point.  ``orderBy`` + ``limit``
    plans as a top-k (TakeOrderedAndProject), so no full sort or driver copy happens.
    """
    keys = [F.asc_nulls_first(c) for c in (order_by or df.columns)]
    top = df.orderBy(*keys).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)))
    return ranked.select("rank", *df.columns)
