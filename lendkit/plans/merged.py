"""One history from both exports of past applications, in standard spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendkit.functions.missing import nan_to_null
from lendkit.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, STANDARD_NAMES


def standard_spellings(history: DataFrame) -> DataFrame:
    """Categories without stray white space, by their standard names where only case differs."""
    text = [f.name for f in HISTORY_SCHEMA if f.dataType == StringType() and f.name != "Loan_ID"]
    spaced = {c: F.nullif(F.trim(F.regexp_replace(c, r"\s+", " ")), F.lit("")) for c in text}
    named = {}
    for column, names in STANDARD_NAMES.items():
        known = F.lower(column)
        named[column] = F.coalesce(*(F.when(known == name.lower(), name) for name in names), F.col(column))
    return history.withColumns(spaced).withColumns(named)


def merge_histories(typed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Distinct applications of both histories, with the number of rows from each."""
    sides = [
        side.select(*HISTORY_COLUMNS, F.lit(from_typed).cast("long").alias("typed"), F.lit(1 - from_typed).cast("long").alias("loaded"))
        for side, from_typed in ((typed, 1), (loaded, 0))
    ]
    rows = standard_spellings(sides[0].unionByName(sides[1]))
    rows = rows.withColumn("CoapplicantIncome", nan_to_null(rows, "CoapplicantIncome"))
    return rows.groupBy(*HISTORY_COLUMNS).agg(F.sum("typed").alias("typed_rows"), F.sum("loaded").alias("text_rows"))
