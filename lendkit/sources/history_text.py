"""Typed load of the raw text history, with quarantine of unparsable rows.

The text export writes missing values as tokens (``NA``, ``null``, ...) and numbers
in several spellings (``360``, ``360.0``, `` 360 ``).  The load strips every field,
turns tokens into NULL and parses numbers; a row whose numeric field holds text that
is no number is set aside with the field and its text instead of being guessed at.
Everything is a column expression, so the load is one narrow, codegen'd scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendkit.functions.text import is_na_token, is_whole_int, parse_decimal, strip
from lendkit.schema import HISTORY_COLUMNS, HISTORY_NUMERIC_COLUMNS, HISTORY_SCHEMA, NA_TOKENS

REJECT_FIELD = "_reject_field"
REJECT_VALUE = "_reject_value"


def _clean(name: str, tokens: list[str]) -> Column:
    s = strip(F.col(name))
    return F.when(~is_na_token(s, tokens), s)


def parse_history_text(text: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Typed history columns plus the first failing numeric field and its text.

    ``_reject_field`` is NULL for rows that load; otherwise it names the first numeric
    column, in table order, whose text is not a number of the column's type.  The
    work is split into projections (clean text, parsed number, pass flag, result) so
    each regular expression runs once per field: Catalyst does not merge a projection
    into the next when that would repeat a costly expression.
    """
    tokens = list(NA_TOKENS if tokens is None else tokens)
    types = {f.name: f.dataType for f in HISTORY_SCHEMA.fields}
    cleaned = text.select(*[_clean(c, tokens).alias(c) for c in HISTORY_COLUMNS])
    numbers = cleaned.select("*", *[parse_decimal(F.col(c)).alias(f"{c}__d") for c in HISTORY_NUMERIC_COLUMNS])

    def passes(c: str) -> Column:
        d = F.col(f"{c}__d")
        return d.isNotNull() & is_whole_int(d) if isinstance(types[c], T.IntegerType) else d.isNotNull()

    flagged = numbers.select(
        "*", *[(F.col(c).isNotNull() & ~passes(c)).alias(f"{c}__fail") for c in HISTORY_NUMERIC_COLUMNS]
    )
    failures = [(c, F.col(f"{c}__fail")) for c in HISTORY_NUMERIC_COLUMNS]
    field = reduce(lambda acc, nf: acc.when(nf[1], F.lit(nf[0])), failures[1:], F.when(failures[0][1], F.lit(failures[0][0])))
    value = reduce(lambda acc, nf: acc.when(nf[1], F.col(nf[0])), failures[1:], F.when(failures[0][1], F.col(failures[0][0])))
    typed = [
        F.when(~F.col(f"{c}__fail"), F.col(f"{c}__d")).try_cast(types[c]).alias(c) if c in HISTORY_NUMERIC_COLUMNS else F.col(c)
        for c in HISTORY_COLUMNS
    ]
    return flagged.select(*typed, field.alias(REJECT_FIELD), value.alias(REJECT_VALUE))


def load_history_text(text: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Rows of the text history that parse, in the typed 13-column history schema."""
    parsed = parse_history_text(text, tokens)
    return parsed.where(F.col(REJECT_FIELD).isNull()).select(*HISTORY_COLUMNS)


STATUS = "load_status"


def write_parsed_history(text: DataFrame, path: str, tokens: list[str] | None = None) -> None:
    """Parse the text history once and write it, partitioned by load status.

    ``load_status=loaded`` holds the typed rows and ``load_status=rejected`` the rows
    set aside with their failing field.  Readers of either side prune to one folder,
    so later passes (fills, dictionaries, examples) read typed columns instead of
    re-parsing text; a filter on the parse result would otherwise be pushed below
    the parse and repeat its regular expressions inside the predicate.
    """
    parsed = parse_history_text(text, tokens)
    status = F.when(F.col(REJECT_FIELD).isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
    parsed.withColumn(STATUS, status).write.mode("overwrite").partitionBy(STATUS).parquet(path)


def read_loaded_history(spark, path: str) -> DataFrame:
    """Typed rows written by ``write_parsed_history``."""
    return spark.read.parquet(path).where(F.col(STATUS) == "loaded").select(*HISTORY_COLUMNS)


def read_rejected_history(spark, path: str) -> DataFrame:
    """Rows set aside by ``write_parsed_history``: Loan_ID, field and its text."""
    return (
        spark.read.parquet(path)
        .where(F.col(STATUS) == "rejected")
        .select("Loan_ID", F.col(REJECT_FIELD).alias("field"), F.col(REJECT_VALUE).alias("value"))
    )


def history_text_rejects(text: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Rows the typed load sets aside: Loan_ID, failing field and its stripped text."""
    parsed = parse_history_text(text, tokens)
    return parsed.where(F.col(REJECT_FIELD).isNotNull()).select(
        "Loan_ID", F.col(REJECT_FIELD).alias("field"), F.col(REJECT_VALUE).alias("value")
    )


def na_token_counts(text: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Occurrences of each missing-value token per column; NULL fields count under a NULL token.

    The columns are unpivoted into (column, token) pairs and counted with one
    grouped aggregation, combined map-side, so a hot token costs no skew.
    """
    tokens = list(NA_TOKENS if tokens is None else tokens)
    stacked = text.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), strip(F.col(c)).alias("field"), F.col(c).isNull().alias("is_null"))
                    for c in text.columns
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    matched = stacked.where(F.col("is_null") | is_na_token(F.col("field"), tokens))
    return (
        matched.groupBy("column", F.when(~F.col("is_null"), F.col("field")).alias("token"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("column", "token", "rows")
    )
