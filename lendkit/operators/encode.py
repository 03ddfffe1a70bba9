"""Category dictionaries, codes and one-hot blocks.

A dictionary is a table ``(column, value, code, rows)``: one grouped count, then codes
numbered over sorted ranges, so a column may have any number of values.  A fitted
preparation holds the labels themselves, one for each category like the feature vector
that they describe, and encodes rows with literal expressions that can be saved in a
``SQLTransformer``.  ``join_codes`` codes columns with too many values for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendkit.operators.profile import value_counts
from lendkit.operators.running import running_totals
from lendkit.sqltext import ident, literal


def _numbered(df: DataFrame, cols: list[str], order: list) -> DataFrame:
    counts = value_counts(df, cols).where(F.col("value").isNotNull()).select("column", "value", "rows", F.lit(1).alias("one"))
    numbered = running_totals(counts, "column", order, {"place": "one"})
    return numbered.select("column", "value", (F.col("place") - 1).cast("int").alias("code"), "rows")


def frequency_dictionary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Codes from 0 by descending row count, ties by ascending code point; NULL gets none."""
    return _numbered(df, cols, [F.desc("rows"), F.asc("value")])


def sorted_dictionary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Codes from 0 by ascending code point of the exact text; NULL gets none."""
    return _numbered(df, cols, [F.asc("value")])


def join_codes(df: DataFrame, dictionary: DataFrame, cols: list[str], frequent: int = 1_000) -> DataFrame:
    """``df`` with the column ``<c>_code`` for each of ``cols``, by dictionaries of any size.

    The ``frequent`` most frequent values of a column are sent to all tasks.  If it has more, the
    rows with other values are joined to the rest; no value that holds a large share of the rows is
    left by then, and rows that have their code are spread over all tasks.  NULL and unknown
    values get NULL.  ``dictionary`` is read twice for each column and should be stored.
    """
    for c in cols:
        own = dictionary.where(F.col("column") == c)
        first = own.orderBy(F.desc("rows"), "value").limit(frequent).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        df = df.join(F.broadcast(first), F.col(c) == F.col("_value"), "left").drop("_value")
        if own.count() > frequent:
            coded = F.col("_code").isNotNull() | F.col(c).isNull()
            apart = F.when(coded, F.monotonically_increasing_id() % 4_096 + 1).otherwise(0)
            rest = own.select(F.col("value").alias("_value"), F.col("code").alias("_other"), F.lit(0).cast("long").alias("_zero"))
            keyed = df.withColumn("_apart", apart).withColumn("_key", F.when(~coded, F.col(c)).otherwise(""))
            joined = keyed.join(rest, (F.col("_key") == F.col("_value")) & (F.col("_apart") == F.col("_zero")), "left")
            df = joined.withColumn("_code", F.coalesce("_code", "_other")).drop("_apart", "_key", "_value", "_other", "_zero")
        df = df.withColumnRenamed("_code", f"{c}_code")
    return df


def dictionary_labels(dictionary: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Each column's values in the order of their codes, from a dictionary table."""
    found: dict[str, list[str]] = {c: [] for c in cols}
    for r in dictionary.orderBy("column", "code").collect():
        found[r["column"]].append(r["value"])
    return found


def frequency_labels(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Each column's values in the order of their codes by frequency, for a fitted preparation."""
    found: dict[str, list[tuple[int, str]]] = {c: [] for c in cols}
    for r in value_counts(df, cols).where(F.col("value").isNotNull()).collect():
        found[r["column"]].append((-r["rows"], r["value"]))
    return {c: [value for _, value in sorted(pairs)] for c, pairs in found.items()}


def code_expr(col: str, labels: list[str]) -> Column:
    """Code of the value as a double; NULL for NULL or an unknown value."""
    return F.expr(code_sql(col, labels))


def code_sql(col: str, labels: list[str]) -> str:
    if not labels:
        return "CAST(NULL AS DOUBLE)"
    return f"CAST(nullif(array_position(array({', '.join(map(literal, labels))}), {ident(col)}), 0) - 1 AS DOUBLE)"


def one_hot_slot_sql(col: str, value: str) -> str:
    """1.0 when the column equals the value, else 0.0 (also for NULL)."""
    return f"IF({ident(col)} <=> {literal(value)}, 1.0D, 0.0D)"


def one_hot_expr(col: str, labels: list[str]) -> Column:
    """Double array as wide as the dictionary, 1 at the value's code; NULL for NULL.

    An unknown value gets an all-zero block.
    """
    slots = ", ".join(one_hot_slot_sql(col, v) for v in labels)
    return F.expr(f"CASE WHEN {ident(col)} IS NULL THEN NULL ELSE array({slots}) END").cast("array<double>")
