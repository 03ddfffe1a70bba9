"""Profiling: counts, shares, means, value frequencies, modes and missing counts.

Several columns are profiled in one scan by unpivoting them into ``(column, value)``
cells and grouping once.  The grouped aggregation combines map-side, so the shuffle
carries one row per distinct value and partition, whatever the skew of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendkit.functions.missing import is_missing, nan_to_null
from lendkit.operators.partitioning import ROWS_PER_TASK


def count_where(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """One row with a count per named predicate, from a single aggregation."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def category_shares(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Rows and share of each listed value; NULL and other values are outside the total.

    Every listed value gets a row, with 0 rows if it never occurs; share is NULL when
    no listed value occurs.
    """
    counts = df.agg(*[F.count_if(F.col(col) == F.lit(v)).alias(f"n{i}") for i, v in enumerate(values)])
    total = sum((F.col(f"n{i}") for i in range(len(values))), F.lit(0))
    cells = F.array(*[F.struct(F.lit(v).alias(col), F.col(f"n{i}").alias("rows")) for i, v in enumerate(values)])
    return counts.select(F.explode(cells).alias("c"), total.alias("total")).select(
        F.col(f"c.{col}").alias(col),
        F.col("c.rows").alias("rows"),
        F.try_divide(F.col("c.rows").cast("double"), F.col("total").cast("double")).alias("share"),
    )


def column_means(df: DataFrame, cols: list[str], names: list[str] | None = None) -> DataFrame:
    """One row with the mean of the present values of each column (NULL and NaN skipped)."""
    names = names or [f"{c}_mean" for c in cols]
    return df.agg(*[F.avg(nan_to_null(df, c).cast("double")).alias(n) for c, n in zip(cols, names)])


def _is_numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, T.NumericType)


def value_cells(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unpivot columns into (column, value text, numeric sort key) cells."""
    cells = []
    for c in cols:
        v = F.col(c)
        numeric = _is_numeric(df, c)
        cells.append(
            F.struct(
                F.lit(c).alias("column"),
                v.cast("string").alias("value"),
                (v.cast("double") if numeric else F.lit(None).cast("double")).alias("sort_key"),
            )
        )
    return df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per distinct value of each column, NULL as its own value.

    One ``GROUPING SETS`` aggregation (one set per column) counts every column in a
    single scan; ``grouping_id`` tells which column a group belongs to, so a NULL
    value is its own group.  Values are text (integers in plain decimal);
    ``sort_key`` carries the numeric value of numeric columns for numeric ordering.
    """
    n = len(cols)
    full = (1 << n) - 1
    gids = {c: full - (1 << (n - 1 - i)) for i, c in enumerate(cols)}
    grouped = df.groupingSets([[F.col(c)] for c in cols], *[F.col(c) for c in cols]).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("rows")
    )

    def pick(expr_of) -> Column:
        out = None
        for c in cols:
            cond = F.col("gid") == F.lit(gids[c])
            out = F.when(cond, expr_of(c)) if out is None else out.when(cond, expr_of(c))
        return out

    return grouped.select(
        pick(lambda c: F.lit(c)).alias("column"),
        pick(lambda c: F.col(c).cast("string")).alias("value"),
        pick(lambda c: F.col(c).cast("double") if _is_numeric(df, c) else F.lit(None).cast("double")).alias("sort_key"),
        "rows",
    )


def max_frequency(counts: DataFrame) -> DataFrame:
    """Largest group size per column, from ``value_counts`` output."""
    return counts.groupBy("column").agg(F.max("rows").alias("max_rows"))


def most_frequent_groups(counts: DataFrame) -> DataFrame:
    """Every value group tied for its column's largest count, NULL group included.

    The per-column maxima are one row per column, a proven bound, so they are
    broadcast into the join.
    """
    maxima = max_frequency(counts).withColumnRenamed("max_rows", "rows")
    return counts.join(F.broadcast(maxima), ["column", "rows"]).select("column", "value", "rows")


def column_modes(spark: SparkSession, counts: DataFrame, cols: list[str]) -> DataFrame:
    """Most frequent present value per column; ties go to the smallest value.

    Numeric columns compare numerically, text by code point.  A column without a
    present value gets mode NULL and rows 0.
    """
    present = counts.where(F.col("value").isNotNull())
    best = present.groupBy("column").agg(
        F.min_by(
            F.struct(F.col("value"), F.col("rows")),
            F.struct((-F.col("rows")).alias("r"), F.coalesce(F.col("sort_key"), F.lit(0.0)).alias("k"), F.col("value").alias("v")),
        ).alias("best")
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, position int")
    return (
        names.join(F.broadcast(best), "column", "left")
        .select(
            "column",
            F.col("best.value").alias("mode"),
            F.coalesce(F.col("best.rows"), F.lit(0)).cast("bigint").alias("rows"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def top_values(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest value groups per column with their rank.

    Order: descending rows, then ascending value with NULL last (numeric order for
    numeric columns).  ``row_number() <= k`` lets Spark keep only the top ``k`` per
    column in each partition before the shuffle (window group limit).
    """
    w = Window.partitionBy("column").orderBy(
        F.desc("rows"), F.asc_nulls_last("sort_key"), F.asc_nulls_last("value")
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("column", "rank", "value", "rows")
    )


def missing_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Number of NULL (or NaN, in floating columns) values per column, in one scan."""
    cols = cols or df.columns
    wide = df.agg(*[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(cols)])
    return wide.select(F.explode(cells).alias("c")).select("c.column", "c.missing")


def approval_rates(df: DataFrame, by: list[str], status: str = "Loan_Status", approved: str = "Y", rejected: str = "N") -> DataFrame:
    """Applications, approvals, rejections and approval share per group (NULL is a group).

    The share is approvals over approvals plus rejections; rows without a clear
    status count as applications only.  One grouped aggregation, combined map-side.
    """
    s = F.col(status)
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(s == F.lit(approved)).alias("approved"),
        F.count_if(s == F.lit(rejected)).alias("rejected"),
    )
    decided = F.col("approved") + F.col("rejected")
    return counts.withColumn("approval_share", F.try_divide(F.col("approved").cast("double"), decided.cast("double")))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur on more than one row: rows, distinct versions, fields that differ.

    A field differs when its values for the key, NULL counted as a value, are not all
    the same.  ``changed_fields`` lists them in table order, comma-separated ('' when the
    repeats are exact copies).  Keys are counted first, so rows whose key occurs once are
    not compared, and the others move once, to the task of their key.  Keys with more rows
    than a task should get, and NULL, are compared apart, spread by row content.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    frequent = F.broadcast(counts.where(F.col("_rows") > ROWS_PER_TASK).select(key))  # few: each has many rows
    several = counts.where(F.col("_rows").between(2, ROWS_PER_TASK)).select(key).hint("merge")
    usual = df.join(frequent, key, "left_anti").join(several, key, "left_semi")
    spread = df.join(frequent, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    return _compared_rows(usual, key).unionByName(_compared_rows(spread, key))


def _compared_rows(df: DataFrame, key: str) -> DataFrame:
    """``repeated_keys`` by comparing all rows.

    Distinct rows are counted first (grouped on the whole row, so a frequent key can be
    spread); the per-key step uses only sums, counts, minima and maxima, which combine map-side.
    """
    fields = [c for c in df.columns if c != key]
    versions = df.groupBy(key, *fields).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(fields):
        aggs += [
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
            F.max(F.col(c).isNull()).alias(f"null{i}"),
            F.max(F.col(c).isNotNull()).alias(f"value{i}"),
        ]
    grouped = versions.groupBy(key).agg(*aggs).where(F.col("rows") > 1)

    def differs(i: int) -> Column:
        return (F.col(f"lo{i}") != F.col(f"hi{i}")) | (F.col(f"null{i}") & F.col(f"value{i}"))

    changed = F.concat_ws(",", *[F.when(differs(i), F.lit(c)) for i, c in enumerate(fields)])
    return grouped.select(key, "rows", "versions", changed.alias("changed_fields"))
