"""Missing-value fills learned from data and applied as literal expressions.

Fitting runs one aggregation and brings back one scalar per column (a bounded
statistic).  The fitted ``FillPlan`` then applies as ``coalesce(column, literal)``
projections, which Spark folds into the surrounding whole-stage code, and it can be
written as a ``SQLTransformer`` stage so a saved pipeline carries its fill values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendkit.functions.missing import nan_to_null
from lendkit.operators.profile import column_means, value_counts
from lendkit.sqltext import ident, literal


@dataclass(frozen=True)
class Fill:
    """One learned or fixed fill: the column, how it was found, and the value."""

    column: str
    rule: str
    value: object
    as_double: bool = False


@dataclass
class FillPlan:
    """An ordered set of fills; applies to NULLs only, other values stay as they are."""

    fills: list[Fill] = field(default_factory=list)

    def __add__(self, other: "FillPlan") -> "FillPlan":
        return FillPlan(self.fills + other.fills)

    def by_column(self) -> dict[str, Fill]:
        return {f.column: f for f in self.fills}

    def column_exprs(self, df: DataFrame) -> list[Column]:
        """Select list that fills the planned columns and keeps every other column."""
        plan = self.by_column()
        out = []
        for c in df.columns:
            f = plan.get(c)
            if f is None:
                out.append(F.col(c))
                continue
            src = F.col(c).cast("double") if f.as_double else F.col(c)
            target = T.DoubleType() if f.as_double else df.schema[c].dataType
            out.append(F.coalesce(src, F.lit(f.value).cast(target)).alias(c) if f.value is not None else src.alias(c))
        return out

    def apply(self, df: DataFrame) -> DataFrame:
        return df.select(*self.column_exprs(df))

    def sql_select(self, columns: list[str], types: dict[str, T.DataType]) -> str:
        """The same fills as a SQL select list over ``__THIS__``."""
        plan = self.by_column()
        items = []
        for c in columns:
            f = plan.get(c)
            if f is None or f.value is None:
                src = f"CAST({ident(c)} AS DOUBLE)" if f is not None and f.as_double else ident(c)
                items.append(f"{src} AS {ident(c)}")
                continue
            if f.as_double:
                items.append(f"coalesce(CAST({ident(c)} AS DOUBLE), {literal(float(f.value))}) AS {ident(c)}")
            else:
                items.append(f"coalesce({ident(c)}, CAST({literal(f.value)} AS {types[c].simpleString()})) AS {ident(c)}")
        return ", ".join(items)

    def to_transformer(self, columns: list[str], types: dict[str, T.DataType]) -> SQLTransformer:
        return SQLTransformer(statement=f"SELECT {self.sql_select(columns, types)} FROM __THIS__")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The plan as rows: column, rule, fill as text and as a number."""
        rows = []
        for f in self.fills:
            if f.value is None:
                rows.append((f.column, f.rule, None, None))
            elif isinstance(f.value, str):
                rows.append((f.column, f.rule, f.value, None))
            else:
                rows.append((f.column, f.rule, str(f.value) if not f.as_double else None, float(f.value)))
        return spark.createDataFrame(rows, "column string, rule string, fill_text string, fill_number double")


def fit_mean_fill(df: DataFrame, cols: list[str], truncate: bool = True) -> FillPlan:
    """Fill with the mean of present values.

    With ``truncate`` the mean is cast to the column type (an int column gets the
    mean truncated toward zero, 131.75 gives 131); otherwise the column becomes a
    double and gets the exact mean.  A column with no present value is left as is.
    """
    means = column_means(df, cols, [f"m{i}" for i in range(len(cols))]).first()
    fills = []
    for i, c in enumerate(cols):
        m = means[f"m{i}"]
        if truncate:
            dtype = df.schema[c].dataType
            value = None if m is None else (int(m) if isinstance(dtype, T.IntegralType) else m)
            fills.append(Fill(c, "mean_truncated", value))
        else:
            fills.append(Fill(c, "mean", m, as_double=True))
    return FillPlan(fills)


def fit_mode_fill(spark: SparkSession, df: DataFrame, cols: list[str]) -> FillPlan:
    """Fill with the most frequent present value; ties go to the smallest value.

    One job: grouped counts of all columns, then the best value per column; only one
    row per column comes back.  A column without a present value gets no fill.
    """
    best = (
        value_counts(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column")
        .agg(
            F.min_by(
                F.col("value"),
                F.struct((-F.col("rows")).alias("r"), F.coalesce(F.col("sort_key"), F.lit(0.0)).alias("k"), F.col("value").alias("v")),
            ).alias("mode")
        )
    )
    modes = {r["column"]: r["mode"] for r in best.collect()}
    return FillPlan([_mode_fill(c, df.schema[c].dataType, modes.get(c)) for c in cols])


def fit_mean_and_mode_fills(df: DataFrame, mean_cols: list[str], mode_cols: list[str]) -> FillPlan:
    """Truncated-mean fills and mode fills from a single scan.

    One ``GROUPING SETS`` aggregation has a set per mode column (value counts) plus the
    empty set, whose single row carries the means over all rows.  The best value per
    column and the means come back as at most one row per column.
    """
    n = len(mode_cols)
    full = (1 << n) - 1
    sets = [[F.col(c)] for c in mode_cols] + [[]]
    means = [F.avg(nan_to_null(df, c).cast("double")).alias(f"mean{i}") for i, c in enumerate(mean_cols)]
    grouped = df.groupingSets(sets, *[F.col(c) for c in mode_cols]).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("rows"), *means
    )
    gids = {c: full - (1 << (n - 1 - i)) for i, c in enumerate(mode_cols)}

    def pick(expr_of) -> Column:
        out = None
        for c in mode_cols:
            cond = F.col("gid") == F.lit(gids[c])
            out = F.when(cond, expr_of(c)) if out is None else out.when(cond, expr_of(c))
        return out

    numeric = {c: isinstance(df.schema[c].dataType, T.NumericType) for c in mode_cols}
    cells = grouped.where(F.col("gid") != F.lit(full)).select(
        pick(lambda c: F.lit(c)).alias("column"),
        pick(lambda c: F.col(c).cast("string")).alias("value"),
        pick(lambda c: F.col(c).cast("double") if numeric[c] else F.lit(None).cast("double")).alias("sort_key"),
        "rows",
    )
    modes = (
        cells.where(F.col("value").isNotNull())
        .groupBy("column")
        .agg(
            F.min_by(
                F.col("value"),
                F.struct((-F.col("rows")).alias("r"), F.coalesce(F.col("sort_key"), F.lit(0.0)).alias("k"), F.col("value").alias("v")),
            ).alias("value")
        )
        .select("column", "value", F.lit(None).cast("double").alias("mean"))
    )
    totals = grouped.where(F.col("gid") == F.lit(full)).select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"mean{i}").alias("mean")) for i, c in enumerate(mean_cols)])).alias("m")
    ).select("m.column", F.lit(None).cast("string").alias("value"), "m.mean")
    found = {r["column"]: r for r in modes.unionByName(totals).collect()}

    fills = []
    for c in mean_cols:
        m = found[c]["mean"] if c in found else None
        integral = isinstance(df.schema[c].dataType, T.IntegralType)
        fills.append(Fill(c, "mean_truncated", None if m is None else (int(m) if integral else m)))
    for c in mode_cols:
        fills.append(_mode_fill(c, df.schema[c].dataType, found[c]["value"] if c in found else None))
    return FillPlan(fills)


def _mode_fill(c: str, dtype: T.DataType, text: str | None) -> Fill:
    if text is None:
        return Fill(c, "mode", None)
    if isinstance(dtype, T.IntegralType):
        return Fill(c, "mode", int(text))
    if isinstance(dtype, T.FractionalType):
        return Fill(c, "mode", float(text))
    return Fill(c, "mode", text)


def constant_fill(values: dict[str, object]) -> FillPlan:
    """Fixed fills, applied to NULLs only."""
    return FillPlan([Fill(c, "constant", v) for c, v in values.items()])
