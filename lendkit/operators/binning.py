"""Fewer and weightier rows for tree models, which see no more of a number than its bin.

A tree model splits a number at a bounded number of places, however many rows there are.
Rows with the same bins are equal to it, so they are counted instead of being kept apart.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendkit.operators.partitioning import LEAST_TASKS, ROWS_PER_TASK
from lendkit.operators.running import running_totals


def bin_values(df: DataFrame, cols: list[str], bins: int = 32) -> dict[str, list[float]]:
    """Ascending values that stand for all those of a column, at most ``bins`` of them.

    A column with few values keeps each one.  Otherwise they are taken at even places among
    the sorted rows, exactly, so they don't depend on how the rows are stored.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols))
    counts = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    placed = running_totals(counts.withColumn("one", F.lit(1)), "column", ["value"], {"until": "rows", "place": "one"})
    sizes = placed.groupBy("column").agg(F.max("until").alias("all"), F.max("place").alias("values"))
    mark = lambda rows: F.floor(rows * bins / F.col("all") + 0.5)
    chosen = (F.col("values") <= bins) | (mark(F.col("until")) > mark(F.col("until") - F.col("rows")))
    found: dict[str, list[float]] = {c: [] for c in cols}
    for r in placed.join(F.broadcast(sizes), "column").where(chosen).select("column", "value").collect():
        found[r["column"]].append(r["value"])
    return {c: sorted(values)[:bins] for c, values in found.items()}


def nearest_value(col: str, values: list[float]) -> Column:
    """The nearest of ``values``, the smaller of two; a tree that splits halfway between them sees no difference."""
    if not values:
        return F.col(col)
    cases = [F.when(F.col(col) <= (a + b) / 2, F.lit(a)) for a, b in pairwise(values)]
    return F.coalesce(*cases, F.when(F.col(col).isNotNull(), F.lit(values[-1])))


def with_nearest_values(df: DataFrame, values: dict[str, list[float]]) -> DataFrame:
    """``df`` with ``nearest_value`` in place of each column of ``values``, found by binary search."""
    for col, found in values.items():
        if len(found) > 1:
            # A bucket has its lower bound, but a value halfway belongs to the smaller neighbour.
            bounds = [math.nextafter((a + b) / 2, math.inf) for a, b in pairwise(found)]
            bucketed = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol=col, outputCol="_bucket").transform(df)
            nearest = F.get(F.array(*map(F.lit, found)), F.col("_bucket").cast("int"))
            df = bucketed.withColumn(col, nearest).drop("_bucket")
        else:
            df = df.withColumn(col, nearest_value(col, found))
    return df


def bundle_equal_rows(df: DataFrame, size: int, rows: int) -> DataFrame:
    """Equal rows in bundles of ``size``, the last one with the rest; ``weight`` tells a bundle's rows.

    A seeded sampler that draws bundles treats ``rows`` rows like a table of ``rows / size``.  The
    layout follows from the content, as in ``spread_for_training``.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    bundles = counted.withColumn("_before", F.explode(F.sequence(F.lit(0), F.col("_rows") - 1, F.lit(size))))
    weighed = bundles.withColumn("weight", F.least(F.lit(size), F.col("_rows") - F.col("_before")).cast("double"))
    tasks = max(LEAST_TASKS, -(-rows // size // ROWS_PER_TASK))
    return weighed.repartition(tasks, *cols, "_before").sortWithinPartitions(*cols, "_before").drop("_rows", "_before")
