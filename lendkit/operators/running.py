"""Running totals over an order of any size, without gathering the order in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendkit.session import checkpoint_dir


def running_totals(df: DataFrame, group: str, order: list, values: dict[str, str]) -> DataFrame:
    """``df`` with a running total of each value column, the row itself included.

    ``values`` names the new column of each summed one.  Rows are sorted into ranges over
    all tasks and written once; a total is that of the ranges before plus that within the
    range, so a group may hold most of the rows.  ``group`` must not be NULL, and ``order``
    should tell the rows of a group apart.
    """
    checkpoint_dir(df.sparkSession)
    ranges = df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranges.groupBy(group, "_range").agg(*(F.sum(v).alias(f"_{new}") for new, v in values.items()))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(group, "_range", *(F.coalesce(F.sum(f"_{new}").over(earlier), F.lit(0)).alias(f"_{new}") for new in values))
    within = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranges.select("*", *(F.sum(v).over(within).alias(new) for new, v in values.items()))
    joined = totals.join(before, [group, "_range"])
    return joined.select(*df.columns, *((F.col(new) + F.col(f"_{new}")).alias(new) for new in values))
