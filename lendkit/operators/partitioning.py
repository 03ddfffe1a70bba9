"""Spreading training input over the cluster with a repeatable row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows of a training task, and the tasks that a small table gets.
ROWS_PER_TASK = 100_000
LEAST_TASKS = 8


def spread_for_training(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Spread rows over tasks by content and sort inside each one.

    Few input files arrive as one partition, which would train on a single core.  The
    number of tasks follows from the number of rows and a row's task from its content,
    so the layout, and with it every seeded sampler (bootstrap, subsampling), is the same
    on every cluster and however the input files were split.  Identical rows are first
    counted (combined map-side) and re-expanded with a copy number that joins the hash, so
    a large group of copies is still spread over all tasks.
    """
    rows = df.count()
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    tasks = max(LEAST_TASKS, -(-rows // ROWS_PER_TASK))
    return copies.repartition(tasks, *cols, "_copy").sortWithinPartitions(*order_by, "_copy").drop("_copy")


def deal_evenly(df: DataFrame, rows: int, rows_per_task: int = 5 * ROWS_PER_TASK) -> DataFrame:
    """Deal ``rows`` rows evenly over tasks, copies too, for work that needs no repeatable order."""
    tasks = max(LEAST_TASKS, -(-rows // rows_per_task))
    return df.withColumn("_turn", F.monotonically_increasing_id()).repartition(tasks, "_turn").drop("_turn")
