"""Fill values that follow a growing history without reading earlier files again.

Of every file only the row count of each value is kept.  These counts add up, so the fill
values of all files come from small tables, in whatever order the files arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendkit.operators.profile import value_counts
from lendkit.schema import MODE_COLUMNS

MEAN_COLUMN = "LoanAmount"


def count_file(history: DataFrame, name: str | int, folder: str) -> None:
    """Keep the value counts of one history file; a file that arrives again replaces its own."""
    counts = value_counts(history, [MEAN_COLUMN, *MODE_COLUMNS])
    counts.write.mode("overwrite").parquet(f"{folder}/file={name}")


def current_fills(spark: SparkSession, folder: str) -> DataFrame:
    """``column``, ``present`` (values that aren't NULL) and ``fill_value`` over all files counted so far.

    The loan amount is filled with its mean without the fraction, the other columns with their most
    frequent value, the smallest of equally frequent ones.
    """
    names = spark.createDataFrame([(c,) for c in (MEAN_COLUMN, *MODE_COLUMNS)], "column string")
    counts = spark.read.parquet(folder).where(F.col("value").isNotNull())
    values = counts.groupBy("column", "value").agg(F.sum("rows").alias("rows"), F.first("sort_key").alias("sort_key"))
    order = F.struct(-F.col("rows"), F.coalesce("sort_key", F.lit(0.0)), F.col("value"))
    amount = F.when(F.col("column") == MEAN_COLUMN, F.col("value").cast("decimal(38,0)") * F.col("rows"))
    found = values.groupBy("column").agg(
        F.sum("rows").alias("present"), F.min_by("value", order).alias("mode"), F.sum(amount).alias("total")
    )
    mean = (F.col("total").cast("double") / F.col("present")).cast("bigint").cast("string")
    fill = F.when(F.col("column") == MEAN_COLUMN, mean).otherwise(F.col("mode"))
    rows = names.join(found, "column", "left")
    return rows.select("column", F.coalesce("present", F.lit(0)).alias("present"), fill.alias("fill_value"))
