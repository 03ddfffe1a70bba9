"""Each row's next row in the order of an id, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_RANGES = 1024
RANGE_ROWS = 20_000
#: Ranges up to which their bounds, a few bytes each, are sent to all tasks; more are joined.
SENT_RANGES = 100_000


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next smaller id; after the smallest, the largest.

    Ids are cut into ranges at approximate quantiles.  Only the largest id of each range, one
    row for thousands, is looked at across ranges.  NULL texts become empty.  Rows that repeat
    an id follow each other; a NULL id counts as the largest.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    place = F.col("doc_id").cast("double").alias("place")
    ranges = max(LEAST_RANGES, rows.count() // RANGE_ROWS)
    cuts = rows.select(place).approxQuantile("place", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    bounds = [-float("inf"), *sorted(set(cuts or [0.0])), float("inf")]
    cutter = Bucketizer(splits=bounds, inputCol="place", outputCol="range", handleInvalid="keep")
    ranged = cutter.transform(rows.select("*", place)).drop("place")

    largest = ranged.groupBy("range").agg(F.max("doc_id").alias("top"))
    down = Window.orderBy(F.desc("range"))
    first = F.first("top").over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    below = largest.select(F.col("range").alias("above"), F.coalesce(F.lead("top").over(down), first).alias("top"))
    below = F.broadcast(below) if ranges <= SENT_RANGES else below
    heads = rows.join(below, F.col("doc_id").eqNullSafe(F.col("top")))
    heads = heads.groupBy("above").agg(F.max("text").alias("head"))
    inside = Window.partitionBy("range").orderBy(F.desc_nulls_first("doc_id"), "text")
    joined = ranged.join(heads, F.col("range") == F.col("above"), "left")
    return joined.select("doc_id", "text", F.coalesce(F.lead("text").over(inside), "head", "text").alias("next_text"))
