"""Mixing sources along a curriculum of weights that change during training.

Each source has a weight for every moment of a training run, from 0 to 1.  The integral of
its weight gives its share of all words, and the inverse of that integral tells when each of
its documents is due.  Documents stand in a fixed random order within their source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendkit.llm.storage import checkpointed

#: A source's documents are summed in so many groups, so that no task sums a whole source.
GROUP_BITS = 12


def integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Per ``source``: its ``segments`` and the integral ``area`` of its weight.

    ``schedule`` has points ``source``, ``at`` (0 to 1) and ``weight``.  The weight runs
    straight from point to point, is 0 before the first and stays as it is after the last.
    """
    following = Window.partitionBy("source").orderBy("at")
    points = schedule.select(
        "source",
        "at",
        F.col("weight").cast("double").alias("weight"),
        (F.lead("at", 1, 1.0).over(following) - F.col("at")).alias("length"),
        F.lead("weight").over(following).cast("double").alias("next"),
    ).withColumn("next", F.coalesce("next", "weight"))
    areas = points.withColumn("part", F.col("length") * (F.col("weight") + F.col("next")) / 2)
    before = F.coalesce(F.sum("part").over(following.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    slope = F.when(F.col("length") > 0, (F.col("next") - F.col("weight")) / F.col("length")).otherwise(0.0)
    segment = F.struct("at", "weight", slope.alias("slope"), before.alias("before"))
    parts = areas.select("source", "part", segment.alias("segment"))
    return parts.groupBy("source").agg(
        F.sort_array(F.collect_list("segment")).alias("segments"), F.sum("part").alias("area")
    )


def _when_due(segments: Column, area: Column) -> Column:
    """The moment at which the weight's integral reaches ``area``."""
    s = F.element_at(F.filter(segments, lambda s: (s["before"] <= area)), -1)
    left = area - s["before"]
    root = s["weight"] + F.sqrt(F.greatest(F.lit(0.0), s["weight"] * s["weight"] + 2 * s["slope"] * left))
    return s["at"] + F.when(root > 0, 2 * left / root).otherwise(0.0)


def source_targets(sources: DataFrame, words: float, most_passes: int) -> DataFrame:
    """Add ``target``: ``words`` shared by ``area``, at most ``most_passes`` times a source's size.

    What a limited source can't take is shared anew among the others until none is above.
    Every step brings one row of sums to the driver, whatever the number of sources.
    """
    most = F.col("source_size") * F.lit(float(most_passes))
    level, before = 0.0, None
    while level != before:
        full = (F.col("area") > 0) & (F.lit(level) * F.col("area") >= most)
        taken, free = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("area")))).first()
        before = level
        if free:
            level = max(level, (words - (taken or 0.0)) / free)
    return sources.withColumn("target", F.least(most, F.lit(level) * F.col("area")))


def _placed(
    docs: DataFrame, schedule: DataFrame, epochs: float, most_passes: int, id_col: str, source_col: str, size_col: str
) -> DataFrame:
    """Every row's ``uses`` as ``mix_sources`` returns them, not sorted yet."""
    order = F.xxhash64(F.col(id_col))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source_col).alias("source"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("words"),
        order.alias("order"),
        F.shiftrightunsigned(order, 64 - GROUP_BITS).alias("group"),
    )
    groups = checkpointed(rows.groupBy("source", "group").agg(F.sum("words").alias("group_size")))
    sizes = groups.groupBy("source").agg(F.sum("group_size").alias("source_size"))
    areas = integrate_schedule(schedule).withColumnRenamed("source", "of")
    sources = sizes.join(areas, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    sources = checkpointed(sources.withColumn("area", F.coalesce("area", F.lit(0.0))))
    words = epochs * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = source_targets(sources, words, most_passes).withColumnRenamed("source", "of")

    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("source", "group", F.coalesce(F.sum("group_size").over(earlier), F.lit(0)).alias("start"))
    known = starts.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").toDF(
        "of", "of_group", "start", *[c for c in targets.columns if c != "of"]
    )
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("of_group"))
    within = Window.partitionBy("source", "group").orderBy("order", "words")
    until = F.sum("words").over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.join(known, same).withColumn("start", F.col("start") + until - F.col("words"))

    whole, uses = F.round("target").cast("long"), []
    for n in range(most_passes):
        start = F.col("start") + n * F.col("source_size")
        due = _when_due(F.col("segments"), start / F.col("target") * F.col("area"))
        used = F.least(F.col("words"), whole - start)
        uses.append(F.when(used > 0, F.struct(due.alias("position"), used.alias("words"))))
    return placed.withColumn("uses", F.array_compact(F.array(*uses)))


def mix_sources(
    docs: DataFrame, schedule: DataFrame, epochs: float, most_passes: int = 2, id_col: str = "doc_id",
    source_col: str = "source", size_col: str = "size",
) -> DataFrame:
    """Assign the documents' places in a training run of ``epochs`` times all their words.

    Returns a row per row of ``docs``, sorted by its first place in the run: ``row`` (all its
    columns, so that names can't clash), ``source_size``, ``target`` (its source's words in the
    run), ``taken`` (its own, repeats counted) and ``uses``, an array of ``position`` (0 to 1)
    and ``words``.  A use has all words of the document but for the last one of its source,
    which ends at the target.

    ``docs`` is read twice.  A NULL size counts as 0.  A NULL source is a source of its own;
    one without a schedule is not used.  Repeated rows are taken each.  An empty table gives no row.
    """
    placed = _placed(docs, schedule, epochs, most_passes, id_col, source_col, size_col)
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda sum_, use: sum_ + use["words"])
    return placed.orderBy(F.get(F.col("uses"), F.lit(0))["position"], "order").select(
        "row", "source_size", "target", taken.alias("taken"), "uses"
    )


def uses_in_order(
    docs: DataFrame, schedule: DataFrame, epochs: float, most_passes: int = 2, id_col: str = "doc_id",
    source_col: str = "source", size_col: str = "size",
) -> DataFrame:
    """The uses that ``mix_sources`` finds, a row each in training order: ``row`` and ``use``."""
    placed = _placed(docs, schedule, epochs, most_passes, id_col, source_col, size_col)
    uses = placed.select("row", "order", F.explode("uses").alias("use"))
    return uses.orderBy("use.position", "order").select("row", "use")
