"""Smaller loans that the approval model would grant to rejected applicants."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendkit.plans.compact import FEATURE_INPUTS, ApprovalModel
from lendkit.sources.applications import application_features, validate_applications

AMOUNT = "LoanAmount"
SPLIT = re.compile(r"feature (\d+) <= ([^\s)]+)")


def split_points(model: ApprovalModel) -> dict[str, list[float]]:
    """For each input, the ascending values at which trees of the forest split.

    The forest chooses them from one set of bins, so they are few however deep the trees are.
    """
    found: dict[str, set[float]] = {name: set() for name in FEATURE_INPUTS}
    for tree in model.pipeline.stages[-1].trees:
        for slot, value in set(SPLIT.findall(tree.toDebugString)):
            found[FEATURE_INPUTS[int(slot)]].add(float(value))
    return {name: sorted(values) for name, values in found.items()}


def _alike(name: str, points: list[float]) -> Column:
    """One value for all those of an input that no tree tells apart."""
    beyond = F.lit(points[-1] + 1 if points else 0.0)
    return F.coalesce(*(F.when(F.col(name) <= p, F.lit(p)) for p in points), beyond).alias(f"{name}_alike")


def counter_offers(model: ApprovalModel, posts: DataFrame) -> DataFrame:
    """The largest whole amount below the one ``asked`` that gets each rejected application approved.

    ``offer`` is NULL if there is none.  The forest's answer changes only at its split points, and
    an application's own stretch of amounts is rejected.  So the largest whole number of each lower
    stretch stands for all amounts, and applicants whose other inputs no tree tells apart are
    scored together.
    """
    approved = F.col("prediction") == F.lit(float(model.approved_index))
    stages, points = model.score_stages(), split_points(model)
    others = [name for name in FEATURE_INPUTS if name != AMOUNT]
    alike = [f"{name}_alike" for name in others]

    features = application_features(validate_applications(posts))
    inputs = features.select("application_id", *(F.col("features")[i].alias(name) for i, name in enumerate(FEATURE_INPUTS)))
    rejected = stages.transform(inputs).where(~approved)
    rejected = rejected.select("application_id", F.col(AMOUNT).alias("asked"), *(_alike(name, points[name]) for name in others))

    amounts = F.array(*(F.lit(float(p // 1)) for p in points[AMOUNT] if p >= 1)).cast("array<double>")
    trials = rejected.select(*(F.col(a).alias(name) for a, name in zip(alike, others, strict=True))).distinct()
    granted = stages.transform(trials.withColumn(AMOUNT, F.explode(amounts))).where(approved)
    granted = granted.groupBy(*(F.col(name).alias(a) for a, name in zip(alike, others, strict=True))).agg(
        F.collect_set(AMOUNT).alias("granted")
    )
    offer = F.array_max(F.filter("granted", lambda amount: amount < F.col("asked"))).cast("long")
    return rejected.join(granted, alike, "left").select("application_id", "asked", offer.alias("offer"))
