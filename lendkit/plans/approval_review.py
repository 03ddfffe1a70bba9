"""Reviewing the approval forest: how deep it should be, what it relies on, and where to cut.

All figures come from past applications that the forest was not fitted on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendkit.functions.split import key_bucket
from lendkit.operators.evaluate import roc_areas
from lendkit.operators.running import running_totals
from lendkit.plans.compact import FEATURE_INPUTS, LABEL_COLUMN, ApprovalModel, approval_probability, fit_approval_models
from lendkit.schema import COMPACT_FEATURES

CODE = f"{LABEL_COLUMN}_code"


def _past_approval(model: ApprovalModel):
    return (F.col(CODE) == float(model.approved_index)).cast("double").alias("past_approval")


def judged_history(model: ApprovalModel, history: DataFrame) -> DataFrame:
    """``approval_probability`` and ``past_approval`` (1 or 0) of past applications with a known status."""
    scored = approval_probability(model, model.pipeline.transform(history).where(F.col(CODE).isNotNull()))
    return scored.select("approval_probability", _past_approval(model))


def tune_depth(history: DataFrame, depths: list[int], folds: int = 3, seed: int = 42) -> list[dict]:
    """Mean held-out ROC area and tree nodes of forests of each depth, by cross-validation.

    A row's fold follows from its Loan_ID, so repeated ids stay together.  Fill values and
    dictionaries are fitted anew for each fold, on the other folds.  ``best`` marks the highest
    area, that of the smaller depth among equal ones.
    """
    fold = key_bucket(F.col("Loan_ID"), seed=seed) % folds
    judged, nodes = [], {d: 0 for d in depths}
    for own in range(folds):
        for depth, model in fit_approval_models(history.where(fold != own), depths, seed=seed).items():
            nodes[depth] += model.pipeline.stages[-1].totalNumNodes / folds
            rows = judged_history(model, history.where(fold == own))
            judged.append(rows.withColumn("forest", F.lit(f"{depth} {own}")))
    together = judged[0]
    for rows in judged[1:]:
        together = together.unionByName(rows)
    of_depth = F.split("forest", " ")[0].cast("int").alias("max_depth")
    areas = roc_areas(together, "forest", "approval_probability", "past_approval").groupBy(of_depth).agg(F.avg("auc_pct").alias("auc_pct"))
    found = {r["max_depth"]: r["auc_pct"] for r in areas.collect()}
    best = min(depths, key=lambda d: (-(found.get(d) or 0.0), d))
    return [{"max_depth": d, "auc_pct": found.get(d), "nodes": float(nodes[d]), "best": d == best} for d in depths]


def _numbered_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``copy``, which tells equal rows apart."""
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.select(*rows.columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


def exchanged_inputs(coded: DataFrame, seed: int = 42) -> DataFrame:
    """All rows once as they are (``input`` is empty) and once for each input with its values exchanged.

    The rows are put in a random order that follows from their content, and each takes the value of
    the next one, the last that of the first.  So every value is used once, and no task sorts
    all rows.
    """
    rows = _numbered_copies(coded).withColumn("all", F.lit(0)).withColumn("one", F.lit(1))
    names = [*coded.columns, "copy"]
    placed = running_totals(rows, "all", [F.xxhash64(F.lit(seed), *names), *map(F.col, names)], {"place": "one"})
    size = max(1, placed.count())
    before = (F.col("place") + size - 2) % size + 1
    donors = placed.select(before.alias("place"), F.struct(*FEATURE_INPUTS).alias("other"))
    variants = [
        F.struct(F.lit(name).alias("input"), *(F.col(f"other.{c}" if c == changed else c).alias(c) for c in FEATURE_INPUTS))
        for name, changed in [("", None), *((source, c) for (source, _), c in zip(COMPACT_FEATURES, FEATURE_INPUTS, strict=True))]
    ]
    return placed.join(donors, "place").select("past_approval", F.inline(F.array(*variants)))


def input_importance(model: ApprovalModel, history: DataFrame, seed: int = 42) -> list[dict]:
    """How much the ROC area falls when the values of one input are exchanged among all rows."""
    coded = model.pipeline.stages[0].transform(history).where(F.col(CODE).isNotNull())
    rows = coded.select("Loan_ID", *(F.col(c).cast("double").alias(c) for c in FEATURE_INPUTS), _past_approval(model))
    scored = approval_probability(model, model.score_stages().transform(exchanged_inputs(rows, seed)))
    areas = {r["input"]: r["auc_pct"] for r in roc_areas(scored, "input", "approval_probability", "past_approval").collect()}
    whole = areas.pop("", None)
    if whole is None:
        return []
    drops = sorted((shuffled - whole, name) for name, shuffled in areas.items())
    return [
        {"input": name, "auc_pct": whole, "shuffled_auc_pct": areas[name], "auc_drop": -change, "rank": rank}
        for rank, (change, name) in enumerate(drops, 1)
    ]


def cutoff_outcomes(judged: DataFrame, step: int = 5) -> DataFrame:
    """Past approvals (``_y``) and rejections (``_n``) that each cut-off of the probability grants and refuses."""
    rows = judged.groupBy("approval_probability", "past_approval").agg(F.count(F.lit(1)).alias("rows"))
    cut = rows.withColumn("cutoff_pct", F.explode(F.sequence(F.lit(step), F.lit(100 - step), F.lit(step))))
    granted, approved = F.col("approval_probability") > F.col("cutoff_pct") / 100, F.col("past_approval") == 1
    total = lambda test: F.sum(F.when(test, F.col("rows")).otherwise(0))
    return cut.groupBy("cutoff_pct").agg(
        total(granted & approved).alias("granted_y"),
        total(granted & ~approved).alias("granted_n"),
        total(~granted & approved).alias("refused_y"),
        total(~granted & ~approved).alias("refused_n"),
    )
