"""What past applications say about new ones: precedents of each, and drift of their inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendkit.operators.encode import code_expr
from lendkit.operators.running import running_totals
from lendkit.schema import COMPACT_CODED_COLUMNS, COMPACT_FEATURES, FORM_CODES

#: History column and form field that must agree for a past application to be comparable.
ALIKE = {"Dependents": "dep", "Education": "edu", "Self_Employed": "sel", "Credit_History": "crehist", "Property_Area": "area"}


def _kind(values: list[Column]) -> Column:
    """One text for the five values; NULL if any is."""
    return F.when(~F.greatest(*(v.isNull() for v in values)), F.to_json(F.array(*(v.cast("string") for v in values))))


def application_precedents(history: DataFrame, validated: DataFrame) -> DataFrame:
    """How comparable past applications of each usable new one ended.

    Past applications are counted by kind and income-to-loan ratio before they meet the new
    ones, and "approved with a weaker ratio" is a running count along the ratios of a kind.
    """
    number = lambda c: F.col(c).cast("double")
    past = history.where(F.col("Loan_Status").isin("Y", "N")).select(
        _kind([number(c) if c == "Credit_History" else F.col(c) for c in ALIKE]).alias("kind"),
        (F.col("Loan_Status") == "Y").alias("approved"),
        F.when(F.col("LoanAmount") > 0, number("ApplicantIncome") / number("LoanAmount")).alias("ratio"),
    )
    past = past.where(F.col("kind").isNotNull())
    named = lambda f: F.get(F.array(*map(F.lit, FORM_CODES[f])), F.col(f).cast("int")) if f in FORM_CODES else number(f)
    new = validated.where("valid").select(
        "application_id",
        _kind([named(f) for f in ALIKE.values()]).alias("kind"),
        F.when(F.col("loanam") > 0, number("inc") / number("loanam")).alias("ratio"),
    )
    kinds = past.groupBy("kind").agg(F.count(F.lit(1)).alias("comparable"), F.count_if("approved").alias("approved"))
    ratios = past.where(F.col("approved") & F.col("ratio").isNotNull()).groupBy("kind", "ratio").agg(F.count(F.lit(1)).alias("n"))
    asked = new.where(F.col("ratio").isNotNull()).withColumn("n", F.lit(0).cast("long"))
    along = ratios.withColumn("application_id", F.lit(None).cast("long")).unionByName(asked)
    order = [F.asc("ratio"), F.asc_nulls_first("application_id")]  # equal ratios of the past come first
    weaker = running_totals(along, "kind", order, {"approved_weaker": "n"}).where(F.col("application_id").isNotNull())
    found = new.join(kinds, "kind", "left").join(weaker.select("application_id", "approved_weaker"), "application_id", "left")
    return found.select("application_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("comparable", "approved")), "approved_weaker")


def input_drift(history: DataFrame, labels: dict[str, list[str]], features: DataFrame) -> DataFrame:
    """Largest distance between the past and new distribution of each model input."""

    def values(rows: DataFrame, inputs: dict[str, Column], side: str) -> DataFrame:
        pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("input"), v.cast("double").alias("v")) for f, v in inputs.items())))
        counts = rows.select(pairs.alias("of")).select("of.*").where(F.col("v").isNotNull()).groupBy("input", "v")
        return counts.agg(F.count(F.lit(1)).alias(side))

    past = {f: code_expr(c, labels[c]) if c in COMPACT_CODED_COLUMNS else F.col(c) for c, f in COMPACT_FEATURES}
    new = {f: F.col("features")[i] for i, (_, f) in enumerate(COMPACT_FEATURES)}
    both = values(history, past, "past").join(values(features, new, "new"), ["input", "v"], "full").fillna(0, ["past", "new"])
    totals = both.groupBy("input").agg(F.sum("past").alias("past_rows"), F.sum("new").alias("new_rows"))
    below = running_totals(both, "input", [F.asc("v")], {"past_below": "past", "new_below": "new"})
    apart = F.abs(F.try_divide("past_below", "past_rows") - F.try_divide("new_below", "new_rows"))
    distances = below.join(totals, "input").groupBy("input").agg(F.max(apart).alias("distance"))
    inputs = history.sparkSession.createDataFrame([(f,) for _, f in COMPACT_FEATURES], "input string")
    rows = inputs.join(totals, "input", "left").join(distances, "input", "left")
    return rows.select("input", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("past_rows", "new_rows")), "distance")
