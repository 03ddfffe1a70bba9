"""Past decisions on women beside those on men in the same position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendkit.functions.derived import income_ratio, total_income
from lendkit.operators.running import running_totals

#: Columns that must agree for a man to be in a woman's position.
POSITION = ["Married", "Dependents", "Education", "Self_Employed", "Credit_History", "Property_Area"]


def matched_outcomes(history: DataFrame) -> DataFrame:
    """Approvals of women and of the men nearest to them in income-to-loan ratio, per position.

    Every woman is compared with all men of her position whose ratio is nearest to hers, below or
    above.  Rows count if their decision, position and ratio are known.  Applicants are first
    counted by position and ratio; running numbers of the men's ratios then tell each woman's
    neighbours, so a position may hold most of the rows.
    """
    ratio = income_ratio(total_income(F.col("ApplicantIncome"), F.col("CoapplicantIncome")), F.col("LoanAmount"))
    rows = history.dropna(subset=POSITION).where(
        F.col("Gender").isin("Female", "Male") & F.col("Loan_Status").isin("Y", "N") & (F.col("LoanAmount") > 0)
    )
    rows = rows.select(F.struct(*POSITION).alias("position"), ratio.alias("ratio"), "Gender", "Loan_Status")
    woman, approved = F.col("Gender") == "Female", F.col("Loan_Status") == "Y"
    counts = rows.where(F.abs("ratio") < float("inf")).groupBy("position", "ratio").agg(
        F.count_if(woman).alias("women"),
        F.count_if(woman & approved).alias("women_approved"),
        F.count_if(~woman).alias("men"),
        F.count_if(~woman & approved).alias("men_approved"),
    )
    of_men = counts.withColumn("of_men", F.least("men", F.lit(1)))
    placed = running_totals(of_men, "position", [F.asc("ratio")], {"place": "of_men"})
    near = placed.where("women > 0").select("position", "place", "ratio", "women", "women_approved")
    for side, step in (("below", 0), ("above", 1)):
        men = placed.where("men > 0").select(
            "position", (F.col("place") - step).alias("place"), F.struct("ratio", "men", "men_approved").alias(side)
        )
        near = near.join(men, ["position", "place"], "left")
    apart = {side: F.abs(F.col("ratio") - F.col(f"{side}.ratio")) for side in ("below", "above")}
    nearest = F.least(*apart.values())
    among = lambda count: sum(F.when(a == nearest, F.col(f"{side}.{count}")).otherwise(0) for side, a in apart.items())
    matched = nearest.isNotNull()
    total = lambda value: F.sum(F.when(matched, value).otherwise(0))
    return near.groupBy("position").agg(
        F.sum("women").alias("women"),
        total(F.col("women")).alias("matched"),
        total(F.col("women_approved")).alias("women_approved"),
        total(F.col("women") * among("men_approved") / among("men")).cast("double").alias("men_approved"),
    ).select("position.*", "women", "matched", "women_approved", "men_approved")
