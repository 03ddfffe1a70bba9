"""Counter-offers against every whole amount, and matched outcomes against a plain join."""

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import normalise
from conftest import data_root
from lendkit import jobs
from lendkit.plans.compact import FEATURE_INPUTS, ApprovalModel
from lendkit.plans.matched import POSITION, matched_outcomes
from lendkit.schema import HISTORY_SCHEMA


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request):
    return f"{data_root()}/{request.param}"


def test_offers_are_the_largest_amounts_granted(spark, data_dir):
    offers = jobs.counter_offers(spark, data_dir).checkpoint()
    counts = {r["decision"]: r["applications"] for r in jobs.decision_counts(spark, data_dir).collect()}
    assert offers.count() == offers.select("application_id").distinct().count() == counts["rejected"]
    assert offers.where("offer is null").count() and offers.where("offer is not null").count()

    model = ApprovalModel.load(spark, jobs._saved_approval_model(spark, data_dir))
    inputs = jobs.application_features(spark, data_dir).join(offers, "application_id")
    below = F.least(F.ceil("asked") - 1, F.lit(2_000))
    tried = inputs.where("asked > 1").withColumn("amount", F.explode(F.sequence(F.lit(1), F.greatest(below, F.lit(1)))))
    values = [F.col("amount").cast("double") if c == "LoanAmount" else F.col("features")[i] for i, c in enumerate(FEATURE_INPUTS)]
    scored = model.score_stages().transform(tried.select("application_id", "amount", *(v.alias(c) for v, c in zip(values, FEATURE_INPUTS))))
    best = scored.where(F.col("prediction") == model.approved_index).groupBy("application_id").agg(F.max("amount"))
    assert dict(best.collect()) == dict(offers.where("offer is not null").select("application_id", "offer").collect())


PLAIN_MATCHES = f"""
WITH h AS (
  SELECT *, row_number() OVER () AS id, (ApplicantIncome + CoapplicantIncome) / LoanAmount AS ratio FROM merged
  WHERE LoanAmount > 0 AND Loan_Status IN ('Y', 'N') AND {" AND ".join(f"{c} IS NOT NULL" for c in POSITION)}
), w AS (SELECT * FROM h WHERE Gender = 'Female' AND isfinite(ratio)), m AS (SELECT * FROM h WHERE Gender = 'Male' AND isfinite(ratio)),
pairs AS (
  SELECT w.id, abs(w.ratio - m.ratio) AS apart, m.Loan_Status = 'Y' AS approved FROM w JOIN m USING ({", ".join(POSITION)})
), nearest AS (
  SELECT id, avg(approved::INT) AS share FROM pairs JOIN (SELECT id, min(apart) AS apart FROM pairs GROUP BY id) USING (id, apart) GROUP BY id
)
SELECT {", ".join(POSITION)}, count(*), count(share), count(*) FILTER (Loan_Status = 'Y' AND share IS NOT NULL), coalesce(sum(share), 0)
FROM w LEFT JOIN nearest USING (id) GROUP BY ALL
"""


def plain_matches(merged):
    db = duckdb.connect()
    db.register("merged", merged.toArrow())
    return normalise(db.sql(PLAIN_MATCHES).fetchall())


def test_matches_equal_a_plain_join(spark, data_dir):
    expected = plain_matches(jobs.merged_history(spark, data_dir))
    assert expected and normalise(map(tuple, jobs.matched_gender_outcomes(spark, data_dir).collect())) == expected


def test_matches_with_ties_and_without_men(spark):
    def row(gender, income, status, area="Urban"):
        return ("L", gender, "No", "0", "Graduate", "No", income, 0.0, 10, 360, 1, area, status)

    rows = [row("Female", 200, "Y"), row("Female", 1000, "N"), row("Male", 100, "Y"), row("Male", 300, "N"), row("Male", 300, "N")]
    rows += [row("Female", 200, "Y", "Rural"), row(None, 200, "Y"), row("Male", 200, None)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    found = {r["Property_Area"]: tuple(r)[6:] for r in matched_outcomes(history).collect()}
    assert found["Rural"] == (1, 0, 0, 0.0)
    assert found["Urban"] == (2, 2, 1, pytest.approx(1 / 3))
    assert matched_outcomes(history.limit(0)).count() == 0
