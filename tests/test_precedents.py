"""Merged history, precedents and input drift against DuckDB or plain Python on whole tables."""

import duckdb
import pytest

from conftest import data_root
from lendkit import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request):
    return f"{data_root()}/{request.param}"


def test_merged_history_keeps_every_row(spark, data_dir):
    merged = jobs.merged_history(spark, data_dir)
    rows = merged.selectExpr("sum(typed_rows) AS typed", "sum(text_rows) AS loaded").first()
    assert rows.typed == spark.read.parquet(f"{data_dir}/loan_history.parquet").count()
    assert rows.loaded == jobs.history_text_load(spark, data_dir).count()
    assert merged.drop("typed_rows", "text_rows").distinct().count() == merged.count()
    assert {r[0] for r in merged.select("Education").distinct().collect()} == {"Graduate", "Not Graduate", None}


def test_precedents_equal_a_plain_join(spark, data_dir):
    new = jobs.application_validation(spark, data_dir).where("valid").toPandas()
    past = spark.read.parquet(f"{data_dir}/loan_history.parquet").toPandas()
    db = duckdb.connect()
    db.register("new", new)
    db.register("past", past)
    expected = db.sql("""
        SELECT application_id, count(Loan_ID), count(*) FILTER (Loan_Status = 'Y'),
          CASE WHEN loanam > 0 THEN count(*) FILTER (Loan_Status = 'Y' AND LoanAmount > 0 AND ApplicantIncome / LoanAmount <= inc / loanam) END
        FROM new LEFT JOIN past ON Loan_Status IN ('Y', 'N') AND Credit_History = crehist
          AND Dependents = ['0', '1', '2', '3+'][dep::INT + 1] AND Education = ['Graduate', 'Not Graduate'][edu::INT + 1]
          AND Self_Employed = ['No', 'Yes'][sel::INT + 1] AND Property_Area = ['Rural', 'Semiurban', 'Urban'][area::INT + 1]
        GROUP BY application_id, loanam ORDER BY application_id""").fetchall()
    assert [tuple(r) for r in jobs.application_precedents(spark, data_dir).orderBy("application_id").collect()] == expected


def test_input_drift_equals_the_distance_of_both_samples(spark, data_dir):
    rows = {r.input: r for r in jobs.application_input_drift(spark, data_dir).collect()}
    assert len(rows) == 7
    past = [r[0] for r in jobs.history_text_load(spark, data_dir).select("ApplicantIncome").dropna().collect()]
    new = [r.features[1] for r in jobs.application_features(spark, data_dir).collect()]
    share = lambda values, v: sum(x <= v for x in values) / len(values)
    apart = max(abs(share(past, v) - share(new, v)) for v in {*past, *new})
    assert (rows["inc"].past_rows, rows["inc"].new_rows) == (len(past), len(new))
    assert abs(rows["inc"].distance - apart) < 1e-12
