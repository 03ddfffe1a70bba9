"""One pass over the rows is enough, and gives what separate passes give."""

from conftest import data_root
from pyspark.sql import functions as F

from lendkit.plans import wide
from lendkit.plans.compact import fit_approval_model
from lendkit.schema import HISTORY_COLUMNS
from lendkit.sources.tables import read_loan_history


def test_examples_and_rejects_in_one_pass(spark):
    history = read_loan_history(spark, f"{data_root()}/odd/loan_history.parquet")
    prep = wide.fit_wide_preparation(spark, history)
    clean = prep.clean(history)
    both = prep.examples_and_rejects(clean).collect()
    examples = sorted((r.Loan_ID, r.features, r.label) for r in both if r.complete)
    rejects = sorted((r.Loan_ID, r.field) for r in both if not r.complete)
    assert examples == sorted(map(tuple, prep.examples(clean).collect()))
    assert rejects == sorted(map(tuple, wide.example_rejects(clean).collect())) and rejects


def test_the_forest_gets_its_examples_from_one_pass(spark):
    rows = [(f"L{i}", "Male", "Yes", "0", "Graduate", "No", 1000 + i, 0.0, 100 + i % 7, 360, 1, "Urban", "YN"[i % 2]) for i in range(200)]
    read = spark.sparkContext.accumulator(0)

    def seen(loan_id):
        read.add(1)
        return loan_id

    history = spark.createDataFrame(rows, HISTORY_COLUMNS).withColumn("Loan_ID", F.udf(seen, "string")("Loan_ID"))
    fit_approval_model(history, max_depth=3)
    assert read.value == len(rows)
