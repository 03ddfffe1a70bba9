"""Laws of the model reports on the small table set."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from conftest import data_root
from lendkit import jobs
from lendkit.plans import compact
from lendkit.sources.history_text import load_history_text
from lendkit.sources.tables import read_history_text


@pytest.fixture(scope="module")
def small():
    return f"{data_root()}/sf0.001"


def test_unseen_category_gets_a_decision(approval):
    history, model = approval
    unseen = history.limit(3).withColumn("Education", F.lit("graduate"))
    assert all(r.prediction in (0.0, 1.0) for r in model.pipeline.transform(unseen).collect())


@pytest.fixture(scope="module")
def approval(spark, small):
    history = load_history_text(read_history_text(spark, f"{small}/history_text.parquet"))
    model, _ = compact.fit_approval_model(history)
    return history, model


def test_approval_model_round_trip_and_repeatability(spark, approval, scratch):
    history, model = approval
    before = model.pipeline.transform(history).select("Loan_ID", vector_to_array("probability").alias("p")).collect()
    model.save(f"{scratch}/model")
    loaded = compact.ApprovalModel.load(spark, f"{scratch}/model")
    after = loaded.pipeline.transform(history).select("Loan_ID", vector_to_array("probability").alias("p")).collect()
    assert before == after
    again, _ = compact.fit_approval_model(history)
    assert again.pipeline.transform(history).select("Loan_ID", vector_to_array("probability").alias("p")).collect() == before
    assert loaded.label_values == ["N", "Y"]


def test_approval_forest_holdout(spark, small):
    r = jobs.approval_forest_auc(spark, small).collect()[0]
    assert 65 <= r.auc_pct <= 90
    assert r.train_rows + r.test_rows == load_history_text(read_history_text(spark, f"{small}/history_text.parquet")).count()


def test_approval_model_does_not_depend_on_input_layout(spark, approval):
    history, model = approval
    probe = history.select("*")
    base = model.pipeline.transform(probe).select("Loan_ID", vector_to_array("probability").alias("p")).collect()
    for layout in (history.repartition(5), history.coalesce(1)):
        other, _ = compact.fit_approval_model(layout)
        got = other.pipeline.transform(probe).select("Loan_ID", vector_to_array("probability").alias("p")).collect()
        assert sorted(got) == sorted(base)


def test_decision_drift_adds_up(spark, small):
    from lendkit import jobs

    drift = jobs.decision_drift(spark, small)
    decided = jobs.decide_applications(spark, small)
    assert drift.agg(F.sum("applications")).first()[0] == decided.count()
    per_day = drift.groupBy("day").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in per_day)
    assert {r.decision for r in drift.collect()} <= {"approved", "rejected", "invalid"}
