"""Depth tuning, exchanged inputs, cut-offs and the comparison with the forest in use."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from lendkit import jobs
from lendkit.plans import approval_review
from lendkit.plans.compact import FEATURE_INPUTS
from lendkit.sources.history_text import load_history_text
from lendkit.sources.tables import read_history_text


@pytest.fixture(scope="module")
def small():
    return f"{data_root()}/sf0.001"


def test_tuned_depths(spark, small):
    history = load_history_text(read_history_text(spark, f"{small}/history_text.parquet"))
    rows = {r["max_depth"]: r for r in approval_review.tune_depth(history, [2, 12])}
    assert rows[12]["nodes"] > rows[2]["nodes"] > 20
    assert all(60 <= r["auc_pct"] <= 90 for r in rows.values())
    best = max(rows.values(), key=lambda r: (r["auc_pct"], -r["max_depth"]))
    assert [r["max_depth"] for r in rows.values() if r["best"]] == [best["max_depth"]]


def test_exchange_uses_every_value_once(spark):
    rows = [(f"L{i}", *(float(i * 10 + j) for j in range(7)), float(i % 2)) for i in range(50)]
    rows += [("L0", *[1.0] * 7, 1.0)] * 30  # equal rows
    names = ["Loan_ID", *FEATURE_INPUTS, "past_approval"]
    found = approval_review.exchanged_inputs(spark.createDataFrame(rows, names).repartition(4)).collect()
    given = {c: Counter(r[names.index(c)] for r in rows) for c in names[1:]}
    for name in {r["input"] for r in found}:
        own = [r for r in found if r["input"] == name]
        assert all(Counter(r[c] for r in own) == given[c] for c in names[1:])
    unlike = [r for r in found if r["input"] == "LoanAmount" and r["Dependents_code"] + 2 != r["LoanAmount"]]
    assert len(unlike) > 45


def test_input_importance_is_repeatable(spark, small):
    first, second = (sorted(map(tuple, jobs.approval_input_importance(spark, small).collect())) for _ in range(2))
    assert first == second and len(first) == 7
    top = next(r for r in first if r[-1] == 1)
    assert top[0] == "Credit_History" and top[3] > 5


def test_cutoffs_count_every_row(spark, small):
    rows = sorted(jobs.approval_cutoffs(spark, small).collect())
    tested = jobs.approval_forest_auc(spark, small).first()["test_rows"]
    assert [r[0] for r in rows] == list(range(5, 100, 5))
    assert {sum(r[1:]) for r in rows} == {tested}
    assert all(a["granted_y"] >= b["granted_y"] and a["granted_n"] >= b["granted_n"] for a, b in zip(rows, rows[1:], strict=False))


def test_challenge_of_the_forest(spark, small):
    areas = {r["model"]: r["auc_pct"] for r in jobs.model_comparison(spark, small).collect()}
    rows = jobs.challenge_approval_model(spark, small).collect()
    assert {r["model"]: r["auc_pct"] for r in rows} == areas
    for r in rows:
        assert r["low"] <= r["gain"] <= r["high"] and 55 <= r["forest_auc_pct"] <= 90


def test_numbers_of_rows_per_day(spark, small):
    filed = jobs.file_daily_decisions(spark, small)
    decided = jobs.decide_applications(spark, small)
    same = filed.select(decided.columns)
    assert same.exceptAll(decided).count() == 0 and decided.exceptAll(same).count() == 0
    assert filed.groupBy("day").agg(F.countDistinct("run").alias("n")).where("n > 1").count() == 0
    assert {r["run"] for r in filed.select("run").distinct().collect()} == {1, 2}
