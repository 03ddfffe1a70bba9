"""Keys on several rows: every kind of key is compared, and keys that occur once are left out early."""

import pytest

from lendkit.operators import profile

ROWS = [("once", 1, "a"), ("copies", 2, None), ("copies", 2, None), ("two", 1, "a"), ("two", None, "a")]
ROWS += [(None, 1, "a"), (None, 1, "b")] + [("many", i % 3, "b") for i in range(9)]
EXPECTED = {("copies", 2, 1, ""), ("two", 2, 2, "n"), (None, 2, 2, "t"), ("many", 9, 3, "n")}


@pytest.mark.parametrize("rows_per_task", [4, 9, 100])
def test_frequent_and_missing_keys(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(profile, "ROWS_PER_TASK", rows_per_task)
    found = profile.repeated_keys(spark.createDataFrame(ROWS, "k string, n int, t string"), "k").collect()
    assert len(found) == len(EXPECTED) and {tuple(r) for r in found} == EXPECTED


def test_rows_move_once_by_their_key(spark):
    df = spark.createDataFrame([(f"k{i}", i, "a") for i in range(50)], "k string, n int, t string")
    usual = profile.repeated_keys(df, "k")._jdf.queryExecution().executedPlan().toString().split("Union")[1]
    joined = usual.index("SortMergeJoin")
    assert "LeftSemi" in usual and "Exchange" not in usual[:joined]
