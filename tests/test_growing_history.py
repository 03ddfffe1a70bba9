"""Histories that arrive in parts: fill values, CSV files and models that follow them."""

import os
import time

from pyspark.sql import functions as F

from conftest import data_root
from lendkit.plans import wide
from lendkit.plans.compact import fit_approval_model
from lendkit.plans.growing_fills import count_file, current_fills
from lendkit.schema import HISTORY_COLUMNS
from lendkit.sources.csv import read_text_csv
from lendkit.sources.tables import  read_loan_history


def test_fills_follow_the_files(spark, scratch):
    history = read_loan_history(spark, f"{data_root()}/odd/loan_history.parquet")
    part = F.pmod(F.xxhash64(*history.columns), F.lit(3))
    for n in (2, 0, 1, 0):  # in any order, one of them twice
        count_file(history.where(part == n), n, scratch + "/counts")
    count_file(history.limit(0), "empty", scratch + "/counts")
    found = {r["column"]: (r["fill_value"], r["present"]) for r in current_fills(spark, scratch + "/counts").collect()}
    whole = wide.wide_fill_values(spark, wide.fit_wide_fills(spark, history)).collect()
    assert found == {r["column"]: (r["fill_value"], history.where(F.col(r["column"]).isNotNull()).count()) for r in whole}


def test_csv_files_with_different_column_orders(spark, scratch):
    rows = [tuple(f"{c} {i}" if i % 2 else None for c in HISTORY_COLUMNS) for i in range(5)] + [('a "quoted", one', *["x\ny"] * 12)]
    history = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in HISTORY_COLUMNS))
    for n, columns in enumerate([HISTORY_COLUMNS, HISTORY_COLUMNS[::-1], HISTORY_COLUMNS[5:] + HISTORY_COLUMNS[:5]]):
        some = history.where(F.pmod(F.xxhash64(*HISTORY_COLUMNS), F.lit(3)) == n).select(columns)
        some.coalesce(1).write.mode("append").options(header=True, escape='"').csv(f"{scratch}/csv")
    found = read_text_csv(spark, f"{scratch}/csv", HISTORY_COLUMNS)
    assert found.columns == HISTORY_COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
