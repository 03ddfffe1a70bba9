"""A large history is bundled for tree models without leaving out a row."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lendkit.operators.binning import bin_values, nearest_value, with_nearest_values
from lendkit.operators.partitioning import deal_evenly
from lendkit.plans.compact import fit_approval_model
from lendkit.schema import HISTORY_COLUMNS


def test_the_forest_learns_from_every_row_of_a_large_history(spark):
    rows = [
        (f"L{i}", "Male", "Yes", "0", "Graduate", "No", 1000 + i % 900, 0.0, 100 + i % 7, 360, i % 2, "Urban", "YN"[i % 10 == 0 or i % 2])
        for i in range(3_000)
    ]
    history = spark.createDataFrame(rows, HISTORY_COLUMNS)
    model, training = fit_approval_model(history, max_depth=4, single_rows=1_000)
    assert training.agg(F.sum("weight")).first()[0] == len(rows) > 2 * training.count()
    approved = vector_to_array("probability")[model.approved_index].alias("p")
    scores = {r.Credit_History: r.p for r in model.pipeline.transform(history).groupBy("Credit_History").agg(F.avg(approved).alias("p")).collect()}
    assert scores[0] > scores[1] + 0.1


def test_values_stand_for_equal_shares_of_the_rows(spark):
    df = spark.createDataFrame([(float(i), float(i % 3)) for i in range(1_000)] + [(None, None)], "many double, few double")
    values = bin_values(df, ["many", "few"], bins=10)
    assert values == {"many": [float(i) for i in range(49, 1_000, 100)], "few": [0.0, 1.0, 2.0]}
    found = df.groupBy(nearest_value("many", values["many"]).alias("bin")).count().collect()
    assert {r.bin: r["count"] for r in found} == {None: 1, 49.0: 100, 949.0: 100} | {float(i): 100 for i in range(149, 949, 100)}


def test_nearest_values_by_search_are_those_by_cases(spark):
    df = spark.createDataFrame([(v, v) for v in (None, -5.0, 1.0, 2.0, 2.1, 3.0, 6.5, 6.6, 99.0)], "value double, one double")
    values = {"value": [1.0, 3.0, 10.0], "one": [4.0]}
    expected = df.select(*(nearest_value(c, found).alias(c) for c, found in values.items()))
    assert with_nearest_values(df, values).collect() == expected.collect()


def test_copies_are_dealt_evenly(spark):
    dealt = deal_evenly(spark.range(8_000).select(F.lit("same").alias("value")), 8_000, rows_per_task=500)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 8_000 and len(sizes) == 16 and max(sizes) < 700
