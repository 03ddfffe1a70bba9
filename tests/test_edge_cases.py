"""Edge cases of fills, profiles, ratios, splits and readers."""

import math
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendkit.functions.derived import income_ratio, total_income
from lendkit.functions.split import key_bucket
from lendkit.operators import profile
from lendkit.operators.impute import fit_mean_fill, fit_mode_fill
from lendkit.schema import HISTORY_SCHEMA, NA_TOKENS
from lendkit.sources.csv import read_csv, read_csv_na


def test_mean_fill_truncates_int_and_keeps_fraction(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "x int")
    assert [r.x for r in fit_mean_fill(df, ["x"]).apply(df).collect()] == [1, 2, 2, 1]
    frac = fit_mean_fill(df, ["x"], truncate=False).apply(df)
    assert frac.schema["x"].dataType == T.DoubleType()
    assert round(frac.collect()[3].x, 6) == 1.666667


def test_negative_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-1,), (-2,), (None,)], "x int")
    assert fit_mean_fill(df, ["x"]).fills[0].value == -1


def test_mode_ignores_null_and_ties_to_smallest(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "c", None, None, None]], "x string")
    counts = profile.value_counts(df, ["x"])
    modes = profile.column_modes(spark, counts, ["x"]).collect()
    assert (modes[0].mode, modes[0].rows) == ("a", 2)
    assert profile.max_frequency(counts).collect()[0].max_rows == 3
    groups = profile.most_frequent_groups(counts).collect()
    assert [(g.value, g.rows) for g in groups] == [(None, 3)]


def test_numeric_mode_ties_use_numeric_order(spark):
    df = spark.createDataFrame([(v,) for v in [10, 10, 9, 9, 100]], "x int")
    modes = profile.column_modes(spark, profile.value_counts(df, ["x"]), ["x"]).collect()
    assert modes[0].mode == "9"


def test_all_missing_column_has_no_mode(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b")], "x string, y string")
    modes = {r.column: (r.mode, r.rows) for r in profile.column_modes(spark, profile.value_counts(df, ["x", "y"]), ["x", "y"]).collect()}
    assert modes["x"] == (None, 0)
    plan = fit_mode_fill(spark, df, ["x"])
    assert plan.fills[0].value is None
    assert plan.apply(df).where("x IS NULL").count() == 2


def test_nan_counts_as_missing_and_is_skipped_by_means(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "d double, s string")
    got = {r.column: r.missing for r in profile.missing_counts(df).collect()}
    assert got == {"d": 2, "s": 1}
    assert profile.column_means(df, ["d"]).collect()[0][0] == 1.0


def test_ratio_of_zero_amount_is_null(spark):
    df = spark.createDataFrame([(100, 50.0, 0), (100, float("nan"), 10), (100, 0.0, 10)], "a int, b double, l int")
    rows = df.select(total_income(F.col("a"), F.col("b")).alias("t"), "l").select(
        "t", income_ratio(F.col("t"), F.col("l")).alias("r")
    ).collect()
    assert rows[0].r is None and rows[0].t == 150.0
    assert rows[1].t is None and rows[1].r is None
    assert rows[2].r == 10.0


def test_keyed_split_ignores_partitioning(spark):
    ids = [(f"LN{i:010d}",) for i in range(500)] + [("LN0000000000",)] * 50
    df = spark.createDataFrame(ids, "Loan_ID string")
    a = {(r.Loan_ID, r.b) for r in df.repartition(2).select("Loan_ID", key_bucket(F.col("Loan_ID")).alias("b")).collect()}
    b = {(r.Loan_ID, r.b) for r in df.repartition(5).select("Loan_ID", key_bucket(F.col("Loan_ID")).alias("b")).collect()}
    assert a == b
    assert all(0 <= x <= 99 for _, x in a)


def test_category_shares_keep_listed_values(spark):
    df = spark.createDataFrame([("Graduate",), ("graduate",), (None,)], "Education string")
    rows = {r.Education: (r.rows, r.share) for r in profile.category_shares(df, "Education", ["Graduate", "Not Graduate"]).collect()}
    assert rows == {"Graduate": (1, 1.0), "Not Graduate": (0, 0.0)}
    empty = df.where("Education = 'x'")
    rows = {r.Education: (r.rows, r.share) for r in profile.category_shares(empty, "Education", ["Graduate", "Not Graduate"]).collect()}
    assert rows == {"Graduate": (0, None), "Not Graduate": (0, None)}


def test_read_csv_na_turns_tokens_into_null(spark, scratch):
    path = os.path.join(scratch, "h.csv")
    with open(path, "w") as f:
        f.write("Loan_ID,LoanAmount\nLN1,1\nLN2,NA\nLN3,\nLN4, 2.0 \nLN5,n/a\n")
    schema = T.StructType([T.StructField("Loan_ID", T.StringType()), T.StructField("LoanAmount", T.IntegerType())])
    got = [r.LoanAmount for r in read_csv_na(spark, path, schema).orderBy("Loan_ID").collect()]
    assert got == [1, None, None, 2, None]
    assert "NA" in NA_TOKENS and "" in NA_TOKENS


def test_read_csv_infers_types(spark, scratch):
    path = os.path.join(scratch, "h.csv")
    with open(path, "w") as f:
        f.write("Loan_ID,LoanAmount,Term\nLN1,1,360\nLN2,NA,\n")
    df = read_csv(spark, path)
    assert df.schema["LoanAmount"].dataType == T.StringType()
    assert df.schema["Term"].dataType == T.IntegerType()
    typed = read_csv(spark, path, HISTORY_SCHEMA)
    assert typed.schema == HISTORY_SCHEMA


def test_missing_flags_never_null(spark):
    from lendkit.functions.missing import missing_flags

    df = spark.createDataFrame([("a", None, float("nan")), ("b", "x", 1.0)], "Loan_ID string, s string, d double")
    rows = missing_flags(df).collect()
    assert [(r.s_missing, r.d_missing) for r in rows] == [(True, True), (False, False)]
    assert not any(v is None for r in rows for v in r)
    assert not math.isnan(1.0)


def test_train_test_split_by_key_is_disjoint_and_complete(spark):
    from lendkit.functions.split import train_test_split

    ids = [(f"LN{i:010d}", i) for i in range(2000)] + [("LN0000000000", -1)] * 300
    df = spark.createDataFrame(ids, "Loan_ID string, n int")
    train, test = train_test_split(df, key="Loan_ID")
    a, b = train.count(), test.count()
    assert a + b == df.count()
    assert train.join(test, "Loan_ID").count() == 0
    assert 0.6 < a / (a + b) < 0.85
    r_train, r_test = train_test_split(df, (0.5, 0.5))
    assert r_train.count() + r_test.count() == df.count()


def test_columns_of_many_values_are_coded(spark):
    from lendkit.operators.encode import code_expr, frequency_dictionary, frequency_labels, sorted_dictionary

    names = sorted(f"v{i}" for i in range(20_000))
    df = spark.createDataFrame([(n, "a") for n in names] + [("v7", None)], "x string, y string")
    codes = {r.value: r.code for r in sorted_dictionary(df, ["x", "y"]).where("column = 'x'").collect()}
    assert codes == {n: i for i, n in enumerate(names)}
    by_rows = ["v7", *(n for n in names if n != "v7")]
    assert [r.value for r in frequency_dictionary(df, ["x"]).orderBy("code").collect()] == by_rows
    labels = frequency_labels(df, ["x", "y"])
    assert labels == {"x": by_rows, "y": ["a"]}
    coded = df.where("x IN ('v7', 'v9999')").select("x", code_expr("x", labels["x"]).alias("code")).distinct()
    assert {r.x: r.code for r in coded.collect()} == {"v7": 0.0, "v9999": 19_999.0}


def test_count_where_counts_each_predicate(spark):
    df = spark.createDataFrame([("Graduate",), ("Not Graduate",), ("Graduate",), (None,)], "Education string")
    row = profile.count_where(df, {"graduates": F.col("Education") == "Graduate", "others": F.col("Education") == "Not Graduate"}).collect()[0]
    assert (row.graduates, row.others) == (2, 1)


def test_history_fingerprint_follows_the_files(spark, scratch):
    from lendkit.jobs import _input_fingerprint

    df = spark.createDataFrame([("a",), ("b",)], "x string")
    df.write.parquet(f"{scratch}/t.parquet")
    first = _input_fingerprint(spark, f"{scratch}/t.parquet")
    assert first == _input_fingerprint(spark, f"{scratch}/t.parquet")
    df.union(df).write.mode("overwrite").parquet(f"{scratch}/t.parquet")
    assert _input_fingerprint(spark, f"{scratch}/t.parquet") != first


def test_preview_orders_nulls_first_and_nan_last(spark):
    from lendkit.operators.relational import preview

    df = spark.createDataFrame(
        [("b", 1.0), ("a", float("nan")), ("a", 2.0), (None, 5.0), ("a", None), ("c", 0.0), ("a", 2.0)],
        "k string, x double",
    )
    rows = [(r.rank, r.k, r.x) for r in preview(df, 5).collect()]
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
    assert [(k, x) for _, k, x in rows][:4] == [(None, 5.0), ("a", None), ("a", 2.0), ("a", 2.0)]
    assert rows[4][1] == "a" and math.isnan(rows[4][2])
