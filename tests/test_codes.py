"""Codes from dictionaries that are too large for the driver."""

from pyspark.sql import functions as F

from conftest import data_root
from lendkit import jobs
from lendkit.operators.encode import frequency_dictionary, join_codes


def test_a_million_values_with_hot_ones(spark):
    i = F.col("id")
    value = F.when(i % 3 == 0, "hot").when(i % 50 == 1, None).otherwise(F.concat(F.lit("v"), i))
    rows = spark.range(1_600_000).withColumn("spelling", value)
    dictionary = frequency_dictionary(rows, ["spelling"]).checkpoint()
    assert dictionary.count() > 1_000_000
    coded = join_codes(rows, dictionary, ["spelling"]).checkpoint()
    assert coded.count() == 1_600_000
    missing = coded.where(F.col("spelling_code").isNull())
    assert missing.count() == missing.where("spelling is null").count() == rows.where("spelling is null").count()
    # By frequency and then by code point: the hot value first, the others in sorted order.
    assert coded.where("spelling = 'hot'").select("spelling_code").distinct().collect() == [(0,)]
    known = coded.where("spelling is not null").select("spelling", "spelling_code").distinct()
    both = known.join(dictionary, (F.col("spelling") == F.col("value")) & (F.col("spelling_code") == F.col("code")))
    assert both.count() == dictionary.count()
    assert join_codes(rows.limit(0), dictionary, ["spelling"]).count() == 0


def test_codes_agree_with_one_hot_blocks(spark):
    data_dir = f"{data_root()}/odd"
    slots = jobs.one_hot_blocks(spark, data_dir)
    names = [c.removesuffix("_vec") for c in slots.columns if c.endswith("_vec")]
    place = lambda c: (F.array_position(f"{c}_vec", F.lit(1.0)).cast("int") - 1).alias(f"{c}_code")
    expected = slots.select("Loan_ID", *map(place, names))
    found = jobs.coded_history(spark, data_dir).select(expected.columns)
    assert found.count() == expected.count() and found.exceptAll(expected).count() == 0
