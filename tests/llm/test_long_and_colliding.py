"""Very long strings, and words whose shorter digests are equal."""

import random
import string
import time

from pyspark.sql import functions as F

from lendkit.llm.passages import remove_repeated_passages
from lendkit.llm.secrets import learn_characters, randomness
from lendkit.llm.version_sketch import compare_versions, sketch


def mean_ratio(text, ratios):
    pairs = list(zip(text, text[1:], strict=False))
    return sum(round(ratios[ord(a) * 128 + ord(b)], 4) for a, b in pairs) / len(pairs)


def test_randomness_of_a_very_long_string(spark):
    draw = random.Random(2)  # made-up strings, no real secrets
    texts = ["".join(draw.choices(string.ascii_letters + string.digits, k=k)) for k in (20, 33, 1_000_000)]
    rows = spark.createDataFrame([(t, True) for t in texts] + [("ordinary_identifier", False)], "string string, secret boolean")
    started = time.monotonic()
    ratios = learn_characters(rows)
    found = {r["string"]: r["r"] for r in rows.select("string", randomness(F.col("string"), ratios).alias("r")).collect()}
    assert time.monotonic() - started < 60
    assert all(abs(found[t] - mean_ratio(t, ratios)) < 1e-6 for t in found)


def test_passages_that_differ_in_one_colliding_word(spark):
    # These two words have the same 32-bit digest.
    rows = [(i, " ".join(f"w{j}" for j in range(6)) + f" {word} " + " ".join(f"v{j}" for j in range(6))) for i, word in enumerate(["ñasqueí", "miosco", "miosco"])]
    found = {r["doc_id"]: r["n_removed"] for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: 0, 1: 0, 2: 13}


def test_versions_that_no_sketch_can_tell_apart(spark):
    row = spark.createDataFrame([([1, 2, 3], [2, 3, 4])], "a array<bigint>, b array<bigint>")
    spoilt = F.transform(sketch(F.col("a")), lambda c: c.withField("check", F.lit(0).cast("long")))
    found = row.select(compare_versions(F.col("a"), F.col("b"), spoilt, sketch(F.col("b"))).alias("d")).first()["d"]
    assert (found["left"], found["right"]) == ([1], [4])
