"""A passage that all documents share must be found, and must not fill one shard."""

import random
from collections import Counter

import numpy as np
import pytest

from lendkit.llm.passages import _unpacked, frequent_groups, remove_repeated_passages, runs_by_shard

WINDOW, SHARDS = 13, 64


@pytest.fixture
def texts():
    """Made-up documents with one passage in common, at times cut short or said twice."""
    draw = random.Random(4)
    own = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    shared = own(60)
    made = []
    for i in range(600):
        low, high = (draw.randrange(20), 60 - draw.randrange(20)) if i % 3 else (0, 60)
        made.append(" ".join(own(draw.randrange(30)) + shared[low:high] * (1 + (i % 50 == 0)) + own(draw.randrange(30))))
    return [*made, None, "", " ".join(["again"] * 40), " ".join(["again"] * 30)]


@pytest.fixture
def docs(spark, texts):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    yield spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_shared_passage_equals_brute_force(docs, texts):
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[j : j + WINDOW]) for j in range(len(words) - WINDOW + 1)]
        gone = {j + k for j, w in enumerate(windows) if first.get(w, i) < i for k in range(WINDOW)}
        expected[i] = len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)
        for w in windows:
            first.setdefault(w, i)
    found = remove_repeated_passages(docs, WINDOW).collect()
    assert {r["doc_id"]: (r["n_removed"], r["kept"]) for r in found} == expected


def test_no_shard_holds_the_shared_passage_of_all(docs, texts):
    def fullest(frequent):
        words = Counter()
        for r in runs_by_shard(docs, WINDOW, SHARDS, frequent).where("shard >= 0").collect():
            words[r["shard"]] += int(_unpacked(r["lengths"], np.int64).sum())
        return max(words.values())

    frequent = frequent_groups(docs.select("text"), len(texts))
    assert 50 <= len(frequent) <= 60
    assert fullest(frequent) * 3 < fullest([])
