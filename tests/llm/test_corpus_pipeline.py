"""Stages of the corpus pipeline on small made-up rows."""

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, keep_known_language, keep_one_of_near_duplicates, mix, remove_secrets, run


@pytest.fixture(scope="module")
def mixed(spark):
    """Three sources of ten documents of ten words, of which the mix takes 200, 83 and 167 words."""
    rows = [(i, "abc"[i % 3], " ".join(f"w{i}" for _ in range(10)), 0) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long")
    return mix(spark, docs, "").collect()


def test_second_copies_follow_one_pass_later(mixed):
    ids = [r["doc_id"] for r in mixed if r["source"] == "a"]
    assert len(set(ids[:10])) == 10
    assert ids[10:] == ids[:10]


def test_mixed_documents_stay_whole(mixed):
    assert all(r["text"] == " ".join([f"w{r['doc_id']}"] * 10) for r in mixed)
    assert Counter(r["source"] for r in mixed) == {"a": 20, "b": 8, "c": 17}


def test_near_duplicates_with_odd_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(50))
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("c")), (2, text("c")), (3, text("d")), (3, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert Counter(found) == Counter([(None, text("a")), (None, text("b")), (1, text("c")), (3, text("d"))])


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_all_stages_in_a_row(spark, scratch):
    draw = random.Random(8)
    words = "the river runs past an old mill where nobody has worked since spring of last year".split()
    text = lambda: " ".join(draw.choices(words, k=80))
    # Made-up credentials in one document.
    rows = [(i, text() + (" password=hunter2hunter2" if i == 3 else ""), "en", "ab"[i % 2], 0) for i in range(40)]
    rows += [(50, rows[5][1], "en", "a", 0), (51, None, "en", "a", 0), (52, "12 34 !", "en", None, 0), (53, "", None, "b", 0)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    packed = run(spark, scratch)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert ids <= set(range(40)) and len(ids) > 25
    assert packed.agg({"length": "max"}).first()[0] <= 1024


def test_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    for name, stage in STAGES:
        assert stage(spark, docs, "").count() == 0, name


def test_language_stage_without_labels(spark):
    docs = spark.createDataFrame([(1, "a word", None), (None, "12 !", None), (2, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in keep_known_language(spark, docs, "").collect()] == [1]


def test_secrets_stage_keeps_every_row(spark):
    rows = [(1, "token: abcdefgh1234 end", "en", "a", 0), (None, None, "en", "a", 0), (1, "plain", "en", "a", 0)]  # made up
    found = [r["text"] for r in remove_secrets(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()]
    assert found == ["[SECRET] end", None, "plain"]
