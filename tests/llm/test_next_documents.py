"""Each document's next one, whether the bounds of the ranges are sent to all tasks or joined."""

import pytest

from lendkit.llm import neighbours


@pytest.mark.parametrize("sent", [0, neighbours.SENT_RANGES])
def test_next_text(spark, monkeypatch, sent):
    monkeypatch.setattr(neighbours, "SENT_RANGES", sent)
    texts = {i * i: f"text {i}" for i in range(300)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    ids = sorted(texts, reverse=True)
    expected = {i: texts[after] for i, after in zip(ids, ids[1:] + ids[:1], strict=True)}
    assert {r["doc_id"]: r["next_text"] for r in neighbours.with_next_text(rows).collect()} == expected
