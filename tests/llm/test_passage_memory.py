"""A worker must not need many times the size of a batch of documents to look for repeated passages."""

import random
import tracemalloc

import pyarrow as pa

from lendkit.llm.passages import runs_by_shard


class Batches:
    """Hands batches to a function in this process, where its memory can be measured."""

    def __init__(self, *batches):
        self.batches = batches

    def mapInArrow(self, function, schema):
        return function(iter(self.batches))


def test_memory_of_cutting_a_batch():
    draw = random.Random(3)
    words = [f"w{draw.randrange(10**5)}" for _ in range(50_000)]
    texts = [" ".join(words[i % 997 * 50 :][:400]) for i in range(5_000)]  # made-up documents, about 12 MB
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array([*texts[:-1], None])], ["doc_id", "text"])
    tracemalloc.start()
    try:
        found = sum(b.num_rows for b in runs_by_shard(Batches(batch), 13, 64, []))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 65
    assert peak < 6 * batch.nbytes
