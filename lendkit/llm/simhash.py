"""SimHash fingerprints of documents and groups of documents whose fingerprints are close.

Fingerprints that differ in at most k bits agree, in one of k // 2 + 1 segments, in all bits
but at most one.  So each fingerprint is indexed under every segment with every single bit
left out; equal index entries are joined and the whole fingerprints compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendkit.llm.components import connected_components
from lendkit.llm.storage import checkpointed

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once, to bound the memory of a very long text.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's SimHash as a signed 64-bit number; 0 for a text without words.

    ASCII letters are lower-cased and words end at ASCII white space.  A bit is set if it is
    set in over half of the hashes of all runs of ``shingle_words`` words, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, runs))
    total, counts = 0, np.zeros(BITS, np.uint64)
    for some in batched(hashes, COUNTED_AT_ONCE):
        total += len(some)
        counts += np.unpackbits(np.array(some, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of each row."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(made, f"doc_id {id_type}, fingerprint long")


def _long(value: int) -> Column:
    """A 64-bit pattern as a literal of Spark's signed type."""
    return F.lit(value - (1 << BITS) if value >= 1 << (BITS - 1) else value).cast("long")


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct numbers in ``fingerprint`` that differ in 1 to ``max_bits`` bits.

    A pair may appear once for each segment.
    """
    segments = max_bits // 2 + 1
    bounds = [BITS * i // segments for i in range(segments + 1)]
    entries = []
    for low, high in zip(bounds, bounds[1:], strict=False):
        segment = (1 << high) - (1 << low)
        entries += [
            F.struct(
                F.lit(bit).alias("left_out"),
                F.col("fingerprint").bitwiseAND(_long(segment & ~(1 << bit))).alias("rest"),
                _long(segment).alias("segment"),
                # Pairs equal in the whole segment share all its entries; the first one counts.
                _long(1 << bit if bit > low else segment & -segment).alias("bit"),
                F.lit(bit == low).alias("first"),
            )
            for bit in range(low, high)
        ]
    index = prints.select("fingerprint", F.inline(F.array(*entries)))
    left = index.withColumnRenamed("fingerprint", "a")
    right = index.select(F.col("fingerprint").alias("b"), "left_out", "rest")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    here = differing.bitwiseAND(F.col("segment"))
    return (
        left.join(right.hint("merge"), ["left_out", "rest"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits))
        .where((here == F.col("bit")) | (F.col("first") & (here == 0)))
        .select("a", "b")
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row of ``docs``.

    The component is the smallest id reachable over links of at most ``max_bits`` differing
    bits.  Documents without words (NULL, empty) share fingerprint 0 and are linked like any
    other.  Repeated rows are returned each.  Other columns are left out.  An empty table
    gives no row.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    pairs = checkpointed(close_pairs(nodes, max_bits))
    linked = connected_components(pairs)
    # These tables grow with the documents, so none is broadcast through the driver.
    # The component's smallest document may have any of its fingerprints.
    group = F.coalesce("component", "fingerprint")
    of_print = nodes.join(linked.hint("merge"), nodes.fingerprint == linked.node, "left").select("fingerprint", "first_id", group.alias("group"))
    smallest = of_print.groupBy("group").agg(F.min("first_id").alias("component_id"))
    components = of_print.join(smallest.hint("merge"), "group").select("fingerprint", "component_id")
    return prints.join(components.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
