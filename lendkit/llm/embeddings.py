"""Near duplicates among embeddings, found through shared spherical caps.

The caps' directions form a random product code: a direction is a code word for each block
of a rotated vector's coordinates.  Each vector is decoded to the list of all directions
that it exceeds a threshold with; only vectors that share one are compared.  A pair counts
in the first cap that it shares, so nothing has to be found distinct afterwards, and every
group of compared vectors returns a row per vector, not per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendkit.llm.components import connected_components
from lendkit.llm.storage import checkpointed

BLOCKS = 2
#: Directions of a code for each vector of the largest group, so that a cap holds about as many
#: vectors in a table of any size; and the fewest words of a block.
DIRECTIONS_PER_VECTOR = 16
LEAST_WORDS = 128
#: Independent codes, and the directions of each that a vector exceeds on average.  More find
#: more pairs and compare more; these find over 99 of 100 pairs at a cosine of 0.93.
CODES = 8
CAPS_PER_VECTOR = 5
#: Vectors compared at once; those of a fuller cap are dealt into parts, compared pair by pair.
PART_ROWS = 512
#: Scores held at once for each block.
HELD_SCORES = 1 << 22


class ProductCode:
    """The ``number``-th set of directions for vectors of one dimension; the same on every executor."""

    def __init__(self, dimension: int, number: int, size: int):
        self.size, self.first = size, number * size**BLOCKS
        draw = np.random.default_rng([dimension, number])
        self.rotation = np.linalg.qr(draw.standard_normal((dimension, dimension)))[0]
        self.blocks = [b for b in np.array_split(np.arange(dimension), BLOCKS) if len(b)]
        words = [draw.standard_normal((size, len(b))) for b in self.blocks]
        share = [np.sqrt(len(b) / dimension) for b in self.blocks]
        self.words = [w / np.linalg.norm(w, axis=1, keepdims=True) * s for w, s in zip(words, share, strict=True)]
        # The threshold is what random vectors exceed with CAPS_PER_VECTOR directions on average.
        # The best sums are made of each block's best words.
        random = draw.standard_normal((64, dimension))
        most = CAPS_PER_VECTOR * len(random)
        total = np.zeros((len(random), 1))
        for score in self.scores(random / np.linalg.norm(random, axis=1, keepdims=True)):
            total = (total[:, :, None] + np.sort(score)[:, None, -most:]).reshape(len(random), -1)
        self.least = np.partition(total.ravel(), -most)[-most]

    def scores(self, unit: np.ndarray) -> list[np.ndarray]:
        turned = unit @ self.rotation
        return [turned[:, b] @ w.T for b, w in zip(self.blocks, self.words, strict=True)]

    def decode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and directions of all scores above the threshold, extended block by block.

        A word or a beginning is given up if it can't reach the threshold with the best other words.
        """
        scores = self.scores(unit)
        best = np.array([s.max(1) for s in scores])
        row, code, total = np.arange(len(unit)), np.zeros(len(unit), np.int64), np.zeros(len(unit))
        for i, score in enumerate(scores):
            most = max(1, (score >= (self.least - best.sum(0) + best[i])[:, None]).sum(1).max())
            words = np.argpartition(score, -most)[:, -most:]
            extended = total[:, None] + np.take_along_axis(score, words, 1)[row]
            at, place = np.nonzero(extended >= (self.least - best[i + 1 :].sum(0))[row][:, None])
            row, code, total = row[at], code[at] * self.size + words[row[at], place], extended[at, place]
        return row, code + self.first


_code = lru_cache(maxsize=64)(ProductCode)


def all_caps(unit: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the directions of all codes that they exceed, both ascending."""
    found, step = [], max(1, HELD_SCORES // size)
    for start in range(0, len(unit), step):
        for number in range(CODES):
            row, code = _code(unit.shape[1], number, size).decode(unit[start : start + step])
            found.append((row + start, code))
    row, code = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((code, row))
    return row[order], code[order]


def _unit(vectors: pa.Array) -> np.ndarray:
    """The vectors, all of one length, as rows of length 1."""
    found = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    found /= np.abs(found).max(1, keepdims=True)  # so that the squares neither vanish nor overflow
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _capped(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each vector and cap that holds it, with all the vector's caps."""
    for batch in batches:
        lengths = batch.column("dimension").to_numpy()
        for dimension in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == dimension))
            row, code = all_caps(_unit(rows.column("embedding")), size)
            starts = np.searchsorted(row, np.arange(rows.num_rows + 1)).astype(np.int32)
            caps = pa.ListArray.from_arrays(pa.array(starts), pa.array(code))
            out = rows.append_column("caps", caps).take(pa.array(row)).append_column("cap", pa.array(code))
            for start in range(0, out.num_rows, 10_000):
                yield out.slice(start, 10_000)


def _groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.RecordBatch]:
    """The runs of two or more rows with equal ``key`` columns."""
    rows = None
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([rows, batch]).combine_chunks().to_batches()[0] if rows else batch
        changed = np.zeros(len(rows) - 1, bool)
        for column in (rows.column(name).to_numpy(zero_copy_only=False) for name in key):
            changed |= column[1:] != column[:-1]
        starts = np.concatenate([[0], np.nonzero(changed)[0] + 1])
        sizes = np.diff(starts)
        for i in np.nonzero(sizes > 1)[0]:
            yield rows.slice(starts[i], sizes[i])
        rows = rows.slice(starts[-1])
    if rows and len(rows) > 1:
        yield rows


def _linked(rows: pa.RecordBatch, least_cosine: float) -> Iterator[tuple]:
    """Node, links and smallest connected node of each linked vector among those of one cap."""
    of = lambda name: rows.column(name).to_numpy()
    unit, part = _unit(rows.column("embedding")), of("part")
    link = unit @ unit.T >= least_cosine
    np.fill_diagonal(link, False)
    if of("low")[0] != of("high")[0]:
        link &= part[:, None] != part
    if not link.any():
        return
    code, row = rows.column("caps").flatten().to_numpy(), np.repeat(np.arange(len(rows)), rows.column("caps").value_lengths())
    earlier = code < of("cap")[0]
    caps, place, count = np.unique(code[earlier], return_inverse=True, return_counts=True)
    shared = np.zeros((len(rows), len(caps)), np.float32)
    shared[row[earlier], place] = 1
    shared = shared[:, count > 1]
    link &= shared @ shared.T == 0
    copies, node = of("copies"), of("node")
    least, before = node, None
    while before is None or (least != before).any():
        before = least
        least = np.minimum(least, np.where(link, least, np.iinfo(np.int64).max).min(1))
    for i in np.nonzero(link.any(1))[0]:
        yield int(node[i]), int(copies[link[i]].sum()), int(least[i])


def link_near_duplicates(
    vectors: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
    group_col: str = "label",
) -> DataFrame:
    """Link vectors of one group whose cosine is ``least_cosine`` or more.

    Returns for each row of ``vectors``: ``vec_id`` (a whole number), ``n_links``,
    ``component_id`` (the smallest id reachable over links, its own included) and ``kept``,
    true for that smallest one.

    Vectors link with nothing if they or their group are NULL, or if they are empty, zero or
    hold a NULL or non-finite component; those of different lengths don't link either.  Equal
    vectors are compared once.  Repeated rows count as vectors of their own.  Other columns are
    left out; an empty table gives no row.
    """
    rows = vectors.select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding"), F.col(group_col).alias("group")
    )
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col("group").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    distinct = checkpointed(
        rows.where(usable)
        .groupBy("group", "embedding")
        .agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"))
    )
    known = distinct.withColumn("dimension", F.size("embedding"))
    schema = known.drop("caps").schema.simpleString()[len("struct<") : -1]
    largest = known.groupBy("group", "dimension").count().agg(F.max("count")).first()[0] or 0
    size = max(LEAST_WORDS, ceil((DIRECTIONS_PER_VECTOR * largest) ** (1 / BLOCKS)))
    capped = checkpointed(known.mapInArrow(partial(_capped, size), f"{schema},caps:array<bigint>,cap:bigint"))
    compared = _dealt_into_parts(capped, F.hash("node"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["group", "dimension", "cap", "low", "high"]):
            if found := list(_linked(group, least_cosine)):
                columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["node", "links", "least"])

    found = checkpointed(compared.mapInArrow(links, "node long, links long, least long"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    nodes = distinct.join(counts, "node", "left").join(components, "node", "left")
    of_vector = nodes.select(
        F.col("group"),
        "embedding",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    joined = rows.join(of_vector, ["group", "embedding"], "left")
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _dealt_into_parts(capped: DataFrame, by: Column) -> DataFrame:
    """The rows of each cap together, in parts of about ``PART_ROWS`` rows.

    A cap of n parts becomes a group for each pair of parts, ``low`` and ``high``.
    """
    cap = ["group", "dimension", "cap"]
    full = capped.groupBy(*cap).count().where(F.col("count") > PART_ROWS)
    parts = F.coalesce(F.ceil(F.col("count") / PART_ROWS), F.lit(1)).cast("int")
    dealt = capped.join(full, cap, "left").withColumn("parts", parts).withColumn("part", F.pmod(by, "parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    paired = dealt.drop("count").select("*", other)
    groups = paired.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    return groups.repartition(*cap, "low", "high").sortWithinPartitions(*cap, "low", "high")
