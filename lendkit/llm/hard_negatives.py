"""Mining hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of whole numbers and exact.  Blocks of anchors are multiplied with
blocks of rows in float32, once for each of a few small primes: residues are so small that
their sums are exact there.  The Chinese remainder theorem then gives the whole score.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendkit.llm.storage import checkpointed

#: float32 holds every whole number up to this one.
EXACT_IN_FLOAT32 = 1 << 24
#: Squared length of a row's whole numbers up to which all steps fit 64 bits.
MOST_SQUARED = 1 << 52
#: Rows and anchors that a task multiplies; scores are held for fewer anchors at a time.
ROWS_PER_BLOCK = 8_192
ANCHORS_PER_BLOCK = 4_096
ANCHORS_AT_ONCE = 256
LEAST = np.iinfo(np.int64).min


def moduli(dims: int, most: int) -> list[int]:
    """Primes for scores of up to ``most`` in size, whose residues' products add up exactly in float32."""
    found, product = [], 1
    candidate = 2 * math.isqrt(EXACT_IN_FLOAT32 // max(1, dims)) + 1
    while product <= 2 * most:
        if candidate < 3:
            raise ValueError(f"vectors of {dims} components are too long")
        if all(candidate % i for i in range(2, math.isqrt(candidate) + 1)):
            found.append(candidate)
            product *= candidate
        candidate -= 1
    return found


def residues(numbers: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Whole numbers modulo each prime, those nearest to 0."""
    return [((numbers + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of ``left`` with all of ``right``, from their ``residues``."""
    value, product = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, p in zip(left, right, primes, strict=True):
        found = (a @ b.T).astype(np.int64)
        value += (found - value) % p * pow(product, -1, p) % p * product
        product *= p
    return np.where(value > product // 2, value - product, value)


def best_within(
    scores: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, keep: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places of each row's ``keep`` highest scores from ``low`` to ``high``; equal ones go by column."""
    inside = np.where(allowed & (scores >= low[:, None]) & (scores <= high[:, None]), scores, LEAST)
    if inside.shape[1] > keep:
        enough = np.partition(inside, -keep, axis=1)[:, -keep]
        inside[inside < enough[:, None]] = LEAST
    row, column = np.nonzero(inside != LEAST)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < keep
    return row[kept], column[kept]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().astype(np.int64).reshape(len(lists), -1)


def _search(primes: list[int], same_label: bool, keep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compares a block of anchors with a block of rows, within each of the anchors' ``bounds``."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        found = []
        if len(anchors) and len(rows):
            ids, row_residues = rows["id"].to_numpy(), residues(_matrix(rows["numbers"]), primes)
            names = np.concatenate([anchors["label"].to_numpy(), rows["label"].to_numpy()])
            labels = np.unique(names, return_inverse=True)[1]
            own, others = labels[: len(anchors)], labels[len(anchors) :]
            for at in range(0, len(anchors), ANCHORS_AT_ONCE):
                some = anchors.slice(at, ANCHORS_AT_ONCE)
                anchor_ids = some["id"].to_numpy()
                scores = exact_scores(residues(_matrix(some["numbers"]), primes), row_residues, primes)
                equal = own[at : at + len(some), None] == others
                allowed = equal & (anchor_ids[:, None] != ids) if same_label else ~equal
                bounds = _matrix(some["bounds"]).reshape(len(some), -1, 3)
                for of, low, high in bounds.transpose(1, 2, 0):
                    row, column = best_within(scores, allowed, low, high, keep)
                    found.append((anchor_ids[row], of[row], ids[column], scores[row, column]))
        columns = zip(*found, strict=True) if found else [[np.zeros(0, np.int64)]] * 4
        return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in columns], ["anchor_id", "of", "found_id", "score"])

    return search


def _best(anchors: DataFrame, rows: DataFrame, grid: tuple[int, int], search: Callable, keep: int) -> DataFrame:
    """The ``keep`` best rows for each of the anchors' bounds, over all blocks of anchors and rows."""
    parts = {"anchor_block": grid[0], "row_block": grid[1]}

    def dealt(df: DataFrame, own: str) -> DataFrame:
        """Each row in one block of its own kind, beside every block of the other kind."""
        other = next(p for p in parts if p != own)
        placed = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts[own])).cast("int"))
        copied = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(parts[other] - 1))))
        return copied.repartition(grid[0] * grid[1], *parts)

    renamed = anchors.toDF(*(f"anchor_{c}" for c in anchors.columns)).toDF(*anchors.columns)  # apart from ``rows``
    pairs = dealt(renamed, "anchor_block").groupBy(*parts).cogroup(dealt(rows, "row_block").groupBy(*parts))
    found = pairs.applyInArrow(search, "anchor_id long, of long, found_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= keep)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    A component x counts as floor(``scale`` * x) and a score is the inner product of these whole
    numbers.  An anchor's positives are the ``positives`` other rows of its label with the highest
    scores; a positive's negatives are the ``negatives`` rows of other labels with the highest
    scores among those that reach ``least_percent`` of its score and don't exceed it.  Ties go to
    the smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    ``is_anchor`` tells the anchors among ``vectors``; ids and labels are whole numbers.  Rows with
    a NULL id, label, vector or component, or one that isn't finite, take no part, nor do vectors
    whose whole numbers have a squared length above 2**52.  Shorter vectors count as filled up
    with zeros.  Of rows that repeat an id, the smallest counts.  Other columns are left out; an
    empty table gives no row.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MOST_SQUARED))
    named = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        is_anchor.alias("anchor"),
    )
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    squared = F.aggregate("numbers", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    found = named.dropna(subset=["id", "label", "vector"]).where(usable).withColumn("numbers", whole).where(squared <= MOST_SQUARED)
    once = found.groupBy("id").agg(F.min(F.struct("label", "numbers", "anchor")).alias("row")).select("id", "row.*")
    rows = checkpointed(once)
    size = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("numbers")), F.max(squared)).first()
    dims, primes = max(1, size[2] or 1), moduli(size[2] or 1, int(size[3] or 1) + 1)
    grid = (-(-size[1] // ANCHORS_PER_BLOCK) or 1, -(-size[0] // ROWS_PER_BLOCK) or 1)
    filled = F.concat("numbers", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("numbers")))
    rows = rows.withColumn("numbers", filled.cast("array<int>"))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    any_score = F.array(*(F.lit(x).cast("long") for x in (0, -MOST_SQUARED, MOST_SQUARED)))
    near = checkpointed(_best(anchors.withColumn("bounds", any_score), rows, grid, _search(primes, True, positives), positives))
    # Bounds without a score, for anchors with fewer positives.
    none = F.array(*(F.lit(x).cast("long") for x in (-1, 1, 0)))
    lowest = F.expr(f"(score * {least_percent} + 99) div 100")
    bounds = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.array("found_id", lowest, "score")).alias("bounds"))
    all_bounds = F.flatten(F.concat("bounds", F.array_repeat(none, F.lit(positives) - F.size("bounds"))))
    bounded = anchors.join(bounds.withColumn("bounds", all_bounds), "id")
    hard = _best(bounded, rows, grid, _search(primes, False, negatives), negatives)
    scored = near.select("anchor_id", F.col("found_id").alias("of"), F.col("score").alias("positive_score"))
    return hard.join(scored, ["anchor_id", "of"]).select(
        "anchor_id",
        F.col("of").alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
