"""Links between embeddings against all pairs, and the caps that find them."""

import numpy as np
import pytest

from lendkit.llm.embeddings import ProductCode, all_caps, link_near_duplicates


def near(vectors, cosine, draw):
    """For each unit vector another one at the given cosine."""
    other = draw.standard_normal(vectors.shape)
    other -= (vectors * other).sum(1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other, axis=1, keepdims=True)


def unit(rows, draw, dimension=64):
    vectors = draw.standard_normal((rows, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimension", [1, 2, 64])
def test_decoded_directions_are_all_above_the_threshold(dimension):
    code, vectors = ProductCode(dimension, 3, 90), unit(40, np.random.default_rng(2), dimension)
    totals = np.zeros((40, 1))
    for score in code.scores(vectors):
        totals = (totals[:, :, None] + score[:, None, :]).reshape(40, -1)
    row, found = code.decode(vectors)
    assert set(zip(row, found - code.first, strict=True)) == set(zip(*np.nonzero(totals >= code.least), strict=True))


@pytest.mark.parametrize("size", [128, 1_000])
def test_caps_of_any_number_find_near_vectors(size):
    draw = np.random.default_rng(6)
    some = unit(1_000, draw)
    first, second = (set(zip(*map(np.ndarray.tolist, all_caps(v, size)), strict=True)) for v in (some, near(some, 0.93, draw)))
    assert len({row for row, _ in first & second}) > 970


def test_chains_of_links_equal_all_pairs(spark):
    draw = np.random.default_rng(7)
    steps = [unit(60, draw)]
    for _ in range(4):
        steps.append(near(steps[-1], 0.96, draw))
    vectors = np.concatenate(steps)
    labels = [int(i % 60 % 3) for i in range(len(vectors))]
    rows = [(int(1_000 - i), v.tolist(), label, "clash") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    rows += [(2_000, rows[0][1], rows[0][2], "x"), rows[5], (2_001, None, 1, "x"), (2_002, rows[1][1], None, "x"), (2_003, [0.0] * 64, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long, n_links string")

    usable = [r for r in rows if r[1] is not None and r[2] is not None and any(r[1])]
    matrix, label, ids = np.array([r[1] for r in usable]), np.array([r[2] for r in usable]), np.array([r[0] for r in usable])
    link = (matrix @ matrix.T >= 0.93) & (label[:, None] == label)
    least, before = ids, None
    while before is None or (least != before).any():
        before, least = least, np.where(link, least, 10**6).min(1)
    expected = [(int(i), int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, link.sum(1), least, strict=True)]
    expected += [(i, 0, i, True) for i in (2_001, 2_002, 2_003)]
    found = [tuple(r) for r in link_near_duplicates(table).collect()]
    assert sorted(found) == sorted(expected) and sum(n > 0 for _, n, *_ in found) > 250
    assert link_near_duplicates(table.limit(0)).count() == 0
