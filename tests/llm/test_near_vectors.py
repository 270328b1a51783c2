"""Near-duplicate vectors against all cosines in double precision."""

import numpy as np
import pytest

from tillbook.llm import near_vectors
from tillbook.llm.near_vectors import near_pairs, near_vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, least=0.98):
    def unit(v):
        v = np.array([np.nan if x is None else x for x in v or [0]], dtype=np.float32).astype(float)
        return v / np.linalg.norm(v) if np.isfinite(v).all() and v.any() else None

    units = [unit(v) for _, v, _ in rows]
    group, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(len(rows)):
            a, b = units[i], units[j]
            if i != j and rows[i][2] == rows[j][2] is not None and a is not None and b is not None and len(a) == len(b) and a @ b >= least:
                links[i] += 1
                group[find(i)] = find(j)
    smallest = {}
    for i, (vec_id, _, _) in enumerate(rows):
        smallest[find(i)] = min(smallest.get(find(i), vec_id), vec_id)
    return sorted((r[0], links[i], smallest[find(i)], r[0] == smallest[find(i)]) for i, r in enumerate(rows))


def result(spark, rows):
    return sorted(tuple(r) for r in near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect())


@pytest.mark.parametrize("block", [16, 1024])
def test_matches_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    rows = []
    for i in range(260):
        v = centres[rng.integers(12)] + rng.normal(size=24) * rng.choice([0, 0.05, 0.15, 0.25, 2])
        rows.append((i * 3, (v * rng.choice([0.01, 1, 50])).tolist(), [None, 1, 2, 2, 2][rng.integers(5)]))
    assert result(spark, rows) == expected(rows)


def test_odd_rows(spark):
    one = [1.0, 2.0, 3.0]
    rows = [(1, one, 1), (2, one, 1), (3, one, 2), (4, one, None), (5, None, 1), (6, [0.0] * 3, 1), (7, [float("nan"), 1.0, 1.0], 1),
            (8, [float("inf"), 1.0, 1.0], 1), (9, [1.0, None, 3.0], 1), (10, [], 1), (11, one[:2], 1), (2, one, 1), (12, [2.0, 4.0, 6.0], 1)]
    assert result(spark, rows) == expected(rows)
    assert result(spark, []) == []


def test_bounds_never_lose_a_pair():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(300, 64))
    b = a + rng.normal(size=a.shape) * rng.uniform(0.1, 0.3, size=(300, 1))
    exact = (a / np.linalg.norm(a, axis=1, keepdims=True)) @ (b / np.linalg.norm(b, axis=1, keepdims=True)).T >= 0.98
    assert (near_pairs(a, b, 0.98) == exact).all() and exact.any()
