"""Approximate neighbours against a full ranking."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillbook.llm.neighbours import nearest_neighbours, normal_below

SCHEMA = "vec_id long, embedding array<float>"


def found(spark, rows, nearest=20, every=10):
    df = spark.createDataFrame(rows, SCHEMA)
    out = {}
    for r in nearest_neighbours(df, F.col("vec_id") % every == 0, nearest=nearest).orderBy("query", "rank").collect():
        out.setdefault(r.query, []).append((r.rank, r.id, r.score))
    return out


@pytest.mark.parametrize("lengths", ["equal", "different"])
def test_recall(spark, lengths):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(4000, 32))
    data[1000:1100] = data[1000]
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    if lengths == "different":
        data *= rng.uniform(0.2, 3, size=(4000, 1))
    data = data.astype(np.float32).astype(float)
    out = found(spark, [(i, v.tolist()) for i, v in enumerate(data)])
    assert sorted(out) == list(range(0, 4000, 10))
    hits = 0
    for q, rows in out.items():
        scores = data @ data[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(4000), -np.round(scores, 12)))[:20]
        hits += len(set(best) & {r[1] for r in rows})
        assert [r[0] for r in rows] == list(range(1, 21))
        assert [r[2] for r in rows] == pytest.approx([scores[r[1]] for r in rows])
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))
    assert hits >= 0.9 * 20 * len(out)


def test_few_and_odd_rows(spark):
    one = [1.0, 2.0]
    rows = [(0, one), (1, [2.0, 1.0]), (2, one), (3, None), (10, [0.0, 0.0]), (20, [float("nan"), 1.0]), (4, [1.0, None]), (5, [1.0]), (None, one), (2, one),
            (30, [-1.0, 0.0])]
    out = found(spark, rows)
    assert out[0] == [(1, 2, 5.0), (2, 1, 4.0), (3, 30, -1.0)]
    assert sorted(out) == [0, 30]
    assert found(spark, []) == {} and found(spark, [(0, one)]) == {}


def test_normal_distribution():
    assert normal_below(np.array([-1.0, 0.0, 2.0])) == pytest.approx([0.158655, 0.5, 0.977250], abs=1e-5)
