"""Word mixes against an iterative calculation of the targets."""

import random

import pytest
from pyspark.sql import functions as F

from tillbook.llm.mixing import cycled_weights, mix_sources, take_copies, word_count

SCHEMA = "id long, source string, size long"


def expected_targets(sizes, share=1.5, most=2.0, cycle=(3, 1, 2)):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: cycle[i % 3] for i, s in enumerate(order)}
    target, left, free = {}, share * sum(sizes.values()), set(order)
    while True:
        rate = left / sum(weight[s] for s in free)
        full = {s for s in free if rate * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: rate * weight[s] for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full


def mixed(spark, rows, seed=0):
    df = spark.createDataFrame(rows, SCHEMA)
    return [r for r in mix_sources(df, cycled_weights(df), share=1.5, seed=seed).collect() for _ in range(r.times)]


@pytest.mark.parametrize("hot", [0.0, 0.5])
def test_targets_and_totals(spark, hot):
    rng = random.Random(5)
    names = ["b", "a", None, "é", "Z", "c", "d"]
    rows = [(i, names[0] if rng.random() < hot else rng.choice(names), int(rng.paretovariate(1.2) * 20)) for i in range(6000)]
    sizes, largest = {}, {}
    for _, s, n in rows:
        sizes[s] = sizes.get(s, 0) + n
        largest[s] = max(largest.get(s, 0), n)
    targets = expected_targets(sizes)
    taken = {}
    out = mixed(spark, rows)
    assert sorted((r.id, r.source, r.size) for r in out if r.source) == sorted(r for r in rows if r[1])
    for r in out:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
    for s, t in targets.items():
        assert abs(taken[s] - t) <= largest[s] / 2 + 1
    assert sorted(map(str, out)) == sorted(map(str, mixed(spark, rows)))


def test_copies_are_fair(spark):
    """Over many seeds every row is taken at the rate of its source."""
    rows = [(i, "a" if i < 8 else "b", 10 * (i + 1)) for i in range(16)]
    total = {}
    for seed in range(25):
        for r in mixed(spark, rows, seed):
            total[r.id] = total.get(r.id, 0) + r.copies / 25
            rate = r.target / r.source_size
            assert int(rate + 1e-9) <= r.copies <= int(rate + 1e-9) + 1
    small = [total[i] for i in range(8)]
    assert max(small) - min(small) < 0.6


def test_odd_rows(spark):
    assert mixed(spark, []) == []
    assert [r.copies for r in mixed(spark, [(1, "a", 0), (2, None, 0), (None, "a", None)])] == [0, 0, 0]
    out = mixed(spark, [(1, None, 5), (None, "a", 7), (None, "a", 7), (3, "a", 4), (3, "a", 9)])
    assert len(out) == 5 and all(0 <= r.copies <= 2 for r in out)


def test_whole_rows_are_repeated(spark):
    docs = spark.createDataFrame([(i, "x y " * i, None if i % 2 else "s", i) for i in range(20)], "doc_id long, text string, source string, copies int")
    size = word_count("text")
    rows = docs.select(F.col("doc_id").alias("id"), "source", size.alias("size"))
    plan = mix_sources(rows, cycled_weights(rows), share=1.5)
    out = take_copies(docs, plan, "doc_id", "source", size)
    assert out.columns == docs.columns
    copies = {r.id: r.copies for r in plan.collect()}
    got = [r.doc_id for r in out.collect()]
    assert all(got.count(i) == n for i, n in copies.items())


def test_word_count(spark):
    df = spark.createDataFrame([("a  b\tc\x0bd\xa0e \x00 f",), ("",), (None,), (" \r\n",)], "text string")
    assert [r[0] for r in df.select(word_count()).collect()] == [6, 0, 0, 0]
