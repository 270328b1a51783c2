"""Removal of repeated passages against a scan of all windows."""

import random
import re

import pytest

from tillbook.llm.repeats import COVERS, without_repeats


def expected(rows, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc_id, _), w in zip(rows, words, strict=True):
        for i in range(len(w) - length + 1 if doc_id is not None else 0):
            key = tuple(w[i:i + length])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for (doc_id, _), w in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(w) - length + 1 if doc_id is not None else 0):
            if first[tuple(w[i:i + length])] < doc_id:
                gone.update(range(i, i + length))
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


def result(spark, rows, length):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted((tuple(r) for r in without_repeats(df, length=length).collect()), key=str)


@pytest.mark.parametrize("length", [4, 10, 50])
def test_matches_all_windows(spark, length):
    rng = random.Random(length)
    passages = [[f"p{k}x{i}" for i in range(n)] for k, n in enumerate((length - 1, length, length + 1, length + 17, 3 * length))]
    rows = []
    for doc_id in rng.sample(range(1000), 120):
        words = [rng.choice("abcdefgh") + str(rng.randrange(50)) for _ in range(rng.randrange(2 * length))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        rows.append((doc_id, rng.choice([" ", "\n", "\t  "]).join(words)))
    rows += [(doc_id + 1000, text) for doc_id, text in rows[:20]]
    assert result(spark, rows, length) == expected(rows, length)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(4, text), (4, text), (None, text), (2, None), (3, ""), (9, text + " tail"), (9, "x " + text), (7, "same " * 200), (8, "same " * 70)]
    assert result(spark, rows, 50) == expected(rows, 50)
    assert result(spark, [], 50) == []


def test_covers_have_every_distance():
    for period, members in COVERS.items():
        assert {(a - b) % period for a in members for b in members} == set(range(period))
