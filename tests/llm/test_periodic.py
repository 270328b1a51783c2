"""Periodic runs against a search of all stretches."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillbook.llm.periodic import collapse_runs, strongest_run


def expected(text):
    """Runs (start, length, period) and what is left, by trying every period at every place."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    runs = sorted((start, length, q) for (start, length), q in found.items())
    runs.sort(key=lambda r: (r[0], r[2]))
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def result(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(collapse_runs(df).collect())
    return [(r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in rows]


def made_up_text(rng):
    """Random words with stretches that repeat a phrase, sometimes nested or cut off."""
    letters = "abcd"[:rng.randrange(1, 5)]
    words = []
    for _ in range(rng.randrange(1, 7)):
        if rng.random() < 0.4:
            words += [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(8))]
        phrase = [rng.choice(letters) for _ in range(rng.randrange(1, 9))]
        if rng.random() < 0.3:
            phrase = phrase * rng.randrange(4, 7) + ["x"]
        stretch = phrase * rng.randrange(1, 9)
        words += stretch[rng.randrange(len(phrase)):len(stretch) - rng.randrange(len(phrase))]
    return rng.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_a_search_of_all_stretches(spark, seed):
    rng = random.Random(seed)
    texts = [made_up_text(rng) for _ in range(700)]
    assert result(spark, texts) == [expected(t) for t in texts]


def test_odd_rows(spark):
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "b\xa0c " * 6, "é\x00 " * 9, " ".join(["a b"] * 3)]
    assert result(spark, texts) == [expected(t) for t in texts]
    assert result(spark, []) == []


def test_very_long_texts(spark):
    """Half a million equal words, and a phrase of 30,000 words said five times."""
    phrase = " ".join(f"w{i % 17}x{i * i % 23}" for i in range(29999)) + " end "
    same, said = result(spark, ["no " * 500_000, phrase * 5])
    assert same == (500_000, [(0, 500_000, 1)], "no")
    assert said[0] == 150_000 and (0, 150_000, 30_000) in said[1]


def test_other_columns_and_repeated_ids(spark):
    df = spark.createDataFrame([(1, "a " * 7, "x", 2), (1, "a " * 7, "x", 2), (None, "b", "y", 3)], "doc_id long, text string, runs string, id int")
    assert sorted((str(r.id), len(r.runs), r.collapsed) for r in collapse_runs(df).collect()) == [("1", 1, "a"), ("1", 1, "a"), ("None", 0, "b")]


def test_strongest_run(spark):
    rng = random.Random(5)
    lists = [[(rng.randrange(4), rng.randrange(6, 60), rng.randrange(1, 8)) for _ in range(rng.randrange(5))] for _ in range(200)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, runs array<struct<start: bigint, length: bigint, period: bigint>>")
    got = {r.i: r.best and tuple(r.best) for r in df.select("i", strongest_run(F.col("runs")).alias("best")).collect()}
    assert got == {i: min(x, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None) for i, x in enumerate(lists)}
