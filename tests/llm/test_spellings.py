"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillbook.llm import spellings
from tillbook.llm.spellings import letter_table, near_words, one_letter_apart, spelling_variants


def apart(a, b):
    """Whether one inserted, deleted or replaced code point turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, shortest=6, least=5, ratio=5):
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in words if apart(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def made_up_texts(rng, letters="abé", count=4000):
    """Words over few letters, so that many are close, with very different frequencies."""
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(4, 10))) for _ in range(300)]
    weights = [6 ** rng.randrange(6) for _ in words]
    return [rng.choice([" ", "-", "7", "…"]).join(w.title() if rng.random() < 0.2 else w for w in rng.choices(words, weights, k=9)) for _ in range(count)]


def result(spark, texts):
    return sorted(tuple(r) for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, seed):
    texts = [t.replace("É", "é") for t in made_up_texts(random.Random(seed))]
    texts += ["chains"] * 5 + ["chainsa"] * 30 + ["chainsab"] * 200 + ["chainsabc"] * 1100
    want = expected(texts)
    assert result(spark, texts) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(spellings, "BLOCK", 50)
    rng = random.Random(3)
    words = {"same" + "".join(rng.choice("abcd") for _ in range(rng.randrange(2, 6))) for _ in range(900)}
    rows = [(w, rng.randrange(5, 99)) for w in words]
    got = {(r.word, r.n_near, r.near) for r in near_words(spark.createDataFrame(rows, "word string, n long")).collect()}
    n = dict(rows)
    near = {w: [v for v in words if apart(w, v)] for w in words}
    assert got == {(w, len(near[w]), min(near[w], key=lambda v: (-n[v], v), default=None)) for w in words}


def test_short_and_long_words_share_an_index():
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("ab\U0001F642") for _ in range(rng.choice([1, 2, 3, 4, 5, 70]))) for _ in range(200)})
    x, y = one_letter_apart(letter_table(pa.array(words)))
    assert set(zip(x.tolist(), y.tolist(), strict=True)) == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if apart(a, b)}
    assert len(np.unique(x * 1000 + y)) == len(x)


def test_odd_rows(spark):
    texts = [None, "", "  ", "×÷×÷×÷ " * 5, "short " * 9, "ÀÉÎõüÿ " * 5, "aÀÉÎõüÿ " * 30, "x" * 3000 + " ", "one\x00letterĀletter " * 5]
    texts += ["x" * 3000, "x" * 3001] * 5
    assert result(spark, texts) == expected(texts)
    assert result(spark, []) == []
