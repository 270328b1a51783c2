"""Groups of similar texts against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from tillbook.llm.components import components
from tillbook.llm.jaccard import signatures, similar_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected_groups(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                group[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(i)] = min(smallest.get(find(i), doc_id), doc_id)
    return sorted(((d, len(s), smallest.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_texts(rng):
    """Originals with exact copies and copies of one to many edits, and texts sharing a passage."""
    passage = [f"p{i}" for i in range(40)]
    texts = []
    for length in (5, 7, 9, 12, 20, 33, 60, 150, 400, 900):
        for _ in range(3):
            words = [f"w{rng.randrange(10**5)}" for _ in range(length)]
            texts.append(" ".join(words))
            texts += [edited(rng, words, e) for e in range(0, max(2, length // 25) + 1)]
            texts += [" ".join(words[1:]), " ".join(words + ["tail"]), " ".join(passage + words)]
    return texts


def groups_of(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(((r.id, r.size, r.group) for r in similar_groups(df).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = made_up_texts(rng)
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert groups_of(spark, rows) == expected_groups(rows)


@pytest.mark.parametrize("union", [5, 10, 15, 20, 25, 30])
def test_every_pair_at_the_threshold_shares_a_signature(union):
    rng = np.random.default_rng(union)
    pairs, differing = 6000, union // 5
    sets = []
    for i in range(pairs):
        values = rng.integers(1, 2**64, union, dtype=np.uint64)
        own = i % (differing + 1)  # shingles that only the first set has
        sets += [np.sort(values[differing - own:]), np.sort(np.delete(values, np.s_[differing - own:differing]))]
    rows, found = signatures(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets]), 80)
    of_set = np.split(found, np.searchsorted(rows, np.arange(1, 2 * pairs)))
    assert [i for i in range(pairs) if not np.intersect1d(of_set[2 * i], of_set[2 * i + 1]).size] == []


@pytest.mark.parametrize("union", [250, 500, 1500])
def test_large_sets_at_the_threshold_share_one_of_few_signatures(union):
    rng = np.random.default_rng(union)
    pairs, own = 500, union // 10
    sets = []
    for _ in range(pairs):
        values = rng.integers(1, 2**64, union, dtype=np.uint64)
        sets += [np.sort(values[own:]), np.sort(values[:-own])]
    rows, found = signatures(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets]), 80)
    assert len(found) <= 30 * len(sets)
    of_set = np.split(found, np.searchsorted(rows, np.arange(1, 2 * pairs)))
    shared = [np.intersect1d(of_set[2 * i], of_set[2 * i + 1]).size for i in range(pairs)]
    assert min(shared) > 0
    assert abs(np.mean(shared) / (len(found) / len(sets)) - 0.8**3) < 0.03


def test_large_group_of_near_copies(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(120)]
    rows = [(i, edited(rng, words, rng.randrange(1, 9))) for i in range(300)]
    assert groups_of(spark, rows) == expected_groups(rows)


def test_odd_rows(spark):
    rows = [(5, None), (6, ""), (7, " \t\r\n"), (8, "One two"), (9, "one\x0btwo"), (9, "one two three"), (None, "one two"),
            (None, "alone here"), (3, "A B C D E F"), (3, "a b c d e f"), (10, "É b c d e f"), (11, "é b c d e f"),
            (12, "a b\x00c\xa0d"), (12, "a b\x00c\xa0d")]
    assert groups_of(spark, rows) == expected_groups(rows)


def test_empty_table_and_extra_columns(spark):
    assert groups_of(spark, []) == []
    df = spark.createDataFrame([(1, "a b", 3, "x"), (2, "a b", 4, "y")], "doc_id long, text string, key int, root string")
    assert {r.group for r in similar_groups(df).collect()} == {1}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (9, 9), (None, 4)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {k: v for k, v in found.items() if v == 100} == {i: 100 for i in range(101, 161)}
    assert found[7] == 3 and 9 not in found and 4 not in found
