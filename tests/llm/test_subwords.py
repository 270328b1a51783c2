"""Subword ids and decoded texts against the sentencepiece library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tillbook.llm.subwords import MODEL, decode_ids, encode_texts, read_vocabulary


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


ODD = ["", " ", "   ", " " * 17 + "a" + " " * 40, "▁▁ x▁y", "漢字①②  \x00a", "a" * 500, "<s></s><0x0A><unk>", "🙂‍🙂", "　x\n\n\n   y",
       "\r\n\t", "é é", "x﻿", "\U0010ffff"]


def test_ids_and_texts_match_the_library(spark, library):
    rng = random.Random(1)
    alphabet = ["a", "b", "e", "t", "th", "in", "ing", " ", "  ", "\n", "▁", "é", "漢", "1", "Z", "<", "🙂"]
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(80))) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in decode_ids(encode_texts(rows)).collect():
        assert row.ids == library.encode(texts[row.id]), texts[row.id]
        assert row.text == library.decode(row.ids)
    assert {tuple(map(str, r)) for r in encode_texts(rows, decoded=True).collect()} == {tuple(map(str, r)) for r in decode_ids(encode_texts(rows)).collect()}


@pytest.mark.parametrize("text", [" " * 300_000, "a" * 300_000, "\n" * 100_000, "the end. " * 50_000,
                                  "".join(random.Random(2).choice("abcdefghijklmnop") for _ in range(30_000))], ids=["spaces", "letter", "breaks", "prose", "one word"])
def test_very_long_texts(vocabulary, library, text):
    assert np.array_equal(vocabulary.encode(pa.array([text], pa.large_string()))[0].values.to_numpy(), library.encode(text))


def test_null_texts_repeated_ids_and_other_columns(spark):
    rows = spark.createDataFrame([(1, None, 5), (1, "a b", 6), (1, "a b", 6), (None, "c", 7)], "doc_id long, text string, ids int")
    found = decode_ids(encode_texts(rows)).collect()
    assert sorted((str(r.id), len(r.ids), r.text) for r in found) == [("1", 0, ""), ("1", 2, "a b"), ("1", 2, "a b"), ("None", 1, "c")]
    assert encode_texts(rows.limit(0)).count() == 0


def test_ids_that_spell_no_text(spark, library):
    """Made-up ids: parts of characters, begin and end ids, and an id list that is null."""
    lists = [[1, 259, 5, 2], [203, 203, 300], [0x20 + 3, 400], None, []]
    rows = spark.createDataFrame(list(enumerate(lists)), "id long, ids array<int>")
    got = {r.id: r.text for r in decode_ids(rows).collect()}
    assert got[3] == got[4] == ""
    assert got[1].startswith("��") and got[1].endswith(library.decode([1000, 300])[-2:])
