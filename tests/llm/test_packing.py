"""Packed sequences give back every document's tokens."""

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillbook.llm import packing
from tillbook.llm.packing import Room, pack, pack_documents


def check(lengths, sequences, capacity):
    seen = [np.zeros(n, int) for n in lengths]
    for pieces in sequences:
        total = sum(p[2] for p in pieces)
        assert 0 < total <= capacity and total & (total - 1) == 0
        for d, start, n in pieces:
            seen[d][start:start + n] += 1
            assert n > 0
    assert all((s == 1).all() for s in seen)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60), st.sampled_from([1, 2, 16, 64]))
def test_every_token_once(lengths, capacity):
    check(lengths, pack(lengths, capacity), capacity)


def test_a_cut_fills_a_sequence():
    rng = random.Random(1)
    lengths = [rng.randrange(1, 2000) for _ in range(3000)]
    sequences = pack(lengths, 2048)
    check(lengths, sequences, 2048)
    assert sum(map(len, sequences)) < len(lengths) + len(sequences)


def test_room_finds_the_first_fit():
    rng = random.Random(2)
    room, plain = Room(50, 100), [100] * 64
    for _ in range(50):
        size = rng.randrange(1, 101)
        at = next(i for i, free in enumerate(plain) if free >= size)
        plain[at] -= size
        assert room.take(size) == at


def test_tokens_match_the_reference_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 5000)
    texts = ["", None, "Hello  world\n\n it's <|endoftext|> ok", "é ß 漢字 🙂‍", "a" * 3000, " \t\r\n ", "x " * 5000, "It's 12345 $%&"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "b c"), (0, "twice")], "doc_id long, text string")
    rows = pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.id is not None and r.id > 0:
            found.setdefault(r.id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for i, text in enumerate(texts):
        if i:
            assert found[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0


def test_very_long_blanks_lines_and_letters(spark):
    texts = ["a" + " " * 700_000 + "b", "\n" * 400_000 + "x", "y" * 400_000, "<|endoftext|>" + "\t" * 400_000]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = b"".join(r.ids for r in sorted(rows, key=lambda r: r.start) if r.id == i)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
