"""Spelling variants: words of a corpus that differ by one letter, led to their common form.

Two words one letter apart have the same first or the same last half, so words meet in
groups by these halves. A group is indexed by bits: for every position and letter a bit per
word that has the letter there. All words of the group then run through the index letter
by letter, and a few bit operations tell which of the others still match with no error,
with a replaced letter, or with the rest shifted by one letter to either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.groups import group_numbers, group_slices, whole_groups
from tillbook.llm.storage import checkpointed
from tillbook.llm.words import slices, text_bytes

SLICE = 8 << 20  # bytes of text counted together
TILE = 1024  # words indexed together; small groups share an index
BLOCK = 8192  # words of a large group on each side of a comparison
NEAR = "word string, n_near long, best struct<less: bigint, word: string>"

# Words are letters A-Z, a-z and U+00C0 to U+00FF, which UTF-8 writes as the byte C3 and one more.
WIDE = 0xC3
ASCII_LETTER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", dtype=np.uint8))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _counter(shortest: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0), SLICE):
                data, offsets = text_bytes(texts)
                wide = data == WIDE
                letter = ASCII_LETTER[data] | wide
                letter[1:] |= wide[:-1]
                start = np.append(True, ~letter)[:len(data)]
                start[offsets[:-1][offsets[:-1] < len(data)]] = True
                start = (start & letter)[letter]
                kept = LOWER[data[letter]]
                ends = np.append(np.flatnonzero(start), len(kept)).astype(np.int64)
                letters = np.diff(np.append(0, np.cumsum(kept != WIDE))[ends])
                words = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(kept))
                found = words.filter(pa.array(letters >= shortest)).value_counts()
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], names=["word", "n"])
    return count


def count_words(docs: DataFrame, text_column: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """Words of ``shortest`` letters or more that occur ``least`` times or more in all texts: ``word`` and ``n``.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z.
    Null and empty texts have no words; every row counts, repeated ones too.
    """
    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(_counter(shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_table(words: pa.Array) -> np.ndarray:
    """Code points of words, one row each, and 0 after a word's end; at least one 0 each."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    table = np.zeros((len(words), int(lengths.max()) + 2), dtype=np.uint32)
    table[np.arange(table.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32) + 1
    return table


def one_letter_apart(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of rows of a ``letter_table`` that one added, missing or other letter parts."""
    letters, codes = np.unique(table, return_inverse=True)
    codes = codes.reshape(table.shape)
    words = len(table)
    width = -(-words // 64) * 64

    def having(position: int) -> np.ndarray:
        """For each letter the words that have it at a position, as bits."""
        bits = np.zeros((len(letters), width), dtype=bool)
        bits[codes[:, position], np.arange(words)] = True
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    found = []
    for low in range(0, words, TILE):
        queries = codes[low:low + TILE]
        none = np.zeros((len(queries), width // 64), dtype=np.uint64)
        exact = none | np.packbits(np.arange(width) < words, bitorder="little").view(np.uint64)
        other, fewer, more = none.copy(), none.copy(), none.copy()  # a letter replaced, missing in the word, added in it
        here, before = having(0), np.zeros((len(letters), width // 64), dtype=np.uint64)
        for position in range(table.shape[1] - 1):
            after = having(position + 1)
            letter = queries[:, position]
            goes_on = np.where(letter != 0, ~np.uint64(0), np.uint64(0))[:, None]
            same, longer = here[letter], ~here[0]
            more = (more | exact & longer) & after[letter]
            fewer = fewer & before[letter] | exact & goes_on
            other = other & same | exact & ~same & longer & goes_on
            exact = exact & same
            before, here = here, after
        near = (other | fewer | more).view(np.uint8)
        query, at = np.nonzero(near)
        bits = np.unpackbits(near[query, at][:, None], axis=1, bitorder="little")
        k, bit = np.nonzero(bits)
        found.append((low + query[k], at[k] * 8 + bit))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word of a group the number of words near it and the most frequent of them.

    Words that share both halves with each other count in the group of their first half.
    """
    for table in whole_groups(batches, 4):
        table = table.combine_chunks()
        short, key, i, j, side, front, n = (table.column(c).to_numpy() for c in ("short", "key", "i", "j", "side", "front", "n"))
        group = group_numbers(short, key, i, j)
        for a, b in group_slices(group, np.ones(len(group)), TILE):
            words = table.column("word").slice(a, b - a).combine_chunks()
            letters = letter_table(words)
            x, y = one_letter_apart(letters)
            together = (group[a + x] == group[a + y]) & ((i[a + x] == j[a + x]) | (side[a + x] != side[a + y]))
            x, y = x[together], y[together]
            lengths = (letters != 0).sum(axis=1)
            apart = np.argmax(letters[x] != letters[y], axis=1)
            shorter = np.minimum(lengths[x], lengths[y])
            counts = (shorter == short[a + x]) & ((apart >= shorter // 2) == front[a + x])
            x, y = x[counts], y[counts]
            if not len(x):
                continue
            place = np.argsort(np.array(words.to_pylist(), dtype=object)).argsort()
            order = np.lexsort((place[y], -n[a + y], x))
            x, y = x[order], y[order]
            first = np.flatnonzero(np.append(True, x[1:] != x[:-1]))
            best = pa.StructArray.from_arrays([pa.array(-n[a + y[first]]), words.take(pa.array(y[first]))], names=["less", "word"])
            yield pa.RecordBatch.from_arrays(
                [words.take(pa.array(x[first])), pa.array(np.diff(np.append(first, len(x)))), best], names=["word", "n_near", "best"])


def near_words(words: DataFrame, shortest: int = 6) -> DataFrame:
    """Each word's number of words one letter away, and the most frequent of these.

    ``words`` has distinct ``word`` of ``shortest`` letters or more and ``n``. Returns
    ``word``, ``n``, ``n_near`` (0 if there is none), ``near`` and ``near_n`` (of equals the
    first in code-point order; null if there is none).
    """
    length = F.char_length("word")
    half = F.floor(F.col("short") / 2).cast("int")
    part = F.when(F.col("front"), F.substring("word", F.lit(1), half)).otherwise(F.substring("word", length - half + 1, half))
    # `short` is the length of the shorter word of a pair.
    keyed = (words.withColumn("short", F.explode(F.array(length, length - 1))).where(F.col("short") >= max(shortest, 1))
             .withColumn("front", F.explode(F.array(F.lit(True), F.lit(False))))
             .withColumn("key", F.xxhash64("front", "short", part)))
    large = keyed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    placed = keyed.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("word", F.lit(1)), F.col("blocks")).cast("int"))
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "short", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        (F.col("block") > F.col("other")).alias("side"), "front", "word", "n")
    order = ["short", "key", "i", "j"]
    found = tiles.repartition("key", "i", "j").sortWithinPartitions(*order).mapInArrow(_compare, NEAR)
    rows = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<less: bigint, word: string>").alias("best"))
    every = rows.unionByName(found.withColumn("n", F.lit(None).cast("long")))
    return every.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The end of each chain of forms: ``word`` and ``root`` for every ``word`` with a ``form``. Chains have no circles.

    Each step doubles the part of a chain that a word has behind it.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                         F.col("further").isNotNull().alias("moved")))
        roots = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_column: str = "text", shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of a corpus that are one letter apart under their most frequent spelling.

    Words are those of ``count_words``. A word's ``form`` is the most frequent word that one
    added, missing or other letter parts from it (of equals the first in code-point order),
    if that is at least ``ratio`` times as frequent, else null; ``ratio`` is 2 or more.
    Returns one row per word: ``word``, ``form``, ``root`` (the end of the chain of forms,
    the word itself without one), ``n``, ``n_near`` (words one letter away) and ``form_n``.
    Null and empty texts have no words; repeated rows count each; other columns are not
    read; an empty input gives an empty result.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    words = checkpointed(near_words(checkpointed(count_words(docs, text_column, shortest, least)), shortest))
    has_form = F.col("near_n") >= ratio * F.col("n")
    roots = follow_forms(words.where(has_form).select("word", F.col("near").alias("form")))
    return words.join(roots, "word", "left").select(
        "word", F.when(has_form, F.col("near")).alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.when(has_form, F.col("near_n")).alias("form_n"))
