"""Remove passages that an earlier document has already.

A window is ``length`` consecutive words. A word goes when a window that covers it also
starts in a document with a smaller id. Hashing every window of a corpus would be
wasteful, so a first pass hashes short runs, called anchors, at positions of a difference
cover only: wherever two equal windows start, both have an anchor at the same offset.
Around anchors that several documents have, a second pass compares whole windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.words import hash_runs, hash_words, mix, run_rows, slices

# Perfect difference sets by period: every distance modulo the period occurs between two members.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
SLICE = 6 << 20  # bytes of text whose repeats are settled without a shuffle

# What changes from row to row stands last and together, so that shuffled rows compress well.
SPANS = "id long, key long, extent int, known boolean, hash long, low int"


def cover_for(length: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of a third of ``length`` or more."""
    period = max((p for p in COVERS if 3 * (length - p + 1) >= length), default=1)
    return period, COVERS.get(period, (0,))


def merged(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite touching spans [low, high] of one row; rows, lows within a row and highs within a row ascend."""
    if not len(rows):
        return rows, low, high
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (low[1:] > high[:-1] + 1)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(rows)) - 1
    return rows[starts], low[starts], high[ends]


def _span_batch(hashes, ids, keys, low, high, known: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(keys), pa.array((high - low).astype(np.int32)), pa.array(np.full(len(low), known)),
         pa.array(hashes.view(np.int64)), pa.array(low.astype(np.int32))],
        names=["id", "key", "extent", "known", "hash", "low"])


def _spread(keys: np.ndarray, low: np.ndarray) -> np.ndarray:
    """A value of its own for a span that needs no comparison, so such spans spread over tasks."""
    return mix(keys.view(np.uint64) * np.uint64(31) + low.astype(np.uint64))


def _anchors(length: int):
    period, cover = cover_for(length)
    size = length - period + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchor hashes with the window starts that they stand for."""
        for batch in batches:
            for start, texts in slices(batch.column(2), SLICE):
                ids, keys = (batch.column(c).slice(start, len(texts)).to_numpy() for c in (0, 1))
                words, first = hash_words(texts)
                rows, at = run_rows(first, size)
                place = at - first[rows]
                kept = np.isin(place % period, cover) & (np.diff(first)[rows] >= length)
                rows, at, place = rows[kept], at[kept], place[kept]
                if not len(rows):
                    continue
                hashes = hash_runs(words, size)[at]
                last = np.diff(first)[rows] - length
                low, high = np.maximum(place - period + 1, 0), np.minimum(place, last)
                # Anchors that two rows of this slice have are settled here; one of them goes on.
                order = np.argsort(hashes, kind="stable")
                begins = np.ones(len(order), dtype=bool)
                begins[1:] = hashes[order[1:]] != hashes[order[:-1]]
                group = np.cumsum(begins) - 1
                leader = rows[order[begins]]
                differs = rows[order] != leader[group]
                shared = np.zeros(len(leader), dtype=bool)
                shared[group[differs]] = True
                known = np.zeros(len(rows), dtype=bool)
                known[order] = shared[group]
                onward = ~known
                onward[order[begins]] = True
                yield _span_batch(hashes[onward], ids[rows[onward]], keys[rows[onward]], low[onward], high[onward], False)
                r, a, b = merged(rows[known], low[known], high[known])
                if len(r):
                    yield _span_batch(_spread(keys[r], a), ids[r], keys[r], a, b, True)
    return anchors


def _windows(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hashes of the whole windows that start inside the marked spans."""
        for batch in batches:
            for start, texts in slices(batch.column(2), SLICE):
                ids, keys = (batch.column(c).slice(start, len(texts)).to_numpy() for c in (0, 1))
                words, first = hash_words(texts)
                marks = np.zeros(len(words) + 1, dtype=np.int32)
                for c, step in ((3, 1), (4, -1)):
                    spans = batch.column(c).slice(start, len(texts))
                    row = np.repeat(np.arange(len(texts)), np.diff(spans.offsets.to_numpy()))
                    np.add.at(marks, first[row] + spans.flatten().to_numpy() + (step < 0), step)
                at = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
                if not len(at):
                    continue
                rows = np.searchsorted(first, at, side="right") - 1
                hashes = hash_runs(words, length)[at]
                place = at - first[rows]
                # Windows that a smaller id of this slice has are settled here.
                order = np.lexsort((ids[rows], hashes))
                begins = np.ones(len(order), dtype=bool)
                begins[1:] = hashes[order[1:]] != hashes[order[:-1]]
                least = ids[rows[order[begins]]][np.cumsum(begins) - 1]
                known = np.zeros(len(at), dtype=bool)
                known[order] = ids[rows[order]] > least
                onward = ~known
                yield _span_batch(hashes[onward], ids[rows[onward]], keys[rows[onward]], place[onward], place[onward], False)
                r, a, b = merged(rows[known], place[known], place[known])
                if len(r):
                    yield _span_batch(_spread(keys[r], a), ids[r], keys[r], a, b, True)
    return windows


def _joint(before: bytes, after: bytes) -> bytes:
    """White space in place of a passage: the more line breaks of both sides, then the next word's indentation."""
    if b"\n" not in after:
        return before
    breaks = max(before, after, key=lambda blank: blank.count(b"\n")) if before else before
    return breaks[:breaks.rfind(b"\n") + 1] + after[after.rfind(b"\n") + 1:]


def _without(text: bytes, stays: np.ndarray) -> bytes:
    """The text without the words that don't stay, all else as it was."""
    if stays.all():
        return text
    blanks = re.split(rb"[^\t-\r ]+", text)  # before, between and after the words
    words = text.split()
    out, before = [], blanks[0]
    for i, word in enumerate(words):
        if stays[i]:
            out += before, word
            before = blanks[i + 1]
        elif i + 1 == len(words):
            before = blanks[-1]
        elif stays[i + 1]:
            before = _joint(before, blanks[i + 1])
    return b"".join(out) + before if out else b""


def _cutter(length: int, layout: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts without the words that the spans of window starts cover."""
        for batch in batches:
            total, removed, texts = [], [], []
            for text, lows, highs in zip(*batch.columns[1:4], strict=True):
                whole = (text.as_py() or "").encode()
                words = whole.split()
                kept = words
                stays = np.ones(len(words), dtype=bool)
                if lows.is_valid:
                    depth = np.zeros(len(words) + 1, dtype=np.int32)
                    np.add.at(depth, lows.values.to_numpy(), 1)
                    np.add.at(depth, highs.values.to_numpy() + length, -1)
                    stays = np.cumsum(depth[:-1]) == 0
                    kept = [words[i] for i in np.flatnonzero(stays)]
                total.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append((_without(whole, stays) if layout else b" ".join(kept)).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string()), *batch.columns[4:]],
                names=["id", "n_words", "n_removed", "kept", *batch.schema.names[4:]])
    return cut


def _by_row(spans: DataFrame) -> DataFrame:
    """Spans gathered per document; their number is bounded by its words."""
    return spans.groupBy("key").agg(F.collect_list(F.struct("low", (F.col("low") + F.col("extent")).alias("high"))).alias("spans")).select(
        "key", F.col("spans.low").alias("lows"), F.col("spans.high").alias("highs"))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50,
                    keep_row: bool = False, layout: bool = False) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts in a row with a smaller id.

    Returns one row per input row: ``id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by one space, or with ``layout`` the text with its white space
    as it was around them; with ``keep_row`` also ``row``, the input row as a struct. Words are runs of characters other than space
    and the controls 9 to 13, compared as they are. Windows are judged on the input, not
    on what is left. A null text has no words. Rows with a null id lose nothing and cause
    no removal; rows with the same id never affect each other. Other columns of the
    input are not read; an empty input gives an empty result.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(F.col(id_column).cast("long"), text_column).alias("key"),
                       F.col(text_column).alias("text"), *([F.struct(*others).alias("others")] if keep_row else []))
    same = Window.partitionBy("hash")
    # Both passes below join the same columns of ``rows``, so their texts are shuffled once.
    anchors = rows.where("id is not null").mapInArrow(_anchors(length), SPANS)
    shared = anchors.withColumns({"least": F.min("key").over(same), "most": F.max("key").over(same)}).where(
        "known or least < most")
    marked = rows.join(_by_row(shared), "key").select("id", "key", "text", "lows", "highs", *rows.columns[3:])
    windows = marked.mapInArrow(_windows(length), SPANS)
    earlier = windows.withColumn("least", F.min("id").over(same)).where("known or id > least")
    whole = F.struct(*[F.col("text").alias(c) if c == text_column else F.col(f"others.`{c}`") for c in docs.columns]).alias("row")
    cut = rows.join(_by_row(earlier), "key", "left").select("id", "text", "lows", "highs", *([whole] if keep_row else []))
    schema = StructType.fromDDL("id long, n_words long, n_removed long, kept string")
    return cut.mapInArrow(_cutter(length, layout), StructType(schema.fields + cut.schema.fields[4:]))
