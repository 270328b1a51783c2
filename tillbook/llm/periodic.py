"""Runs of words that repeat with a period, such as a line or a phrase said over and over.

A run holds each of its words several times. So within a text, words that are too rare to
lie in any run cut it into segments; within a segment more words are too rare, and so on
until nothing changes. Little ordinary text survives that. In what does, every lag is
scanned for blocks that equal the next two, and these grow to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.words import BASE, BASE_INVERSE, hash_words, powers, slices

SLICE = 8 << 20  # bytes of text searched together
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def surviving_segments(words: np.ndarray, first: np.ndarray, times: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Segments in which every word occurs ``times`` or more: first and last word + 1 of each.

    ``words`` are the words of many texts and ``first`` where each text starts.
    """
    starts, ends = first[:-1], first[1:]
    found = []
    while True:
        long = ends - starts >= shortest
        starts, ends = starts[long], ends[long]
        if not len(starts):
            break
        sizes = ends - starts
        segment = np.repeat(np.arange(len(starts)), sizes)
        at = np.arange(len(segment)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        # Equal words of a segment share a key; in the rare case that others do too, they only stay longer.
        key = words[at] + segment.astype(np.uint64) * BASE
        order = np.argsort(key)
        ranked = key[order]
        new = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        counts = np.diff(np.append(new, len(ranked)))
        kept = np.empty(len(at), dtype=bool)
        kept[order] = np.repeat(counts >= times, counts)
        whole = np.logical_and.reduceat(kept, np.cumsum(sizes) - sizes)
        found.append((starts[whole], ends[whole]))
        kept &= ~whole[segment]
        at, segment = at[kept], segment[kept]
        cut = np.append(True, (at[1:] != at[:-1] + 1) | (segment[1:] != segment[:-1])) if len(at) else np.empty(0, dtype=bool)
        starts = at[cut]
        ends = at[np.append(np.flatnonzero(cut)[1:], len(at)) - 1] + 1 if len(at) else starts
    if not found:
        return starts, ends
    starts, ends = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.argsort(starts)
    return starts[order], ends[order]


class Text:
    """Words with a running hash, so that stretches of any length compare in one step."""

    def __init__(self, words: np.ndarray):
        self.total = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * powers(BASE, len(words)), out=self.total[1:])
        self.scale = powers(BASE_INVERSE, len(words) + 1)

    def equal(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``left`` on equal those from ``right`` on."""
        a, b = ((self.total[i + length] - self.total[i]) * self.scale[i] for i in (left, right))
        return a == b

    def reach(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words in a row agree from ``left`` and ``right`` on, onwards or (step -1) backwards; at most ``most``."""
        low = np.zeros_like(most)
        high = most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = middle if step < 0 else 0
            same = self.equal(left - back, right - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _lag_scan(text: Text, starts: np.ndarray, ends: np.ndarray, times: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Segment, lag and stretch [from, to) of every three or more equal blocks in a row."""
    sizes = ends - starts
    lag = 1
    while len(left := np.flatnonzero(sizes >= times * lag)):
        # Lags up to twice the first: together they have fewer blocks than the segments have words.
        lags = np.tile(np.arange(lag, 2 * lag), len(left))
        segment = np.repeat(left, lag)
        count = np.where(sizes[segment] >= times * lags, sizes[segment] // lags - 1, 0)
        which = np.repeat(np.arange(len(lags)), count)
        block = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        q = lags[which]
        at = starts[segment[which]] + block * q
        same = np.flatnonzero(text.equal(at, at + q, q))
        if len(same):
            new = np.flatnonzero(np.append(True, (same[1:] != same[:-1] + 1) | (which[same[1:]] != which[same[:-1]])))
            last = np.append(new[1:], len(same)) - 1
            far = last - new >= times - 3  # a run of `times` periods covers times - 1 whole blocks
            a, b = same[new[far]], same[last[far]]
            yield segment[which[a]], q[a], at[a], at[b] + 2 * q[a]
        lag *= 2


def periodic_runs(words: np.ndarray, first: np.ndarray, times: int = 4, shortest: int = 6) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of every run, in order of text, start and period.

    ``words`` are the word hashes of many texts, ``first`` where each text starts. A run is
    a longest stretch with a smallest period that it holds ``times`` times or more and that
    has ``shortest`` words or more.
    """
    starts, ends = surviving_segments(words, first, times, shortest)
    text = Text(words)
    found = []
    for segment, lag, low, high in _lag_scan(text, starts, ends, times):
        # The blocks before and after differ, so a run ends within one more lag on both sides.
        low = low - text.reach(low, low + lag, np.minimum(lag, low - starts[segment]), -1)
        high = high + text.reach(high - lag, high, np.minimum(lag, ends[segment] - high), 1)
        enough = high - low >= np.maximum(times * lag, shortest)
        found.append((low[enough], high[enough], lag[enough]))
    if not found:
        return (np.empty(0, dtype=np.int64),) * 4
    low, high, lag = (np.concatenate(c) for c in zip(*found, strict=True))
    # Multiples of a period find the same stretch again; the smallest one counts.
    order = np.lexsort((lag, high, low))
    low, high, lag = low[order], high[order], lag[order]
    new = np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])) if len(low) else np.empty(0, dtype=bool)
    low, high, lag = low[new], high[new], lag[new]
    order = np.lexsort((lag, low))
    low, high, lag = low[order], high[order], lag[order]
    row = np.searchsorted(first, low, side="right") - 1
    return row, low - first[row], high - low, lag


def _finder(times: int, shortest: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's runs, and its words without all but the first period of each run."""
        for batch in batches:
            for begin, texts in slices(batch.column(1), SLICE):
                words, first = hash_words(texts)
                row, start, length, period = periodic_runs(words, first, times, shortest)
                bounds = np.searchsorted(row, np.arange(len(texts) + 1))
                cut = np.zeros(len(words) + 1, dtype=np.int32)
                np.add.at(cut, first[row] + start + period, 1)
                np.add.at(cut, first[row] + start + length, -1)
                stays = np.cumsum(cut[:-1]) == 0
                kept = []
                for i, text in enumerate(texts):
                    parts = text.as_py().encode().split()
                    if bounds[i] < bounds[i + 1]:
                        parts = [parts[k] for k in np.flatnonzero(stays[first[i]:first[i + 1]])]
                    kept.append(b" ".join(parts).decode())
                runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)), pa.array(np.diff(first), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pa.array(kept, pa.string())],
                    names=["id", "n_words", "runs", "collapsed"])
    return find


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", times: int = 4, shortest: int = 6) -> DataFrame:
    """Find runs of words that repeat with a period, and cut each to its first period.

    A run is a stretch of consecutive words with a smallest period (words that far apart
    are equal) that holds the period ``times`` times or more, has ``shortest`` words or more
    and can't be extended. Returns one row per input row: ``id``, ``n_words``, ``runs``
    (start word from 0, length and period, by start and period) and ``collapsed``, the
    words outside all runs' repetitions joined by one space. Words are runs of characters
    other than space and the controls 9 to 13, compared as they are; texts are searched
    whole, however long. A null or empty text has no words. Null and repeated ids are
    kept. Other columns are not read; an empty input gives an empty result.
    """
    if times < 4:
        raise ValueError("runs are found from four repetitions on")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_finder(times, shortest), f"id long, n_words long, runs {RUNS}, collapsed string")


def strongest_run(runs):
    """The run with the most repetitions, exactly compared; of equals the first, then the shortest period; null for none."""
    def before(a, b):
        ahead = a.length * b.period - b.length * a.period  # positive if a repeats more often
        return (F.when(ahead != 0, -F.signum(ahead)).when(a.start != b.start, F.signum(a.start - b.start))
                .otherwise(F.signum(a.period - b.period)).cast("int"))
    return F.get(F.array_sort(runs, before), F.lit(0))
