"""Words of texts as arrays of 64-bit hashes, computed on whole Arrow columns.

A word is a run of bytes other than space and the controls 9 to 13. Hashes are the same
in every process, so they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 20  # bytes hashed in one step; bounds the working memory
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


def slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``max_bytes``; yields (first row, rows)."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = text_bytes(column)[1]
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, column.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string column without nulls, and where each row starts in them."""
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a large_string column, and each row's first word's index.

    The second array has one entry more than there are rows. With ``lower`` the letters
    A-Z count as a-z.
    """
    data, offsets = text_bytes(column)
    n = len(data)
    values = LOWER_VALUES if lower else BYTE_VALUES
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    before = np.ones(n + 1, dtype=bool)
    before[1:] = blank
    before[offsets] = True
    starts = np.flatnonzero(before[:-1] & ~blank)
    after = np.ones(n + 1, dtype=bool)
    after[:-1] = blank
    after[offsets] = True
    ends = np.flatnonzero(after[1:] & ~blank) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        to = max(int(np.searchsorted(ends, begin + SEGMENT, side="right")), done + 1)
        part = data[begin:ends[to - 1]]
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * powers(BASE, len(part)), out=total[1:])
        low, high = starts[done:to] - begin, ends[done:to] - begin
        hashes[done:to] = (total[high] - total[low]) * powers(BASE_INVERSE, len(part))[low]
        done = to
    return mix(hashes), np.searchsorted(starts, offsets)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; entry i starts at word i."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=total[1:])
    return mix((total[length:] - total[:-length]) * powers(BASE_INVERSE, count) + np.uint64(length))


def run_rows(first_word: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and first word of every run of ``length`` words that stays inside one row."""
    counts = np.maximum(np.diff(first_word) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return rows, first_word[:-1][rows] + within


def shingle_sets(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles (A-Z as a-z) of each row of a large_string column.

    Returns the hashes sorted within each row and each row's first index, with one entry
    more than there are rows. A row with fewer words has its whole word sequence as its
    only shingle, a row without words has none.
    """
    words, first = hash_words(column, lower=True)
    rows, at = run_rows(first, size)
    hashes = hash_runs(words, size)[at] if len(at) else np.empty(0, dtype=np.uint64)
    counts = np.diff(first)
    for k in range(1, size):
        short = np.flatnonzero(counts == k)
        if len(short):
            rows = np.concatenate([rows, short])
            hashes = np.concatenate([hashes, hash_runs(words, k)[first[:-1][short]]])
    order = np.argsort(rows, kind="stable")
    rows, hashes = rows[order], hashes[order]
    bounds = np.searchsorted(rows, np.arange(len(column) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]
