"""Which languages a text is written in, and in what proportions.

A text counts as a mixture of languages, each with its own chances of letter trigrams
learned from labelled texts. Expectation-maximisation finds the proportions that make the
text's trigrams likeliest; a further language is accepted only when it raises the
likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.words import slices, text_bytes

BINS = 4096  # hashed trigrams
AT_ONCE = 256  # texts solved together
STEPS = 20
OVERLAP = 3  # a letter is part of three trigrams, so their likelihood counts a third

UNKNOWN = "und"

# Bytes as compared: letters in lower case, bytes of longer characters as they are, all else as a space.
LETTERS = np.full(256, 32, dtype=np.uint32)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def _bins(letters: np.ndarray) -> np.ndarray:
    value = letters[:-2] * np.uint32(0x1F35_1F35) ^ letters[1:-1] * np.uint32(0x9E37_79B1) ^ letters[2:] * np.uint32(0x85EB_CA77)
    return (value * np.uint32(0xC2B2_AE35)) >> np.uint32(20)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed trigrams of a large_string column, one row per text; runs without letters don't count."""
    data, offsets = text_bytes(texts)
    counts = np.zeros((len(texts), BINS), dtype=np.float32)
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for at in range(start, end, 1 << 20):
            letters = LETTERS[data[at:min(at + (1 << 20) + 2, end)]]
            padded = np.concatenate([[np.uint32(32)], letters, [np.uint32(32)]]) if at == start else np.append(letters, np.uint32(32))
            some = (padded[:-2] != 32) | (padded[1:-1] != 32) | (padded[2:] != 32)
            counts[i] += np.bincount(_bins(padded)[some], minlength=BINS)
    return counts


def mixture(counts: np.ndarray, chances: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each text, and the log likelihood."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for _ in range(STEPS):
        shares = shares * ((counts / (shares @ chances + 1e-30)) @ chances.T) / total
    return shares, (counts * np.log(shares @ chances + 1e-30)).sum(axis=1)


def languages_of(counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Proportions of the accepted languages in each text, all others 0."""
    everything, likelihood = mixture(counts, chances, np.ones((len(counts), len(chances)), dtype=np.float32))
    # No mixture is likelier than this: a further step can't raise the likelihood by more than its largest factor.
    total = np.maximum(counts.sum(axis=1), 1)
    factor = ((counts / (everything @ chances + 1e-30)) @ chances.T).max(axis=1) / total
    most = (likelihood + total * np.log(np.maximum(factor, 1))) / OVERLAP
    order = np.argsort(-everything, axis=1, kind="stable")
    rank = np.argsort(order, axis=1, kind="stable")
    penalty = np.log(np.maximum(counts.sum(axis=1), 2)) / 2
    # One language: the likeliest by itself.
    single = counts @ np.log(chances).T
    best = np.eye(len(chances), dtype=np.float32)[single.argmax(axis=1)]
    value = single.max(axis=1) / OVERLAP
    for number in range(2, len(chances) + 1):
        able = np.flatnonzero(most - penalty * 2 * (number - 1) > value)
        if not len(able):
            break
        shares, likelihood = mixture(counts[able], chances, (rank[able] < number).astype(np.float32))
        score = likelihood / OVERLAP - penalty[able] * 2 * (number - 1)
        better = score > value[able]
        best[able[better]], value[able[better]] = shares[better], score[better]
    return best


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for start, texts in slices(batch.column(0), 1 << 20):
            names = batch.column(1).slice(start, len(texts)).to_pylist()
            for at in range(0, len(texts), AT_ONCE):
                counts = trigram_counts(texts.slice(at, AT_ONCE))
                part = np.array(names[at:at + AT_ONCE], dtype=object)
                for name in set(names[at:at + AT_ONCE]):
                    totals[name] = totals.get(name, 0) + counts[part == name].sum(axis=0, dtype=np.float64)
    for name, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used], pa.float64())],
                                         names=["lang", "bin", "n"])


def learn_languages(texts: DataFrame, text_column: str = "text", lang_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their trigram chances from all labelled texts.

    Rows with a null text or language are left out. The result holds BINS numbers per
    language, whatever the number of texts.
    """
    labelled = texts.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang")).where(
        "text is not null and lang is not null")
    rows = labelled.mapInArrow(_counter, "lang string, bin int, n double").groupBy("lang", "bin").agg(F.sum("n").alias("n")).collect()
    names = sorted({r.lang for r in rows})
    counts = np.full((len(names), BINS), 0.5)
    place = {name: i for i, name in enumerate(names)}
    for r in rows:
        counts[place[r.lang], r.bin] += r.n
    return names, (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _identifier(names: list[str], chances: np.ndarray):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(0), 4 << 20):
                rows = batch.slice(start, len(texts))
                for at in range(0, len(texts), AT_ONCE):
                    part = texts.slice(at, AT_ONCE)
                    known = np.array([any(map(str.isalpha, text)) for text in part.to_pylist()]) & bool(names)
                    found, score, shares = [UNKNOWN] * len(part), np.zeros(len(part)), [[] for _ in part]
                    at_known = np.flatnonzero(known)
                    if len(at_known):
                        all_shares = languages_of(trigram_counts(part.take(pa.array(at_known))), chances)
                        for i, row in zip(at_known, all_shares.astype(float), strict=True):
                            best = int(row.argmax())
                            found[i], score[i] = names[best], min(row[best], 1.0)
                            shares[i] = [{"lang": names[k], "share": row[k]} for k in np.argsort(-row, kind="stable") if row[k] > 0]
                    yield pa.RecordBatch.from_arrays(
                        [*rows.slice(at, len(part)).columns[1:], pa.array(found), pa.array(score),
                         pa.array(shares, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                        names=[*rows.schema.names[1:], "lang_pred", "score", "languages"])
    return identify


def identify_languages(rows: DataFrame, model: tuple[list[str], np.ndarray], text_column: str = "text",
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The main language of every text with its proportion, and all accepted languages.

    Returns the ``keep`` columns and ``lang_pred``, ``score`` (its share, 0 to 1) and
    ``languages`` (language and share, largest first). A text that is null or has no
    letter gets ``und``, score 0 and no languages; so does every text when nothing was
    learned. Whole texts are read; an empty input gives an empty result.
    """
    kept = rows.select(F.col(text_column).alias("_text"), *keep)
    found = StructType.fromDDL("lang_pred string, score double, languages array<struct<lang: string, share: double>>")
    return kept.mapInArrow(_identifier(*model), StructType(kept.schema.fields[1:] + found.fields))


def held_out(id_column: str = "doc_id"):
    """True for the quarter of ids whose checksum leaves 2; a null id is not held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))
