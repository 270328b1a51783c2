"""Documents that share most of their word shingles, and the groups they form.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles
reaches a threshold. Candidates come from partition-and-enumerate signatures: similar
sets of a size band differ in few shingles, so when the shingle domain is cut into
groups of three parts, in some group at most one part differs, and the sets share the
signature of the other two. Large sets would need many groups; they are signed with
smallest shingles in several random orders instead. Every candidate is then compared on
its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import components
from tillbook.llm.groups import group_numbers, group_slices, whole_groups
from tillbook.llm.storage import checkpointed, stored
from tillbook.llm.words import mix, shingle_sets, slices

BAND_RATIO = 1.5  # size bands [1.5^b, 1.5^(b+1))
GROUPS = 24  # groups of parts enumerated at most unless asked for more; see signatures()
DRAWS = 3  # smallest shingles in one signature of a large set; one for thresholds under 70 percent
MISSED = 1e-8  # estimated chance that two large sets exactly at the threshold share no signature
SKETCH = 256  # cells of the fingerprint that bounds the difference of two sets
BLOCK = 2048  # members of a signature compared in one task at once
TILE_SHINGLES = 1 << 20  # shingles of the texts compared in one task at once
SLICE = 4 << 20  # bytes of text compared together; a tile with more is held whole

PROFILE = "id long, key long, size long, signatures array<long>, sketch binary"


def _cell_sums(values: np.ndarray, cells: np.ndarray, total: int) -> np.ndarray:
    """Sums of ``values`` by cell, for cells in ascending order."""
    out = np.zeros(total, dtype=np.uint64)
    if len(cells):
        starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        out[cells[starts]] = np.add.reduceat(values, starts)
    return out


def _drawn_signatures(hashes: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Signatures made of smallest shingles in random orders of the domain; one row for each set, none empty.

    Sets of similarity s agree in a signature of n shingles with the chance s ** n, so the
    number of signatures follows from the threshold and MISSED.
    """
    draws = DRAWS if percent >= 70 else 1
    agree = min((percent / 100) ** draws, 1 - MISSED)
    count = int(np.ceil(np.log(MISSED) / np.log1p(-agree)))
    scattered = (mix(hashes + np.uint64(3)) >> np.uint64(32)).astype(np.uint32)
    orders = (mix(np.arange(1, count * draws + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    out = np.empty((len(first) - 1, count), dtype=np.uint64)
    for k in range(count):
        value = np.full(len(first) - 1, k + 1, dtype=np.uint64)
        for order in orders[k * draws:(k + 1) * draws]:
            value = mix(value * np.uint64(3) + np.minimum.reduceat(scattered * order, first[:-1]))
        out[:, k] = value
    return out


def signatures(hashes: np.ndarray, first: np.ndarray, percent: int, most_groups: int = GROUPS) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets of sorted shingle hashes: (set number, signature).

    A band whose sets differ in at most k shingles has ceil((k + 1) / 2) groups of three
    parts, so one group has a single differing part at most and two equal ones. Where the
    two are empty they say nothing about a set, so they are signed once with each of the
    set's first shingles by hash: similar sets have one of these in common. A set is also
    signed for the next band when a similar set can lie there.

    Bands that need more than ``most_groups`` groups (sets of about 200 shingles and more)
    are signed together by smallest shingles in random orders: a pair exactly at the
    threshold is missed with a chance below 1e-7, and a closer pair with a far smaller one.
    """
    sizes = np.diff(first)
    own = np.zeros(len(sizes), dtype=np.int64)
    some = sizes > 0
    own[some] = np.floor(np.log(sizes[some]) / np.log(BAND_RATIO) + 1e-9).astype(np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    position = (hashes >> np.uint64(32)).astype(np.float64) / 2.0**32
    scattered = mix(hashes + np.uint64(1))
    found_rows, found = [], []
    drawn = np.zeros(len(sizes), dtype=bool)
    for band in (own, own + 1):
        lowest = np.ceil(BAND_RATIO**band - 1e-9)
        used = some & ((band == own) | (sizes * 100 >= lowest * percent))
        largest = np.ceil(BAND_RATIO ** (band + 1) - 1e-9) - 1
        differing = np.floor(2 * largest * (100 - percent) / (100 + percent))
        groups = np.maximum(np.ceil((differing + 1) / 2), 1).astype(np.int64)
        drawn |= used & (groups > most_groups)
        used &= groups <= most_groups
        cell = (position * (3 * groups)[rows]).astype(np.int64)
        kept = used[rows]
        sums = _cell_sums(scattered[kept], rows[kept] * (3 * most_groups) + cell[kept], len(sizes) * 3 * most_groups)
        parts = sums.reshape(len(sizes), most_groups, 3)
        group = np.arange(most_groups, dtype=np.uint64)[None, :]
        for left, right in combinations(range(3), 2):
            a, b = parts[:, :, left], parts[:, :, right]
            signed = used[:, None] & (group < groups[:, None].astype(np.uint64))
            valid = signed & ((a != 0) | (b != 0))
            tag = (band.astype(np.uint64)[:, None] * np.uint64(most_groups) + group) * np.uint64(9) + np.uint64(3 * left + right)
            value = mix(mix(a + tag) * np.uint64(3) + b)
            found_rows.append(np.nonzero(valid)[0])
            found.append(value[valid])
            # not needed for equal sets, which share a part that is not empty
            bare, at = np.nonzero(signed & ~valid & (differing > 0)[:, None])
            counts = sizes[bare] * (100 - percent) // 100 + 1
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            shingles = hashes[np.repeat(first[bare], counts) + nth]
            found_rows.append(np.repeat(bare, counts))
            found.append(mix(mix(shingles + np.repeat(tag[bare, at], counts)) * np.uint64(3) + np.uint64(1)))
    large = np.flatnonzero(drawn)
    if len(large):
        values = _drawn_signatures(hashes[drawn[rows]], np.append(0, np.cumsum(sizes[large])), percent)
        found_rows.append(np.repeat(large, values.shape[1]))
        found.append(values.ravel())
    found_rows, found = np.concatenate(found_rows), np.concatenate(found)
    order = np.argsort(found_rows, kind="stable")
    return found_rows[order], found[order]


def sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One byte for each of SKETCH cells of the domain; sets differing in c cells differ in c shingles at least."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    cells = rows * SKETCH + (hashes >> np.uint64(56)).astype(np.int64)
    sums = _cell_sums(mix(hashes + np.uint64(2)), cells, (len(first) - 1) * SKETCH)
    return sums.astype(np.uint8).reshape(-1, SKETCH)


def _profiler(shingle: int, percent: int, most_groups: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()  # copies in a batch are profiled once
            for start, texts in slices(batch.column(2)):
                hashes, first = shingle_sets(texts, shingle)
                keys = batch.column(1).slice(start, len(texts)).to_numpy(zero_copy_only=False)
                fresh = np.array([not (k in seen or seen.add(k)) for k in keys.tolist()]) & (np.diff(first) > 0)
                rows, values = signatures(hashes, first, percent, most_groups)
                kept = fresh[rows]
                counts = np.bincount(rows[kept], minlength=len(texts))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                    pa.array(values[kept].view(np.int64)))
                marks = sketches(hashes, first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(keys), pa.array(np.diff(first)), lists,
                     pa.array([marks[i].tobytes() if fresh[i] else None for i in range(len(texts))], pa.binary())],
                    names=["id", "key", "size", "signatures", "sketch"])
    return profile


def _comparer(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Roots that may be linked, as their members' sketches leave room for it; enough pairs to connect them."""
        for table in whole_groups(batches, 3):
            table = table.combine_chunks()
            signature, i, j, side, root, size = (table.column(k).to_numpy() for k in range(6))
            marks = np.frombuffer(b"".join(table.column(6).to_pylist()), dtype=np.uint8).reshape(-1, SKETCH)
            names, label = np.unique(root, return_inverse=True)
            joined = np.arange(len(names))  # label of the roots found to hang together
            found = []
            at, lag = np.arange(len(root)), 0
            while True:
                lag += 1
                at = at[at + lag < len(root)]
                to = at + lag
                same = (signature[at] == signature[to]) & (i[at] == i[to]) & (j[at] == j[to])
                at = at[same]
                if not len(at):
                    break
                to = at + lag
                open_ = (joined[label[at]] != joined[label[to]]) & ((i[at] == j[at]) | (side[at] != side[to]))
                x, y = at[open_], to[open_]
                allowed = (size[x] + size[y]) * (100 - percent) // (100 + percent)
                close = np.abs(size[x] - size[y]) <= allowed
                x, y, allowed = x[close], y[close], allowed[close]
                close = (marks[x] != marks[y]).sum(axis=1) <= allowed
                for a, b in np.unique(np.stack([label[x[close]], label[y[close]]]), axis=1).T.tolist():
                    if joined[a] != joined[b]:
                        found.append((a, b))
                        joined[joined == joined[b]] = joined[a]
            if found:
                a, b = names[np.array(found).T]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return compare


def _verifier(shingle: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between roots of one tile, proved on whole texts; enough to connect all that are linked."""
        for table in whole_groups(batches, 3):
            table = table.combine_chunks()
            group = group_numbers(*(table.column(k).to_numpy() for k in range(3)))
            texts = table.column("text").combine_chunks().cast(pa.large_string())
            for begin, end in group_slices(group, pc.binary_length(texts).to_numpy(), SLICE):
                hashes, first = shingle_sets(texts.slice(begin, end - begin), shingle)
                marks, size = sketches(hashes, first), np.diff(first)
                root = table.column("root").to_numpy()[begin:end].copy()
                asks, answers = (table.column(c).to_numpy()[begin:end] for c in ("asks", "answers"))
                bounds = np.flatnonzero(np.append(True, np.diff(group[begin:end]) != 0)).tolist() + [end - begin]
                found = []
                for a, b in zip(bounds, bounds[1:], strict=False):
                    for x in (a + np.flatnonzero(asks[a:b])).tolist():
                        y = a + np.flatnonzero(answers[a:b] & (root[a:b] != root[x]))
                        apart = (marks[y] != marks[x]).sum(axis=1)
                        near = apart <= (size[x] + size[y]) * (100 - percent) // (100 + percent)
                        own = hashes[first[x]:first[x + 1]]
                        for k in y[near][np.argsort(apart[near], kind="stable")].tolist():
                            if root[k] == root[x]:
                                continue
                            common = len(np.intersect1d(own, hashes[first[k]:first[k + 1]], assume_unique=True))
                            if common and 100 * common >= percent * (size[x] + size[k] - common):
                                found.append((root[x], root[k]))
                                root[a:b][root[a:b] == root[k]] = root[x]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.array(found, dtype=np.int64).T], names=["a", "b"])
    return verify


def _links(tiles: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links proved in tiles: every text that ``asks`` is compared with those of its tile that ``answers``, unless their roots are equal."""
    whole = tiles.join(texts, "key").select("tile", "i", "j", "root", "asks", "answers", "text")
    return (whole.repartition("tile", "i", "j").sortWithinPartitions("tile", "i", "j")
            .mapInArrow(_verifier(shingle, percent), "a long, b long"))


def _blocks(size):
    """Number of blocks for sets of ``size`` shingles in all."""
    return F.ceil(size / TILE_SHINGLES).cast("int")


def _with_leaders(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Tiles that hold one member of a signature and all texts that share one with it."""
    pairs = members.where("key <> leader").select(F.col("leader").alias("tile"), "key").distinct()
    sized = checkpointed(pairs.join(sizes, "key"))
    blocks = sized.groupBy("tile").agg(_blocks(F.sum("size")).alias("blocks"))
    block = F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks")).cast("int")
    others = sized.join(blocks, "tile").select("tile", block.alias("i"), "key", F.lit(False).alias("asks"))
    leaders = blocks.select("tile", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"), F.col("tile").alias("key"), F.lit(True).alias("asks"))
    return leaders.unionByName(others).select("tile", "i", F.lit(0).alias("j"), "key", F.col("key").alias("root"), "asks", (~F.col("asks")).alias("answers"))


def _across_roots(clusters: DataFrame, roots: DataFrame, sizes: DataFrame) -> DataFrame:
    """Tiles that compare texts of different roots in a cluster.

    The texts of a cluster's largest root only answer, so a cluster with few others costs
    little more than one pass over its texts.
    """
    tiles = clusters.select(F.col("node").alias("root"), F.col("root").alias("tile"))
    tiles = tiles.unionByName(tiles.select(F.col("tile").alias("root"), "tile").distinct())
    held = checkpointed(roots.join(tiles, "root").join(sizes, "key"))
    by_root = held.groupBy("tile", "root").agg(F.sum("size").alias("size"))
    totals = by_root.groupBy("tile").agg(F.max_by("root", F.struct("size", "root")).alias("main"), _blocks(F.sum("size")).alias("answer_blocks"),
                                         F.greatest(_blocks(F.sum("size") - F.max("size")), F.lit(1)).alias("ask_blocks"))
    placed = held.join(totals, "tile").withColumn("hash", F.xxhash64("key", F.lit(1)))

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    asks = placed.where("root <> main").select("tile", F.pmod("hash", "ask_blocks").cast("int").alias("i"), every("answer_blocks").alias("j"),
                                               "key", "root", F.lit(True).alias("asks"), F.lit(False).alias("answers"))
    answers = placed.select("tile", every("ask_blocks").alias("i"), F.pmod("hash", "answer_blocks").cast("int").alias("j"),
                            "key", "root", F.lit(False).alias("asks"), F.lit(True).alias("answers"))
    # A text that asks and answers in the same tile comes once.
    return asks.unionByName(answers).groupBy("tile", "i", "j", "key", "root").agg(F.max("asks").alias("asks"), F.max("answers").alias("answers"))


def one_of_each_group(docs: DataFrame, groups: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but one text of each group that ``similar_groups`` found.

    The row with the smallest id stays, or of rows without an id the one with the
    smallest text key. Texts without words are in no group and stay; a row that is
    there several times stays once.
    """
    order = F.struct(F.col("id").isNull(), "id", "text_key")
    first = groups.where("size > 0").groupBy("root").agg(F.min(order).alias("first")).select("first.id", "first.text_key")
    stay = first.unionByName(groups.where("size = 0").select("id", "text_key").distinct()).select(
        F.col("id").alias("_stay_id"), F.col("text_key").alias("_stay_key"))
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("_id"), F.xxhash64(text_column).alias("_key"))
    return (keyed.join(stay, F.col("_id").eqNullSafe(F.col("_stay_id")) & (F.col("_key") == F.col("_stay_key")), "left_semi")
            .dropDuplicates(["_id", "_key"]).select("row.*"))


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5,
                   percent: int = 80, most_groups: int = GROUPS) -> DataFrame:
    """Group texts linked by a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``id``, ``text_key`` (64-bit hash of the text),
    ``size`` (distinct shingles), ``group`` (smallest id reachable by links) and ``root``
    (smallest text key of the group; null for a text without words). Letters
    A-Z count as a-z. A text with fewer than ``shingle`` words has its whole word
    sequence as its only shingle; a null text or one without words has size 0 and its own
    id as group. Equal texts are always in one group. Null ids are ignored in the choice
    of the smallest id, so a group of null ids only has group null. Other columns of the
    input are not read; an empty input gives an empty result.

    With the default ``most_groups`` a pair of large sets exactly at the threshold is missed
    with a chance below 1e-7 (see ``signatures``). With a quarter of the largest set's
    shingles or more no pair is missed, for signatures that grow with the texts.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("key"),
                       F.col(text_column).alias("text"))
    profiles = stored(rows.mapInArrow(_profiler(shingle, percent, most_groups), PROFILE))
    sets = profiles.where("sketch is not null")
    # Dealt out by signature once, for the grouping and the join.
    signed = sets.select(F.explode("signatures").alias("signature"), "key").repartition("signature")
    shared = signed.groupBy("signature").agg(F.min("key").alias("low"), F.max("key").alias("high"),
                                             F.min_by("key", F.xxhash64("key")).alias("leader")).where("low < high")
    members = checkpointed(signed.join(shared.select("signature", "leader"), "signature").distinct())
    marks = sets.join(members.select("key").distinct(), "key", "left_semi").groupBy("key").agg(
        F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    marks = checkpointed(marks)
    texts = stored(rows.select("key", "text").join(marks.select("key"), "key", "left_semi").dropDuplicates(["key"]))

    # First compare each text with one other of each of its signatures.
    sizes = marks.select("key", "size")
    links = checkpointed(_links(_with_leaders(members, sizes), texts, shingle, percent))
    roots = components(links)
    # Roots that still share a signature and whose sketches leave room for a link form clusters.
    placed = members.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    placed = placed.select("signature", "key", "root").repartition("signature")
    apart = placed.groupBy("signature").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where("low < high").select(
        "signature", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    tiles = (placed.join(apart, "signature")
             .withColumn("block", F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("signature", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     F.when(F.col("block") <= F.col("other"), 0).otherwise(1).alias("side"), "key", "root"))
    tiles = tiles.join(marks, "key").select("signature", "i", "j", "side", "root", "size", "sketch")
    near = (tiles.repartition("signature", "i", "j").sortWithinPartitions("signature", "i", "j")
            .mapInArrow(_comparer(percent), "a long, b long"))
    clusters = components(near)
    # Within a cluster whole texts are compared across roots.
    placed = sizes.select("key").join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    more = _links(_across_roots(clusters, placed, sizes), texts, shingle, percent)
    # The new links join roots, so only these are followed further.
    merged = components(more).select(F.col("node").alias("root"), F.col("root").alias("top"))
    roots = placed.join(merged, "root", "left").select(F.col("key").alias("node"), F.coalesce("top", "root").alias("root"))

    rows = profiles.select("id", F.col("key").alias("text_key"), "size")
    placed = rows.where("size > 0").join(roots.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn(
        "root", F.coalesce("root", "text_key"))
    smallest = placed.groupBy("root").agg(F.min("id").alias("group"))
    alone = rows.where("size = 0").select("*", F.col("id").alias("group"), F.lit(None).cast("long").alias("root"))
    return placed.join(smallest, "root").select("id", "text_key", "size", "group", "root").unionByName(alone)
