"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every vector falls into one bucket of each hash table: the slots of its projections on a
few random Gaussian directions. A near neighbour of a query is likely in the query's own
bucket or in one reached by moving a few projections to another slot. The chance of each
bucket follows from the Gaussian directions, so a query visits buckets from the likeliest
on until they hold a neighbour with the wished chance. Candidates of all tables are
merged and ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.storage import checkpointed
from tillbook.llm.vectors import usable

TABLES = 2
FUNCTIONS = 6  # directions of a table
SLOT = 2.5  # slot width, for vectors scaled to length 1
COVERAGE = 0.85  # chance per table that the visited buckets hold a neighbour
SAMPLE = 1000  # vectors that tell how near neighbours are expected to be
BLOCK = 4096  # vectors of a bucket ranked in one task at once

VISITS = "table int, bucket int, block int, id long, query boolean, vector array<double>"


def normal_below(x: np.ndarray) -> np.ndarray:
    """Chance that a standard normal value is below x, to about 1e-7."""
    t = 1 / (1 + 0.2316419 * np.abs(x))
    tail = np.exp(-x * x / 2) / np.sqrt(2 * np.pi) * t * (
        0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return np.where(x > 0, 1 - tail, tail)


class Tables:
    """Directions and slot offsets of the hash tables, and the buckets in use with their sizes.

    The directions take one component more than the vectors: data vectors are scaled by
    the longest and filled up to length 1 with it, so that a larger inner product means a
    smaller distance.
    """

    def __init__(self, width: int, longest: float, seed: int):
        random = np.random.default_rng(seed)
        self.directions = random.normal(size=(TABLES, FUNCTIONS, width + 1))
        self.offsets = random.uniform(0, SLOT, size=(TABLES, FUNCTIONS))
        self.longest = longest
        self.slots: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []

    def place(self, vectors: np.ndarray, table: int) -> np.ndarray:
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1, keepdims=True), 0))
        return np.floor((np.hstack([scaled, rest]) @ self.directions[table].T + self.offsets[table]) / SLOT).astype(np.int64)

    def visits(self, query: np.ndarray, table: int, nearness: float, wanted: int) -> np.ndarray:
        """Buckets for one query, likeliest first, until COVERAGE is reached and they hold ``wanted`` vectors."""
        mean = nearness * (self.directions[table][:, :-1] @ query) / np.linalg.norm(query)
        spread = np.sqrt(max(1 - nearness * nearness, 1e-6))
        low = self.slots[table] * SLOT - self.offsets[table] - mean
        chance = (normal_below((low + SLOT) / spread) - normal_below(low / spread)).prod(axis=1)
        order = np.argsort(-chance, kind="stable")
        enough = (np.cumsum(chance[order]) >= COVERAGE * chance.sum()) & (np.cumsum(self.sizes[table][order]) >= wanted)
        return order[:int(np.argmax(enough)) + 1] if enough.any() else order


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _placer(tables: Tables):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in range(TABLES if batch.num_rows else 0):
                slots = tables.place(_matrix(batch.column(1)), table)
                found, counts = np.unique(slots, axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), table, np.int32)), pa.array(found.tolist(), pa.list_(pa.int64())),
                                                  pa.array(counts)], names=["table", "slots", "n"])
    return place


def _visitor(tables: Tables, nearness: float, nearest: int):
    numbers = [{tuple(s): i for i, s in enumerate(slots.tolist())} for slots in tables.slots]
    blocks = [-(-sizes // BLOCK) for sizes in tables.sizes]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector in its bucket of every table, and each query in the buckets that it visits."""
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids, queries = part.column(0).to_numpy(), part.column(2).to_numpy(zero_copy_only=False)
                vectors = _matrix(part.column(1))
                for table in range(TABLES):
                    own = np.array([numbers[table][tuple(s)] for s in tables.place(vectors, table).tolist()])
                    at, bucket, block = [np.arange(len(ids))], [own], [ids % blocks[table][own]]
                    for i in np.flatnonzero(queries):
                        seen = tables.visits(vectors[i], table, nearness, nearest + 1)
                        seen, counts = np.repeat(seen, blocks[table][seen]), blocks[table][seen]
                        at.append(np.full(len(seen), i))
                        bucket.append(seen)
                        block.append(np.arange(len(seen)) - np.repeat(np.cumsum(counts) - counts, counts))
                    is_query = np.arange(sum(map(len, at))) >= len(ids)
                    at, bucket, block = (np.concatenate(x) for x in (at, bucket, block))
                    rows = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * vectors.shape[1], pa.int32()), pa.array(vectors[at].ravel()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), table, np.int32)), pa.array(bucket.astype(np.int32)), pa.array(block.astype(np.int32)),
                         pa.array(ids[at]), pa.array(is_query), rows],
                        names=["table", "bucket", "block", "id", "query", "vector"])
    return visit


def _ranker(nearest: int):
    def rank(group: pa.Table) -> pa.Table:
        """The nearest vectors of one block for each query that visits it."""
        group = group.select(["id", "query", "vector"]).combine_chunks()
        ids, queries = group.column("id").to_numpy(), group.column("query").to_numpy()
        vectors = _matrix(group.column("vector").chunk(0))
        own, data = ids[~queries], vectors[~queries]
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        at = np.flatnonzero(queries)
        for start in range(0, len(at) if len(own) else 0, 512):
            part = at[start:start + 512]
            products = vectors[part] @ data.T
            products[ids[part][:, None] == own[None, :]] = -np.inf
            for q, row in zip(part, products, strict=True):
                least = np.partition(row, -nearest)[-nearest] if len(row) > nearest else -np.inf
                # Equal vectors must score equally, so the close ones are multiplied again one by one.
                close = np.flatnonzero((row >= least - 1e-9 * max(abs(least), 1)) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
                scores = np.einsum("ij,j->i", data[close], vectors[q])
                best = np.lexsort((own[close], -scores))[:nearest]
                found.append((np.full(len(best), ids[q]), own[close][best], scores[best]))
        query, vec, score = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"query": query, "id": vec, "score": score})
    return rank


def nearest_neighbours(rows: DataFrame, is_query, id_column: str = "vec_id", vector_column: str = "embedding", nearest: int = 20,
                       seed: int = 0) -> DataFrame:
    """The ``nearest`` other rows found for every row where ``is_query`` holds, by inner product.

    Returns ``query``, ``rank`` (from 1), ``id`` and ``score``, the inner product of the
    given vectors in double precision; ties go to the smaller id. Every usable row is
    indexed. A query gets all other rows when there are ``nearest`` at most. Rows with a
    null id or a vector that is null, zero, of another width than most, or with null or
    non-finite components take no part. Rows that repeat an id and vector count once.
    Other columns are not read; an empty input gives an empty result.
    """
    given = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                        F.coalesce(is_query, F.lit(False)).alias("query")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    stats = given.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(length).alias("longest"))
    common = stats.orderBy(F.desc("n"), "width").first()
    if common is None:
        return rows.sparkSession.createDataFrame([], "query long, rank int, id long, score double")
    given = given.where(F.size("vector") == common.width)
    tables = Tables(common.width, common.longest * (1 + 1e-12), seed)
    # Buckets in use: at most (slots of a direction) ^ FUNCTIONS, however many vectors there are.
    used = (given.select("id", "vector").mapInArrow(_placer(tables), "table int, slots array<long>, n long")
            .groupBy("table", "slots").agg(F.sum("n").alias("n")).orderBy("table", "slots").collect())
    for table in range(TABLES):
        own = [r for r in used if r.table == table]
        tables.slots.append(np.array([r.slots for r in own]))
        tables.sizes.append(np.array([r.n for r in own]))

    sample = np.array([r.vector for r in given.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(SAMPLE).select("vector").collect()])
    lengths = np.linalg.norm(sample, axis=1)
    products = (sample @ sample.T / lengths[:, None] / common.longest)[~np.eye(len(sample), dtype=bool)]
    middle = np.median(products) if len(products) else 0.0
    spread = 1.4826 * np.median(np.abs(products - middle)) if len(products) else 0.0
    share = min(max(nearest / common.n, 1e-12), 0.5)
    nearness = float(np.clip(middle + NormalDist().inv_cdf(1 - share) * spread, 0, 0.95))

    found = checkpointed(given.select("id", "vector", "query").mapInArrow(_visitor(tables, nearness, nearest), VISITS)
                         .groupBy("table", "bucket", "block").applyInArrow(_ranker(nearest), "query long, id long, score double"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.groupBy("query", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= nearest).select("query", "rank", "id", "score"))
