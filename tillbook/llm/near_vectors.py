"""Near-duplicate embeddings within a label, by quantised products with error bounds.

Vectors are compared tile by tile. A tile first multiplies int8 versions; the error of
each version is known, so a product tells which pairs surely are or surely aren't near.
Only the pairs between are multiplied again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import components
from tillbook.llm.storage import checkpointed
from tillbook.llm.vectors import usable

BLOCK = 1024  # distinct vectors on each side of a tile
AGAIN = 1 << 16  # pairs multiplied in double precision at once


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 versions of unit vectors, their scales, and the length of what each leaves out."""
    scale = np.abs(units).max(axis=1) / 127
    values = np.rint(units / scale[:, None]).astype(np.int8)
    return values, scale, np.linalg.norm(units - values * scale[:, None], axis=1)


def near_pairs(left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Matrix that is true where the cosine of two double-precision rows is ``least`` or more."""
    a, b = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (left, right))
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    # Products of int8 values are whole numbers that 32-bit floats hold exactly up to 2^24.
    kind = np.float32 if left.shape[1] * 127 * 127 < 1 << 24 else np.float64
    product = (qa.astype(kind) @ qb.astype(kind).T) * sa[:, None] * sb[None, :]
    error = ea[:, None] + (1 + ea[:, None]) * eb[None, :] + 1e-9
    near = product - error >= least
    x, y = np.nonzero(~near & (product + error >= least))
    for k in range(0, len(x), AGAIN):
        i, j = x[k:k + AGAIN], y[k:k + AGAIN]
        near[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= least
    return near


def _roots(near: np.ndarray) -> np.ndarray:
    """First member of each row's connected group in a symmetric matrix with a true diagonal."""
    roots = np.full(len(near), -1)
    for i in range(len(near)):
        if roots[i] < 0:
            front = np.array([i])
            roots[i] = i
            while len(front):
                front = np.flatnonzero(near[front].any(axis=0) & (roots < 0))
                roots[front] = i
    return roots


def _compare(least: float):
    def compare(tile: pa.Table) -> pa.Table:
        """Links of each vector in a tile, and one vector of its connected group there."""
        block, node, times = (tile.column(c).to_numpy() for c in ("block", "node", "times"))
        vectors = np.stack([np.asarray(v.values, dtype=np.float64) for v in tile.column("vector")])
        same = tile.column("i")[0] == tile.column("j")[0]
        first = block == tile.column("i")[0].as_py()
        near = np.zeros((len(node), len(node)), dtype=bool)
        if same:
            near[:] = near_pairs(vectors, vectors, least)
            near |= near.T
        elif first.any() and not first.all():
            part = near_pairs(vectors[first], vectors[~first], least)
            near[np.ix_(first, ~first)] = part
            near[np.ix_(~first, first)] = part.T
        np.fill_diagonal(near, False)
        links = near @ times.astype(np.float64)
        np.fill_diagonal(near, True)
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked].astype(np.int64), "root": node[_roots(near)][linked]})
    return compare


def near_vector_groups(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                       least: float = 0.98) -> DataFrame:
    """Count each vector's near duplicates of the same label and group what they connect.

    Returns one row per input row: ``id``, ``n_links`` (other vectors of the same
    non-null label with a cosine of ``least`` or more), ``group`` (smallest id
    reachable by links) and ``kept`` (id = group). Vectors that are null, zero or
    hold null or non-finite components, and vectors of another length than their
    partner, link with nothing. Equal vectors of a label count as one in the comparison
    and each as a link afterwards. Null ids are ignored in the choice of the smallest id
    and never kept. Other columns are not read; an empty input gives an empty result.
    """
    given = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))
    compared = F.col("label").isNotNull() & usable(F.col("vector"))
    given = given.withColumn("node", F.when(compared, F.xxhash64("label", "vector")))
    distinct = checkpointed(given.where("node is not null").groupBy("label", F.size("vector").alias("width"), "node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("times")))
    blocks = distinct.groupBy("label", "width").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    tiles = (distinct.join(blocks, ["label", "width"])
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("label", "width", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "block", "node", "times", "vector"))
    found = checkpointed(tiles.groupBy("label", "width", "i", "j").applyInArrow(_compare(least), "node long, links long, root long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    totals = distinct.select("node", "times").join(links, "node", "left").join(roots, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    placed = given.where("node is not null").select("id", "node").join(totals, "node")
    smallest = placed.groupBy("root").agg(F.min("id").alias("group"))
    alone = given.where("node is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("group"))
    return placed.join(smallest, "root").select("id", "n_links", "group").unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("id") == F.col("group"), F.lit(False)))
