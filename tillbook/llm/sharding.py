"""Deal documents to shards under a byte limit by extendible hashing.

A document's hash is a string of bits. A directory maps the leading bits to shards: a shard
takes the shortest prefix whose documents fit the limit, so only a full shard splits on one
more bit. The shards depend on the documents alone, not on how the input is partitioned or
how large it is: documents added later split full shards and move no others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.storage import checkpointed

HASH_BITS = 64
FINER = 3  # bits by which a directory's slots are finer than evenly filled shards
COPIES_AT_ONCE = 10_000


def _bits(hashed: str) -> Column:
    return F.lpad(F.bin(hashed), HASH_BITS, "0")


def _hashed_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``bytes`` and two hashes per row: of the id, and of what tells rows with one id apart.

    Rows equal in id and text are counted and numbered, in blocks so that a large group
    of copies spreads over tasks.
    """
    alike = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("bytes"),
                        F.xxhash64(text_column).alias("content")).groupBy("id", "bytes", "content").agg(F.count("*").alias("copies"))
    blocks = alike.withColumn("first", F.explode(F.sequence(F.lit(1).cast("long"), "copies", F.lit(COPIES_AT_ONCE).cast("long"))))
    last = F.least("copies", F.col("first") + COPIES_AT_ONCE - 1)
    copies = blocks.repartition("id", "content", "first").withColumn("copy", F.explode(F.sequence("first", last)))
    return copies.select("id", "bytes", F.xxhash64("id").alias("by_id"), F.xxhash64("content", "copy").alias("by_content"))


def _directory(slots: DataFrame, shortest: int, longest: int, limit: int) -> DataFrame:
    """The shard of every slot (``slot``, ``prefix``, ``shard_bytes``, ``shard_rows``); slots that are too large have none."""
    paths = slots.withColumn("depth", F.explode(F.sequence(F.lit(shortest), F.lit(longest)))).withColumn("prefix", F.expr("left(slot, depth)"))
    sizes = paths.groupBy("prefix").agg(F.sum("slot_bytes").alias("shard_bytes"), F.sum("slot_rows").alias("shard_rows"))
    fitting = sizes.where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1))
    # What lies below a prefix that fits, fits too, so the shortest one is the shard.
    found = F.min_by(F.struct("prefix", "shard_bytes", "shard_rows"), "depth").alias("shard")
    return paths.join(fitting, "prefix").groupBy("slot").agg(found).select("slot", "shard.*")


def shard_documents(docs: DataFrame, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's shard: ``id``, ``bytes`` of its text, ``prefix`` (the shard's bits), ``depth`` (their number) and ``shard_bytes``.

    No shard holds more than ``limit`` bytes unless it holds a single row that does. A
    document goes by its id alone; only rows that share an id (or have none) and don't fit
    one shard together are parted by their text, and equal rows by number. A null text has
    0 bytes. Other columns are not read; an empty input gives an empty result.
    """
    left = checkpointed(_hashed_rows(docs, id_column, text_column))
    total = left.agg(F.sum("bytes")).first()[0] or 0
    shortest, longest = 0, min(math.ceil(math.log2(max(total / limit, 1))) + FINER, HASH_BITS)
    path = F.concat(_bits("by_id"), _bits("by_content"))
    done = None
    while True:
        placed = left.withColumn("slot", F.substring(path, 1, longest))
        slots = placed.groupBy("slot").agg(F.sum("bytes").alias("slot_bytes"), F.count("*").alias("slot_rows"))
        placed = checkpointed(placed.join(_directory(slots, shortest, longest, limit), "slot", "left"))
        last = longest == 2 * HASH_BITS  # rows with equal hashes stay together
        part = placed.where(F.lit(last) | F.col("prefix").isNotNull()).select(
            "id", "bytes", F.coalesce("prefix", "slot").alias("prefix"), F.length(F.coalesce("prefix", "slot")).alias("depth"), "shard_bytes")
        done = part if done is None else done.unionByName(part)
        left = placed.where("prefix is null").select("id", "bytes", "by_id", "by_content")
        if last or left.isEmpty():
            return done
        shortest, longest = longest + 1, min(2 * longest + FINER, 2 * HASH_BITS)


def shard_directory(sharded: DataFrame) -> DataFrame:
    """One row per shard of ``shard_documents``: ``prefix``, ``depth``, ``shard_bytes`` and ``shard_rows``.

    No prefix begins another one, so the bits of a document's hash lead to one shard.
    """
    return sharded.groupBy("prefix", "depth", "shard_bytes").agg(F.count("*").alias("shard_rows"))
