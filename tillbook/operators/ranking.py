"""Distributed ranks for listings.

``row_number()`` over a window without ``partitionBy`` moves every row into a single task.
Listings instead range-partition on the sort key, number rows inside each sorted
partition with ``monotonically_increasing_id`` (whose upper bits are the partition index
and lower 33 bits the row position), and add the row count of all earlier partitions.
The offset table has one row per (group, partition), so it is bounded by the number of
partitions times the number of groups and is broadcast safely.

The numbered rows are materialised once -- checkpointed, or written to the shared work
folder when no checkpoint folder is set -- before the counts are taken. Two separate
evaluations of a range repartition may sample different bounds, so counting and
numbering must read the same materialised partitions; a materialised copy also survives
lost executors without being renumbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources.tables import materialize

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (),
                name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` within each group of ``groups``.

    ``order`` must be a total order (end it with a unique key) so ranks are reproducible.
    ``groups`` should be a small, fixed set of values (a ledger, a catalogue); for many
    groups use an ordinary partitioned window instead.
    """
    keys = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    # Without a fixed count adaptive execution may merge small range partitions; the
    # numbering is taken after materialisation, so merged partitions stay consistent.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    sorted_df = ranged.sortWithinPartitions(*keys)
    tagged = materialize(sorted_df
                         .withColumn("_rid", F.monotonically_increasing_id())
                         .withColumn("_pid", F.shiftright(F.col("_rid"), 33))
                         .withColumn("_pos", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))), "ranked")
    counts = tagged.groupBy(*groups, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_pos").alias("_first"))
    w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_pid", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    offsets = offsets.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(groups)],
                             F.col("_pid").alias("_opid"), "_first", "_before")
    cond = F.col("_pid") == F.col("_opid")
    for i, g in enumerate(groups):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o{i}"))
    ranked = tagged.join(F.broadcast(offsets), on=cond, how="inner")
    return (ranked
            .withColumn(name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
            .drop("_rid", "_pid", "_pos", "_opid", "_first", "_before",
                  *[f"_o{i}" for i in range(len(groups))]))
