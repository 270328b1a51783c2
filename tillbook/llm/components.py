"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.storage import brief_shuffles, checkpointed


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has bigint columns ``a`` and ``b`` in any direction, repeats allowed; rows
    with a null end and loops are ignored. Returns ``node`` and ``root`` for every node
    with an edge to another one (an empty frame for an empty graph).

    Alternates two local steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Distances to the
    smallest node shrink geometrically, and no step gathers a node's neighbours.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = checkpointed(links.distinct())
    seen = None
    while True:
        with brief_shuffles(links.sparkSession):
            state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links
        seen = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        links = _to_smallest(both).where("other > node")
        links = links.select(F.col("other").alias("node"), F.col("smallest").alias("root"))
        joined = _to_smallest(links)
        links = joined.select(F.col("other").alias("node"), F.col("smallest").alias("root")).unionByName(
            joined.select("node", F.col("smallest").alias("root"))).where("node <> root")
        links = checkpointed(links.distinct())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link (node, other) once, with the smallest of the node and its neighbours."""
    links = links.repartition("node").distinct()  # serves the grouping and the join as well
    smallest = links.groupBy("node").agg(F.min("root").alias("smallest"))
    return (links.withColumnRenamed("root", "other").join(smallest, "node")
            .withColumn("smallest", F.least("node", "smallest")))
