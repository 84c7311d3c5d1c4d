"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievekit.llm.rows import stored


def components(links: DataFrame) -> DataFrame:
    """One row ``(node, root)`` for each node of ``links(a, b)``, both long.

    Nodes that can reach each other get the same ``root``, one of them. Every
    pass points each node at the neighbour (or itself) with the smallest hash,
    merges what points to the same node, and keeps the links between different
    merged nodes. Hashes are drawn anew in each pass, so a long chain shrinks
    by a constant share per pass in whatever order its ids run. Links with a
    null end are ignored; no links give no rows.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    roots = None
    turn = 0
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = F.struct(F.xxhash64("b", F.lit(turn)).alias("rank"), F.col("b").alias("node"))
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("rank"), F.col("a").alias("node"))
        nearest = both.groupBy("a").agg(F.min(near).alias("near"), F.min(own).alias("own"))
        merged = stored(
            nearest.select(F.col("a").alias("node"), F.least("near", "own")["node"].alias("root")),
            "merged",
        )
        if roots is None:
            roots = merged
        else:
            step = merged.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = stored(
                roots.join(step, "root", "left").select(
                    "node", F.coalesce("next", "root").alias("root")
                ),
                "roots",
            )
        to_a = merged.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        to_b = merged.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        links = stored(
            links.join(to_a, "a")
            .join(to_b, "b")
            .where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .distinct(),
            "links",
        )
        turn += 1
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
