"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievekit.operators.enrich import enrich
from sievekit.sources import layers


def smallest_reachable(links: DataFrame, staging: str) -> DataFrame:
    """``(node, root)`` for each end of ``links(a, b)`` but the roots themselves:
    ``root`` is the smallest id that ``node`` reaches. ``staging`` is a new folder.

    Each turn hangs the larger neighbours of a node under its smallest one, then the
    smaller ones (large-star and small-star steps), until every group is a star
    around its smallest id. The number of turns grows with the logarithm of the
    longest chain. A node with very many links is split in the join of ``enrich``.
    Links with a NULL end, and of an id to itself, are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges = layers.stage(edges, f"{staging}/links")
    before, turn = None, 0
    while (state := _state(edges)) != before:
        before, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = _with_smallest(both).where("root > node").select(F.col("root").alias("node"), F.least("node", "smallest").alias("root"))
        smaller = _with_smallest(larger.distinct())
        hung = smaller.where("root <> smallest").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
        edges = layers.stage(
            hung.unionByName(smaller.select("node", F.col("smallest").alias("root"))).distinct(), f"{staging}/{turn}"
        )
    return edges


def _with_smallest(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return enrich(edges, smallest, key="node", columns=("smallest",), prefix="")


def _state(edges: DataFrame) -> tuple:
    """Equal for equal edges: their number and a sum over their hashes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
