"""Connected components of a link table.

Alternates two contractions until no link changes: every node passes its
larger neighbours to the smallest node it knows, then its smaller ones. Links
never outnumber those given, and the rounds grow with the logarithm of the
longest chain. Each step groups before it joins, so the centre of a large
component costs its task one row for each partition, not one for each link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.workspace import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links`` whose component has a smaller node.

    ``links`` has two columns of one orderable type; a null end or a link of a
    node to itself says nothing. ``component`` is the smallest node reachable.
    A node that the result leaves out is the smallest of its own component, so
    callers join from the left and fall back on the node itself.
    """
    a, b = links.columns
    stars = saved(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct(),
        "links",
    )
    before, now = None, _state(stars)
    while now != before and now[0]:
        stars = saved(_small_star(_large_star(stars)), "links")
        before, now = now, _state(stars)
    return stars


def _state(stars: DataFrame) -> tuple:
    """Number of links and a digest of them, which stand still once all components are stars."""
    digest = F.xxhash64("node", "component")
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(digest.bitwiseAND(0xFFFFFFFF))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("component", "node"))
    lowest = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("lowest"))
    return (
        both.join(lowest, "node")
        .where(F.col("component") > F.col("node"))
        .select(F.col("component").alias("node"), F.col("lowest").alias("component"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    lowest = stars.groupBy("node").agg(F.min("component").alias("lowest"))
    moved = (
        stars.join(lowest, "node")
        .where(F.col("component") != F.col("lowest"))
        .select(F.col("component").alias("node"), F.col("lowest").alias("component"))
    )
    return moved.union(lowest).distinct()
