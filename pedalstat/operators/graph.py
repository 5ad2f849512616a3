"""Graph studies of the station flow: weighted PageRank and flow components.

The graph has one node per station and is iterated with DataFrame joins and
aggregations. Every step is checkpointed to the session's checkpoint folder
(reliable storage), which cuts the lineage so a lost executor recomputes at
most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.workspace import checkpoint_root


def station_nodes(trips: DataFrame) -> DataFrame:
    """Distinct non-null stations used as origin or destination."""
    ends = F.array(F.col("origin_station"), F.col("dest_station"))
    return (
        trips.select(F.explode(ends).alias("node"))
        .where(F.col("node").isNotNull())
        .distinct()
    )


def flow_edges(trips: DataFrame) -> DataFrame:
    """Trip counts per directed (src, dst) pair with both stations known, self-loops kept."""
    return (
        trips.where(F.col("origin_station").isNotNull() & F.col("dest_station").isNotNull())
        .groupBy(F.col("origin_station").alias("src"), F.col("dest_station").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """PageRank with edge weights; nodes without outgoing weight spread their score uniformly.

    Each step passes every node's score on along its edges and shares what is left
    of 1 among all nodes, so the scores always sum to 1. A step shrinks the distance
    to the solution by ``damping`` at least, so the steps end for any graph once the
    scores move by less than ``tolerance`` in all.
    """
    edges = checkpointed(edges)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    passed = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
    # An edge of weight 0 from each node to itself keeps nodes that no trip reaches.
    own = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    matrix = checkpointed(passed.union(own))
    n = nodes.count()
    if not n:
        return nodes.select(F.col("node").alias("station"), F.lit(0.0).alias("score"))
    received = nodes.select("node", F.lit(1.0 / n).alias("sum"))
    total, change = 1.0, 1.0
    while True:
        score = F.lit(damping) * F.col("sum") + F.lit((1 - damping * total) / n)
        if change < tolerance:
            return received.select(F.col("node").alias("station"), score.alias("score"))
        step = matrix.join(received.select("node", "sum", score.alias("score")), F.col("src") == F.col("node"))
        received = checkpointed(
            step.groupBy(F.col("dst").alias("node")).agg(
                F.sum(F.col("p") * F.col("score")).alias("sum"),
                F.max(F.when(F.col("src") == F.col("dst"), F.col("sum"))).alias("before"),
            )
        )
        total, change = received.agg(F.sum("sum"), F.sum(F.abs(F.col("sum") - F.col("before")))).first()


def station_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Importance of every station in the trip flow graph of the whole history."""
    return weighted_pagerank(station_nodes(trips), flow_edges(trips), damping)


def linked_pairs(trips: DataFrame, min_trips: int) -> DataFrame:
    """``(src, dst, n)`` both ways for each two stations with at least ``min_trips`` trips between them, in either direction."""
    a = F.least("origin_station", "dest_station")
    b = F.greatest("origin_station", "dest_station")
    pairs = (
        trips.where(
            F.col("origin_station").isNotNull()
            & F.col("dest_station").isNotNull()
            & (F.col("origin_station") != F.col("dest_station"))
        )
        .groupBy(a.alias("a"), b.alias("b"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_trips)
    )
    both = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst"), "n"), F.struct(F.col("b").alias("src"), F.col("a").alias("dst"), "n"))
    return pairs.select(F.inline(both))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component, by min-label propagation.

    Each round every node takes the smallest label among itself and its
    neighbours; the loop ends when a round changes no label. The labels are
    checkpointed every round.
    """
    links = checkpointed(edges.select("src", "dst"))
    labels = checkpointed(nodes.select("node", F.col("node").alias("label")))
    changed = True
    while changed:
        offers = (
            labels.join(links, F.col("node") == F.col("src"))
            .groupBy(F.col("dst").alias("_to"))
            .agg(F.min("label").alias("_offer"))
        )
        labels = checkpointed(
            labels.join(offers, F.col("node") == F.col("_to"), "left").select(
                "node", F.least("label", "_offer").alias("label"), F.coalesce(F.col("_offer") < F.col("label"), F.lit(False)).alias("_new")
            )
        )
        changed = labels.agg(F.max("_new")).first()[0]
        labels = labels.drop("_new")
    return labels


def station_flow_components(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Clusters of stations connected by substantial trip flow (both directions summed)."""
    components = connected_components(station_nodes(trips), linked_pairs(trips, min_trips))
    return components.select(F.col("node").alias("station"), F.col("label").alias("component"))
