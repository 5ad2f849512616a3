"""Districts as riders use them: groups of stations with many trips inside.

Stations start alone and move to the neighbouring group that raises modularity most, half
of them at a time. Neighbours that move at once may lower it together; then fewer move at
a time. Once moving gains little, groups move as stations did, and in the end single
stations once more. The trips are
counted for each pair of stations first, and each step is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalstat.operators.graph import checkpointed, linked_pairs, station_nodes

#: Moving ends once it has been each node's turn and no step raised modularity by more than this share.
LEAST_RISE = 0.03


def _step(state: DataFrame, links: DataFrame, ends: int, turn: int, turns: int) -> DataFrame:
    """``state`` with the group that each node goes to next, and what modularity counts for it now.

    ``state`` has ``node``, ``degree``, ``inside`` (ends of trips within the node) and
    ``community``; ``ends`` is the number of all trips' ends. One in ``turns`` nodes may move.
    """
    grouped = state.withColumn("total", F.sum("degree").over(Window.partitionBy("community")))
    beside = links.join(grouped.select(F.col("node").alias("other"), "community", "total"), "other").select("node", "community", "total", "n", F.lit(None).alias("own"))
    own = grouped.select("node", "community", "total", F.lit(0).alias("n"), F.struct("degree", "inside").alias("own"))
    # A group beside a node, or its own: trips between the two, and the ends of the group's trips.
    offer = F.struct("community", "total", "n")
    offers = beside.union(own).groupBy("node", "community", "total").agg(F.sum("n").alias("n"), F.max("own").alias("own"))
    nodes = offers.groupBy("node").agg(
        F.max("own").alias("own"), F.max(F.when(F.col("own").isNotNull(), offer)).alias("now"), F.collect_list(F.when(F.col("own").isNull(), offer)).alias("beside")
    )
    degree = F.col("own.degree")
    gain = lambda offer, total: offer["n"] - degree * total / ends
    others = F.transform("beside", lambda o: F.struct(gain(o, o["total"]).alias("gain"), (-o["community"]).alias("community")))
    best = F.array_max(others)
    wants = F.coalesce(best["gain"] > gain(F.col("now"), F.col("now.total") - degree) + 1e-9, F.lit(False))
    moves = wants & (F.pmod(F.xxhash64("node", F.lit(turn // turns)) + turn, F.lit(turns)) == 0)
    return nodes.select(
        "node",
        "own.degree",
        "own.inside",
        F.when(moves, -best["community"]).otherwise(F.col("now.community")).alias("community"),
        ((F.col("now.n") + F.col("own.inside")) / ends - degree / ends * F.col("now.total") / ends).alias("counts"),
        wants.alias("wants"),
    )


def _settled(state: DataFrame, links: DataFrame, ends: int) -> DataFrame:
    """``state`` once moving nodes gains little; modularity is never below what it was."""
    turn, turns, quiet, before, reached = 0, 2, 0, None, None
    while True:
        after = checkpointed(_step(state, links, ends, turn, turns))
        modularity, waiting = after.agg(F.sum("counts"), F.count_if("wants")).first()
        turn += 1
        if reached is not None and modularity < reached - 1e-12:
            state, turns = before, turns * 2
            continue
        quiet = quiet + 1 if reached is not None and modularity - reached <= LEAST_RISE * abs(modularity) else 0
        if not waiting or quiet == turns:
            return state
        before, reached, state = state, modularity, after.drop("counts", "wants")


def _joined(state: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The groups of ``state`` as nodes of their own, and the trips between them."""
    to = links.join(state.select("node", "community"), "node").join(state.select(F.col("node").alias("other"), F.col("community").alias("to")), "other")
    between = checkpointed(to.groupBy(F.col("community").alias("node"), F.col("to").alias("other")).agg(F.sum("n").alias("n")))
    within = between.where("node = other").select("node", F.col("n").alias("within"))
    sums = state.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree"), F.sum("inside").alias("inside"))
    inside = F.col("inside") + F.coalesce("within", F.lit(0))
    nodes = sums.join(within, "node", "left").select("node", "degree", inside.alias("inside"), F.col("node").alias("community"))
    return checkpointed(nodes), between.where("node != other")


def flow_communities(trips: DataFrame) -> DataFrame:
    """``(station, community)``: a division of all stations into groups of high modularity.

    Trips between two different stations link them, in either direction. ``community`` is
    the smallest station of a group; a station without such trips is alone.
    """
    links = checkpointed(linked_pairs(trips, 1).select(F.col("src").alias("node"), F.col("dst").alias("other"), "n"))
    degrees = links.groupBy("node").agg(F.sum("n").alias("degree"))
    ends = degrees.agg(F.sum("degree")).first()[0]
    alone = station_nodes(trips).select("node", F.col("node").alias("community"))
    if not ends:
        return alone.withColumnRenamed("node", "station")
    stations = alone.join(degrees, "node", "left").select("node", F.coalesce("degree", F.lit(0)).alias("degree"), F.lit(0).cast("bigint").alias("inside"), "community")
    stations = _settled(checkpointed(stations), links, ends)
    nodes, between = _joined(stations, links)
    while True:
        joined = _settled(nodes, between, ends)
        to = joined.select(F.col("node").alias("community"), F.col("community").alias("to"))
        if to.select("to").distinct().count() == to.count():
            break  # no two groups have joined, though some may have swapped names
        stations = checkpointed(stations.join(to, "community").select("node", "degree", "inside", F.col("to").alias("community")))
        nodes, between = _joined(joined, between)
    stations = _settled(stations, links, ends)
    names = stations.groupBy("community").agg(F.min("node").alias("name"))
    return stations.join(names, "community").select(F.col("node").alias("station"), F.col("name").alias("community"))
