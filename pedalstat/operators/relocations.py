"""Bikes moved without a trip, by truck or repair crew.

A bike was moved if its next trip starts elsewhere than its last one ended. Records give
only the hour in which a trip started, so trips of one hour may have happened in any
order. They are put in one that leaves the bike's whole history with the fewest moves:
each hour is a small graph with an edge for each trip, whose edges must form one path, and
the edges missing for that are the moves.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOVE = "struct<from_station:bigint,to_station:bigint>"
#: Trips of a kind within an hour: start, end and number.
Leg = tuple[int, int, int]
Move = tuple[int, int]


class HourGraph:
    """The trips of one bike in one hour."""

    def __init__(self, legs: list[Leg]) -> None:
        self.legs = legs
        self.spare = Counter()  # departures less arrivals of each station
        self.part = {s: s for leg in legs for s in leg[:2]}  # a station of each connected part
        for start, end, n in legs:
            self.spare[start] += n
            self.spare[end] -= n
            old, new = self.part[start], self.part[end]
            self.part = {s: new if p == old else p for s, p in self.part.items()} if old != new else self.part
        #: Pieces that each part falls into at least, 0 if it can be ridden as one round.
        self.pieces = Counter({p: 0 for p in self.part.values()})
        for station, n in self.spare.items():
            self.pieces[self.part[station]] += max(n, 0)

    def moves_between(self, first: int, last: int) -> int:
        """Fewest moves within the hour if it begins at one station and ends at another."""
        joined = {self.part[first], self.part[last]}
        own = sum(self.pieces[p] for p in joined)
        if first != last:
            own += (self.spare[last] >= 0) - (self.spare[first] > 0)
        others = [n for p, n in self.pieces.items() if p not in joined]
        rounds = others.count(0) + (own == 0)
        return own + sum(others) + (rounds if others else 0)

    def best_starts(self, cost: dict[int, int]) -> dict[int, tuple[int, int]]:
        """For each station where the hour may end: the fewest moves up to then, and the station to begin at."""
        starts = {start for start, _, _ in self.legs}
        kinds: dict = {}  # only the part and a surplus of departures matter
        for start in sorted(starts, key=cost.__getitem__):
            kinds.setdefault((self.part[start], self.spare[start] > 0), start)
        best = {}
        for end in {end for _, end, _ in self.legs}:
            choice = {*kinds.values(), end} & starts
            best[end] = min((cost[start] + self.moves_between(start, end), start) for start in choice)
        return best

    def ridden(self, first: int, last: int) -> list[Move]:
        """All trips in an order with the fewest moves, from one station to another."""
        spare, part = self.spare.copy(), self.part
        spare[last] += 1
        spare[first] -= 1
        part = {s: part[first] if p == part[last] else p for s, p in part.items()}
        stations = sorted(part, key=lambda s: (part[s], s))
        ends = [s for s in stations for _ in range(-spare[s])]
        starts = [s for s in stations for _ in range(spare[s])]
        moves = list(zip(ends, starts[1:] + starts[:1]))  # so that each part leads to the next
        rounds = [p for p in set(part.values()) if not any(spare[s] for s in part if part[s] == p)]
        if rounds and len(set(part.values())) > 1:
            left, entered = moves.pop() if moves else (rounds[-1], rounds.pop())
            stops = [left, *rounds, entered]
            moves += zip(stops, stops[1:])

        onward = defaultdict(list)
        for start, end, trip in [(a, b, False) for a, b in moves] + [(a, b, True) for a, b, n in self.legs for _ in range(n)]:
            onward[start].append((end, trip))
        path, way = [], [(first, first, False)]
        while way:
            if onward[way[-1][1]]:
                at = way[-1][1]
                way.append((at, *onward[at].pop()))
            else:
                path.append(way.pop())
        return [(start, end) for start, end, trip in reversed(path) if trip]


def ordered_hours(hours: list[list[Leg]], before: int | None, after: int | None) -> list[list[Move]]:
    """The trips of successive hours in an order with the fewest moves.

    ``before`` is where the trip before them ended, and ``after`` where the one after them
    starts; None if there is none.
    """
    graphs, costs, steps = [HourGraph(legs) for legs in hours], {before: 0}, []
    for graph in graphs:
        elsewhere = min(costs.values()) + (before is not None or bool(steps))
        best = graph.best_starts({start: min(costs.get(start, elsewhere), elsewhere) for start, _, _ in graph.legs})
        steps.append((costs, best))
        costs = {end: cost for end, (cost, _) in best.items()}
    last = min(costs, key=lambda end: (costs[end] + (after is not None and end != after), end))
    ordered = []
    for graph, (earlier, best) in zip(reversed(graphs), reversed(steps)):
        first = best[last][1]
        ordered.append(graph.ridden(first, last))
        last = first if earlier.get(first, float("inf")) <= min(earlier.values()) + 1 else min(earlier, key=earlier.get)
    return ordered[::-1]


def _settled(hours: list, before: int | None, after: int | None) -> list[dict]:
    """First station, last station and moves of each of a bike's successive hours."""
    out = []
    for hour, trips in zip(hours, ordered_hours([[tuple(leg) for leg in h["legs"]] for h in hours], before, after)):
        moves = [(a[1], b[0]) for a, b in zip(trips, trips[1:]) if a[1] != b[0]]
        out.append((hour["unplug_hour"], trips[0][0], trips[-1][1], moves))
    return out


def bike_relocations(trips: DataFrame) -> DataFrame:
    """One row for each time that a bike was moved between two of its trips.

    ``from_station`` is where the earlier trip ended and ``to_station`` where the later one
    starts; ``after_hour`` and ``before_hour`` are their start hours. Repeated rows count
    once, and trips without a bike, hour or station are left out. Trips are grouped by
    bike and hour first, so a bike has no more rows than the history has hours. Most hours
    have one trip, or several between the same two stations, and leave no choice; only the runs of hours between those are
    searched, each on its own.
    """
    keys = ["bike_id", "unplug_hour", "origin_station", "dest_station"]
    legs = trips.distinct().dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    leg = F.struct(F.col("origin_station").alias("first"), F.col("dest_station").alias("last"), "n")
    hours = legs.groupBy("bike_id", "unplug_hour").agg(F.collect_list(leg).alias("legs"))
    clear, only = F.size("legs") == 1, F.get("legs", F.lit(0))
    back = F.struct(only["last"].alias("from_station"), only["first"].alias("to_station"))
    moves = F.when(only["first"] != only["last"], F.array_repeat(back, (only["n"] - 1).cast("int"))).otherwise(F.array().cast(f"array<{MOVE}>"))
    settled = hours.where(clear).select("bike_id", "unplug_hour", only["first"].alias("first"), only["last"].alias("last"), moves.alias("moves"))

    forth, past = Window.partitionBy("bike_id").orderBy("unplug_hour"), (Window.unboundedPreceding, Window.currentRow)
    runs = hours.withColumn("run", F.count_if(clear).over(forth.rowsBetween(*past)))
    runs = runs.withColumn("before", F.last(F.when(clear, only["last"]), True).over(forth.rowsBetween(*past)))
    backward = Window.partitionBy("bike_id").orderBy(F.desc("unplug_hour")).rowsBetween(*past)
    runs = runs.withColumn("after", F.last(F.when(clear, only["first"]), True).over(backward)).where(~clear)
    runs = runs.groupBy("bike_id", "run").agg(
        F.sort_array(F.collect_list(F.struct("unplug_hour", "legs"))).alias("hours"), F.first("before").alias("before"), F.first("after").alias("after")
    )
    settle = F.udf(_settled, f"array<struct<unplug_hour:timestamp,first:bigint,last:bigint,moves:array<{MOVE}>>>", useArrow=True)
    settled = settled.union(runs.select("bike_id", F.inline(settle("hours", "before", "after"))))

    between = F.struct(F.lag("last").over(forth).alias("from_station"), F.col("first").alias("to_station"))
    linked = settled.select("bike_id", "unplug_hour", F.lag("unplug_hour").over(forth).alias("earlier"), "moves", between.alias("between"))
    inner = F.transform("moves", lambda m: F.struct(m["from_station"].alias("from_station"), m["to_station"].alias("to_station"), F.col("unplug_hour").alias("after_hour")))
    outer = F.array(F.struct("between.from_station", "between.to_station", F.col("earlier").alias("after_hour")))
    moved = F.col("between.from_station") != F.col("between.to_station")
    every = linked.select("bike_id", F.col("unplug_hour").alias("before_hour"), F.inline(F.concat(inner, F.when(moved, outer).otherwise(F.slice(outer, 1, 0)))))
    return every.select("bike_id", "from_station", "to_station", "after_hour", "before_hour")
