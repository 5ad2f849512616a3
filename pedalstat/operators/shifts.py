"""Weeks in which a station's use moved to a new lasting level.

Each station's weekly departures, freed of what all stations share, are cut into runs of
level use. A further run must explain more than chance would, as measured by how much the
station's use changes from one week to the next.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.functions.columns import utc_date

SHORTEST = 4
#: Sums of squares that differ by less than this share are equal.
ROUNDING = 1e-10


def level_runs(values: np.ndarray) -> list[int]:
    """Where the level runs of a series start.

    The runs have the least sum of squared differences from their means plus a penalty for
    each run. Of equal divisions, the one with fewer runs is taken, then the one whose runs start earlier.
    """
    n = len(values)
    change = max(float((np.diff(values) ** 2).mean()) / 2, 1.0)
    penalty = 4 * np.log(n) * change
    centred = values - values.mean()  # keeps the squares small
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    slack = ROUNDING * (squares[-1] + penalty)
    # From the end: the least cost of what is left from a week on, its number of runs, and where the second of them starts.
    cost, runs, ends = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0
    for start in range(n - SHORTEST, -1, -1):
        end = np.arange(start + SHORTEST, n + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = spread + penalty + cost[end]
        least = np.flatnonzero(total <= total.min() + slack)
        best = least[np.lexsort((end[least], runs[end[least]]))[0]]
        cost[start], runs[start], ends[start] = total[best], runs[end[best]] + 1, end[best]
    starts = [0]
    while ends[starts[-1]] < n:
        starts.append(int(ends[starts[-1]]))
    return starts


def _shifts(weeks: list, n_weeks: int) -> list[tuple[int, float, float]]:
    """``(week, level before, level after)`` of each new level in a station's ``(week, value)`` rows; other weeks are 0."""
    values = np.zeros(n_weeks)
    for week, value in weeks:
        values[week] = value
    starts = level_runs(values)
    levels = [float(values[a:b].mean()) for a, b in zip(starts, [*starts[1:], n_weeks])]
    return list(zip(starts[1:], levels, levels[1:]))


def station_demand_shifts(trips: DataFrame, first: date, last: date) -> DataFrame:
    """``(station, week, level_before, level_after)`` for each new level of a station's weekly departures.

    Covers the weeks from the Monday ``first`` to the Sunday ``last``, eight at least. A week's counts are
    scaled by how the total of all stations compares with its mean, so that season and
    weather, which all stations share, are no shift. Weeks without departures count as 0.
    A run has four weeks or more, and a steady station has no row.
    """
    n_weeks = ((last - first).days + 1) // 7
    week = F.floor(F.date_diff(utc_date("unplug_hour"), F.lit(first)) / 7).cast("int")
    known = trips.where("origin_station IS NOT NULL").select(F.col("origin_station").alias("station"), week.alias("week"))
    counts = known.where(F.col("week").between(0, n_weeks - 1)).groupBy("station", "week").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("week").agg(F.sum("n").alias("total"))
    usual = totals.agg(F.sum("total") / n_weeks).scalar()
    scaled = counts.join(totals, "week").select("station", F.struct("week", (F.col("n") * usual / F.col("total")).alias("value")).alias("week"))
    series = scaled.groupBy("station").agg(F.collect_list("week").alias("weeks"))
    shifts = F.udf(_shifts, "array<struct<week:int,level_before:double,level_after:double>>", useArrow=True)
    found = series.select("station", F.inline(shifts("weeks", F.lit(n_weeks))))
    return found.withColumn("week", F.date_add(F.lit(first), F.col("week") * 7))
