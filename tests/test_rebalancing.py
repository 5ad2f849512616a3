"""Truck moves and level shifts, against exact answers for small cases."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalstat.operators.rebalancing import cheapest_flow
from pedalstat.operators.shifts import level_runs, station_demand_shifts
from pedalstat.plans import planning_jobs
from tests.fixtures import TRIP_SCHEMA


def by_units(cost: np.ndarray, give: list[int], room: list[int]) -> int:
    """The least cost of placing one unit after another, over all ways to do so."""
    best = {tuple(room): 0}
    for row, units in enumerate(give):
        for _ in range(units):
            new: dict = {}
            for free, paid in best.items():
                for column, n in enumerate(free):
                    if n:
                        left = (*free[:column], n - 1, *free[column + 1 :])
                        new[left] = min(new.get(left, float("inf")), paid + cost[row][column])
            best = new
    return min(best.values())


@settings(max_examples=200, deadline=None)
@given(st.data())
def test_flow_is_as_cheap_as_the_best_of_all(data):
    rows, columns = data.draw(st.integers(1, 4)), data.draw(st.integers(1, 4))
    cost = np.array(data.draw(st.lists(st.lists(st.integers(0, 9), min_size=columns, max_size=columns), min_size=rows, max_size=rows)), float)
    give, room = np.array(data.draw(st.lists(st.integers(0, 3), min_size=rows, max_size=rows))), np.array(data.draw(st.lists(st.integers(0, 4), min_size=columns, max_size=columns)))
    room[0] += max(give.sum() - room.sum(), 0)
    flow = cheapest_flow(cost, give, room)
    assert (flow >= 0).all() and (flow.sum(1) == give).all() and (flow.sum(0) <= room).all()
    assert (flow * cost).sum() == by_units(cost, give.tolist(), room.tolist())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_moves_stay_within_each_days_changes(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    moves = planning_jobs.rebalancing_moves(spark, data_dir).cache()
    trips = spark.read.parquet(f"{data_dir}/trip_usage.parquet").where("unplug_hour IS NOT NULL")
    back = F.timestamp_seconds(F.unix_seconds("unplug_hour") + F.col("travel_time"))
    changes = trips.select(F.to_date("unplug_hour").alias("day"), F.col("origin_station").alias("station"), F.lit(-1).alias("n"))
    changes = changes.union(trips.select(F.to_date(back), "dest_station", F.lit(1))).groupBy("day", "station").agg(F.sum("n").alias("change"))
    stations = spark.read.parquet(f"{data_dir}/stations.parquet").groupBy("station_id").agg(F.max_by(F.struct("latitude", "longitude"), "valid_from").alias("at"))
    changes = changes.join(stations.where("at.latitude + at.longitude IS NOT NULL"), F.col("station") == F.col("station_id"))
    carried = moves.select("day", F.col("from_station").alias("station"), F.col("n_bikes").alias("n")).union(moves.select("day", "to_station", -F.col("n_bikes")))
    carried = carried.groupBy("day", "station").agg(F.sum("n").alias("carried"))
    both = changes.join(carried, ["day", "station"], "full").na.fill(0)
    assert both.where("carried * change < 0 OR abs(carried) > abs(change)").count() == 0
    days = both.groupBy("day").agg(*(F.sum(F.greatest(sign * F.col(c), F.lit(0))) for c in ("change", "carried") for sign in (1, -1))).collect()
    assert days and all(min(gained, lost) == given_ == taken for _, gained, lost, given_, taken in days)


def all_divisions(n: int, shortest: int = 4):
    for count in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), count):
            starts = [0, *cuts]
            if all(b - a >= shortest for a, b in zip(starts, [*cuts, n])):
                yield starts


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 40, 41, 90]), min_size=12, max_size=17))
def test_runs_cost_least_of_all_divisions(values):
    values = np.array(values, float)
    penalty = 4 * np.log(len(values)) * max((np.diff(values) ** 2).mean() / 2, 1)
    cost = lambda starts: sum(values[a:b].var() * (b - a) + penalty for a, b in zip(starts, [*starts[1:], len(values)]))
    best = min(((round(cost(s), 6), len(s), s) for s in all_divisions(len(values))))
    assert level_runs(values) == best[2]


def test_planted_shift_is_found_and_season_is_none(spark):
    first = date(2023, 1, 2)
    counts = {s: [10 + 5 * (w % 20 > 9) for w in range(104)] for s in range(1, 9)}
    counts[9] = [n if w < 60 else 3 * n for w, n in enumerate(counts[1])]
    rows = []
    for station, weeks in counts.items():
        for week, n in enumerate(weeks):
            hour = datetime(2023, 1, 2) + timedelta(weeks=week, hours=100)
            rows += [(202301, "u", "b", station, 1, 60, 1, 1, hour, 1, 1, None)] * n
    outside = [(202301, "u", "b", 1, 1, 60, 1, 1, datetime(2023, 1, 1), 1, 1, None), (202301, "u", "b", 1, 1, 60, 1, 1, None, 1, 1, None)]
    found = station_demand_shifts(spark.createDataFrame(rows + outside * 900, TRIP_SCHEMA), first, date(2024, 12, 29)).collect()
    (shift,) = [r for r in found if r.station == 9]
    assert shift.week == first + timedelta(weeks=60) and 2.2 < shift.level_after / shift.level_before < 3
    # Their shares of all use fall as that of station 9 rises.
    assert all(r.week == shift.week and r.level_after < r.level_before for r in found if r.station != 9)


def test_shifts_of_a_table_are_between_levels_of_four_weeks(spark, data_root):
    for folder in ("sf0.01", "odd"):
        found = planning_jobs.station_demand_shifts(spark, f"{data_root}/{folder}")
        assert found.where("weekday(week) != 0 OR week < '2023-01-30' OR level_before IS NULL OR level_after IS NULL").count() == 0
