"""Moves of bikes between trips, against trying every order of each hour's trips."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import permutations, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalstat.operators.relocations import bike_relocations, ordered_hours
from pedalstat.plans import planning_jobs
from tests.fixtures import TRIP_SCHEMA

START = datetime(2024, 5, 1)
STATION = st.integers(1, 4)


def moves(trips) -> int:
    return sum(a[1] != b[0] for a, b in zip(trips, trips[1:]))


def every_order(hours):
    return (sum(map(list, order), []) for order in product(*(permutations(h) for h in hours)))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.tuples(STATION, STATION), min_size=1, max_size=4), min_size=1, max_size=3), st.none() | STATION, st.none() | STATION)
def test_order_has_the_fewest_moves_of_all(hours, before, after):
    ends = lambda trips: [*([(0, before)] if before else []), *trips, *([(after, 0)] if after else [])]
    legs = [[(*trip, n) for trip, n in Counter(h).items()] for h in hours]
    found = ordered_hours(legs, before, after)
    assert [Counter(h) for h in found] == [Counter(h) for h in hours]
    assert moves(ends(sum(found, []))) == min(moves(ends(order)) for order in every_order(hours))


def test_relocations_fit_an_order_with_the_fewest(spark):
    pick = np.random.default_rng(3)
    histories, rows = {}, []
    for bike in range(60):
        hours = [[tuple(map(int, pick.integers(1, 5, 2))) for _ in range(pick.choice([1, 1, 2, 3]))] for _ in range(5)]
        histories[str(bike)] = hours
        for h, trips in enumerate(hours):
            rows += [(202405, f"u{n}", str(bike), *trip, 60, 1, 1, START + timedelta(hours=h), 1, 1, None) for n, trip in enumerate(trips)]
    odd = [(202405, "u", None, 1, 2, 60, 1, 1, START, 1, 1, None), (202405, "u", "0", None, 2, 60, 1, 1, START, 1, 1, None), (202405, "u", "0", 9, 9, 60, 1, 1, None, 1, 1, None)]
    found = {bike: [] for bike in histories}
    for r in bike_relocations(spark.createDataFrame(rows + rows[:50] + odd, TRIP_SCHEMA)).collect():
        found[r.bike_id].append(((r.after_hour - START).seconds // 3600, (r.before_hour - START).seconds // 3600, r.from_station, r.to_station))
    for bike, hours in histories.items():
        numbered = [[(*trip, h) for trip in trips] for h, trips in enumerate(hours)]
        orders = [sorted((a[2], b[2], a[1], b[0]) for a, b in zip(order, order[1:]) if a[1] != b[0]) for order in every_order(numbered)]
        fewest = min(map(len, orders))
        assert sorted(found[bike]) in [o for o in orders if len(o) == fewest]


def test_relocations_of_a_table(spark, data_root):
    for folder in ("sf0.001", "odd"):
        found = planning_jobs.bike_relocations(spark, f"{data_root}/{folder}")
        assert found.where("from_station = to_station OR after_hour > before_hour OR after_hour IS NULL").count() == 0
        assert found.count() > 0
