"""Station sequences against counting all subsequences, on made-up trips."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations, product

from pedalstat.operators.sequences import frequent_station_sequences
from tests.fixtures import TRIP_SCHEMA


def test_counts_equal_those_of_all_subsequences(spark):
    pick, rows, days = random.Random(2), [], defaultdict(lambda: defaultdict(set))
    for _ in range(400):
        user, hour, station = pick.choice([None, *"abcdefgh"]), pick.choice([None, *range(96)]), pick.choice([None, 1, 2, 3, 4])
        at = None if hour is None else datetime(2024, 3, 30, tzinfo=timezone.utc) + timedelta(hours=hour)
        rows += [(202403, user, "b", station, 1, 60, 1, 1, at, 1, 1, None)] * pick.choice([1, 1, 2])
        if None not in (user, hour, station):
            days[user, hour // 24][hour].add(station)
    expected = Counter()
    for hours in days.values():
        for n in (2, 3):
            expected.update({s for chosen in combinations(sorted(hours), n) for s in product(*(hours[h] for h in chosen))})
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    found = frequent_station_sequences(trips, least_share=0.3).collect()
    assert len(found) > 10
    assert {tuple(r.stations): r.n_user_days for r in found} == {s: n for s, n in expected.items() if n >= 0.3 * len(days)}
    assert all(abs(r.share - r.n_user_days / len(days)) < 1e-12 for r in found)
    assert frequent_station_sequences(trips.where("false")).isEmpty()
