"""Communities of stations, against the best division of a small graph and planted groups."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from pedalstat.operators.communities import flow_communities
from tests.fixtures import trips


def modularity(pairs: list[tuple[int, int]], group: dict[int, int]) -> float:
    inside = sum(group[a] == group[b] for a, b in pairs) / len(pairs)
    degrees = Counter(group[s] for pair in pairs for s in pair)
    return inside - sum((d / 2 / len(pairs)) ** 2 for d in degrees.values())


def divisions(stations: list[int]):
    """Every division, as the number of each station's group."""
    if not stations:
        yield {}
        return
    for rest in divisions(stations[1:]):
        for group in {*rest.values(), max(rest.values(), default=-1) + 1}:
            yield {stations[0]: group, **rest}


def as_trips(spark, pairs):
    return trips(spark, [("u", "b", a, b, 60, 1, 1) for a, b in pairs])


@pytest.mark.parametrize("seed", [1, 2])
def test_near_the_best_of_all_divisions(spark, seed):
    pick = np.random.default_rng(seed)
    pairs = [tuple(map(int, pick.choice(8, 2, replace=False))) for _ in range(14)]
    found = {r.station: r.community for r in flow_communities(as_trips(spark, pairs)).collect()}
    best = max(modularity(pairs, d) for d in divisions(sorted({s for p in pairs for s in p})))
    assert modularity(pairs, found) >= 0.75 * best
    assert all(c == min(s for s in found if found[s] == c) for c in found.values())


def test_planted_groups_separate(spark):
    pick = np.random.default_rng(5)
    pairs = [(int(a), int(b)) for low in (10, 30, 50) for a, b in pick.integers(low, low + 20, (400, 2)) if a != b]
    pairs += [tuple(map(int, pick.integers(10, 70, 2))) for _ in range(100)]
    alone = [(7, 7), (8, None), (None, None)]
    found = {r.station: r.community for r in flow_communities(as_trips(spark, pairs + alone)).collect()}
    assert found == {7: 7, 8: 8} | {s: (s - 10) // 20 * 20 + 10 for s in range(10, 70)}


def test_no_trips_between_stations(spark):
    assert {tuple(r) for r in flow_communities(as_trips(spark, [(1, 1), (2, 2)])).collect()} == {(1, 1), (2, 2)}
