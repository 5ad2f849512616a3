"""Graph, approximate, model and loop studies against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalstat.operators import loops
from pedalstat.plans import analysis_jobs as aj
from pedalstat.plans import history
from pedalstat.plans import study_jobs as sj
from pedalstat.sources.tables import read_trip_usage
from tests.conftest import assert_same_rows
from tests.fixtures import TRIP_SCHEMA


def _pairs(data_dir):
    return duckdb.sql(f"SELECT origin_station, dest_station FROM '{data_dir}/trip_usage.parquet'").fetchall()


def test_pagerank_matches_dense_power_iteration(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    pairs = _pairs(data_dir)
    nodes = sorted({s for p in pairs for s in p if s is not None})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for o, d in pairs:
        if o is not None and d is not None:
            w[index[o], index[d]] += 1
    out = w.sum(1)
    n = len(nodes)
    s = np.full(n, 1 / n)
    for _ in range(3000):
        dangling = s[out == 0].sum()
        s = 0.15 / n + 0.85 * ((s[out > 0] / out[out > 0]) @ w[out > 0] + dangling / n)
    got = {r.station: r.score for r in aj.station_pagerank(spark, data_dir).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
    for node in nodes:
        assert got[node] == pytest.approx(s[index[node]], rel=1e-6)


def test_flow_components_match_union_find(spark, data_root):
    data_dir = f"{data_root}/odd"
    pairs = _pairs(data_dir)
    nodes = {s for p in pairs for s in p if s is not None}
    weight = defaultdict(int)
    for o, d in pairs:
        if o is not None and d is not None and o != d:
            weight[(min(o, d), max(o, d))] += 1
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for (a, b), n in weight.items():
        if n >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in nodes:
        members[find(v)].append(v)
    expected = [(v, min(group)) for group in members.values() for v in group]
    got = aj.station_flow_components(spark, data_dir, min_trips=3).collect()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_bikes_within_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = dict(
        ((p, s), n)
        for p, s, n in duckdb.sql(
            f"SELECT period, origin_station, count(DISTINCT bike_id) FROM '{data_dir}/trip_usage.parquet' GROUP BY ALL"
        ).fetchall()
    )
    got = aj.approx_distinct_bikes_by_station(spark, data_dir).collect()
    assert {(r.period, r.station) for r in got} == set(exact)
    for r in got:
        n = exact[(r.period, r.station)]
        assert abs(r.n_bikes_approx - n) <= (2 if n <= 40 else 0.05 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    values = defaultdict(list)
    for p, a, t in duckdb.sql(
        f"SELECT period, age_range, travel_time FROM '{data_dir}/trip_usage.parquet' "
        "WHERE age_range BETWEEN 0 AND 5 AND travel_time IS NOT NULL"
    ).fetchall():
        values[(p, a)].append(t / 60)
    got = aj.approx_duration_quantiles_by_age(spark, data_dir).collect()
    assert {(r.period, r.age_range) for r in got} == set(values)
    for r in got:
        v = sorted(values[(r.period, r.age_range)])
        n = len(v)
        assert r.n_values == n
        slack = max(1, 0.01 * n)
        for q, x in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_origins_follow_thresholds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duckdb.sql(
        f"SELECT period, origin_station, count(*) FROM '{data_dir}/trip_usage.parquet' GROUP BY ALL"
    ).fetchall()
    totals = defaultdict(int)
    counts = {}
    for p, s, n in rows:
        totals[p] += n
        if s is not None:
            counts[(p, s)] = n
    got = {(r.period, r.station): r.n_trips_approx for r in aj.approx_heavy_origins(spark, data_dir).collect()}
    for (p, s), n in counts.items():
        if n >= 0.02 * totals[p]:
            assert (p, s) in got
        if n < 0.015 * totals[p]:
            assert (p, s) not in got
    for (p, s), est in got.items():
        assert s is not None
        assert abs(est - counts[(p, s)]) <= 0.005 * totals[p]


def test_duration_model_beats_the_median_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(
        f"CREATE VIEW t AS SELECT *, hour(unplug_hour) AS hour, travel_time / 60.0 AS y "
        f"FROM '{data_dir}/trip_usage.parquet' WHERE travel_time BETWEEN 1 AND 86400"
    )
    median = con.execute("SELECT median(y) FROM t WHERE period <= 202406").fetchone()[0]
    test_rows = con.execute(
        "SELECT origin_station, dest_station, age_range, user_type, hour, y FROM t WHERE period > 202406"
    ).fetchall()
    predictions = {
        (r.origin_station, r.dest_station, r.age_range, r.user_type, r.hour): r.predicted_minutes
        for r in aj.travel_time_model(spark, data_dir).collect()
    }
    assert len(predictions) == len({row[:5] for row in test_rows})
    model_mae = sum(abs(row[5] - predictions[row[:5]]) for row in test_rows) / len(test_rows)
    baseline_mae = sum(abs(row[5] - median) for row in test_rows) / len(test_rows)
    assert model_mae <= 0.95 * baseline_mae


def _loops_by_hand(rows):
    """Chains within (period, user, day) in start order; loops have 2+ legs back to the start."""
    groups = defaultdict(list)
    for r in rows:
        groups[(r[0], r[1], r[8].date())].append(r)
    found = []
    for key, trips in groups.items():
        # Start hour, stations, duration, bike; nulls first as Spark sorts them.
        trips.sort(key=lambda r: (r[8], r[3], r[4], (r[5] is not None, r[5] or 0), (r[2] is not None, r[2] or "")))
        chain = []
        for t in trips + [None]:
            if t is not None and chain and chain[-1][4] == t[3]:
                chain.append(t)
                continue
            if len(chain) >= 2 and chain[-1][4] == chain[0][3]:
                found.append((key[0], key[1], key[2], chain[0][3], len(chain)))
            chain = [t] if t is not None else []
    return found


def test_multi_leg_loops_match_chain_walk(spark):
    from datetime import datetime, timezone

    def h(hour):
        return datetime(2024, 5, 2, hour, tzinfo=timezone.utc)

    rows = [
        # u1: 1 -> 2 -> 3 -> 1 -> 1 is one maximal chain of four legs that ends
        # at its start (the closing round trip continues the chain).
        (202405, "u1", "b1", 1, 2, 60, 1, 1, h(8), 1, 1, None),
        (202405, "u1", "b1", 2, 3, 60, 1, 1, h(9), 1, 1, None),
        (202405, "u1", "b1", 3, 1, 60, 1, 1, h(10), 1, 1, None),
        (202405, "u1", "b1", 1, 1, 60, 1, 1, h(11), 1, 1, None),
        # u2: out and back in two legs; then a broken chain.
        (202405, "u2", "b2", 5, 6, 60, 1, 1, h(8), 1, 1, None),
        (202405, "u2", "b2", 6, 5, 60, 1, 1, h(9), 1, 1, None),
        (202405, "u2", "b2", 7, 8, 60, 1, 1, h(12), 1, 1, None),
        (202405, "u2", "b2", 9, 7, 60, 1, 1, h(13), 1, 1, None),
        # u3: rows with a null station never join a chain.
        (202405, "u3", "b3", 4, None, 60, 1, 1, h(8), 1, 1, None),
        (202405, "u3", "b3", None, 4, 60, 1, 1, h(9), 1, 1, None),
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = [(r.period, r.user_day_code, r.day, r.start_station, r.n_legs) for r in loops.multi_leg_loops(df).collect()]
    expected = _loops_by_hand([r for r in rows if r[3] is not None and r[4] is not None])
    assert sorted(got) == sorted(expected)
    assert sorted(n for *_, n in got) == [2, 4]


def test_multi_leg_loops_on_odd_table_match_chain_walk(spark, data_root):
    data_dir = f"{data_root}/odd"
    df = read_trip_usage(spark, data_dir)
    rows = [tuple(r) for r in df.where(
        F.col("unplug_hour").isNotNull() & F.col("origin_station").isNotNull() & F.col("dest_station").isNotNull()
    ).collect()]
    from datetime import timezone

    rows = [r[:8] + (r[8].replace(tzinfo=timezone.utc),) + r[9:] for r in rows]
    got = [(r.period, r.user_day_code, r.day, r.start_station, r.n_legs) for r in loops.multi_leg_loops(df).collect()]
    assert sorted(got, key=str) == sorted(_loops_by_hand(rows), key=str)


def test_demand_clusters_assign_every_station_once(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = aj.station_demand_clusters(spark, data_dir, k=3).collect()
    stations = {
        r[0]
        for r in duckdb.sql(
            f"SELECT DISTINCT origin_station FROM '{data_dir}/trip_usage.parquet' "
            "WHERE origin_station IS NOT NULL AND unplug_hour IS NOT NULL"
        ).fetchall()
    }
    assert sorted(r.station for r in got) == sorted(stations)
    assert {r.cluster for r in got} <= {0, 1, 2}


def test_resumable_year_report_survives_stops(spark, data_root, work_dir):
    data_dir = f"{data_root}/sf0.001"
    trips = read_trip_usage(spark, data_dir)
    state = f"{work_dir}/state"
    history.resumable_year_report(spark, trips, state, months_per_job=5, stop_after=1)
    history.resumable_year_report(spark, trips, state, months_per_job=5, stop_after=2)
    final = history.resumable_year_report(spark, trips, state, months_per_job=5)
    assert_same_rows(final.collect(), sj.year_report(spark, data_dir).collect())


def test_a_huge_user_day_spans_slices_with_the_same_loops(spark):
    from datetime import datetime, timedelta, timezone

    start = datetime(2024, 5, 2, tzinfo=timezone.utc)
    # One made-up user day of 600 trips cycling 1 -> 2 -> 3 -> 1, one trip a
    # minute apart in start order, plus a few ordinary users.
    stations = [1, 2, 3]
    big = [
        (202405, "staff", f"b{i % 7}", stations[i % 3], stations[(i + 1) % 3], 60 + i, 1, 3,
         start + timedelta(hours=i // 60), 1, 1, None)
        for i in range(600)
    ]
    small = [
        (202405, f"u{j}", "b", 5, 6, 60, 1, 1, start + timedelta(hours=1), 1, 1, None) for j in range(20)
    ] + [(202405, f"u{j}", "b", 6, 5, 60, 1, 1, start + timedelta(hours=2), 1, 1, None) for j in range(20)]
    df = spark.createDataFrame(big + small, TRIP_SCHEMA)
    one = sorted(tuple(r) for r in loops.multi_leg_loops(df, slices=1).collect())
    many = sorted(tuple(r) for r in loops.multi_leg_loops(df, slices=8).collect())
    assert one == many
    expected = _loops_by_hand([r for r in big + small])
    assert sorted((r[0], r[1], r[2], r[4], r[5]) for r in many) == sorted(expected)


def test_ordinary_user_days_are_shuffled_once_beside_a_huge_one(spark):
    from datetime import datetime, timedelta, timezone

    start = datetime(2024, 5, 2, tzinfo=timezone.utc)
    leg = lambda user, a, b, hour: (202405, user, "b", a, b, 60, 1, 1, start + timedelta(hours=hour), 1, 1, None)
    # Made-up users: most go out and back or end elsewhere, one rides all day.
    rows = [leg(f"u{j}", *t) for j in range(3000) for t in ((1, 2, 7), (2, 1 + j % 2, 9))]
    ordinary = loops.multi_leg_loops(spark.createDataFrame(rows, TRIP_SCHEMA))
    assert ordinary._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    rows += [leg("staff", 1 + i % 3, 1 + (i + 1) % 3, i // 60) for i in range(600)]
    got = loops.multi_leg_loops(spark.createDataFrame(rows, TRIP_SCHEMA), slices=8).collect()
    assert sorted((r[0], r[1], r[2], r[4], r[5]) for r in got) == sorted(_loops_by_hand(rows))


def test_a_long_chain_of_stations_is_one_component(spark):
    from pedalstat.operators import graph

    nodes = spark.range(1, 41).toDF("node")
    edges = spark.range(1, 40).selectExpr("inline(array(struct(id AS src, id + 1 AS dst), struct(id + 1 AS src, id AS dst)))")
    assert {r.label for r in graph.connected_components(nodes, edges).collect()} == {1}


def test_pagerank_spreads_the_score_of_dangling_nodes(spark):
    from pedalstat.operators import graph

    nodes = spark.range(1, 4).toDF("node")
    edges = spark.createDataFrame([(1, 2, 1), (3, 2, 5)], "src long, dst long, w long")
    got = {r.station: r.score for r in graph.weighted_pagerank(nodes, edges).collect()}
    # 1 and 3 receive only the shared part x; 2 also what both pass on: x + 0.85 * 2x.
    x = 1 / (3 + 2 * 0.85)
    assert abs(got[1] - x) < 1e-8 and abs(got[3] - x) < 1e-8 and abs(got[2] - 2.7 * x) < 1e-8
