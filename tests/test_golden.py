"""Studies on the thirteen golden trips, with values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pedalstat.operators import ages, paths, round_trips, stations
from pedalstat.plans import reports
from tests.fixtures import GOLDEN, golden, trips


def test_round_trips_keep_rows_with_equal_stations(spark):
    got = round_trips.round_trips(golden(spark)).select("user_day_code", "travel_time").collect()
    assert sorted((r[0], r[1]) for r in got) == sorted(
        [("u1", 600), ("u2", 1200), ("u2", 1800), ("u3", 240), ("u3", 360), ("u7", 60)]
    )


def test_round_trip_summary_counts_trips_and_users(spark):
    row = round_trips.round_trip_summary(golden(spark)).first()
    assert (row.n_trips, row.n_users) == (6, 4)
    assert row.mean_minutes == pytest.approx(710 / 60)


def test_path_users_need_one_bike(spark):
    got = {(r.user_day_code, r.bike_id, r.n_round_trips) for r in paths.path_users(golden(spark)).collect()}
    assert got == {("u1", "b1", 1), ("u2", "b2", 2), ("u7", "b7", 1)}


def test_path_trips_use_independent_user_and_bike_tests(spark):
    got = sorted(r.travel_time for r in paths.path_trips(golden(spark)).collect())
    # Rows 1, 2, 3, 5, 6 and 13: a one-way trip and another path user's bike count.
    assert got == sorted([600, 300, 900, 1200, 1800, 60])
    summary = paths.path_summary(golden(spark)).first()
    assert summary.n_trips == 6
    assert summary.mean_minutes == pytest.approx(4860 / 6 / 60)


def test_age_profile_has_six_bands_and_skips_code_6(spark):
    rows = {r.age_range: r for r in ages.age_profile(golden(spark)).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5]
    assert [rows[i].n_trips for i in range(6)] == [4, 2, 2, 1, 2, 1]
    means = [8.0, 25.0, 5.0, 8.0, 12.5, 1000 / 60]
    assert [rows[i].mean_minutes for i in range(6)] == pytest.approx(means)
    assert rows[0].age_name == "niños" and rows[5].age_label == "+65"


def test_empty_band_gives_zero_count_and_mean(spark):
    rows = {r.age_range: r for r in ages.age_profile(trips(spark, GOLDEN[:11])).collect()}
    assert (rows[5].n_trips, rows[5].mean_minutes) == (0, 0.0)


EXPECTED_RANKINGS = {
    ("origin", None, "top"): [(1, 3), (2, 3), (3, 2), (4, 2), (5, 1)],
    ("origin", None, "bottom"): [(5, 1), (6, 1), (7, 1), (3, 2), (4, 2)],
    ("destination", None, "top"): [(2, 5), (1, 3), (3, 2), (4, 1), (5, 1)],
    ("destination", None, "bottom"): [(4, 1), (5, 1), (6, 1), (3, 2), (1, 3)],
    ("round_trip", None, "top"): [(1, 2), (2, 2), (3, 1), (4, 1)],
    ("round_trip", None, "bottom"): [(3, 1), (4, 1), (1, 2), (2, 2)],
    ("path", None, "top"): [(2, 3), (1, 1), (3, 1), (4, 1)],
    ("path", None, "bottom"): [(1, 1), (3, 1), (4, 1), (2, 3)],
    ("age", 0, "top"): [(1, 2), (2, 1), (3, 1)],
    ("age", 0, "bottom"): [(2, 1), (3, 1), (1, 2)],
    ("age", 1, "top"): [(2, 2)],
    ("age", 1, "bottom"): [(2, 2)],
    ("age", 2, "top"): [(1, 1), (3, 1)],
    ("age", 2, "bottom"): [(1, 1), (3, 1)],
    ("age", 3, "top"): [(2, 1)],
    ("age", 3, "bottom"): [(2, 1)],
    ("age", 4, "top"): [(5, 1), (6, 1)],
    ("age", 4, "bottom"): [(5, 1), (6, 1)],
    ("age", 5, "top"): [(2, 1)],
    ("age", 5, "bottom"): [(2, 1)],
}


def test_station_rankings_match_hand_worked_tables(spark):
    got = {}
    for r in stations.station_rankings(golden(spark), 5).collect():
        got.setdefault((r.cohort, r.age_range, r.direction), []).append((r.rank, r.station, r.n_trips))
    assert set(got) == set(EXPECTED_RANKINGS)
    for key, expected in EXPECTED_RANKINGS.items():
        ranked = sorted(got[key])
        assert [rank for rank, _, _ in ranked] == list(range(1, len(expected) + 1))
        assert [(s, n) for _, s, n in ranked] == expected, key


def test_month_report_has_all_figures(spark):
    report = reports.month_report(golden(spark), 5).collect()
    stats = {(r.section, r.metric, r.age_range): r.value for r in report if r.rank is None}
    assert len(stats) == 17
    assert stats[("round_trip", "n_trips", None)] == 6.0
    assert stats[("round_trip", "n_users", None)] == 4.0
    assert stats[("path", "n_trips", None)] == 6.0
    assert stats[("age", "n_trips", 0)] == 4.0
    assert len(report) - len(stats) == sum(len(v) for v in EXPECTED_RANKINGS.values())


def test_printed_report_formats_means_half_even(spark):
    df = spark.createDataFrame(
        [("round_trip", "mean_minutes", None, None, None, v) for v in (0.125, 2.675, 1234.5)]
        + [("round_trip", "n_trips", None, None, None, 117.0)],
        "section string, metric string, age_range bigint, rank int, station bigint, value double",
    )
    texts = sorted(r.value_text for r in reports.printed_month_report(df).collect())
    assert texts == sorted(["0.12", "2.67", "1234.50", "117"])


def test_empty_input_gives_one_row_of_zeros(spark):
    empty = trips(spark, [])
    assert tuple(round_trips.round_trip_summary(empty).first()) == (0, 0, 0.0)
    assert tuple(paths.path_summary(empty).first()) == (0, 0.0)
    assert reports.month_report(empty).where(F.col("rank").isNull()).count() == 17


def test_months_are_judged_separately(spark):
    # Rows 7 and 8 (user u3 on bikes b3 and b4) filed in different months.
    january = [r for i, r in enumerate(GOLDEN) if i != 7]
    df = trips(spark, january, period=201901).unionByName(trips(spark, [GOLDEN[7]], period=201902))
    users = {(r.period, r.user_day_code) for r in paths.path_users(df, by=["period"]).collect()}
    assert (201901, "u3") in users and (201902, "u3") in users
    assert (201901, "u3") not in {(201901, r.user_day_code) for r in paths.path_users(trips(spark, GOLDEN)).collect()}


def test_list_and_count_forms_of_path_users_agree(spark):
    lists = {(r.user_day_code, r.bike_ids[0]) for r in paths.path_user_bike_lists(golden(spark)).collect()}
    counted = {(r.user_day_code, r.bike_id) for r in paths.path_users(golden(spark)).collect()}
    assert lists == counted


def test_chart_series_follow_band_order(spark):
    usage = ages.age_usage_series(golden(spark)).collect()
    assert [(r.age_range, r.n_trips) for r in usage] == [(0, 4), (1, 2), (2, 2), (3, 1), (4, 2), (5, 1)]
    duration = ages.age_duration_series(golden(spark)).collect()
    assert [r.age_label for r in duration] == ["0 a 11", "12 a 17", "18 a 24", "25 a 44", "45 a 64", "+65"]
