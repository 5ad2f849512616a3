"""Null, unique-id and repeated-row cases of the study rules."""

from __future__ import annotations

from pedalstat.operators import paths, round_trips
from tests.fixtures import GOLDEN, trips


def test_unique_ids_reduce_paths_to_single_round_trip_users(spark):
    rows = [(u, f"id{i}", o, d, t, a, ut) for i, (u, _, o, d, t, a, ut) in enumerate(GOLDEN)]
    got = sorted(r.travel_time for r in paths.path_trips(trips(spark, rows)).collect())
    # Rows 1 and 13: users with exactly one round trip, on that trip's own id.
    assert got == [60, 600]


def test_two_null_stations_make_a_round_trip(spark):
    rows = [("u1", "b1", None, None, 60, 0, 1), ("u1", "b1", 5, None, 60, 0, 1)]
    assert round_trips.round_trip_summary(trips(spark, rows)).first().n_trips == 1


def test_null_user_is_one_user_and_can_be_a_path_user(spark):
    rows = [(None, "b1", 1, 1, 60, 0, 1), (None, "b1", 2, 2, 120, 0, 1), ("u2", "b2", 3, 3, 60, 0, 1)]
    df = trips(spark, rows)
    assert round_trips.round_trip_summary(df).first().n_users == 2
    users = {r.user_day_code for r in paths.path_users(df).collect()}
    assert users == {None, "u2"}


def test_null_and_a_bike_is_not_one_bike(spark):
    rows = [("u1", None, 1, 1, 60, 0, 1), ("u1", "b2", 2, 2, 60, 0, 1), ("u2", None, 3, 3, 60, 0, 1)]
    got = {(r.user_day_code, r.bike_id) for r in paths.path_users(trips(spark, rows)).collect()}
    assert got == {("u2", None)}


def test_null_duration_counts_but_stays_out_of_the_mean(spark):
    rows = [("u1", "b1", 1, 1, None, 0, 1), ("u1", "b1", 1, 1, 120, 0, 1)]
    row = round_trips.round_trip_summary(trips(spark, rows)).first()
    assert (row.n_trips, row.mean_minutes) == (2, 2.0)


def test_repeats_and_odd_durations_are_kept(spark):
    rows = [("u1", "b1", 1, 1, 0, 0, 1), ("u1", "b1", 1, 1, 0, 0, 1), ("u1", "b1", 1, 1, -60, 0, 1)]
    row = round_trips.round_trip_summary(trips(spark, rows)).first()
    assert (row.n_trips, row.n_users, row.mean_minutes) == (3, 1, -1 / 3)


def test_bike_ids_compare_exactly(spark):
    rows = [("u1", " 1234", 1, 1, 60, 0, 1), ("u1", "1234", 2, 2, 60, 0, 1)]
    assert paths.path_users(trips(spark, rows)).count() == 0
    bikes = round_trips.round_trip_bikes_by_user(trips(spark, rows)).first().bike_ids
    assert bikes == [" 1234", "1234"]


def test_bike_lists_keep_repeats_and_put_nulls_last(spark):
    rows = [("u1", None, 1, 1, 60, 0, 1), ("u1", "b2", 1, 1, 60, 0, 1), ("u1", "b1", 1, 1, 60, 0, 1),
            ("u1", "b2", 1, 1, 60, 0, 1)]
    bikes = round_trips.round_trip_bikes_by_user(trips(spark, rows)).first().bike_ids
    assert bikes == ["b1", "b2", "b2", None]
