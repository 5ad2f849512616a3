"""Laws the studies obey on the history tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pedalstat.operators import ages, paths, stations
from pedalstat.plans import study_jobs as sj
from pedalstat.sources.tables import read_trip_usage
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def test_by_period_equals_separate_monthly_runs(spark, odd_dir):
    by_period = {r.period: r for r in sj.path_summary_by_period(spark, odd_dir).collect()}
    rt_by_period = {r.period: r for r in sj.round_trip_summary_by_period(spark, odd_dir).collect()}
    for period in sorted(by_period)[:3]:
        month = sj.path_summary(spark, odd_dir, period=period).first()
        assert tuple(month) == pytest.approx(tuple(by_period[period])[1:])
        rt = sj.round_trip_summary(spark, odd_dir, period=period).first()
        assert tuple(rt) == pytest.approx(tuple(rt_by_period[period])[1:])


def test_station_counts_sum_to_rows_and_flows_cancel(spark, odd_dir):
    trips = read_trip_usage(spark, odd_dir)
    counts = stations.station_trip_counts(trips, by=["period"]).groupBy("period").agg(
        F.sum("n_departures").alias("d"), F.sum("n_arrivals").alias("a"), F.sum("net_flow").alias("f")
    )
    sizes = trips.groupBy("period").count()
    for r in counts.join(sizes, "period").collect():
        assert (r.d, r.a, r.f) == (r["count"], r["count"], 0)


def test_cohort_counts_sum_to_cohort_sizes(spark, odd_dir):
    trips = read_trip_usage(spark, odd_dir)
    counts = {
        (r.cohort, r.age_range): r.n
        for r in stations.cohort_station_counts(trips)
        .groupBy("cohort", "age_range")
        .agg(F.sum("n_trips").alias("n"))
        .collect()
    }
    flagged = paths.flag_cohorts(trips)
    assert counts[("origin", None)] == trips.count()
    assert counts[("round_trip", None)] == flagged.where("is_round_trip").count()
    assert counts[("path", None)] == flagged.where("is_path").count()
    for code in range(6):
        assert counts.get(("age", code), 0) == trips.where(F.col("age_range") == code).count()


def test_path_users_name_the_users_of_their_bike_lists(spark, odd_dir):
    month = sj.round_trip_bikes_by_user(spark, odd_dir).collect()
    one_bike = {
        (r.user_day_code, r.bike_ids[0])
        for r in month
        if all(b == r.bike_ids[0] for b in r.bike_ids)
    }
    users = {(r.user_day_code, r.bike_id) for r in sj.path_users(spark, odd_dir).collect()}
    assert users == one_bike


def test_rankings_do_not_depend_on_partitioning(spark, odd_dir):
    trips = read_trip_usage(spark, odd_dir)
    a = stations.station_rankings(trips, 5, by=["period"]).collect()
    b = stations.station_rankings(trips.repartition(7, "bike_id"), 5, by=["period"]).collect()
    assert_same_rows(a, b)


def test_age_bands_are_disjoint_and_cover_codes_0_to_5(spark, odd_dir):
    trips = read_trip_usage(spark, odd_dir)
    total = sum(ages.age_band_trips(trips, code).count() for code in range(6))
    assert total == trips.where(F.col("age_range").between(0, 5)).count()


def test_distinct_trips_is_idempotent_and_removes_repeats(spark, odd_dir):
    once = sj.distinct_trips(spark, odd_dir)
    assert once.count() == once.distinct().count()
    repeats = sj.trip_quality_by_period(spark, odd_dir).agg(F.sum("n_repeats")).first()[0]
    assert once.count() == read_trip_usage(spark, odd_dir).count() - repeats


def test_late_rows_sum_to_the_quality_profile(spark, odd_dir):
    late = {r.period: r.n for r in sj.late_rows(spark, odd_dir).groupBy("period").agg(F.sum("n_rows").alias("n")).collect()}
    for r in sj.trip_quality_by_period(spark, odd_dir).collect():
        assert late.get(r.period, 0) == r.n_late


def test_calendar_fields_do_not_depend_on_the_session_time_zone(spark, odd_dir):
    from pedalstat.plans import analysis_jobs as aj

    def run():
        imbalance = sj.station_imbalance_by_hour(spark, odd_dir).select(
            "station", F.unix_seconds("hour").alias("hour"), "n_departures", "n_arrivals"
        )
        return [
            sj.late_rows(spark, odd_dir).collect(),
            sj.trip_quality_by_period(spark, odd_dir).collect(),
            imbalance.collect(),
            aj.travel_time_model(spark, odd_dir).collect(),
            aj.multi_leg_loops(spark, odd_dir).drop("start_hour").collect(),
        ]

    original = spark.conf.get("spark.sql.session.timeZone")
    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    for a, b in zip(utc, shifted):
        assert_same_rows(a, b)
