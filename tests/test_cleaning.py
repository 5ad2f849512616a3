"""Cleaning the trip history, on made-up trips."""

from __future__ import annotations

from datetime import datetime, timezone

from pedalstat.operators.quality import distinct_trips
from pedalstat.plans import history
from tests.conftest import assert_same_rows
from tests.fixtures import GOLDEN, TRIP_SCHEMA, golden, trip_rows, trips


def test_defects_are_repaired_or_rejected_with_a_reason(spark, work_dir):
    late = trip_rows([("u1", " b1\t", 1, 1, 600, 0, 1)], 201903, datetime(2018, 12, 31, 23, tzinfo=timezone.utc))
    bad = [("u2", "b", None, 1, 5, 0, 1), ("u2", "b", 1, 1, None, 0, 1), ("u2", "b", 1, 1, 0, 0, 1), ("u2", "b", 1, 1, 86401, 0, 1)]
    good = [("u3", " b3", 1, 2, 86400, 0, 1), ("u3", "b3 ", 1, 2, 86400, 0, 1), (None, None, 1, 2, 1, 9, 1)]
    given = spark.createDataFrame(late + trip_rows(bad + bad[:1] + good), TRIP_SCHEMA)
    kept = history.clean_history(given, f"{work_dir}/clean", f"{work_dir}/rejected")
    found = {(r.period, r.user_day_code, r.bike_id, r.travel_time) for r in kept.collect()}
    assert found == {(201812, "u1", "b1", 600), (201901, "u3", "b3", 86400), (201901, None, None, 1)} and kept.count() == 3
    reasons = {r.reason: r["count"] for r in spark.read.parquet(f"{work_dir}/rejected").groupBy("reason").count().collect()}
    assert reasons == {"no station": 2, "no duration": 1, "duration below a second": 1, "duration above a day": 1}

    again = history.clean_history(kept, f"{work_dir}/clean2", f"{work_dir}/rejected2")
    assert_same_rows(again.collect(), kept.collect())
    assert spark.read.parquet(f"{work_dir}/rejected2").isEmpty()


def test_report_sets_raw_beside_clean_figures(spark, work_dir):
    given = golden(spark).union(trips(spark, GOLDEN[:1])).union(trips(spark, GOLDEN[:1], 201902))
    report = history.clean_history_report(given, f"{work_dir}/clean", f"{work_dir}/rejected")
    counts = report.where("section = 'round_trip' AND metric = 'n_trips'").select("period", "raw_value", "clean_value").collect()
    # The trip filed a month late is one more copy, so its month has no clean figures.
    assert sorted(map(tuple, counts)) == [(201901, 7.0, 6.0), (201902, 1.0, None)]


def test_a_history_without_usable_trips(spark, work_dir):
    given = trips(spark, [("u", "b", None, 1, 5, 0, 1)])
    report = history.clean_history_report(given, f"{work_dir}/clean", f"{work_dir}/rejected")
    assert report.count() > 0 and report.where("clean_value IS NOT NULL").isEmpty()


def test_repeats_are_dropped_where_months_are_dealt(spark):
    given = golden(spark).union(trips(spark, GOLDEN)).union(trips(spark, GOLDEN, 201902))
    kept = distinct_trips(history.dealt_by_month(given))
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert_same_rows(kept.drop("row_hash").collect(), given.distinct().collect())
