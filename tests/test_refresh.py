"""Republished reports and previews, on made-up trips."""

from __future__ import annotations

from pedalstat.plans import history, reports
from tests.fixtures import GOLDEN, golden, trips


def test_only_delivered_months_are_reported_again(spark, work_dir):
    history_dir, report_dir = f"{work_dir}/history", f"{work_dir}/report"
    old = golden(spark).unionByName(trips(spark, GOLDEN, 201902))
    history.write_history(old, history_dir)
    delivered = trips(spark, GOLDEN[:1], 201902).unionByName(trips(spark, GOLDEN[:2], 201903))

    changed = history.refresh_report(spark, delivered, history_dir, report_dir)
    count = {(r.period, r.old_value, r.new_value) for r in changed.where("section = 'round_trip' AND metric = 'n_trips'").collect()}
    assert count == {(201902, 6.0, 1.0), (201903, None, 1.0)}

    report = spark.read.parquet(report_dir)
    right = reports.year_report(history.read_history(spark, history_dir)).select(*report.columns)
    assert report.exceptAll(right).isEmpty() and right.exceptAll(report).isEmpty()

    again = history.refresh_report(spark, delivered, history_dir, report_dir)
    assert again.count() > 0
    assert again.where("NOT (old_value <=> new_value AND old_station <=> new_station)").isEmpty()


def test_previews_show_first_rows_of_each_result(spark):
    shown = reports.study_previews(golden(spark)).collect()
    rows = {(r.result, r.position): r for r in shown}
    assert len(rows) == len(shown)
    assert (rows["departures", 1].user_day_code, rows["departures", 1].origin_station) == ("u1", 1)
    assert rows["departures", 1].dest_station is None
    assert rows["trips", 1].dest_station == 1 and ("trips", 2) not in rows
    assert rows["round_trip_bikes_by_user", 3].bike_ids == ["b3", "b4"]
    assert (rows["path_users", 1].user_day_code, rows["path_users", 1].bike_ids) == ("u1", ["b1"])
    assert rows["age_5", 1].user_day_code == "u6"


def test_previews_of_an_empty_month_are_empty(spark):
    assert reports.study_previews(golden(spark).where("period = 0")).isEmpty()
