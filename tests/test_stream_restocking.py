"""Restocking needs from a stream of made-up trips that arrive out of order, with a restart after each piece."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pedalstat.streaming import jobs
from tests.fixtures import TRIP_SCHEMA


def test_late_trips_revise_closed_days(spark, work_dir):
    stations = [(1, date(2024, 1, 1), 3), (2, date(2024, 1, 1), 1)]
    columns = "station_id bigint, valid_from date, total_docks bigint"
    spark.createDataFrame(stations, columns).write.parquet(f"{work_dir}/stations.parquet")

    def needs(*given):
        """Takes in trips of (hours since 31 January, origin, destination, hours taken)."""
        at = lambda h: None if h is None else datetime(2024, 1, 31) + timedelta(hours=h)
        rows = [(202401, "u", "b", a, b, None if t is None else t * 3600, 1, 1, at(h), 1, 1, None) for h, a, b, t in given]
        spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work_dir}/trip_usage.parquet")
        plan = jobs.stream_station_restocking(spark, work_dir, state_dir=f"{work_dir}/state")
        return {(r.station, r.day.day): (r.bikes_needed, r.docks_needed, r.fits, r.still_open) for r in plan.collect()}

    assert needs((None, 1, 2, 1)) == {}
    # The bike taken at 23:00 is returned in the next month, on a day that has no trip of its own yet.
    assert needs((23, 1, 2, 2), (9, 1, 3, None)) == {(1, 31): (2, 0, True, True), (2, 1): (0, 1, True, True)}
    # A later trip without stations closes the first day only.
    assert needs((25, None, None, 1)) == {(1, 31): (2, 0, True, False), (2, 1): (0, 1, True, True)}
    # Late trips revise the closed day; the same row twice counts twice.
    late = needs((5, 2, 1, 1), (5, 2, 1, 1))
    assert late == {(1, 31): (0, 2, True, False), (2, 31): (2, 0, False, False), (2, 1): (0, 1, True, True)}
