"""Idle bikes from a stream that arrives in pieces and out of order, with a restart after each piece."""

from __future__ import annotations

from datetime import datetime, timedelta

from pedalstat.streaming import jobs
from tests.fixtures import TRIP_SCHEMA


def at(hours: int) -> datetime:
    return datetime(2024, 5, 1) + timedelta(hours=hours)


def test_late_trips_correct_and_withdraw_reports(spark, work_dir):
    def found(*trips):
        rows = [(202405, "u", bike, 1, dest, 60, 1, 1, at(h) if h is not None else None, 1, 1, None) for bike, h, dest in trips]
        spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work_dir}/trip_usage.parquet")
        idle = jobs.stream_idle_bikes(spark, work_dir, state_dir=f"{work_dir}/state")
        hour = lambda t: t and (t - at(0)) // timedelta(hours=1)
        return sorted((r.bike_id, hour(r.idle_since), hour(r.used_again), r.last_stations) for r in idle.collect())

    assert found(("a", 0, 5), ("a", 0, 5), ("b", 40, 7), (None, 400, 7), ("c", None, 7)) == []
    # Bike a has stood for 48 hours once another bike is used then, without a trip of its own.
    assert found(("b", 48, 8)) == [("a", 0, None, [5])]
    assert found(("a", 100, None), ("a", 0, 3)) == [("a", 0, 100, [3, 5]), ("b", 48, None, [8])]
    # A late trip withdraws the report on bike a, and one corrects that on bike b.
    assert found(("a", 53, 9), ("b", 50, 6)) == [("a", 0, 53, [3, 5]), ("b", 50, None, [6])]
    assert found(("a", 20, 4)) == [("b", 50, None, [6])]
    assert found(("d", 148, 1)) == [("a", 100, None, []), ("b", 50, None, [6])]
