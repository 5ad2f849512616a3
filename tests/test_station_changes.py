"""Trips and changes to the station list that arrive in pieces, in any order, with a restart after each piece."""

from __future__ import annotations

from datetime import datetime

from pedalstat.plans import planning_jobs
from pedalstat.streaming import jobs
from tests.conftest import assert_same_rows
from tests.fixtures import TRIP_SCHEMA

STATIONS = (
    "station_id long, number string, name string, address string, district string, "
    "latitude double, longitude double, total_docks long, active boolean, valid_from timestamp"
)


def test_changes_correct_the_trips_that_they_concern(spark, work_dir):
    def arrive(trips=(), stations=()):
        """Adds made-up trips of (month, origin, destination) and versions of (station, month, name)."""
        at = lambda month: None if month is None else datetime(2024, month, 1)
        rows = [(202400 + (month or 1), "u", "b", a, b, 60, 1, 1, at(month), 1, 1, None) for month, a, b in trips]
        spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work_dir}/trip_usage.parquet")
        rows = [(i, str(i), name, None, None, 40.0 + i, -3.0, 20, True, at(month)) for i, month, name in stations]
        spark.createDataFrame(rows, STATIONS).coalesce(1).write.mode("append").parquet(f"{work_dir}/stations.parquet")
        got = jobs.stream_trips_with_station_versions(spark, work_dir, state_dir=f"{work_dir}/state")
        expected = planning_jobs.trips_with_station_details(spark, work_dir)
        assert got.schema.names == expected.schema.names
        assert_same_rows(got.collect(), expected.collect())
        return sorted((r.unplug_hour.month, r.origin_name or "") for r in got.where("unplug_hour IS NOT NULL").collect())

    assert arrive(trips=[(2, 1, 2), (5, 1, 1), (5, 1, 1), (None, 1, 2), (3, None, 9)]) == [(2, ""), (3, ""), (5, ""), (5, "")]
    # The list comes after the trips.
    assert arrive(stations=[(1, 1, "Old"), (2, 1, "Two")]) == [(2, "Old"), (3, ""), (5, "Old"), (5, "Old")]
    # A later version concerns later trips only; a late trip still gets the version of its own time.
    assert arrive(trips=[(3, 1, 2)], stations=[(1, 4, "New")]) == [(2, "Old"), (3, ""), (3, "Old"), (5, "New"), (5, "New")]
    # An entry sent again changes nothing.
    written = spark.read.parquet(f"{work_dir}/state/details").inputFiles()
    arrive(stations=[(1, 4, "New")])
    assert sorted(spark.read.parquet(f"{work_dir}/state/details").inputFiles()) == sorted(written)
