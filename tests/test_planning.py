"""Planning jobs on a few made-up trips, with answers worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pedalstat.operators import planning
from pedalstat.plans import planning_jobs
from tests.fixtures import TRIP_SCHEMA

STATIONS = "station_id bigint, name string, district string, latitude double, longitude double, total_docks bigint, active boolean, valid_from timestamp"


def at(day: int, hour: int) -> datetime:
    return datetime(2024, 5, day, hour, tzinfo=timezone.utc)


def trip(bike, origin, dest, seconds, start):
    return (202405, "u", bike, origin, dest, seconds, 1, 1, start, 1, 1, None)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def stations(spark):
    return spark.createDataFrame(
        [
            (1, "old name", "A", 40.0, -3.0, 2, True, at(1, 0)),
            (1, "new name", "B", 40.0, -3.0, 1, False, at(2, 8)),
            (1, "new name", "B", 40.0, -3.0, 1, False, at(2, 8)),
            (2, "other", None, None, -3.0, None, True, at(1, 0)),
            (3, "north", "C", 41.0, -3.0, 9, True, at(1, 0)),
        ],
        STATIONS,
    )


def test_restocking_nets_each_hour_and_starts_anew_each_day(spark, stations):
    trips = spark.createDataFrame(
        [
            trip("b", 1, 2, 60, at(1, 8)),
            trip("b", 1, 2, 3600, at(1, 8)),
            trip("b", 2, 1, 60, at(1, 8)),  # nets one of the two departures of station 1
            trip("b", 2, 1, 3600 * 15, at(1, 9)),  # arrives on the next date
            trip("b", 1, None, 60, None),
            trip("b", None, 3, None, at(1, 9)),
        ],
        TRIP_SCHEMA,
    )
    expected = [
        (1, date(2024, 5, 1), 1, 0, 1, True),
        (1, date(2024, 5, 2), 0, 1, 1, True),
        (2, date(2024, 5, 1), 0, 0, None, None),
    ]
    assert rows(planning.station_restocking_plan(trips, stations)) == expected


def test_bike_history_of_pauses_ties_and_unknown_hours(spark):
    trips = spark.createDataFrame(
        [
            trip("a", 1, 9, 1, at(1, 8)),
            trip("a", 1, 5, 1, at(1, 20)),
            trip("a", 1, 4, 1, at(1, 20)),
            trip("a", 1, 4, 1, at(1, 20)),
            trip("a", 1, 7, 1, None),
            trip(" a", 1, None, 1, at(1, 8)),
            trip("c", 1, 1, 1, None),
            trip(None, 1, 1, 1, at(2, 8)),
        ],
        TRIP_SCHEMA,
    )
    plain = lambda hour: hour.replace(tzinfo=None)
    expected = [
        (" a", 1, plain(at(1, 8)), plain(at(1, 8)), [], 0, 24),
        ("a", 5, plain(at(1, 8)), plain(at(1, 20)), [4, 5], 12, 12),
        ("c", 1, None, None, None, None, None),
    ]
    assert rows(planning.bike_service_history(trips)) == expected


def test_trip_details_follow_the_version_in_force(spark, stations):
    trips = spark.createDataFrame(
        [
            trip("before", 1, 3, 1, at(2, 7)),
            trip("from now on", 1, 1, 1, at(2, 8)),
            trip("no position", 2, 1, 1, at(2, 9)),
            trip("no hour", 1, 1, 1, None),
            trip("unlisted", 8, None, 1, at(2, 9)),
        ],
        TRIP_SCHEMA,
    )
    got = {r.bike_id: r for r in planning.trips_with_station_details(trips, stations).collect()}
    assert len(got) == 5
    assert (got["before"].origin_name, got["before"].origin_active, got["before"].dest_district) == ("old name", True, "C")
    assert got["before"].distance_km == pytest.approx(111.19, abs=0.01)
    assert (got["from now on"].origin_name, got["from now on"].distance_km) == ("new name", 0.0)
    assert (got["no position"].origin_name, got["no position"].distance_km) == ("other", None)
    assert got["no hour"].origin_name is None and got["no hour"].distance_km is None
    assert got["unlisted"].origin_name is None and got["unlisted"].dest_name is None


def test_forecast_knows_weekdays_and_ignores_later_trips(spark):
    weeks = [at(6, 8) + timedelta(days=7 * n) for n in range(4)]  # four Mondays
    known = spark.createDataFrame([trip("b", 1, 1, 1, d) for d in weeks for _ in range(7)], TRIP_SCHEMA)
    later = spark.createDataFrame([trip("b", s, 1, 1, at(6, 8) + timedelta(days=28)) for s in (1, 2)], TRIP_SCHEMA)
    span = (date(2024, 5, 6), date(2024, 6, 3), date(2024, 6, 9))
    forecast = rows(planning.station_demand_forecast(known, *span))
    assert forecast == [(1, date(2024, 6, 3) + timedelta(days=n), 7.0 if n == 0 else 0.0) for n in range(7)]
    assert rows(planning.station_demand_forecast(known.union(later), *span)) == forecast


def test_forecast_errs_no_more_than_weekday_means(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    forecast = planning_jobs.station_demand_forecast(spark, data_dir)
    trips = spark.read.parquet(f"{data_dir}/trip_usage.parquet").where("origin_station IS NOT NULL AND unplug_hour IS NOT NULL")
    daily = trips.groupBy(F.col("origin_station").alias("station"), F.to_date("unplug_hour").alias("day")).count()
    past = daily.where("day < '2024-07-01'").groupBy("station", F.weekday("day").alias("w")).agg(F.sum("count").alias("n"))
    dates = spark.sql("SELECT weekday(d) AS w, count(*) AS dates FROM (SELECT explode(sequence(DATE '2023-01-01', DATE '2024-06-30')) AS d) GROUP BY 1")
    plain = past.join(dates, "w").select("station", "w", (F.col("n") / F.col("dates")).alias("plain"))
    both = forecast.withColumn("w", F.weekday("day")).join(plain, ["station", "w"], "left").join(daily, ["station", "day"], "left").na.fill(0)
    own, usual, lowest = both.agg(
        F.avg(F.pow(F.col("n_expected") - F.col("count"), F.lit(2))),
        F.avg(F.pow(F.col("plain") - F.col("count"), F.lit(2))),
        F.min("n_expected"),
    ).first()
    assert lowest >= 0 and own <= 1.001 * usual
