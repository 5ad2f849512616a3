"""Bikes and docks to plan for: restocking needs, demand forecasts, bike histories and station versions of trips."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalstat.functions.columns import utc_date, utc_weekday
from pedalstat.operators.stations import current_stations

EARTH_KM = 6371.0


def hourly_changes(trips: DataFrame) -> DataFrame:
    """``(station, day, hour, bikes)``: by how many bikes each station gains or loses in each hour with trips.

    A trip takes a bike in its start hour and returns one in the hour in which it ends;
    ``hour`` counts from 1970, and ``day`` is its UTC date. Trips without a start hour, and
    null stations, are left out.
    """
    start = F.floor(F.unix_seconds("unplug_hour") / 3600)
    end = F.floor((F.unix_seconds("unplug_hour") + F.col("travel_time")) / 3600)
    moves = F.array(
        F.struct(F.col("origin_station").alias("station"), start.alias("hour"), F.lit(-1).alias("bikes")),
        F.struct(F.col("dest_station").alias("station"), end.alias("hour"), F.lit(1).alias("bikes")),
    )
    return (
        trips.select(F.inline(moves))
        .where("station IS NOT NULL AND hour IS NOT NULL")
        .groupBy("station", F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day"), "hour")
        .agg(F.sum("bikes").alias("bikes"))
    )


def station_restocking_plan(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at midnight to get through each UTC day.

    Moves of one hour are netted. From a balance of 0 at midnight,
    ``bikes_needed`` is how far it falls and ``docks_needed`` how far it
    rises. The running balance is taken over at most 24 rows for each station
    and day. Trips without a start hour, and null stations, are left out.
    """
    return restocking_needs(hourly_changes(trips), stations)


def restocking_needs(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """The restocking plan that follows from the hourly changes of stations."""
    return beside_docks(midnight_needs(hourly), stations)


def midnight_needs(hourly: DataFrame) -> DataFrame:
    """``(station, day, bikes_needed, docks_needed)`` from the hourly changes of stations."""
    balance = F.sum("bikes").over(Window.partitionBy("station", "day").orderBy("hour"))
    return hourly.select("station", "day", balance.alias("balance")).groupBy("station", "day").agg(
        F.greatest(-F.min("balance"), F.lit(0)).cast("long").alias("bikes_needed"),
        F.greatest(F.max("balance"), F.lit(0)).cast("long").alias("docks_needed"),
    )


def beside_docks(needs: DataFrame, stations: DataFrame) -> DataFrame:
    """Needs of stations with their current number of docks, and whether they fit in there."""
    docks = current_stations(stations).select(F.col("station_id").alias("station"), "total_docks")
    fits = F.col("bikes_needed") + F.col("docks_needed") <= F.col("total_docks")
    return needs.join(docks, "station", "left").select("station", "day", "bikes_needed", "docks_needed", "total_docks", fits.alias("fits"))


def station_demand_forecast(trips: DataFrame, learn_from: date, forecast_from: date, forecast_to: date) -> DataFrame:
    """Expected departures of each station on each UTC date from ``forecast_from`` to ``forecast_to``.

    Learns from the dates before ``forecast_from`` only. A station's mean for a
    weekday rests on few dates, so it is averaged with the station's overall
    mean times the weekday's share over all stations. Dates without departures
    count as 0. Stations without a departure to learn from have no forecast.
    """
    learned = [learn_from + timedelta(days=n) for n in range((forecast_from - learn_from).days)]
    n_dates = [sum(d.weekday() == w for d in learned) for w in range(7)]
    day = utc_date("unplug_hour")
    known = trips.where(F.col("origin_station").isNotNull() & (day >= F.lit(learn_from)) & (day < F.lit(forecast_from)))
    weekday = utc_weekday("unplug_hour")
    on = [F.count_if(weekday == w).alias(f"n{w}") for w in range(7)]
    counts = known.groupBy(F.col("origin_station").alias("station")).agg(*on)

    # How the mean of each weekday compares with that of all dates, for all stations together.
    every = sum(F.sum(f"n{w}") for w in range(7))
    shares = F.array(*(F.sum(f"n{w}") / F.lit(max(n_dates[w], 1)) / (every / F.lit(len(learned))) for w in range(7)))
    usual = counts.agg(shares.alias("shares")).scalar()
    mean = sum(F.col(f"n{w}") for w in range(7)) / F.lit(len(learned))
    own = [F.col(f"n{w}") / F.lit(max(n_dates[w], 1)) for w in range(7)]
    expected = F.array(*((own[w] + mean * F.get(usual, F.lit(w))) / 2 for w in range(7)))
    stations = counts.select("station", expected.alias("expected"))
    days = F.explode(F.sequence(F.lit(forecast_from), F.lit(forecast_to)))
    return stations.select("station", "expected", days.alias("day")).select(
        "station", "day", F.get("expected", F.weekday("day")).alias("n_expected")
    )


def bike_service_history(trips: DataFrame) -> DataFrame:
    """First and last use, longest pause and last known places of every bike.

    Trips are counted for each bike and hour first, so even a bike id that
    holds a large share of the rows has no more rows than the history has
    hours. ``last_stations`` lists the destinations of the last hour, since
    the order of trips within an hour is unknown. All but ``n_trips`` are null
    for a bike whose trips have no start hour.
    """
    hourly = (
        trips.where(F.col("bike_id").isNotNull())
        .groupBy("bike_id", "unplug_hour")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("dest_station")).alias("stations"))
    )
    hours = lambda later, earlier: F.floor((F.unix_seconds(later) - F.unix_seconds(earlier)) / 3600)
    before = F.lag("unplug_hour").over(Window.partitionBy("bike_id").orderBy("unplug_hour"))
    history = hourly.withColumn("idle", hours("unplug_hour", before)).groupBy("bike_id").agg(
        F.sum("n").alias("n_trips"),
        F.min("unplug_hour").alias("first_hour"),
        F.max("unplug_hour").alias("last_hour"),
        F.max_by("stations", "unplug_hour").alias("last_stations"),
        F.max("idle").alias("idle"),
    )
    latest = trips.agg(F.max("unplug_hour")).scalar()
    longest = F.when(F.col("last_hour").isNotNull(), F.coalesce("idle", F.lit(0)))
    return history.select(
        "bike_id",
        "n_trips",
        "first_hour",
        "last_hour",
        "last_stations",
        longest.alias("longest_idle_hours"),
        hours(latest, F.col("last_hour")).alias("idle_hours"),
    )


def _distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two versions' positions; null where a coordinate is."""
    lat1, lat2 = F.radians(a["latitude"]), F.radians(b["latitude"])
    across = F.radians(b["longitude"]) - F.radians(a["longitude"])
    chord = F.pow(F.sin((lat2 - lat1) / 2), F.lit(2)) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(across / 2), F.lit(2))
    known = chord.isNotNull()  # least() would skip a null
    return F.when(known, 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))


def trips_with_station_details(trips: DataFrame, stations: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every trip with name, district and state of its stations when it started, and their distance.

    A station's versions, a handful, are gathered into one row, so a join
    neither repeats nor loses a trip; the version in force is the latest that
    began by the trip's start hour. ``also`` names further columns of ``trips`` to keep.
    """
    fields = ["valid_from", "name", "district", "active", "latitude", "longitude"]
    versions = stations.where("station_id IS NOT NULL").groupBy("station_id")
    versions = versions.agg(F.sort_array(F.collect_set(F.struct(*fields))).alias("versions"))

    def joined(rows: DataFrame, side: str) -> DataFrame:
        own = versions.select(F.col("station_id").alias(f"{side}_station"), F.col("versions").alias(f"{side}_versions"))
        return rows.join(own, f"{side}_station", "left")

    def in_force(side: str) -> Column:
        begun = F.filter(f"{side}_versions", lambda v: v["valid_from"] <= F.col("unplug_hour"))
        return F.get(begun, F.size(begun) - 1).alias(side)

    kept = ["period", "user_day_code", "bike_id", "origin_station", "dest_station", "travel_time", "unplug_hour", *also]
    rows = joined(joined(trips.select(*kept), "origin"), "dest").select(*kept, in_force("origin"), in_force("dest"))
    details = [F.col(side)[f].alias(f"{side}_{f}") for side in ("origin", "dest") for f in ("name", "district", "active")]
    return rows.select(*kept, *details, _distance_km(F.col("origin"), F.col("dest")).alias("distance_km"))
