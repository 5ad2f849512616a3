"""Ready-to-run planning jobs over a data folder, with the same results stated in SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pedalstat.operators import outages, planning, rebalancing, relocations, shifts
from pedalstat.sources.tables import read_stations, read_trip_usage, read_unplug_events

STATION_RESTOCKING_PLAN_SQL = """
WITH moves AS (
  SELECT origin_station AS station, floor(epoch(unplug_hour) / 3600)::BIGINT AS hour, -1 AS bikes FROM trip_usage
  UNION ALL
  SELECT dest_station, floor((epoch(unplug_hour) + travel_time) / 3600)::BIGINT, 1 FROM trip_usage),
hourly AS (SELECT station, hour, floor(hour / 24)::INT AS day, sum(bikes) AS bikes FROM moves
           WHERE station IS NOT NULL AND hour IS NOT NULL GROUP BY ALL),
running AS (SELECT station, day, sum(bikes) OVER (PARTITION BY station, day ORDER BY hour) AS balance FROM hourly),
needs AS (SELECT station, DATE '1970-01-01' + day AS day, greatest(-min(balance), 0)::BIGINT AS bikes_needed,
                 greatest(max(balance), 0)::BIGINT AS docks_needed FROM running GROUP BY station, day),
docks AS (SELECT DISTINCT ON (station_id) station_id, total_docks FROM stations ORDER BY station_id, valid_from DESC)
SELECT station, day, bikes_needed, docks_needed, total_docks, bikes_needed + docks_needed <= total_docks AS fits
FROM needs LEFT JOIN docks ON station = station_id
"""


def station_restocking_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and free docks that each station needs at midnight, for each day."""
    return planning.station_restocking_plan(read_trip_usage(spark, data_dir), read_stations(spark, data_dir))


def station_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    learn_from: date = date(2023, 1, 1),
    forecast_from: date = date(2024, 7, 1),
    forecast_to: date = date(2024, 12, 31),
) -> DataFrame:
    """Expected daily departures of each station, learned from earlier dates."""
    return planning.station_demand_forecast(read_trip_usage(spark, data_dir), learn_from, forecast_from, forecast_to)


BIKE_SERVICE_HISTORY_SQL = """
WITH t AS (SELECT * FROM trip_usage WHERE bike_id IS NOT NULL),
hours AS (SELECT DISTINCT bike_id, unplug_hour FROM t WHERE unplug_hour IS NOT NULL),
gaps AS (SELECT *, epoch(unplug_hour - lag(unplug_hour) OVER (PARTITION BY bike_id ORDER BY unplug_hour)) / 3600 AS gap FROM hours),
ends AS (SELECT bike_id, min(unplug_hour) AS first_hour, max(unplug_hour) AS last_hour, coalesce(max(gap), 0)::BIGINT AS longest
         FROM gaps GROUP BY bike_id),
places AS (SELECT e.bike_id, coalesce(list_sort(list(DISTINCT t.dest_station) FILTER (WHERE t.dest_station IS NOT NULL)), []) AS last_stations
           FROM ends e JOIN t ON t.bike_id = e.bike_id AND t.unplug_hour = e.last_hour GROUP BY e.bike_id),
counts AS (SELECT bike_id, count(*)::BIGINT AS n_trips FROM t GROUP BY bike_id)
SELECT bike_id, n_trips, first_hour, last_hour, last_stations, longest AS longest_idle_hours,
       (epoch((SELECT max(unplug_hour) FROM trip_usage) - last_hour) / 3600)::BIGINT AS idle_hours
FROM counts LEFT JOIN ends USING (bike_id) LEFT JOIN places USING (bike_id)
"""


def bike_service_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last use, longest pause and last known places of every bike."""
    return planning.bike_service_history(read_trip_usage(spark, data_dir))


TRIPS_WITH_STATION_DETAILS_SQL = """
WITH v AS (SELECT DISTINCT station_id, valid_from, name, district, active, radians(latitude) AS lat, radians(longitude) AS lon FROM stations)
SELECT t.period, t.user_day_code, t.bike_id, t.origin_station, t.dest_station, t.travel_time, t.unplug_hour,
       o.name, o.district, o.active, d.name, d.district, d.active,
       2 * 6371.0 * asin(sqrt(CASE WHEN o.lat + o.lon + d.lat + d.lon IS NOT NULL THEN least(1.0,
         pow(sin((d.lat - o.lat) / 2), 2) + cos(o.lat) * cos(d.lat) * pow(sin((d.lon - o.lon) / 2), 2)) END)) AS distance_km
FROM trip_usage t
ASOF LEFT JOIN v o ON t.origin_station = o.station_id AND t.unplug_hour >= o.valid_from
ASOF LEFT JOIN v d ON t.dest_station = d.station_id AND t.unplug_hour >= d.valid_from
"""


def trips_with_station_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its stations as they were when it started, and the distance between them."""
    return planning.trips_with_station_details(read_trip_usage(spark, data_dir), read_stations(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time that a bike was moved between two trips, and where to."""
    return relocations.bike_relocations(read_trip_usage(spark, data_dir))


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each night's truck moves between stations, with the least total distance."""
    return rebalancing.rebalancing_moves(read_trip_usage(spark, data_dir), read_stations(spark, data_dir))


def station_demand_shifts(
    spark: SparkSession, data_dir: str, first: date = date(2023, 1, 2), last: date = date(2024, 12, 29)
) -> DataFrame:
    """Weeks in which a station's use moved to a new lasting level."""
    return shifts.station_demand_shifts(read_trip_usage(spark, data_dir), first, last)


STATION_OUTAGES_SQL = """
WITH told AS (SELECT DISTINCT *, date_trunc('minute', received_at) AS minute FROM unplug_events WHERE station IS NOT NULL),
heard AS (SELECT station, minute, lag(minute) OVER w AS before FROM (SELECT DISTINCT station, minute FROM told) WINDOW w AS (PARTITION BY station ORDER BY minute)),
silences AS (SELECT station, before AS silent_from, minute AS silent_to,
                    lead(minute) OVER (PARTITION BY station ORDER BY minute) AS next_silence_ends
             FROM heard WHERE before IS NULL OR minute > before + INTERVAL 10 MINUTES),
held AS (SELECT DISTINCT s.station, silent_from, silent_to, unplugged_at, dock, bike_id
         FROM silences s JOIN told t ON t.station = s.station AND t.minute >= silent_to
          AND (next_silence_ends IS NULL OR t.minute < next_silence_ends)
         WHERE received_at - unplugged_at > INTERVAL 10 MINUTES AND unplugged_at < silent_to
           AND (silent_from IS NULL OR unplugged_at > silent_from))
SELECT station, silent_from, silent_to, count(*)::BIGINT AS n_held FROM held GROUP BY ALL HAVING count(*) >= 3
"""


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times in which each station was cut off from the live feed, with the departures that it reported afterwards."""
    return outages.station_outages(read_unplug_events(spark, data_dir))
