"""Ready-to-run analyses over a data folder: approximate dashboards, graph
studies of the trip flow, the duration model, demand clusters, multi-leg
loops, station sequences and the resumable year report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalstat.operators import approx, communities, graph, loops, model, sequences
from pedalstat.plans import history
from pedalstat.workspace import fresh_dir
from pedalstat.sources.tables import read_trip_usage

APPROX_ROUND_TRIP_USERS_EXACT_SQL = """
SELECT period,
       count(*) FILTER (WHERE origin_station IS NOT DISTINCT FROM dest_station)::BIGINT AS n_trips,
       count(DISTINCT CASE WHEN origin_station IS NOT DISTINCT FROM dest_station
                           THEN coalesce(user_day_code || 'u', 'null') END)::BIGINT AS n_users
FROM trip_usage GROUP BY period
"""


def approx_round_trip_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact round trips and approximate distinct round-trip users per month."""
    return approx.approx_round_trip_users_by_period(read_trip_usage(spark, data_dir))


def approx_duration_quantiles_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile minutes per month and age band."""
    return approx.approx_duration_quantiles_by_age(read_trip_usage(spark, data_dir))


def approx_heavy_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter origin stations per month with approximate counts."""
    return approx.approx_heavy_origins(read_trip_usage(spark, data_dir))


def approx_distinct_bikes_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct bikes leaving each station per month."""
    return approx.approx_distinct_bikes_by_station(read_trip_usage(spark, data_dir))


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of stations over the whole history's trip flow."""
    return graph.station_pagerank(read_trip_usage(spark, data_dir))


def station_flow_components(spark: SparkSession, data_dir: str, min_trips: int = 20) -> DataFrame:
    """Station clusters connected by at least ``min_trips`` trips between pairs."""
    return graph.station_flow_components(read_trip_usage(spark, data_dir), min_trips)


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations divided into districts with many trips inside."""
    return communities.flow_communities(read_trip_usage(spark, data_dir))


def multi_leg_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of two or more consecutive trips that end where they began."""
    return loops.multi_leg_loops(read_trip_usage(spark, data_dir))


FREQUENT_STATION_SEQUENCES_SQL = """
WITH hires AS (
  SELECT DISTINCT user_day_code AS u, floor(epoch(unplug_hour) / 86400) AS d, floor(epoch(unplug_hour) / 3600) AS h, origin_station AS s
  FROM trip_usage WHERE user_day_code IS NOT NULL AND unplug_hour IS NOT NULL AND origin_station IS NOT NULL),
days AS (SELECT count(DISTINCT (u, d)) AS n FROM hires),
found AS (
  SELECT [a.s, b.s] AS stations, count(DISTINCT (a.u, a.d)) AS n_user_days
  FROM hires a JOIN hires b ON a.u = b.u AND a.d = b.d AND a.h < b.h GROUP BY a.s, b.s
  UNION ALL
  SELECT [a.s, b.s, c.s], count(DISTINCT (a.u, a.d))
  FROM hires a JOIN hires b ON a.u = b.u AND a.d = b.d AND a.h < b.h JOIN hires c ON b.u = c.u AND b.d = c.d AND b.h < c.h
  GROUP BY a.s, b.s, c.s)
SELECT stations, n_user_days::BIGINT AS n_user_days, n_user_days / n::DOUBLE AS share
FROM found, days WHERE n_user_days >= ceil(0.001::DOUBLE * n)
"""


def frequent_station_sequences(spark: SparkSession, data_dir: str, least_share: float = 0.001, longest: int = 3) -> DataFrame:
    """Stations at which many users took bikes one after the other within a day."""
    return sequences.frequent_station_sequences(read_trip_usage(spark, data_dir), least_share, longest)


def travel_time_model(spark: SparkSession, data_dir: str, last_training_period: int = 202406) -> DataFrame:
    """Predicted minutes per test feature combination, trained on earlier months."""
    return model.travel_time_model(read_trip_usage(spark, data_dir), last_training_period)


def station_demand_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Stations clustered by the shape of their weekly hourly departures."""
    return model.station_demand_clusters(read_trip_usage(spark, data_dir), k)


def resumable_year_report(spark: SparkSession, data_dir: str, k: int = 5, state_dir: str | None = None) -> DataFrame:
    """The year report written month by month; rerun with the same ``state_dir`` to resume."""
    state_dir = state_dir or fresh_dir(spark, "year-report-resumable")
    return history.resumable_year_report(spark, read_trip_usage(spark, data_dir), state_dir, k)
