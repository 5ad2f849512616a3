"""Ready-to-run studies over a data folder.

Each job takes a ``SparkSession`` and the folder holding the tables and
returns a lazy DataFrame. One-month jobs take ``period`` (``yyyymm``); left
as ``None`` it selects the latest period of the trip history. The ``*_SQL``
constants state the same results in plain SQL over views named after the
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.operators import ages, paths, quality, round_trips as rt, stations as st
from pedalstat.plans import history, reports
from pedalstat.workspace import fresh_dir
from pedalstat.sources.tables import read_stations, read_trip_usage, trips_of_period

PERIOD_ROWS = "m AS (SELECT * FROM trip_usage WHERE period = (SELECT max(period) FROM trip_usage))"


def _month(spark: SparkSession, data_dir: str, period: int | None) -> DataFrame:
    return trips_of_period(read_trip_usage(spark, data_dir), period)


# Round trips -----------------------------------------------------------------

ROUND_TRIPS_SQL = f"""
WITH {PERIOD_ROWS}
SELECT * FROM m WHERE origin_station IS NOT DISTINCT FROM dest_station
"""


def round_trips(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """One month's trips that end at their starting station."""
    return rt.round_trips(_month(spark, data_dir, period))


ROUND_TRIP_SUMMARY_SQL = f"""
WITH {PERIOD_ROWS},
r AS (SELECT * FROM m WHERE origin_station IS NOT DISTINCT FROM dest_station)
SELECT count(*)::BIGINT AS n_trips,
       count(DISTINCT coalesce(user_day_code || 'u', 'null'))::BIGINT AS n_users,
       coalesce(CAST(sum(travel_time) AS DOUBLE) / count(travel_time) / 60, 0.0) AS mean_minutes
FROM r
"""


def round_trip_summary(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """Round-trip count, distinct round-trip users and mean minutes of one month."""
    return rt.round_trip_summary(_month(spark, data_dir, period))


ROUND_TRIP_SUMMARY_BY_PERIOD_SQL = """
SELECT period,
       count(*) FILTER (WHERE origin_station IS NOT DISTINCT FROM dest_station)::BIGINT AS n_trips,
       count(DISTINCT CASE WHEN origin_station IS NOT DISTINCT FROM dest_station
                           THEN coalesce(user_day_code || 'u', 'null') END)::BIGINT AS n_users,
       coalesce(CAST(sum(travel_time) FILTER (WHERE origin_station IS NOT DISTINCT FROM dest_station) AS DOUBLE)
                / count(travel_time) FILTER (WHERE origin_station IS NOT DISTINCT FROM dest_station) / 60, 0.0)
           AS mean_minutes
FROM trip_usage GROUP BY period
"""


def round_trip_summary_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The round-trip study of every month in one plan, each month on its own rows."""
    return rt.round_trip_summary(read_trip_usage(spark, data_dir), by=["period"])


ROUND_TRIP_BIKES_BY_USER_SQL = f"""
WITH {PERIOD_ROWS}
SELECT user_day_code, list(bike_id ORDER BY bike_id ASC NULLS LAST) AS bike_ids
FROM m WHERE origin_station IS NOT DISTINCT FROM dest_station
GROUP BY user_day_code
"""


def round_trip_bikes_by_user(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """Each round-trip user's bikes of one month, the input of the path test."""
    return rt.round_trip_bikes_by_user(_month(spark, data_dir, period))


# Paths -----------------------------------------------------------------------

_PATH_USERS_CTE = """
pu AS (
  SELECT {keys} user_day_code, min(bike_id) AS bike_id, count(*)::BIGINT AS n_round_trips
  FROM {src} WHERE origin_station IS NOT DISTINCT FROM dest_station
  GROUP BY {keys} user_day_code
  HAVING count(bike_id) = 0 OR (count(bike_id) = count(*) AND min(bike_id) = max(bike_id))
)"""

PATH_USERS_SQL = f"""
WITH {PERIOD_ROWS}, {_PATH_USERS_CTE.format(keys="", src="m")}
SELECT * FROM pu
"""


def path_users(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """One month's leisure-path users and their single bike."""
    return paths.path_users(_month(spark, data_dir, period))


PATH_USERS_BY_PERIOD_SQL = f"""
WITH {_PATH_USERS_CTE.format(keys="period,", src="trip_usage")}
SELECT * FROM pu
"""


def path_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path users of every month, each month judged on its own rows."""
    return paths.path_users(read_trip_usage(spark, data_dir), by=["period"])


PATH_TRIPS_SQL = f"""
WITH {PERIOD_ROWS}, {_PATH_USERS_CTE.format(keys="", src="m")}
SELECT * FROM m
WHERE EXISTS (SELECT 1 FROM pu WHERE pu.user_day_code IS NOT DISTINCT FROM m.user_day_code)
  AND EXISTS (SELECT 1 FROM pu WHERE pu.bike_id IS NOT DISTINCT FROM m.bike_id)
"""


def path_trips(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """One month's path trips: path users' trips on any path user's bike."""
    return paths.path_trips(_month(spark, data_dir, period))


PATH_SUMMARY_SQL = f"""
WITH {PERIOD_ROWS}, {_PATH_USERS_CTE.format(keys="", src="m")},
p AS (
  SELECT * FROM m
  WHERE EXISTS (SELECT 1 FROM pu WHERE pu.user_day_code IS NOT DISTINCT FROM m.user_day_code)
    AND EXISTS (SELECT 1 FROM pu WHERE pu.bike_id IS NOT DISTINCT FROM m.bike_id)
)
SELECT count(*)::BIGINT AS n_trips,
       coalesce(CAST(sum(travel_time) AS DOUBLE) / count(travel_time) / 60, 0.0) AS mean_minutes
FROM p
"""


def path_summary(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """Path-trip count and mean minutes of one month."""
    return paths.path_summary(_month(spark, data_dir, period))


PATH_SUMMARY_BY_PERIOD_SQL = f"""
WITH {_PATH_USERS_CTE.format(keys="period,", src="trip_usage")},
p AS (
  SELECT * FROM trip_usage t
  WHERE EXISTS (SELECT 1 FROM pu WHERE pu.period = t.period AND pu.user_day_code IS NOT DISTINCT FROM t.user_day_code)
    AND EXISTS (SELECT 1 FROM pu WHERE pu.period = t.period AND pu.bike_id IS NOT DISTINCT FROM t.bike_id)
)
SELECT d.period, count(p.period)::BIGINT AS n_trips,
       coalesce(CAST(sum(p.travel_time) AS DOUBLE) / count(p.travel_time) / 60, 0.0) AS mean_minutes
FROM (SELECT DISTINCT period FROM trip_usage) d LEFT JOIN p ON p.period = d.period
GROUP BY d.period
"""


def path_summary_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The path study of every month, path users and both tests within each month."""
    return paths.path_summary(read_trip_usage(spark, data_dir), by=["period"])


# Age bands -------------------------------------------------------------------

AGE_BAND_TRIPS_SQL = f"""
WITH {PERIOD_ROWS}
SELECT * FROM m WHERE age_range = 3
"""


def age_band_trips(spark: SparkSession, data_dir: str, period: int | None = None, code: int = 3) -> DataFrame:
    """One month's trips of one age band (default band 3, ages 25 to 44)."""
    return ages.age_band_trips(_month(spark, data_dir, period), code)


_BANDS = """bands(age_range, age_label, age_name) AS (VALUES
  (0::BIGINT, '0 a 11', 'niños'), (1, '12 a 17', 'adolescentes'), (2, '18 a 24', 'jovenes'),
  (3, '25 a 44', 'jovenes_adultos'), (4, '45 a 64', 'adultos'), (5, '+65', 'mayores'))"""

AGE_PROFILE_SQL = f"""
WITH {PERIOD_ROWS}, {_BANDS}
SELECT b.age_range, b.age_label, b.age_name, count(m.age_range)::BIGINT AS n_trips,
       coalesce(CAST(sum(m.travel_time) AS DOUBLE) / count(m.travel_time) / 60, 0.0) AS mean_minutes
FROM bands b LEFT JOIN m ON m.age_range = b.age_range
GROUP BY b.age_range, b.age_label, b.age_name
"""


def age_profile(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """Count and mean minutes of the six age bands of one month, with labels."""
    return ages.age_profile(_month(spark, data_dir, period))


AGE_PROFILE_BY_PERIOD_SQL = f"""
WITH {_BANDS}, periods AS (SELECT DISTINCT period FROM trip_usage)
SELECT p.period, b.age_range, b.age_label, b.age_name, count(t.age_range)::BIGINT AS n_trips,
       coalesce(CAST(sum(t.travel_time) AS DOUBLE) / count(t.travel_time) / 60, 0.0) AS mean_minutes
FROM periods p CROSS JOIN bands b
LEFT JOIN trip_usage t ON t.period = p.period AND t.age_range = b.age_range
GROUP BY p.period, b.age_range, b.age_label, b.age_name
"""


def age_profile_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age study of every month: six bands per month."""
    return ages.age_profile(read_trip_usage(spark, data_dir), by=["period"])


AGE_STATION_COUNTS_SQL = f"""
WITH {PERIOD_ROWS}
SELECT age_range, dest_station AS station, count(*)::BIGINT AS n_trips
FROM m WHERE age_range BETWEEN 0 AND 5 GROUP BY age_range, dest_station
"""


def age_station_counts(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """One month's trips per destination within each age band."""
    return ages.age_station_counts(_month(spark, data_dir, period))


AGE_STATION_RANKINGS_SQL = f"""
WITH {PERIOD_ROWS},
c AS (SELECT age_range, dest_station AS station, count(*)::BIGINT AS n_trips
      FROM m WHERE age_range BETWEEN 0 AND 5 GROUP BY age_range, dest_station),
r AS (SELECT *, row_number() OVER (PARTITION BY age_range ORDER BY n_trips DESC, station ASC NULLS LAST) AS rt,
                row_number() OVER (PARTITION BY age_range ORDER BY n_trips ASC, station ASC NULLS LAST) AS rb
      FROM c)
SELECT age_range, 'top' AS direction, rt::INT AS rank, station, n_trips FROM r WHERE rt <= 5
UNION ALL
SELECT age_range, 'bottom', rb::INT, station, n_trips FROM r WHERE rb <= 5
"""


def age_station_rankings(spark: SparkSession, data_dir: str, period: int | None = None, k: int = 5) -> DataFrame:
    """The k most and least used destinations of each band in one month."""
    return st.age_station_rankings(_month(spark, data_dir, period), k)


# Stations --------------------------------------------------------------------

DEPARTURES_SQL = f"WITH {PERIOD_ROWS} SELECT user_day_code, origin_station FROM m"
ARRIVALS_SQL = f"WITH {PERIOD_ROWS} SELECT user_day_code, dest_station FROM m"


def departures(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """User and origin of every trip of one month."""
    return st.departures(_month(spark, data_dir, period))


def arrivals(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """User and destination of every trip of one month."""
    return st.arrivals(_month(spark, data_dir, period))


STATION_TRIP_COUNTS_SQL = f"""
WITH {PERIOD_ROWS},
s AS (SELECT origin_station AS station, 1 AS dep, 0 AS arr FROM m
      UNION ALL SELECT dest_station, 0, 1 FROM m)
SELECT station, sum(dep)::BIGINT AS n_departures, sum(arr)::BIGINT AS n_arrivals,
       (sum(arr) - sum(dep))::BIGINT AS net_flow
FROM s GROUP BY station
"""


def station_trip_counts(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """Departures, arrivals and net inflow of every station in one month."""
    return st.station_trip_counts(_month(spark, data_dir, period))


_COHORT_COUNTS_CTE = """
pu AS (
  SELECT {keys} user_day_code, min(bike_id) AS bike_id
  FROM {src} WHERE origin_station IS NOT DISTINCT FROM dest_station
  GROUP BY {keys} user_day_code
  HAVING count(bike_id) = 0 OR (count(bike_id) = count(*) AND min(bike_id) = max(bike_id))
),
f AS (
  SELECT t.*, origin_station IS NOT DISTINCT FROM dest_station AS is_rt,
         EXISTS (SELECT 1 FROM pu WHERE {pu_match} pu.user_day_code IS NOT DISTINCT FROM t.user_day_code)
         AND EXISTS (SELECT 1 FROM pu WHERE {pu_match} pu.bike_id IS NOT DISTINCT FROM t.bike_id) AS is_path
  FROM {src} t
),
cc AS (
  SELECT {keys} 'origin' AS cohort, NULL::BIGINT AS age_range, origin_station AS station FROM f
  UNION ALL SELECT {keys} 'destination', NULL, dest_station FROM f
  UNION ALL SELECT {keys} 'round_trip', NULL, dest_station FROM f WHERE is_rt
  UNION ALL SELECT {keys} 'path', NULL, dest_station FROM f WHERE is_path
  UNION ALL SELECT {keys} 'age', age_range, dest_station FROM f WHERE age_range BETWEEN 0 AND 5
),
counts AS (SELECT {keys} cohort, age_range, station, count(*)::BIGINT AS n_trips FROM cc
           GROUP BY {keys} cohort, age_range, station)"""

COHORT_STATION_COUNTS_SQL = f"""
WITH {PERIOD_ROWS}, {_COHORT_COUNTS_CTE.format(keys="", src="m", pu_match="")}
SELECT * FROM counts
"""


def cohort_station_counts(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """One month's per-station trip counts for every study cohort."""
    return st.cohort_station_counts(_month(spark, data_dir, period))


def _rankings_sql(keys: str, src: str, pu_match: str, k: int = 5) -> str:
    return f"""{_COHORT_COUNTS_CTE.format(keys=keys, src=src, pu_match=pu_match)},
r AS (SELECT *, row_number() OVER (PARTITION BY {keys} cohort, age_range ORDER BY n_trips DESC, station ASC NULLS LAST) AS rt,
                row_number() OVER (PARTITION BY {keys} cohort, age_range ORDER BY n_trips ASC, station ASC NULLS LAST) AS rb
      FROM counts),
rankings AS (
  SELECT {keys} cohort, age_range, 'top' AS direction, rt::INT AS rank, station, n_trips FROM r WHERE rt <= {k}
  UNION ALL
  SELECT {keys} cohort, age_range, 'bottom', rb::INT, station, n_trips FROM r WHERE rb <= {k})"""


STATION_RANKINGS_SQL = f"""
WITH {PERIOD_ROWS}, {_rankings_sql("", "m", "")}
SELECT * FROM rankings
"""


def station_rankings(spark: SparkSession, data_dir: str, period: int | None = None, k: int = 5) -> DataFrame:
    """The twenty station rankings of one month as one table."""
    return st.station_rankings(_month(spark, data_dir, period), k)


STATION_RANKINGS_BY_PERIOD_SQL = f"""
WITH {_rankings_sql("period,", "trip_usage", "pu.period = t.period AND")}
SELECT * FROM rankings
"""


def station_rankings_by_period(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """All twenty station rankings for every month in one plan."""
    return st.station_rankings(read_trip_usage(spark, data_dir), k, by=["period"])


STATION_FULL_RANKING_SQL = f"""
WITH {PERIOD_ROWS},
c AS (SELECT origin_station AS station, count(*)::BIGINT AS n_trips FROM m GROUP BY origin_station)
SELECT row_number() OVER (ORDER BY n_trips DESC, station ASC NULLS LAST)::BIGINT AS rank, station, n_trips FROM c
"""


def station_full_ranking(
    spark: SparkSession,
    data_dir: str,
    period: int | None = None,
    cohort: str = "origin",
    direction: str = "top",
    age_range: int | None = None,
) -> DataFrame:
    """The complete ordered station table of one cohort and month."""
    return st.station_full_ranking(_month(spark, data_dir, period), cohort, direction, age_range)


ORIGIN_DESTINATION_COUNTS_SQL = f"""
WITH {PERIOD_ROWS}
SELECT origin_station, dest_station, count(*)::BIGINT AS n_trips,
       coalesce(CAST(sum(travel_time) AS DOUBLE) / count(travel_time) / 60, 0.0) AS mean_minutes
FROM m GROUP BY origin_station, dest_station
"""


def origin_destination_counts(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """Trip count and mean minutes per station pair in one month."""
    return st.origin_destination_counts(_month(spark, data_dir, period))


ROUND_TRIP_SHARE_BY_STATION_SQL = f"""
WITH {PERIOD_ROWS}
SELECT origin_station AS station, count(*)::BIGINT AS n_departures,
       count(*) FILTER (WHERE origin_station IS NOT DISTINCT FROM dest_station)::BIGINT AS n_round_trips,
       (count(*) FILTER (WHERE origin_station IS NOT DISTINCT FROM dest_station))::DOUBLE / count(*) AS round_trip_share
FROM m GROUP BY origin_station
"""


def round_trip_share_by_station(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """Share of each station's departures in one month that come back to it."""
    return st.round_trip_share_by_station(_month(spark, data_dir, period))


BIKE_UTILIZATION_SQL = f"""
WITH {PERIOD_ROWS}
SELECT bike_id, count(*)::BIGINT AS n_trips,
       count(*) FILTER (WHERE origin_station IS NOT DISTINCT FROM dest_station)::BIGINT AS n_round_trips,
       coalesce(CAST(sum(travel_time) AS DOUBLE) / 60, 0.0) AS total_minutes
FROM m GROUP BY bike_id
"""


def bike_utilization(spark: SparkSession, data_dir: str, period: int | None = None) -> DataFrame:
    """Trips, round trips and ridden minutes per bike in one month."""
    return st.bike_utilization(_month(spark, data_dir, period))


HOURLY_STATION_DEPARTURES_SQL = """
SELECT origin_station AS station, unplug_hour, count(*)::BIGINT AS n_departures
FROM trip_usage WHERE unplug_hour IS NOT NULL GROUP BY origin_station, unplug_hour
"""


def hourly_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per station and hour over the whole history."""
    return st.hourly_station_departures(read_trip_usage(spark, data_dir))


STATION_IMBALANCE_BY_HOUR_SQL = """
WITH v AS (
  SELECT origin_station AS station, unplug_hour AS hour, 1 AS dep, 0 AS arr FROM trip_usage WHERE unplug_hour IS NOT NULL
  UNION ALL
  SELECT dest_station, date_trunc('hour', unplug_hour + travel_time * INTERVAL 1 SECOND), 0, 1
  FROM trip_usage WHERE unplug_hour IS NOT NULL AND travel_time IS NOT NULL
)
SELECT station, hour, sum(dep)::BIGINT AS n_departures, sum(arr)::BIGINT AS n_arrivals,
       (sum(arr) - sum(dep))::BIGINT AS net_inflow
FROM v GROUP BY station, hour
"""


def station_imbalance_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly net inflow per station over the history, the rebalancing need."""
    return st.station_imbalance_by_hour(read_trip_usage(spark, data_dir))


USER_TYPE_PROFILE_BY_PERIOD_SQL = """
SELECT period, user_type, count(*)::BIGINT AS n_trips,
       count(*) FILTER (WHERE origin_station IS NOT DISTINCT FROM dest_station)::BIGINT AS n_round_trips,
       count(DISTINCT coalesce(user_day_code || 'u', 'null'))::BIGINT AS n_users,
       coalesce(CAST(sum(travel_time) AS DOUBLE) / count(travel_time) / 60, 0.0) AS mean_minutes
FROM trip_usage GROUP BY period, user_type
"""


def user_type_profile_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, round trips, user codes and mean minutes per month and user type."""
    return st.user_type_profile(read_trip_usage(spark, data_dir), by=["period"])


CURRENT_STATIONS_SQL = """
SELECT s.*, v.n_versions FROM (
  SELECT DISTINCT ON (station_id) * FROM stations ORDER BY station_id, valid_from DESC
) s JOIN (SELECT station_id, count(DISTINCT valid_from)::BIGINT AS n_versions FROM stations GROUP BY station_id) v
USING (station_id)
"""


def current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every station."""
    return st.current_stations(read_stations(spark, data_dir))


NAMED_STATION_RANKINGS_SQL = f"""
WITH {PERIOD_ROWS}, {_rankings_sql("", "m", "")},
cur AS (SELECT DISTINCT ON (station_id) station_id, name, district FROM stations ORDER BY station_id, valid_from DESC)
SELECT r.*, cur.name, cur.district FROM rankings r LEFT JOIN cur ON cur.station_id = r.station
"""


def named_station_rankings(spark: SparkSession, data_dir: str, period: int | None = None, k: int = 5) -> DataFrame:
    """One month's station rankings with current station names and districts."""
    rankings = st.station_rankings(_month(spark, data_dir, period), k)
    return st.named_station_rankings(rankings, read_stations(spark, data_dir))


DOCK_USAGE_BY_STATION_SQL = """
WITH cur AS (SELECT DISTINCT ON (station_id) station_id, total_docks FROM stations ORDER BY station_id, valid_from DESC),
u AS (SELECT period, origin_station AS station, count(*)::BIGINT AS n_departures,
             count(DISTINCT origin_dock)::BIGINT AS n_docks_used
      FROM trip_usage WHERE origin_station IS NOT NULL GROUP BY period, origin_station)
SELECT u.period, u.station, u.n_departures, u.n_docks_used, cur.total_docks,
       CASE WHEN cur.total_docks > 0 THEN u.n_docks_used / cur.total_docks END AS dock_share
FROM u LEFT JOIN cur ON cur.station_id = u.station
"""


def dock_usage_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and station: departures, distinct docks used and the share of the station's docks."""
    return st.dock_usage_by_station(read_trip_usage(spark, data_dir), read_stations(spark, data_dir))


ORPHAN_STATION_TRIPS_SQL = """
WITH s AS (SELECT period, origin_station AS station, 1 AS o, 0 AS d FROM trip_usage
           UNION ALL SELECT period, dest_station, 0, 1 FROM trip_usage)
SELECT period, station, sum(o)::BIGINT AS n_as_origin, sum(d)::BIGINT AS n_as_destination
FROM s WHERE station IS NOT NULL AND station NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY period, station
"""


def orphan_station_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station numbers used by trips but missing from the station list, per month."""
    return st.orphan_station_trips(read_trip_usage(spark, data_dir), read_stations(spark, data_dir))


# Reports ---------------------------------------------------------------------


def _report_sql(keys: str, src: str, pu_match: str, group: str, k: int = 5) -> str:
    """Report rows: statistics per group, then the rankings; ``keys`` is '' or 'period,'."""
    grp = f"GROUP BY {group}" if group else ""
    cells_from = f"(SELECT DISTINCT {group} FROM f) g CROSS JOIN bands b" if group else "bands b"
    cells_join = "f.period = g.period AND f.age_range = b.age_range" if group else "f.age_range = b.age_range"
    cell_keys = "g.period," if group else ""
    return f"""{_rankings_sql(keys, src, pu_match, k)},
{_BANDS},
stats AS (
  SELECT {keys} 'round_trip' AS section, 'n_trips' AS metric, NULL::BIGINT AS age_range, NULL::INT AS rank,
         NULL::BIGINT AS station, (count(*) FILTER (WHERE is_rt))::DOUBLE AS value FROM f {grp}
  UNION ALL SELECT {keys} 'round_trip', 'n_users', NULL, NULL, NULL,
         count(DISTINCT CASE WHEN is_rt THEN coalesce(user_day_code || 'u', 'null') END)::DOUBLE FROM f {grp}
  UNION ALL SELECT {keys} 'round_trip', 'mean_minutes', NULL, NULL, NULL,
         coalesce(CAST(sum(travel_time) FILTER (WHERE is_rt) AS DOUBLE) / count(travel_time) FILTER (WHERE is_rt) / 60, 0.0)
         FROM f {grp}
  UNION ALL SELECT {keys} 'path', 'n_trips', NULL, NULL, NULL, (count(*) FILTER (WHERE is_path))::DOUBLE FROM f {grp}
  UNION ALL SELECT {keys} 'path', 'mean_minutes', NULL, NULL, NULL,
         coalesce(CAST(sum(travel_time) FILTER (WHERE is_path) AS DOUBLE) / count(travel_time) FILTER (WHERE is_path) / 60, 0.0)
         FROM f {grp}
  UNION ALL SELECT {cell_keys} 'age', 'n_trips', b.age_range, NULL, NULL, count(f.age_range)::DOUBLE
         FROM {cells_from} LEFT JOIN f ON {cells_join} GROUP BY ALL
  UNION ALL SELECT {cell_keys} 'age', 'mean_minutes', b.age_range, NULL, NULL,
         coalesce(CAST(sum(f.travel_time) AS DOUBLE) / count(f.travel_time) / 60, 0.0)
         FROM {cells_from} LEFT JOIN f ON {cells_join} GROUP BY ALL
),
report AS (
  SELECT * FROM stats
  UNION ALL SELECT {keys} cohort, direction, age_range, rank, station, n_trips::DOUBLE FROM rankings
)"""


MONTH_REPORT_SQL = f"""
WITH {PERIOD_ROWS}, {_report_sql("", "m", "", "")}
SELECT * FROM report
"""

_MONTHS = "['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre']"

YEAR_REPORT_SQL = f"""
WITH {_report_sql("period,", "trip_usage", "pu.period = t.period AND", "period")}
SELECT period, {_MONTHS}[period % 100] || ' ' || (period // 100)::VARCHAR AS month_label,
       section, metric, age_range, rank, station, value
FROM report
"""

CLEAN_HISTORY_REPORT_SQL = f"""
WITH clean_usage AS (
  SELECT DISTINCT * REPLACE (
    regexp_replace(bike_id, '^\\s+|\\s+$', '', 'g') AS bike_id,
    coalesce(year(unplug_hour AT TIME ZONE 'UTC') * 100 + month(unplug_hour AT TIME ZONE 'UTC'), period)::INT AS period)
  FROM trip_usage WHERE origin_station IS NOT NULL AND dest_station IS NOT NULL AND travel_time BETWEEN 1 AND 86400),
raw AS (WITH {_report_sql("period,", "trip_usage", "pu.period = t.period AND", "period")} SELECT * FROM report),
clean AS (WITH {_report_sql("period,", "clean_usage", "pu.period = t.period AND", "period")} SELECT * FROM report)
SELECT coalesce(r.period, c.period) AS period, coalesce(r.section, c.section) AS section, coalesce(r.metric, c.metric) AS metric,
       coalesce(r.age_range, c.age_range) AS age_range, coalesce(r.rank, c.rank) AS rank,
       r.station AS raw_station, r.value AS raw_value, c.station AS clean_station, c.value AS clean_value
FROM raw r FULL JOIN clean c ON r.period = c.period AND r.section = c.section AND r.metric = c.metric
 AND r.age_range IS NOT DISTINCT FROM c.age_range AND r.rank IS NOT DISTINCT FROM c.rank
"""

PRINTED_MONTH_REPORT_SQL = f"""
WITH {PERIOD_ROWS}, {_report_sql("", "m", "", "")}
SELECT r.section, r.metric, r.age_range, r.rank, r.station,
       CASE WHEN r.section = 'age' THEN b.age_name END AS age_name,
       CASE WHEN r.metric = 'mean_minutes' THEN printf('%.2f', r.value)
            ELSE CAST(CAST(r.value AS BIGINT) AS VARCHAR) END AS value_text
FROM report r LEFT JOIN bands b ON b.age_range = r.age_range
"""


def month_report(
    spark: SparkSession, data_dir: str, period: int | None = None, k: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Every figure of the monthly study report of one month, written as a long table.

    The table is written to ``out_dir`` (a fresh work folder by default) and
    read back.
    """
    out_dir = out_dir or fresh_dir(spark, "month-report")
    return reports.written_report(reports.month_report(_month(spark, data_dir, period), k), out_dir)


def year_report(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """The monthly report of every month in one plan, written partitioned by period."""
    out_dir = out_dir or fresh_dir(spark, "year-report")
    return reports.written_report(reports.year_report(read_trip_usage(spark, data_dir), k), out_dir, by_period=True)


def clean_history_report(
    spark: SparkSession, data_dir: str, k: int = 5, history_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Every figure of every month's report before and after the trip history is cleaned.

    The cleaned history and the rejected rows are written to the given folders, fresh
    work folders by default. The trip history itself stays as it is.
    """
    history_dir, quarantine_dir = history_dir or fresh_dir(spark, "clean-history"), quarantine_dir or fresh_dir(spark, "rejected-trips")
    return history.clean_history_report(read_trip_usage(spark, data_dir), history_dir, quarantine_dir, k)


def printed_month_report(spark: SparkSession, data_dir: str, period: int | None = None, k: int = 5) -> DataFrame:
    """The month report as display text with two-decimal means and band names."""
    return reports.printed_month_report(reports.month_report(_month(spark, data_dir, period), k))


MONTH_OVER_MONTH_SUMMARY_SQL = f"""
WITH {_COHORT_COUNTS_CTE.format(keys="period,", src="trip_usage", pu_match="pu.period = t.period AND")},
s AS (
  SELECT period, count(*)::BIGINT AS n_trips,
         count(*) FILTER (WHERE is_rt)::BIGINT AS n_round_trips,
         coalesce(CAST(sum(travel_time) FILTER (WHERE is_rt) AS DOUBLE) / count(travel_time) FILTER (WHERE is_rt) / 60, 0.0)
             AS round_trip_mean_minutes,
         count(*) FILTER (WHERE is_path)::BIGINT AS n_path_trips,
         coalesce(CAST(sum(travel_time) FILTER (WHERE is_path) AS DOUBLE) / count(travel_time) FILTER (WHERE is_path) / 60, 0.0)
             AS path_mean_minutes
  FROM f GROUP BY period)
SELECT s.*, 100.0 * (s.n_trips - p.n_trips) / p.n_trips AS trips_change_pct
FROM s LEFT JOIN s p ON p.period = CASE WHEN s.period % 100 = 1 THEN s.period - 89 ELSE s.period - 1 END
"""


def month_over_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per month with the studies and the change in trips from the previous month."""
    return reports.month_over_month_summary(read_trip_usage(spark, data_dir))


COHORT_AGE_PROFILE_SQL = f"""
WITH {_COHORT_COUNTS_CTE.format(keys="period,", src="trip_usage", pu_match="pu.period = t.period AND")},
cells AS (SELECT DISTINCT period, c.cohort, b.age_range FROM trip_usage,
          (VALUES ('all'), ('round_trip'), ('path')) c(cohort), (VALUES (0::BIGINT), (1), (2), (3), (4), (5)) b(age_range)),
rows AS (SELECT period, 'all' AS cohort, age_range, travel_time FROM f
         UNION ALL SELECT period, 'round_trip', age_range, travel_time FROM f WHERE is_rt
         UNION ALL SELECT period, 'path', age_range, travel_time FROM f WHERE is_path)
SELECT c.period, c.cohort, c.age_range, count(r.age_range)::BIGINT AS n_trips,
       coalesce(CAST(sum(r.travel_time) AS DOUBLE) / count(r.travel_time) / 60, 0.0) AS mean_minutes
FROM cells c LEFT JOIN rows r ON r.period = c.period AND r.cohort = c.cohort AND r.age_range = c.age_range
GROUP BY c.period, c.cohort, c.age_range
"""


def cohort_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean minutes per month, cohort and age band."""
    return reports.cohort_age_profile(read_trip_usage(spark, data_dir))


# Previews and data quality ---------------------------------------------------

_PREVIEW_ORDER = [
    "unplug_hour",
    "user_day_code",
    "bike_id",
    "origin_station",
    "dest_station",
    "travel_time",
    "age_range",
    "user_type",
    "origin_dock",
    "dest_dock",
    "zip_code",
]

ORDERED_PREVIEW_SQL = f"""
WITH {PERIOD_ROWS}
SELECT * FROM m ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in _PREVIEW_ORDER)} LIMIT 20
"""


def ordered_preview(spark: SparkSession, data_dir: str, period: int | None = None, n: int = 20) -> DataFrame:
    """The first n trips of one month in a fixed total order (a top-n, not a sample)."""
    return reports.preview(_month(spark, data_dir, period), n, _PREVIEW_ORDER)


def study_previews(spark: SparkSession, data_dir: str, period: int | None = None, n: Mapping[str, int] | None = None) -> DataFrame:
    """The first rows of every intermediate result of one month's studies; ``n`` changes how many."""
    return reports.study_previews(_month(spark, data_dir, period), {**reports.PREVIEW_ROWS, **(n or {})})


DISTINCT_TRIPS_SQL = "SELECT DISTINCT * FROM trip_usage"


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip history without exact repeats."""
    return quality.distinct_trips(read_trip_usage(spark, data_dir))


LATE_ROWS_SQL = """
SELECT period, (year(unplug_hour AT TIME ZONE 'UTC') * 100 + month(unplug_hour AT TIME ZONE 'UTC'))::INT AS event_period,
       count(*)::BIGINT AS n_rows
FROM trip_usage WHERE unplug_hour IS NOT NULL
GROUP BY 1, 2 HAVING event_period <> period
"""


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows filed under another month than the one their trip started in."""
    return quality.late_rows(read_trip_usage(spark, data_dir))


TRIP_QUALITY_BY_PERIOD_SQL = """
WITH g AS (SELECT *, count(*) AS c FROM trip_usage GROUP BY ALL)
SELECT period, sum(c)::BIGINT AS n_rows, sum(c - 1)::BIGINT AS n_repeats,
       coalesce(sum(c) FILTER (WHERE user_day_code IS NULL), 0)::BIGINT AS n_null_user,
       coalesce(sum(c) FILTER (WHERE bike_id IS NULL), 0)::BIGINT AS n_null_bike,
       coalesce(sum(c) FILTER (WHERE travel_time IS NULL), 0)::BIGINT AS n_null_duration,
       coalesce(sum(c) FILTER (WHERE origin_station IS NULL OR dest_station IS NULL), 0)::BIGINT AS n_null_station,
       coalesce(sum(c) FILTER (WHERE travel_time <= 0 OR travel_time > 86400), 0)::BIGINT AS n_bad_duration,
       coalesce(sum(c) FILTER (WHERE age_range IS NULL OR age_range NOT BETWEEN 0 AND 5), 0)::BIGINT AS n_age_outside,
       coalesce(sum(c) FILTER (WHERE bike_id <> trim(bike_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), 0)::BIGINT AS n_padded_bike,
       coalesce(sum(c) FILTER (WHERE unplug_hour IS NOT NULL AND
           year(unplug_hour AT TIME ZONE 'UTC') * 100 + month(unplug_hour AT TIME ZONE 'UTC') <> period), 0)::BIGINT AS n_late
FROM g GROUP BY period
"""


def trip_quality_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-month defect profile of the trip history."""
    return quality.trip_quality_by_period(read_trip_usage(spark, data_dir))

