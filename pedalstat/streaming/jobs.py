"""Ready-to-run streaming jobs over a data folder.

Each job streams the folder's table, runs until every row available now is
processed (``availableNow``) and returns the maintained result table. State
and results live in ``state_dir``; left as ``None`` a fresh folder under the
session's checkpoint folder is used. Rerunning with the same ``state_dir``
resumes from the saved state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalstat.plans.reports import REPORT_COLUMNS, year_report
from pedalstat.plans.planning_jobs import STATION_RESTOCKING_PLAN_SQL
from pedalstat.workspace import fresh_dir
from pedalstat.sources.tables import read_stations, read_usage_lines
from pedalstat.streaming import delivery_stream, dock_feed, idle_bikes, restocking, station_changes, trip_streams as ts
from pedalstat.streaming.sources import parquet_stream
from pedalstat.streaming.watermark import hourly_departures_with_watermark


STREAM_STATION_COUNTS_SQL = """
WITH s AS (SELECT period, origin_station AS station, 1 AS dep, 0 AS arr FROM trip_usage
           UNION ALL SELECT period, dest_station, 0, 1 FROM trip_usage)
SELECT period, station, sum(dep)::BIGINT AS n_departures, sum(arr)::BIGINT AS n_arrivals,
       (sum(arr) - sum(dep))::BIGINT AS net_flow
FROM s GROUP BY period, station
"""

STREAM_TOP_ORIGINS_SQL = """
WITH c AS (SELECT period, origin_station AS station, count(*)::BIGINT AS n_trips FROM trip_usage
           GROUP BY period, origin_station),
r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY n_trips DESC, station ASC NULLS LAST) AS rank FROM c)
SELECT period, rank::INT AS rank, station, n_trips FROM r WHERE rank <= 5
"""


STREAM_IDLE_BIKES_SQL = """
WITH t AS (SELECT * FROM trip_usage WHERE bike_id IS NOT NULL AND unplug_hour IS NOT NULL),
uses AS (SELECT bike_id, unplug_hour,
                coalesce(list_sort(list(DISTINCT dest_station) FILTER (WHERE dest_station IS NOT NULL)), []) AS last_stations
         FROM t GROUP BY bike_id, unplug_hour),
pauses AS (SELECT bike_id, unplug_hour AS idle_since, last_stations,
                  lead(unplug_hour) OVER (PARTITION BY bike_id ORDER BY unplug_hour) AS used_again FROM uses)
SELECT bike_id, idle_since, used_again, last_stations FROM pauses
WHERE coalesce(used_again, (SELECT max(unplug_hour) FROM t)) - idle_since >= INTERVAL 48 HOURS
"""


STREAM_STATION_RESTOCKING_SQL = f"""
SELECT *, day >= DATE '1970-01-01' + (SELECT floor(epoch(max(unplug_hour)) / 86400)::INT FROM trip_usage) AS still_open
FROM ({STATION_RESTOCKING_PLAN_SQL})
"""

STREAM_DOCK_DEPARTURES_SQL = """
WITH d AS (SELECT station, unplugged_at, min(received_at) AS received_at FROM unplug_events
           WHERE station IS NOT NULL AND unplugged_at IS NOT NULL GROUP BY station, dock, bike_id, unplugged_at),
h AS (SELECT station, date_trunc('hour', unplugged_at) AS hour, received_at,
             max(received_at) OVER (PARTITION BY station) AS latest FROM d)
SELECT station, hour, count(*)::BIGINT AS n_departures,
       count(*) FILTER (received_at >= hour + INTERVAL 70 MINUTES)::BIGINT AS n_late,
       any_value(latest) >= hour + INTERVAL 1 HOUR AS confirmed
FROM h GROUP BY station, hour
"""


def _trip_table(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/trip_usage.parquet"


def _state(spark: SparkSession, state_dir: str | None, name: str) -> str:
    return state_dir or fresh_dir(spark, name)


def _maintained(
    spark: SparkSession,
    source: str,
    state_dir: str,
    state_of,
    result_of,
    max_files_per_trigger: int | None,
) -> DataFrame:
    trips = parquet_stream(spark, source, max_files_per_trigger)
    result_dir = f"{state_dir}/result"
    ts.run_stream(state_of(trips), ts.overwrite_table(result_dir, result_of), f"{state_dir}/checkpoint")
    return spark.read.parquet(result_dir)


def _by_month(
    spark: SparkSession, source: str, state_dir: str, part_of, result_of, columns: list[str], max_files_per_trigger: int | None
) -> DataFrame:
    trips = parquet_stream(spark, source, max_files_per_trigger)
    writer = ts.monthly_writer(spark, state_dir, part_of, result_of)
    ts.run_stream(trips, writer, f"{state_dir}/checkpoint", output_mode="append")
    return spark.read.parquet(f"{state_dir}/result").select(*columns)


def stream_station_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-month station departures and arrivals kept current from the trip stream."""
    state_dir = _state(spark, state_dir, "stream-station-counts")
    return _maintained(
        spark, _trip_table(data_dir), state_dir, ts.station_counts_state, ts.station_counts_result, max_files_per_trigger
    )


def stream_round_trip_summary(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-month round-trip count, exact distinct users and mean minutes from the trip stream."""
    state_dir = _state(spark, state_dir, "stream-round-trips")
    columns = ["period", "n_trips", "n_users", "mean_minutes"]
    return _by_month(
        spark, _trip_table(data_dir), state_dir, ts.round_trip_sums, ts.round_trip_result, columns, max_files_per_trigger
    )


def stream_age_profile(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-month age-band counts and mean minutes from the trip stream."""
    state_dir = _state(spark, state_dir, "stream-age-profile")
    return _maintained(spark, _trip_table(data_dir), state_dir, ts.age_state, ts.age_result, max_files_per_trigger)


def stream_top_origins(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each month's k busiest origins from the trip stream."""
    state_dir = _state(spark, state_dir, "stream-top-origins")
    return _maintained(
        spark, _trip_table(data_dir), state_dir, ts.origin_state, ts.top_origins_result(k), max_files_per_trigger
    )


def stream_path_summary(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-month path-trip count and mean minutes, revised as new rows disqualify users."""
    state_dir = _state(spark, state_dir, "stream-paths")
    columns = ["period", "n_trips", "mean_minutes"]
    return _by_month(spark, _trip_table(data_dir), state_dir, ts.path_sums, ts.path_result, columns, max_files_per_trigger)


def stream_month_report(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The report of every month, each month's block rewritten when its rows change."""
    state_dir = _state(spark, state_dir, "stream-month-report")
    columns = ["period", "month_label", *REPORT_COLUMNS]
    report = lambda trips: year_report(trips, k)
    return _by_month(spark, _trip_table(data_dir), state_dir, lambda trips: trips, report, columns, max_files_per_trigger)


def stream_idle_bikes(
    spark: SparkSession,
    data_dir: str,
    hours: int = 48,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each bike that nobody used for ``hours``, since when and where it was left; corrected as late trips arrive."""
    state_dir = _state(spark, state_dir, "stream-idle-bikes")
    idle_bikes.follow_pauses(spark, parquet_stream(spark, _trip_table(data_dir), max_files_per_trigger), state_dir)
    return idle_bikes.idle_bikes(spark, state_dir, hours)


def stream_station_restocking(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bikes and free docks that each station needs for each day, kept current from the trip stream."""
    state_dir = _state(spark, state_dir, "stream-restocking")
    restocking.follow_needs(spark, parquet_stream(spark, _trip_table(data_dir), max_files_per_trigger), state_dir)
    return restocking.station_restocking(spark, state_dir, read_stations(spark, data_dir))


def stream_trips_with_station_versions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every trip with its stations as they were when it started, corrected as changes to the station list arrive."""
    state_dir = _state(spark, state_dir, "stream-station-versions")
    station_changes.follow_stations(spark, parquet_stream(spark, f"{data_dir.rstrip('/')}/stations.parquet"), state_dir)
    station_changes.follow_trips(spark, parquet_stream(spark, _trip_table(data_dir), max_files_per_trigger), state_dir)
    return station_changes.detailed_trips(spark, state_dir)


def stream_dock_departures(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly departures of each station from the docks' live feed, with what came late and what may still grow."""
    state_dir = _state(spark, state_dir, "stream-docks")
    messages = parquet_stream(spark, f"{data_dir.rstrip('/')}/unplug_events.parquet", max_files_per_trigger)
    dock_feed.follow_docks(spark, messages, state_dir)
    return dock_feed.dock_departures(spark, state_dir)


def stream_hourly_departures_watermark(
    spark: SparkSession,
    data_dir: str,
    lateness: str = "2 hours",
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly departures per station closed after a lateness allowance, too-late rows dropped."""
    state_dir = _state(spark, state_dir, "stream-hourly")
    trips = parquet_stream(spark, _trip_table(data_dir), max_files_per_trigger)
    counts = hourly_departures_with_watermark(trips, lateness)
    out = f"{state_dir}/result"
    query = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(counts.schema).parquet(out)


def resumable_delivery_ingest(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    manifest_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest delivered files incrementally as their manifest rows arrive; resumable.

    ``manifest_path`` is the folder (or file) where manifest rows land; by
    default the data folder's manifest table.
    """
    state_dir = _state(spark, state_dir, "delivery-ingest")
    manifest = manifest_path or f"{data_dir.rstrip('/')}/usage_files.parquet"
    lines = read_usage_lines(spark, data_dir)
    return delivery_stream.resumable_delivery_ingest(spark, lines, manifest, state_dir, max_files_per_trigger)
