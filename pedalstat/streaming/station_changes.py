"""Trips with the details of their stations, while trips and changes to the station list both arrive.

Each trip is written at once with what is known of its stations. A change to the station
list that comes later writes the months again that hold trips since it took effect. So no
trip waits for a list that may not change for months, and none is ever too late: after
each run the table equals a join of all that has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.operators.planning import trips_with_station_details
from pedalstat.streaming.trip_streams import run_stream
from pedalstat.workspace import path_exists

TRIPS = {
    "period": "int",
    "user_day_code": "string",
    "bike_id": "string",
    "origin_station": "long",
    "dest_station": "long",
    "travel_time": "long",
    "unplug_hour": "timestamp",
}
SIDE = {"name": "string", "district": "string", "active": "boolean"}
VERSIONS = {"station_id": "long", "valid_from": "timestamp", **SIDE, "latitude": "double", "longitude": "double"}
DETAILS = {**TRIPS, **{f"{side}_{c}": t for side in ("origin", "dest") for c, t in SIDE.items()}, "distance_km": "double"}


def _arrived(spark: SparkSession, state_dir: str, name: str, columns: dict[str, str]) -> DataFrame:
    """All rows of one kind so far, with the batch that brought them."""
    path, columns = f"{state_dir}/{name}", {**columns, "batch_id": "long"}
    schema = ", ".join(f"{c} {t}" for c, t in columns.items())
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return rows.select(*columns)


def _write(rows: DataFrame, path: str) -> None:
    """Replaces the months of the batches that ``rows`` belong to, and no others."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_id", "period").parquet(path)


def _write_details(spark: SparkSession, trips: DataFrame, state_dir: str) -> None:
    stations = _arrived(spark, state_dir, "stations", VERSIONS)
    _write(trips_with_station_details(trips, stations, also=["batch_id"]), f"{state_dir}/details")


def follow_stations(spark: SparkSession, stations: DataFrame, state_dir: str) -> None:
    """Takes in the entries of the station list that have arrived, and corrects the trips that they concern.

    An entry sent again changes nothing. Entries of one station and start must be copies.
    """

    def write(entries: DataFrame, batch_id: int) -> None:
        earlier = _arrived(spark, state_dir, "stations", VERSIONS).where(F.col("batch_id") < batch_id).drop("batch_id")
        changes = entries.where("station_id IS NOT NULL").select(*VERSIONS).subtract(earlier)
        changes.write.mode("overwrite").parquet(f"{state_dir}/stations/batch_id={batch_id}")
        trips = _arrived(spark, state_dir, "trips", TRIPS)
        new = _arrived(spark, state_dir, "stations", VERSIONS).where(F.col("batch_id") == batch_id)
        months = trips.where(F.col("unplug_hour") >= new.agg(F.min("valid_from")).scalar()).select("batch_id", "period").distinct()
        _write_details(spark, trips.join(months, ["batch_id", "period"], "left_semi"), state_dir)

    run_stream(stations, write, f"{state_dir}/stations-checkpoint", output_mode="append")


def follow_trips(spark: SparkSession, trips: DataFrame, state_dir: str) -> None:
    """Takes in the trips that have arrived. Must not run at the same time as ``follow_stations`` on one ``state_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write(batch.select(*TRIPS, F.lit(batch_id).cast("long").alias("batch_id")), f"{state_dir}/trips")
        arrived = _arrived(spark, state_dir, "trips", TRIPS).where(F.col("batch_id") == batch_id)
        _write_details(spark, arrived, state_dir)

    run_stream(trips, write, f"{state_dir}/trips-checkpoint", output_mode="append")


def detailed_trips(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every trip so far, with its stations as they were when it started."""
    return _arrived(spark, state_dir, "details", DETAILS).drop("batch_id")
