"""Bikes and docks that stations need at midnight, kept current from the trip stream.

Each batch lands the hourly gains and losses of its trips by the month in which they
happen, and the days of those months are planned anew. So late trips correct days long
past, and a trip that ends after midnight counts on both days. What readers see beside
that depends on all trips so far, such as which days are still open, is worked out as
they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.functions.columns import utc_date
from pedalstat.operators.planning import beside_docks, hourly_changes, midnight_needs
from pedalstat.streaming.trip_streams import added_up, monthly_writer, run_stream
from pedalstat.workspace import path_exists

NEEDS = "station long, day date, bikes_needed long, docks_needed long"


def _by_month(days: DataFrame) -> DataFrame:
    return days.withColumn("period", F.year("day") * 100 + F.month("day"))


def follow_needs(spark: SparkSession, trips: DataFrame, state_dir: str) -> None:
    """Takes in the trips that have arrived; what is saved in ``state_dir`` lets a later call go on from there."""
    plan = monthly_writer(
        spark,
        state_dir,
        lambda batch: _by_month(hourly_changes(batch)),
        lambda parts: _by_month(midnight_needs(added_up(parts, ["bikes"]))),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("unplug_hour").alias("latest"))
        latest.write.mode("overwrite").parquet(f"{state_dir}/latest/batch_id={batch_id}")  # a replayed batch replaces its own
        plan(batch, batch_id)

    run_stream(trips, write, f"{state_dir}/checkpoint", output_mode="append")


def station_restocking(spark: SparkSession, state_dir: str, stations: DataFrame) -> DataFrame:
    """The restocking plan of the trips so far, and ``still_open``: whether a day isn't before that of the latest trip."""

    def written(name: str, schema: str) -> DataFrame:
        path = f"{state_dir}/{name}"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    today = written("latest", "latest timestamp").agg(utc_date(F.max("latest"))).scalar()
    return beside_docks(written("result", NEEDS), stations).withColumn("still_open", F.col("day") >= today)
