"""Hourly departures from the docks' live feed, right however late its messages arrive.

A station without connection sends its messages days later. A watermark would have to
wait as long for every station, or lose them. Instead each batch lands its departures by
the day on which they happened, and the hours of those days are counted anew. Readers see
which hours a station has been heard from since, and so which counts may still grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.functions.columns import utc_date
from pedalstat.streaming.trip_streams import monthly_writer, run_stream
from pedalstat.workspace import path_exists

#: What makes two messages one departure: a dock releases one bike at a time.
DEPARTURE = ["period", "station", "dock", "bike_id", "unplugged_at"]
HOURS = "station long, hour timestamp, n_departures long, n_late long, heard timestamp, period int"


def _departures(messages: DataFrame) -> DataFrame:
    return messages.groupBy(*DEPARTURE).agg(F.min("received_at").alias("received_at"))


def _by_day(messages: DataFrame) -> DataFrame:
    day = utc_date("unplugged_at")
    number = F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)
    return _departures(messages.where("station IS NOT NULL AND unplugged_at IS NOT NULL").withColumn("period", number))


def follow_docks(spark: SparkSession, messages: DataFrame, state_dir: str, late_minutes: int = 10) -> None:
    """Takes in the messages that have arrived; what is saved in ``state_dir`` lets a later call go on from there."""
    started = F.floor(F.unix_seconds("unplugged_at") / 3600) * 3600
    late = F.unix_seconds("received_at") >= F.col("started") + 3600 + late_minutes * 60

    def hours(parts: DataFrame) -> DataFrame:
        counted = _departures(parts).withColumn("started", started).groupBy("period", "station", "started")
        counts = counted.agg(F.count(F.lit(1)).alias("n_departures"), F.count_if(late).alias("n_late"), F.max("received_at").alias("heard"))
        return counts.withColumn("hour", F.timestamp_seconds("started")).drop("started")

    run_stream(messages, monthly_writer(spark, state_dir, _by_day, hours), f"{state_dir}/checkpoint", output_mode="append")


def dock_departures(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(station, hour, n_departures, n_late, confirmed)`` for each hour in which a station lent bikes.

    ``n_late`` counts departures that became known only some minutes after their hour was
    over. ``confirmed`` says whether the station has been heard from since then.
    """
    path = f"{state_dir}/result"
    counts = spark.read.schema(HOURS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], HOURS)
    latest = counts.groupBy("station").agg(F.max("heard").alias("latest"))
    confirmed = F.unix_seconds("latest") >= F.unix_seconds("hour") + 3600
    return counts.join(latest, "station").select("station", "hour", "n_departures", "n_late", confirmed.alias("confirmed"))
