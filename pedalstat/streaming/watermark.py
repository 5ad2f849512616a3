"""Hourly departures from the trip stream with an event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_departures_with_watermark(trips: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Departures per origin station and hour, each hour closed after the lateness allowance.

    The watermark trails the latest start hour seen by ``lateness``. A row
    whose hour ended before the watermark in force when its micro-batch
    starts is dropped (Spark checks late rows against the watermark of the
    previous batch); in append mode each (hour, station) count is emitted
    once, when the watermark passes the end of its hour, so the newest hours
    stay open until later rows arrive. Rows without a start hour carry no
    event time and are left out.
    """
    timed = trips.where(F.col("unplug_hour").isNotNull()).withWatermark("unplug_hour", lateness)
    counts = timed.groupBy(F.window("unplug_hour", "1 hour"), F.col("origin_station").alias("station")).agg(
        F.count(F.lit(1)).alias("n_departures")
    )
    return counts.select("station", F.col("window.start").alias("unplug_hour"), "n_departures")
